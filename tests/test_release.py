"""The public-use file: who is released at which level, and when nothing is."""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from surveyframe.operators.disclosure import coarsen, levels_of_rare, refuse_rare
from surveyframe.plans import release
from surveyframe.plans.inputs import SurveyInputs
from surveyframe.schema import PERSON_SCHEMA

COLUMNS = ["id", "anio", "genero", "etnia", "edad", "nivel_de_instruccion", "provincia", "grupo_ocupacion", "canton", "ingreso_laboral"]


def persons(spark, rows):
    """Made-up persons; columns not in COLUMNS are NULL."""
    types = {f.name: f.dataType.simpleString() for f in PERSON_SCHEMA}
    few = spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in COLUMNS))
    return few.select(*[F.col(f.name) if f.name in COLUMNS else F.lit(None).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA])


def test_levels_by_hand(spark):
    def row(i, canton, occupation="o", province=1, education="e", age=34, year=2020, income=7):
        return (Decimal(i), year, "m", None, age, education, province, occupation, canton, income)

    rows = [row(i, 101, age=30 + i) for i in range(5)]  # five alike in all traits: level 1
    rows += [row(10 + i, 102 + i % 2) for i in range(5)]  # three and two: together without the canton
    rows += [row(20 + i, 105, occupation=f"o{i}") for i in range(4)]  # four left without the occupation,
    rows += [row(30, 205, province=2)]  # five without the province
    rows += [row(40 + i, 101, year=2021) for i in range(4)]  # never five
    rows += [rows[0], row(50, 101), row(50, 101, income=8), (None, *row(1, 101)[1:])]  # repeated, contradicted, without id
    out = release.public_use_file(SurveyInputs(spark, persons=persons(spark, rows))).collect()
    assert Counter(r.level for r in out) == {1: 5, 2: 5, 4: 5}
    shown = {(r.level, r.edad_desde, r.nivel_de_instruccion, r.provincia, r.grupo_ocupacion, r.canton) for r in out}
    assert shown == {(1, 30, "e", 1, "o", 101), (2, 30, "e", 1, "o", None), (4, 30, "e", None, None, None)}


def test_every_combination_is_shared_and_repeats_change_nothing(spark, sf0001):
    inp = SurveyInputs(spark, sf0001)
    once = release.public_use_file(inp)
    assert once.groupBy("level", *release.TRAITS).count().agg(F.min("count")).first()[0] >= release.LEAST_PERSONS
    twice = release.public_use_file(SurveyInputs(spark, persons=inp.persons.union(inp.persons)))
    assert once.exceptAll(twice).isEmpty() and twice.exceptAll(once).isEmpty()


def test_nothing_is_released_with_a_rare_combination(spark, tmp_path, monkeypatch):
    rows = [(Decimal(i), 2020, "m", "g", 30, "e", 1, "o", 101, 5) for i in range(4)]
    with pytest.raises(ValueError, match="fewer than 5"):
        refuse_rare(persons(spark, rows), ["anio", "canton"], 5)
    # a faulty coarsening that lets everyone through
    monkeypatch.setattr(release, "coarsen", lambda df, traits, rare: df.select(F.lit(1).alias("level"), *df.columns))
    with pytest.raises(ValueError, match="nothing is released"):
        release.release_persons(spark, persons(spark, rows), str(tmp_path / "file"))
    assert not (tmp_path / "file" / "release").exists()


def test_rare_combinations_are_never_broadcast(spark, tmp_path):
    rows = spark.range(9).selectExpr("id % 4 as a", "id % 2 as b")
    levels_of_rare(rows, ["a", "b"], 2, 3).write.parquet(str(tmp_path / "rare"))
    found = coarsen(rows, ["a", "b"], spark.read.parquet(str(tmp_path / "rare")))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_no_persons(spark):
    assert release.public_use_file(SurveyInputs(spark, persons=persons(spark, []))).collect() == []

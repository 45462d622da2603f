"""The survey inputs every analysis starts from, and the analysis decorator.

* ``geo``  -- persons enriched with province and canton names (codes dropped).
* ``geo4`` -- ``geo`` restricted to the four largest ethnic groups.
* ``raw3`` -- persons of three groups, no lookups joined.
* ``raw8`` -- persons of the eight listed groups, no lookups joined.

The group filters are plain predicates on ``etnia``; Catalyst pushes them
below the lookup joins into the Parquet scan.

Each analysis is a function of ``SurveyInputs``; the ``analysis`` decorator
also lets it be called as ``fn(spark, base_dir)`` on the tables stored in
``base_dir``.  A run of many analyses builds one ``SurveyInputs`` whose
enriched table has been written once, and passes it to every analysis.
"""

from __future__ import annotations

import functools
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from surveyframe import schema as S
from surveyframe.operators.prepare import Lookup, cohort, enrich
from surveyframe.sources.tables import read_table

# DuckDB text of the same inputs, as common table expressions, used by the
# SQL cross-checks of the analyses (tables registered under their names).
GEO_SQL = """
geo AS (
  SELECT p.id, p.anio, p.mes, p.area, p.genero, p.edad, p.estado_civil, p.nivel_de_instruccion,
         p.etnia, p.ingreso_laboral, p.condicion_actividad, p.sectorizacion, p.grupo_ocupacion,
         p.rama_actividad, p.factor_expansion, pr.nomProvincia, pr.region, c.nomCanton
  FROM persons p
  JOIN provinces pr ON p.provincia = pr.provincia
  JOIN cantons c ON p.canton = c.codigoCanton
)"""
GEO4_SQL = (
    GEO_SQL
    + """,
geo4 AS (
  SELECT * FROM geo WHERE etnia IN ('1 - Indígena', '5 - Montubio', '6 - Mestizo', '7 - Blanco')
)"""
)
RAW3_SQL = """
raw3 AS (
  SELECT * FROM persons WHERE etnia IN ('1 - Indígena', '5 - Montubio', '6 - Mestizo')
)"""
RAW8_SQL = """
raw8 AS (
  SELECT * FROM persons WHERE etnia IN ('1 - Indígena', '2 - Afroecuatoriano', '3 - Negro', '4 - Mulato',
                                        '5 - Montubio', '6 - Mestizo', '7 - Blanco', '8 - Otro')
)"""


def enrich_persons(persons_df: DataFrame, provinces: DataFrame, cantons: DataFrame) -> DataFrame:
    """Persons with province and canton names in place of their codes.

    The canton list's own province column is ignored: the join is on the
    canton code alone.
    """
    return enrich(
        persons_df,
        [
            Lookup(provinces, S.PROVINCE_CODE, S.PROVINCE_CODE),
            Lookup(cantons, S.CANTON_CODE, S.CANTON_LOOKUP_CODE),
        ],
    )


class SurveyInputs:
    """Lazily built survey inputs over tables in ``base_dir`` (or given frames)."""

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str | None = None,
        *,
        persons: DataFrame | None = None,
        provinces: DataFrame | None = None,
        cantons: DataFrame | None = None,
        geo: DataFrame | None = None,
        survey_lines: DataFrame | None = None,
    ):
        self.spark = spark
        self.base_dir = base_dir
        self._given = {
            "persons": persons, "provinces": provinces, "cantons": cantons, "geo": geo, "survey_lines": survey_lines,
        }

    def table(self, name: str) -> DataFrame:
        given = self._given.get(name)
        if given is not None:
            return given
        if self.base_dir is None:
            raise ValueError(f"no table {name!r} given and no base folder to read it from")
        return read_table(self.spark, self.base_dir, name)

    @cached_property
    def persons(self) -> DataFrame:
        return self.table("persons")

    @cached_property
    def provinces(self) -> DataFrame:
        return self.table("provinces")

    @cached_property
    def cantons(self) -> DataFrame:
        return self.table("cantons")

    @cached_property
    def geo(self) -> DataFrame:
        if self._given["geo"] is not None:
            return self._given["geo"]
        return enrich_persons(self.persons, self.provinces, self.cantons)

    @property
    def geo4(self) -> DataFrame:
        return cohort(self.geo, S.GROUP, list(S.FOUR_GROUPS.values()))

    @property
    def raw3(self) -> DataFrame:
        return cohort(self.persons, S.GROUP, list(S.THREE_GROUPS.values()))

    @property
    def raw8(self) -> DataFrame:
        return cohort(self.persons, S.GROUP, S.ETHNIC_GROUPS)


def analysis(fn: Callable[[SurveyInputs], DataFrame]) -> Callable[..., DataFrame]:
    """Make ``fn(inputs)`` also callable as ``fn(spark, base_dir)``."""

    @functools.wraps(fn)
    def run(first, base_dir: str | None = None) -> DataFrame:
        inputs = first if isinstance(first, SurveyInputs) else SurveyInputs(first, base_dir)
        return fn(inputs)

    return run

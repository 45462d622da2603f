"""Cleaning and revisions on made-up persons and deliveries with known answers."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from compare import most_exchanges
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.plans import cleaning
from surveyframe.plans.cleaning import clean_persons
from surveyframe.plans.inputs import SurveyInputs
from surveyframe.plans.revisions import revision_history
from surveyframe.session import work_dir

LINES = "file_name string, line_no long, received_at timestamp, line string"


def delivered(spark, files):
    """Made-up delivered files: (name, month of 2021, data lines)."""
    return spark.createDataFrame(
        [(name, i + 1, datetime(2021, month, 5), line) for name, month, lines in files for i, line in enumerate(["header", *lines])],
        LINES,
    )


def line(key, year, group, income, province="1", canton="101"):
    fields = [key, year, "3", province, canton, "1 - Urbana", "", "30", "", "", group, income, "", "", "", "", "1.5"]
    return "\t".join(str(f) for f in fields)


def test_clean_persons_settles_or_sets_aside(spark):
    columns = ["id", "provincia", "canton", "etnia", "ingreso_laboral"]
    rows = [  # made up for the test
        (1, 1, 101, "Uno", 5), (1, 1, 101, "Uno", 6),  # replaced by a delivery
        (2, 1, 101, "UNO", 999999), (2, 1, 101, " Uno ", None),  # equal once cleaned
        (3, 1, 101, "Uno", 7), (3, 1, 101, "Uno", 8),  # contradict each other
        (4, 9, 101, "  ", 1), (5, 1, None, "Uno", 1), (None, 1, 101, "Uno", 1),
        (6, 1, 101, "Indígena", 4),
    ]
    few = spark.createDataFrame([(None if r[0] is None else Decimal(r[0]), *r[1:]) for r in rows],
                                "id decimal(26,0), provincia int, canton int, etnia string, ingreso_laboral int")
    persons = few.select(*[F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in S.PERSON_SCHEMA])
    deliveries = delivered(spark, [("a", 1, [line(1, 2020, "Uno", 10), line(1, 2020, "Uno", 11), line(1, "x", "Uno", 12)]), ("b", 2, [])])
    inp = SurveyInputs(
        spark,
        persons=persons,
        survey_lines=deliveries,
        provinces=spark.createDataFrame([(1, "P", "R")], "provincia int, nomProvincia string, region string"),
        cantons=spark.createDataFrame([(101, "Cb", 1), (101, "Ca", 1)], "codigoCanton int, nomCanton string, provincia int"),
    )
    clean, aside, malformed = clean_persons(spark, inp, work_dir(spark, "test"))
    assert sorted((int(r.id), r.etnia, r.ingreso_laboral, r.nomProvincia, r.nomCanton) for r in clean.collect()) == [
        (1, "Uno", 11, "P", "Ca"), (2, "Uno", None, "P", "Ca"), (6, "Indígena", 4, "P", "Ca"),
    ]
    assert sorted((int(r.id or 0), r.reason, r.etnia) for r in aside.collect()) == [
        (0, "no_id", "Uno"), (3, "several_versions", "Uno"), (3, "several_versions", "Uno"),
        (4, "unknown_place", None), (5, "unknown_place", "Uno"),
    ]
    assert [(r.line_no, r.reason, r.bad_column) for r in malformed.collect()] == [(4, "bad_value", "anio")]
    # Running it again gives the same table.
    again = clean_persons(spark, inp, work_dir(spark, "test")).persons
    assert again.exceptAll(clean).isEmpty() and clean.exceptAll(again).isEmpty()


def test_cleaning_shuffles_persons_once(spark, sf0001, monkeypatch):
    plans = []
    places = cleaning.with_places
    monkeypatch.setattr(cleaning, "with_places", lambda rows, *lists: plans.append(most_exchanges(rows)) or places(rows, *lists))
    cleaning.clean_person_table(SurveyInputs(spark, sf0001))
    assert plans == [1]


def test_later_files_never_change_earlier_months(spark):
    first = [("a", 1, [line(1, 2020, "A", 100), line(2, 2020, "A", 300), line(1, 2020, "A", 200)]), ("b", 2, ["broken"])]
    later = [("c", 4, [line(1, 2020, "B", 999999), line(3, 2020, "A", 500)]), ("d", 5, [line(2, 2020, "B", 1), line(3, 2020, "B", 1)])]

    def history(files):
        return {(r.as_of, r.etnia): (r.n_persons, r.n_income, r.mean_income, r.revision) for r in revision_history(delivered(spark, files)).collect()}

    before, after = history(first), history(first + later)
    assert before == {("2021-01", "A"): (2, 2, 250.0, None), ("2021-02", "A"): (2, 2, 250.0, 0.0)}
    assert after == before | {
        ("2021-04", "A"): (2, 2, 400.0, 150.0), ("2021-04", "B"): (1, 0, None, None), ("2021-05", "B"): (3, 2, 1.0, None),
    }

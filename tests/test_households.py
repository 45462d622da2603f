"""Household income on made-up persons with known answers."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from surveyframe.plans.extended import household_income_by_group
from surveyframe.plans.inputs import SurveyInputs
from surveyframe.schema import PERSON_SCHEMA

MESTIZO, WHITE = "6 - Mestizo", "7 - Blanco"
BASE = 17010100000000000000000000


def test_income_per_member(spark):
    # made-up for the test: two households with income, one without
    people = [
        (101, 600, MESTIZO), (101, 600, MESTIZO), (101, 200, MESTIZO),  # repeated row; mean of 600 and 200
        (102, None, WHITE), (103, 999999, "unlisted"),
        (201, 90, MESTIZO), (201, 90, WHITE),
        (301, None, MESTIZO), (None, 5000, WHITE),
    ]
    rows = [(None if k is None else Decimal(BASE + k), income, group) for k, income, group in people]
    few = spark.createDataFrame(rows, "id decimal(26,0), ingreso_laboral int, etnia string")
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in PERSON_SCHEMA if f.name not in few.columns]
    found = household_income_by_group(SurveyInputs(spark, persons=few.select("*", *others))).collect()
    assert [(r.etnia, r.n_persons, r.n_households) for r in found] == [(MESTIZO, 2, 2), (WHITE, 2, 2)]
    assert [r.income_per_member for r in found] == pytest.approx([(400 / 3 + 90) / 2] * 2)

"""Held-out accuracy of the income models on rows where income depends on attributes."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from surveyframe.plans.inputs import SurveyInputs
from surveyframe.plans.models import income_imputation_model, low_income_classifier
from surveyframe.schema import PERSON_SCHEMA

LEVELS = {"01 - Ninguno": 250, "06 - Secundaria": 600, "09 - Superior Universitario": 1500}


@pytest.fixture(scope="module")
def persons(spark):
    # made-up persons for the test: income depends on education, some incomes missing
    rng = random.Random(11)
    rows = []
    for i in range(3000):
        level = rng.choice(list(LEVELS))
        income = int(LEVELS[level] * rng.uniform(0.7, 1.3))
        if i % 10 == 0:
            income = None
        rows.append(
            (
                Decimal(10**25 + i), 2020, 1 + i % 12, 17, 1701, rng.choice(["1 - Urbana", "2 - Rural"]),
                rng.choice(["1 - Hombre", "2 - Mujer"]), rng.randint(18, 70), "1 - Estado", level,
                rng.choice(["6 - Mestizo", "1 - Indígena"]), income, "1 - Empleo", "1 - Sector Formal",
                "05 - Grupo", "03 - C. Rama", 100.0,
            )
        )
    return spark.createDataFrame(rows, PERSON_SCHEMA)


def test_imputation_beats_the_median_on_held_out_rows(spark, persons):
    out = income_imputation_model(SurveyInputs(spark, persons=persons))
    assert out.count() == persons.count()
    roles = {r.role: r["count"] for r in out.groupBy("role").count().collect()}
    assert roles["missing"] == 300 and roles["holdout"] > 300
    median = out.where("role = 'train'").agg(F.percentile_approx("ingreso_laboral", 0.5)).first()[0]
    held = out.where("role = 'holdout'")
    errors = held.agg(
        F.avg(F.abs(F.col("predicted_income") - F.col("ingreso_laboral"))).alias("model"),
        F.avg(F.abs(F.lit(median) - F.col("ingreso_laboral"))).alias("median"),
    ).first()
    assert errors.model < 0.5 * errors.median
    missing = out.where("role = 'missing'")
    assert missing.where(F.col("income_filled").isNull()).count() == 0


def test_classifier_beats_the_majority_on_held_out_rows(spark, persons):
    out = low_income_classifier(SurveyInputs(spark, persons=persons))
    assert out.count() == persons.count()
    held = out.where("role = 'holdout'")
    scores = held.agg(
        F.avg((F.col("predicted") == F.col("low_income")).cast("double")).alias("accuracy"),
        F.avg(F.col("low_income").cast("double")).alias("positive"),
    ).first()
    majority = max(scores.positive, 1 - scores.positive)
    assert scores.accuracy > majority + 0.1

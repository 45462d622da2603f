"""Models of income from person attributes.

* ``income_imputation_model`` -- learns monthly income on rows that report it
  and fills in the rows where it is missing (NULL or the not-reported code).
* ``low_income_classifier``   -- learns whether a person earns below the basic
  wage from education, occupation, sector, area and group.

Both score every person row and mark its ``role``: 'train' (fitted on),
'holdout' (reported but kept out of fitting, for evaluation) or 'missing'
(no reported income).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.models import fit_classifier, fit_income_model, holdout_flag, predict_class, predict_income
from surveyframe.plans.inputs import SurveyInputs, analysis

IMPUTATION_CATEGORIES = [
    S.AREA, S.GENDER, "estado_civil", S.EDUCATION, S.GROUP, "condicion_actividad",
    S.SECTOR, S.OCCUPATION, S.INDUSTRY, S.PROVINCE_CODE,
]
IMPUTATION_NUMBERS = [S.AGE, S.YEAR]
CLASSIFIER_CATEGORIES = [S.EDUCATION, S.OCCUPATION, S.SECTOR, S.AREA, S.GROUP]


def reported_income() -> Column:
    income = F.col(S.INCOME)
    return income.isNotNull() & (income != S.NOT_REPORTED_INCOME)


def with_roles(persons: DataFrame) -> DataFrame:
    """Persons with ``role``: train, holdout (both reported) or missing."""
    role = (
        F.when(~reported_income(), "missing")
        .when(holdout_flag(S.PERSON_COLUMNS), "holdout")
        .otherwise("train")
    )
    return persons.withColumn("role", F.coalesce(role, F.lit("missing")))


@analysis
def income_imputation_model(inp: SurveyInputs) -> DataFrame:
    """Every person row with its predicted income and the income filled in where missing."""
    rows = with_roles(inp.persons)
    model = fit_income_model(rows.where(F.col("role") == "train"), S.INCOME, IMPUTATION_CATEGORIES, IMPUTATION_NUMBERS)
    scored = predict_income(model, rows, IMPUTATION_CATEGORIES, IMPUTATION_NUMBERS)
    filled = F.when(F.col("role") == "missing", F.col("predicted_income")).otherwise(F.col(S.INCOME).cast("double"))
    return scored.withColumn("income_filled", filled)


@analysis
def low_income_classifier(inp: SurveyInputs) -> DataFrame:
    """Every person row with the probability that its income is below the basic wage."""
    rows = with_roles(inp.persons).withColumn(
        "low_income", F.when(reported_income(), F.col(S.INCOME) < S.BASIC_WAGE)
    )
    model = fit_classifier(rows.where(F.col("role") == "train"), "low_income", CLASSIFIER_CATEGORIES)
    return predict_class(model, rows, CLASSIFIER_CATEGORIES)

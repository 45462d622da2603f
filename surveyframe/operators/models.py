"""Supervised models over person attributes, with Spark ML pipelines.

Categorical attributes are indexed (unseen and NULL values get their own
index) and one-hot encoded; numeric attributes are passed through with
NULLs set to 0 and a missing-value flag.  Training and scoring are
distributed Spark ML jobs; nothing is collected to the driver except the
fitted model.

Rows are split into training and held-out rows by a hash of the whole row,
so the split is stable across runs and partitionings, and every row is
scored: the output keeps all input rows with their role.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe.session import work_dir

HOLDOUT_PERCENT = 20


def holdout_flag(columns: Sequence[str], percent: int = HOLDOUT_PERCENT) -> Column:
    """True for about ``percent`` % of rows, chosen by a hash of ``columns``."""
    return F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(100)) < percent


def _features(categorical: Sequence[str], numeric: Sequence[str]) -> tuple[list, list[str]]:
    """Encoding stages for all categorical columns together, one pass over the rows, and the feature columns."""
    indexed, encoded = [f"{c}__idx" for c in categorical], [f"{c}__vec" for c in categorical]
    stages = [
        StringIndexer(inputCols=list(categorical), outputCols=indexed, handleInvalid="keep"),
        OneHotEncoder(inputCols=indexed, outputCols=encoded, handleInvalid="keep"),
    ]
    return stages, encoded + [f"{c}__num" for c in numeric] + [f"{c}__missing" for c in numeric]


def _prepare(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    out = df
    for c in categorical:
        out = out.withColumn(f"{c}__cat", F.coalesce(F.col(c).cast("string"), F.lit("<missing>")))
    for c in numeric:
        out = out.withColumn(f"{c}__num", F.coalesce(F.col(c).cast("double"), F.lit(0.0)))
        out = out.withColumn(f"{c}__missing", F.col(c).isNull().cast("double"))
    return out


def fit_income_model(
    train: DataFrame, target: str, categorical: Sequence[str], numeric: Sequence[str]
) -> PipelineModel:
    """Linear model of log(1 + target) on one-hot attributes, fitted on ``train``.

    The normal-equation solver needs a single distributed pass over the
    training rows (it aggregates X'X and X'y), whatever their number.
    """
    cats = [f"{c}__cat" for c in categorical]
    stages, inputs = _features(cats, numeric)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    regression = LinearRegression(featuresCol="features", labelCol="__label", solver="normal", regParam=0.01)
    prepared = _prepare(train, categorical, numeric).withColumn("__label", F.log1p(F.col(target).cast("double")))
    return Pipeline(stages=[*stages, assembler, regression]).fit(prepared)


def predict_income(model: PipelineModel, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> DataFrame:
    """``df`` with ``predicted_income`` (back on the original scale, never negative)."""
    scored = model.transform(_prepare(df, categorical, numeric))
    predicted = F.greatest(F.expm1(F.col("prediction")), F.lit(0.0))
    return scored.withColumn("predicted_income", predicted).select(*df.columns, "predicted_income")


def fit_classifier(
    train: DataFrame, label: str, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> PipelineModel:
    """Logistic regression of a boolean ``label`` on one-hot attributes.

    Equal training rows are one row with their number as weight, written once, so
    the steps of the solver go over the combinations that occur, not over all rows.
    """
    cats = [f"{c}__cat" for c in categorical]
    stages, inputs = _features(cats, numeric)
    assembler = VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep")
    lr = LogisticRegression(
        featuresCol="features", labelCol="__label", weightCol="__rows", maxIter=50, regParam=0.001
    )
    prepared = _prepare(train, categorical, numeric).withColumn("__label", F.col(label).cast("double"))
    numbers = [f"{c}__{part}" for c in numeric for part in ("num", "missing")]
    folder = work_dir(train.sparkSession, "training")
    prepared.groupBy(*cats, *numbers, "__label").agg(F.count(F.lit(1)).cast("double").alias("__rows")).write.parquet(folder)
    return Pipeline(stages=[*stages, assembler, lr]).fit(train.sparkSession.read.parquet(folder))


def predict_class(
    model: PipelineModel, df: DataFrame, categorical: Sequence[str], numeric: Sequence[str] = ()
) -> DataFrame:
    """``df`` with ``probability`` of the positive class and ``predicted`` (at 0.5)."""
    scored = model.transform(_prepare(df, categorical, numeric))
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*df.columns, probability.alias("probability"), (probability >= 0.5).alias("predicted"))

"""Three-sigma bounds, upper outliers and trimming, per group.

Bounds are aggregated once per group (partial aggregation absorbs skewed
groups) and joined back to the rows; a window over raw rows by group would
instead send the largest group to a single task.  The join is null-safe so
a NULL group keeps its rows.  When the caller names the groups, the bounds
table has a proven size (one row per named group) and is broadcast.
Otherwise the bounds are first written as a small table under the shared
checkpoint folder, so Spark's planner checks their real size: a few rows
are broadcast, and only a huge number of groups falls back to a shuffled
join (never the fact table shuffled by a skewed group key for nothing).

Both selections are strict: a value on a bound, a NULL value and any value
of a group whose bounds are NULL (fewer than two values) are in neither.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.operators.stats import Columns, _by, null_safe_join
from surveyframe.session import work_dir


def sigma_bounds(df: DataFrame, value: str, by: Columns, k: float = 3.0) -> DataFrame:
    """mean, stddev (sample), lower = mean - k*stddev, upper = mean + k*stddev."""
    keys = _by(by)
    v = F.col(value)
    stats = df.groupBy(*keys).agg(F.avg(v).alias("mean"), F.stddev_samp(v).alias("stddev"))
    return stats.select(
        *keys,
        "mean",
        "stddev",
        (F.col("mean") - F.lit(k) * F.col("stddev")).alias("lower"),
        (F.col("mean") + F.lit(k) * F.col("stddev")).alias("upper"),
    )


def _with_bounds(
    df: DataFrame, value: str, by: Columns, k: float, groups: Sequence | None
) -> DataFrame:
    keys = _by(by)
    bounds = sigma_bounds(df, value, keys, k)
    renamed = bounds.select(
        *[F.col(c).alias(f"__b_{c}") for c in keys],
        F.col("lower").alias("__lower"),
        F.col("upper").alias("__upper"),
    )
    if groups is not None and len(keys) == 1:
        renamed = F.broadcast(renamed.where(F.col(f"__b_{keys[0]}").isin(list(groups))))
    else:
        spark = df.sparkSession
        path = work_dir(spark, "bounds")
        renamed.write.parquet(path)
        renamed = spark.read.schema(renamed.schema).parquet(path)
    condition = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"__b_{c}"))
        condition = term if condition is None else condition & term
    return df.join(renamed, condition, "inner")


def upper_outliers(
    df: DataFrame, value: str, by: Columns, k: float = 3.0, groups: Sequence | None = None
) -> DataFrame:
    """Whole rows whose ``value`` is strictly above their group's upper bound.

    ``groups``, when given, lists every group ``df`` can hold (for example
    the cohort it was restricted to); it bounds the broadcast bounds table.
    """
    joined = _with_bounds(df, value, by, k, groups)
    return joined.where(F.col(value) > F.col("__upper")).select(*df.columns)


def trim(
    df: DataFrame, value: str, by: Columns, k: float = 3.0, groups: Sequence | None = None
) -> DataFrame:
    """Whole rows whose ``value`` lies strictly between their group's bounds."""
    joined = _with_bounds(df, value, by, k, groups)
    inside = (F.col(value) > F.col("__lower")) & (F.col(value) < F.col("__upper"))
    return joined.where(inside).select(*df.columns)


def trimmed_describe(
    df: DataFrame, value: str, by: Columns, k: float = 3.0, groups: Sequence | None = None
) -> DataFrame:
    """n, mean, stddev, min and max of the values kept by ``trim``, per group.

    One pass after the bounds: every row is joined to its bounds and the
    statistics aggregate only the kept values, so a group whose values are
    all trimmed (a constant or one-value group) still gets a row with n = 0
    and NULL statistics.  Groups with no non-NULL value give no row.
    """
    keys = _by(by)
    values = df.where(F.col(value).isNotNull())
    joined = _with_bounds(values, value, keys, k, groups)
    v = F.col(value)
    kept = F.when((v > F.col("__lower")) & (v < F.col("__upper")), v)
    return joined.groupBy(*keys).agg(
        F.count(kept).alias("n"),
        F.avg(kept).alias("mean"),
        F.stddev_samp(kept).alias("stddev"),
        F.min(kept).alias("min"),
        F.max(kept).alias("max"),
    )


def iterative_trim(df: DataFrame, value: str, by: Columns, k: float = 3.0) -> DataFrame:
    """Repeat two-sided ``k``-sigma trimming per group until nothing more is removed.

    Round r computes each group's mean and sample deviation over its current
    values and keeps those strictly between mean -/+ k deviations; a group stops
    when a round removes nothing or fewer than two values remain.  Result, per
    group with any non-NULL value: ``rounds`` (rounds that removed something), and
    n, mean, stddev, lower, upper of the final values (stddev and bounds NULL under
    two values).  If every value was removed, as from a constant group, n is 0 and
    the mean is that of the last round.

    The values left after any round are those inside one interval per group.  The
    raw rows are read once, into a written table of distinct (group, value, count);
    each round aggregates that table inside the intervals and writes one row per
    group.  A round removes at least one distinct value, so the rounds end.
    """
    spark, root = df.sparkSession, work_dir(df.sparkSession, "iterative_trim")
    keys, v = _by(by), F.col(value)

    def written(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{root}/{name}")
        return spark.read.schema(frame.schema).parquet(f"{root}/{name}")

    values = written(
        df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt")), "values"
    )
    # an integral measure is summed exactly, so the mean is correctly rounded
    weighted = (v.cast("decimal(38,0)") if _integral(df.schema[value].dataType) else v) * F.col("cnt")
    everything = [F.lit(x).alias(name) for name, x in (("low", -math.inf), ("high", math.inf))]
    state = written(
        values.groupBy(*keys)
        .agg(F.sum("cnt").alias("n"), F.sum(weighted).cast("double").alias("total"))
        .select(*keys, F.lit(0).alias("rounds"), "n", (F.col("total") / F.col("n")).alias("mean"), *everything),
        "all",
    )
    turn, settled = 0, False
    while not settled:
        inside = (v > F.col("low")) & (v < F.col("high"))
        before = state.select(*keys, "low", "high", "rounds", F.col("n").alias("n_before"), F.col("mean").alias("centre"))
        # Squares are taken around the mean of the round before, which keeps them small.
        sums = null_safe_join(values, before, keys).groupBy(*keys).agg(
            *[F.max(c).alias(c) for c in ("low", "high", "rounds", "n_before", "centre")],
            F.coalesce(F.sum(F.when(inside, F.col("cnt"))), F.lit(0)).alias("n"),
            F.sum(F.when(inside, weighted)).cast("double").alias("total"),
            F.sum(F.when(inside, F.col("cnt") * F.pow(v - F.col("centre"), 2))).alias("squares"),
        )
        n = F.col("n")
        means = sums.withColumn("mean", F.coalesce(F.try_divide("total", n), F.col("centre")))
        left = F.greatest(F.col("squares") - n * F.pow(F.col("mean") - F.col("centre"), 2), F.lit(0.0))
        spread = means.withColumn("stddev", F.when(n >= 2, F.sqrt(F.try_divide(left, n - 1))))
        lower, upper = F.col("mean") - k * F.col("stddev"), F.col("mean") + k * F.col("stddev")
        removed = n < F.col("n_before")
        state = written(
            spread.select(
                *keys,
                (F.col("rounds") + removed.cast("int")).alias("rounds"),
                "n",
                "mean",
                "stddev",
                lower.alias("lower"),
                upper.alias("upper"),
                F.greatest("low", lower).alias("low"),
                F.least("high", upper).alias("high"),
                removed.alias("removed"),
            ),
            f"round-{turn:05d}",
        )
        # The first round has no bounds yet, so it removes nothing.
        settled = turn > 0 and state.where("removed").isEmpty()
        turn += 1
    return state.select(*keys, "rounds", "n", "mean", "stddev", "lower", "upper")


def _integral(data_type: T.DataType) -> bool:
    return isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))

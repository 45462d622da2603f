"""Per-group statistics of a numeric measure.

Statistics skip NULL measures.  Counting, extremes, means and deviations are
plain Spark aggregates with partial (map-side) aggregation, so a group
holding a third of all rows costs no more than any other.

Exact quartiles need, for every value, how many values of its group lie at
or below it.  The raw rows are first reduced to a table of distinct
(group, value, count) with a map-side combine.  That table is then cut into
pieces of neighbouring values; running counts are taken within each piece,
and each piece's offset (the count of its group's values in earlier pieces)
comes from a small table with one row per (piece, group).  A value alone says
which piece it is in, so the result does not depend on how Spark runs the plan.
A piece of an integer measure has at most 65,536 distinct values per group.  ``approx_quartiles``
gives mergeable-sketch quartiles when exactness is not needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.functions.numbers import round_half_up

Columns = str | Sequence[str]


def _by(by: Columns) -> list[str]:
    return [by] if isinstance(by, str) else list(by)


def stat_column(value: str, stat: str) -> Column:
    """One named statistic of ``value`` as an aggregate expression."""
    v = F.col(value)
    if stat == "count":
        return F.count(F.lit(1))
    if stat == "n":
        return F.count(v)
    if stat == "max":
        return F.max(v)
    if stat == "min":
        return F.min(v)
    if stat == "mean":
        return F.avg(v)
    if stat == "rounded_mean":
        return round_half_up(F.avg(v))
    if stat == "stddev":
        return F.stddev_samp(v)
    if stat == "distinct":
        return F.count_distinct(v)
    raise ValueError(f"unknown statistic {stat!r}")


def group_stats(df: DataFrame, value: str, by: Columns, stats: dict[str, str]) -> DataFrame:
    """``stats`` maps output names to statistic names (see ``stat_column``)."""
    return df.groupBy(*_by(by)).agg(*[stat_column(value, s).alias(name) for name, s in stats.items()])


def describe(df: DataFrame, value: str, by: Columns) -> DataFrame:
    """n, mean, stddev (sample; NULL below 2 values), min and max per group."""
    return group_stats(
        df, value, by, {"n": "n", "mean": "mean", "stddev": "stddev", "min": "min", "max": "max"}
    )


def value_counts(df: DataFrame, value: str, by: Columns, count_name: str = "cnt") -> DataFrame:
    """Rows per (group, value), NULL values included as their own value."""
    return df.groupBy(*_by(by), value).agg(F.count(F.lit(1)).alias(count_name))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the keys appear once, from ``left``."""
    renamed = right.select(*[F.col(c).alias(f"__r_{c}") for c in keys], *[c for c in right.columns if c not in keys])
    condition = None
    for c in keys:
        term = F.col(c).eqNullSafe(F.col(f"__r_{c}"))
        condition = term if condition is None else condition & term
    return left.join(renamed, condition, how).drop(*[f"__r_{c}" for c in keys])


def cumulative_counts(counts: DataFrame, value: str, by: Columns, width: int = 65_536) -> DataFrame:
    """Add to (group, value, cnt) rows the running count and size of their group.

    Output: the group columns, ``value``, ``cnt``, ``cum`` (rows of the group
    whose value is at most this one), ``n`` (rows of the group with a value)
    and ``mean`` (the group's exact mean).  NULL values count in neither.

    Values are cut into pieces ``width`` wide; running counts are taken within
    each piece and shifted by the counts of the group's earlier pieces, read
    from a table of one row per (piece, group).
    """
    keys = _by(by)
    v = F.col(value)
    known = F.when(v.isNotNull(), F.col("cnt"))
    integral = isinstance(counts.schema[value].dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))
    weighted = F.when(v.isNotNull(), (v.cast("decimal(38,0)") if integral else v) * F.col("cnt"))
    ranged = counts.withColumn("__piece", v - v % width)
    within = Window.partitionBy("__piece", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("__local", F.sum(known).over(within))
    per_piece = local.groupBy("__piece", *keys).agg(F.sum(known).alias("__t"), F.sum(weighted).alias("__s"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("__piece").rowsBetween(Window.unboundedPreceding, -1)
    n = F.sum("__t").over(group)
    offsets = per_piece.select(
        "__piece",
        *keys,
        F.coalesce(F.sum("__t").over(earlier), F.lit(0)).alias("__offset"),
        n.alias("n"),
        (F.sum("__s").over(group).cast("double") / n).alias("mean"),
    )
    joined = null_safe_join(local, offsets, ["__piece", *keys])
    return joined.select(*keys, value, "cnt", (F.col("__local") + F.col("__offset")).alias("cum"), "n", "mean")


def summary(df: DataFrame, value: str, by: Columns) -> DataFrame:
    """n, mean, stddev, min, q1, median, q3, max per group, quartiles exact.

    A quartile at p is the smallest value v with at least p*n values <= v
    (no interpolation: the median of 1, 2, 3, 4 is 2).  Every group present
    in ``df`` gets a row; with no non-NULL value, n is 0 and the rest NULL.
    One pass over ``df``; see the module notes on how no group lands in one task.
    """
    keys = _by(by)
    ranked = cumulative_counts(value_counts(df, value, keys, "cnt"), value, keys)
    cv, cum, n = F.col(value), F.col("cum"), F.col("n")

    def smallest_reaching(num: int, den: int) -> Column:
        # smallest v with cum >= (num/den) * n, in exact integer arithmetic
        return F.min(F.when(cum * den >= n * num, cv))

    known_cnt = F.when(cv.isNotNull(), F.col("cnt"))
    deviation = F.sum(known_cnt * F.pow(cv - F.col("mean"), 2))
    n_out = F.coalesce(F.max(n), F.lit(0).cast("long"))
    return ranked.groupBy(*keys).agg(
        n_out.alias("n"),
        F.max("mean").alias("mean"),
        F.when(n_out >= 2, F.sqrt(deviation / (n_out - 1))).alias("stddev"),
        F.min(cv).alias("min"),
        smallest_reaching(1, 4).alias("q1"),
        smallest_reaching(1, 2).alias("median"),
        smallest_reaching(3, 4).alias("q3"),
        F.max(cv).alias("max"),
    )


def approx_quartiles(df: DataFrame, value: str, by: Columns, accuracy: int = 10000) -> DataFrame:
    """n and approximate q1, median, q3 per group with any non-NULL value.

    Uses Spark's mergeable quantile sketch: each returned value occurs in
    the group and its rank is within ``n / accuracy`` of the exact rank.
    Memory per group is bounded by ``accuracy``, whatever the group size.
    """
    keys = _by(by)
    quartiles = F.percentile_approx(F.col(value), [0.25, 0.5, 0.75], accuracy)
    out = df.groupBy(*keys).agg(F.count(value).alias("n"), quartiles.alias("_q"))
    return out.where(F.col("n") > 0).select(
        *keys, "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3")
    )

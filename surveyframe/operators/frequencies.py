"""Frequencies, per-group rankings and shares.

Rankings rank aggregated counts, never raw rows: rows are first counted per
(group, category) with a map-side combine, and only those counts are
ordered within each group (Spark plans the ``row_number() <= k`` filter as a
per-group limit).  Shares count hits and totals in one grouped aggregation
instead of one query per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.functions.numbers import percent, percent_label
from surveyframe.operators.stats import Columns, _by


def frequency(df: DataFrame, category: str, by: Columns = ()) -> DataFrame:
    """Rows per category (NULL is a category), optionally within groups."""
    return df.groupBy(*_by(by), category).agg(F.count(F.lit(1)).alias("count"))


def top_k(df: DataFrame, category: str, k: int, by: Columns = ()) -> DataFrame:
    """The ``k`` most frequent categories (per group), with their rank.

    Ties go to the lower category text, NULL first, so ranks are stable.
    """
    keys = _by(by)
    counts = frequency(df, category, keys)
    order = [F.col("count").desc(), F.col(category).asc_nulls_first()]
    if not keys:
        ranked = counts.orderBy(*order).limit(k)
        return ranked.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return counts.withColumn("rank", rank).where(F.col("rank") <= k)


def share(
    df: DataFrame,
    condition: Column,
    by: Columns = (),
    given: Column | None = None,
    name: str = "pct",
) -> DataFrame:
    """Percentage of rows meeting ``condition`` among rows meeting ``given``.

    Without ``given`` the denominator is every row of the group, so rows
    whose condition is NULL (for example a NULL income) count only there.
    An empty denominator gives NULL.
    """
    hits = F.count_if(condition if given is None else (condition & given))
    total = F.count(F.lit(1)) if given is None else F.count_if(given)
    return df.groupBy(*_by(by)).agg(percent(hits, total).alias(name))


def labelled_share(
    df: DataFrame,
    condition: Column,
    by: str,
    given: Column | None = None,
) -> DataFrame:
    """``share`` per group with a printable label such as ``'41.13% 6 - Mestizo'``."""
    out = share(df, condition, by, given, "pct")
    return out.select(by, "pct", percent_label(F.col("pct"), F.col(by)).alias("label"))

"""Combinations of category values that are common among chosen rows.

A combination gives values to some of the category columns; a row has it if it holds
them all.  Rows are counted per combination of all columns first, so that the work on
combinations grows with the category lists and not with the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.operators.stats import null_safe_join


def value_combinations(df: DataFrame, traits: Sequence[str], least: int = 2) -> DataFrame:
    """Each row once for every combination of ``least`` or more of its values in ``traits``.

    Traits outside the combination are NULL; a NULL in the data is in no combination.
    """
    sets = [s for s in range(1 << len(traits)) if s.bit_count() >= least]
    held = reduce(add, [F.when(F.col(t).isNotNull(), 1 << i).otherwise(0) for i, t in enumerate(traits)])
    used = F.col("__used")
    repeated = df.withColumn("__held", held).withColumn("__used", F.explode(F.array(*[F.lit(s) for s in sets])))
    return repeated.where(used.bitwiseAND(F.col("__held")) == used).select(
        *[c for c in df.columns if c not in traits],
        *[F.when(used.bitwiseAND(1 << i) != 0, F.col(t)).alias(t) for i, t in enumerate(traits)],
    )


def common_combinations(
    cells: DataFrame, by: str, traits: Sequence[str], chosen: str, rows: str, least_percent: int
) -> DataFrame:
    """Combinations that at least ``least_percent`` of a group's chosen rows have.

    ``cells`` has one row per group (``by``) and values of ``traits`` with the number of
    ``rows`` and how many of them are ``chosen``; pass a written table, it is read three
    times.  ``lift`` is how much more common a combination is among the chosen rows than
    among all rows of the group.

    Combinations of the same traits share no row, so at most 100 / ``least_percent`` of
    them are common in a group.  This bounds the table that is broadcast to count the
    rows that have a common combination, whatever the size of the data.
    """
    keys = [by, *traits]
    totals = cells.groupBy(by).agg(F.sum(chosen).alias("__chosen"), F.sum(rows).alias("__rows"))
    among_chosen = value_combinations(cells.where(F.col(chosen) > 0).drop(rows), traits)
    common = (
        among_chosen.groupBy(*keys)
        .agg(F.sum(chosen).alias(chosen))
        .join(totals, by)
        .where(F.col(chosen) * 100 >= F.col("__chosen") * least_percent)
    )
    # A fixed number of tasks: each cell becomes up to 2^n rows, so few bytes are much work.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    among_all = value_combinations(cells.drop(chosen).repartition(tasks), traits)
    having = null_safe_join(among_all, F.broadcast(common), keys)
    counted = having.groupBy(*keys, chosen, "__chosen", "__rows").agg(F.sum(rows).alias(rows))
    lift = (F.col(chosen) / F.col("__chosen")) / (F.col(rows) / F.col("__rows"))
    return counted.select(*keys, chosen, rows, lift.alias("lift"))

"""Coarsening records until no combination of traits points to a few persons.

Traits are given from the one shown longest to the one hidden first.  At level 1 all are
shown, and each further level hides the last one still shown.  A record is released at
the first level at which enough records not released before agree in all shown traits.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe.operators.stats import null_safe_join


def levels_of_rare(df: DataFrame, traits: Sequence[str], levels: int, least: int) -> DataFrame:
    """The combinations of all ``traits`` that fewer than ``least`` rows have, each with its level.

    ``level`` is 2 to ``levels``, or NULL where even the last level leaves too few.  The
    windows work on counted combinations; one shuffle by the traits that every level
    shows serves them all.
    """
    always = list(traits[: len(traits) + 1 - levels])
    rare = df.groupBy(*traits).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") < least)
    out = rare.repartition(*always).withColumn("level", F.lit(None).cast("int"))
    for level in range(2, levels + 1):
        alike = Window.partitionBy(*traits[: len(traits) + 1 - level])
        waiting = F.sum(F.when(F.col("level").isNull(), F.col("__n"))).over(alike)
        out = out.withColumn("__waiting", waiting).withColumn(
            "level", F.coalesce("level", F.when(F.col("__waiting") >= least, level))
        )
    return out.select(*traits, "level")


def coarsen(df: DataFrame, traits: Sequence[str], rare: DataFrame) -> DataFrame:
    """The rows of ``df`` that can be released: ``level`` first, hidden traits NULL, the rest unchanged.

    ``rare`` is the result of ``levels_of_rare`` for the same rows.  It grows with them, and
    written combinations of few values take far less room than in memory, so it is never
    broadcast.  Combinations that many rows have are not in it, so no key of the join is hot
    on both sides.
    """
    found = null_safe_join(df, rare.withColumn("__rare", F.lit(True)).hint("merge"), list(traits), "left")
    level = F.when(F.col("__rare").isNull(), 1).otherwise(F.col("level"))
    shown = {t: F.when(F.col("level") <= len(traits) - i, F.col(t)).alias(t) for i, t in enumerate(traits)}
    return (
        found.withColumn("level", level)
        .where(F.col("level").isNotNull())
        .select("level", *[shown.get(c, F.col(c)) for c in df.columns])
    )


def refuse_rare(df: DataFrame, traits: Sequence[str], least: int) -> None:
    """Raise ValueError if any combination of ``traits`` has fewer than ``least`` rows."""
    few = df.groupBy(*traits).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") < least)
    found = few.count()
    if found:
        raise ValueError(f"{found} combinations of traits have fewer than {least} rows; nothing is released")

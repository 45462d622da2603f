"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe.session import work_dir


# A node with more than this share of all links is dealt over several tasks.
CROWDED = 1 / 1000


def smallest_below(links: DataFrame) -> DataFrame:
    """Per node ``a`` of ``links(a, b)``: the smallest of itself and its neighbours, as ``low``."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))


def with_smallest(links: DataFrame, most: float) -> DataFrame:
    """``links(a, b)`` with ``low`` as above; no more than about ``most`` links of a node in one place.

    The links of a crowded node are dealt over parts, and its smallest neighbour is copied to each.
    """
    parts = F.ceil(F.count("*") / most)
    nodes = links.groupBy("a").agg(F.least("a", F.min("b")).alias("low"), parts.alias("parts"))
    # Two nodes share each link, so 2 / CROWDED nodes at most have more than their share.
    crowded = F.broadcast(nodes.where("parts > 1").select("a", "parts"))
    dealt = links.join(crowded, "a", "left").select(
        "a", "b", F.coalesce(F.pmod(F.xxhash64("b"), "parts"), F.lit(0)).alias("part")
    )
    every = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")
    return dealt.join(nodes.select("a", "low", every), ["a", "part"]).select("a", "b", "low")


def connected_components(links: DataFrame) -> DataFrame:
    """Per linked node: the smallest node it can reach, from ``links(a long, b long)``.

    Every round hooks the larger neighbours of a node to its smallest one, and then the
    smaller ones too.  That keeps the components and ends in stars around their smallest
    nodes.  Each round is written to the shared folder, so a lost executor costs no more
    than the round at hand; nothing but two sums comes to the driver.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before, turn = None, 0
    while True:
        pairs.write.parquet(f"{folder}/{turn}")
        pairs = spark.read.schema("a long, b long").parquet(f"{folder}/{turn}")
        state = pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                pairs.select("b", "b").distinct()
            )
        both = pairs.union(pairs.select("b", "a"))
        most = max(1.0, CROWDED * state[0])
        hooked = with_smallest(both, most).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        lowered = with_smallest(hooked, most).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        pairs = lowered.union(smallest_below(hooked)).distinct()
        before, turn = state, turn + 1

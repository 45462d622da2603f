"""Merging delivered records into a keyed table (latest delivery wins).

The merge is three distributed steps:

1. latest version per key: one grouped ``max`` over a struct that starts
   with the ordering columns, so each key keeps the greatest
   (received_at, file_name, line_no) row with a map-side combine;
2. the current rows whose key was not delivered, exact repeated ones kept once:
   dealt out by key once, which serves the left anti join and the comparison
   (rows with a NULL key cannot match and skip the join entirely, so a
   mass of NULL keys never lands in one shuffle partition);
3. the union of both.

Rewriting the table in place writes the merged rows completely to a new folder
beside it and then exchanges the two by renaming.  A complete table exists at
every moment, and the version before stays beside the new one as
``<table>-before-<id>`` until its owner removes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.folders import file_system

SOURCE = "source"


def latest_versions(deliveries: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """One row per non-NULL ``key``: the ``columns`` of its greatest ``order``."""
    ranked = F.struct(*[F.col(c).alias(f"__o{i}") for i, c in enumerate(order)], *[F.col(c) for c in columns])
    best = deliveries.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(ranked).alias("__best"))
    return best.select(*[F.col(f"__best.{c}").alias(c) for c in columns])


def undelivered_rows(rows: DataFrame, deliveries: DataFrame, key: str) -> DataFrame:
    """The distinct ``rows`` with a non-NULL ``key`` that no delivery has, those of a key together."""
    delivered = deliveries.where(F.col(key).isNotNull()).select(key).distinct()
    keyed = rows.where(F.col(key).isNotNull()).repartition(key)
    return keyed.join(delivered, key, "left_anti").select(*rows.columns).dropDuplicates()


def merge_latest(
    current: DataFrame, deliveries: DataFrame, key: str, order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Current rows replaced by the latest delivered version of their key.

    Output: ``columns`` plus ``source`` ('delivery' for delivered rows; a
    current row keeps its own source, 'persons' when it has none).
    """
    latest = latest_versions(deliveries, key, order, columns).withColumn(SOURCE, F.lit("delivery"))
    source = F.col(SOURCE) if SOURCE in current.columns else F.lit("persons")
    rows = current.select(*columns, source.alias(SOURCE))
    without_key = rows.where(F.col(key).isNull()).dropDuplicates()
    return undelivered_rows(rows, deliveries, key).unionByName(without_key).unionByName(latest)


def exchange_folders(spark: SparkSession, table_path: str, new_path: str, old_path: str) -> None:
    """Put the table at ``new_path`` in place of that at ``table_path``, which moves to ``old_path``.

    If the new one cannot be moved, the old one comes back.
    """
    (files, table), (_, new), (_, old) = (file_system(spark, path) for path in (table_path, new_path, old_path))
    if not files.rename(table, old):
        raise OSError(f"{table_path} cannot be renamed")
    moved = False
    try:
        moved = files.exists(new) and files.rename(new, table)
    finally:
        if not moved:
            files.rename(old, table)
    if not moved:
        raise OSError(f"{new_path} cannot be renamed; {table_path} is unchanged")
    spark.catalog.refreshByPath(table_path)


def upsert_table(
    spark: SparkSession,
    table_path: str,
    deliveries: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Merge ``deliveries`` into the Parquet table at ``table_path`` and rewrite it.

    Rerunning with the same deliveries leaves the table unchanged.
    """
    table_path, version = table_path.rstrip("/"), uuid.uuid4().hex[:12]
    merged = merge_latest(spark.read.parquet(table_path), deliveries, key, order, columns)
    merged.write.parquet(f"{table_path}-next-{version}")
    exchange_folders(spark, table_path, f"{table_path}-next-{version}", f"{table_path}-before-{version}")
    return spark.read.parquet(table_path)

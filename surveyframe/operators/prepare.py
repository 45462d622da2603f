"""Cohorts and lookup enrichment.

``enrich`` replaces code columns by lookup attributes with inner joins, as an
analyst joining code lists would: unmatched or NULL codes drop out and a code
listed twice in a lookup repeats the fact row.

How a lookup is joined is decided by a size check, never by a blind hint.
Spark's planner checks it: a side whose estimated size (from the
Parquet file statistics, after pruning) is under
``spark.sql.autoBroadcastJoinThreshold`` is broadcast; a larger one is joined
by sort-merge, and adaptive execution re-checks real sizes at run time
(converting to a broadcast when small, splitting skewed partitions when
not).  Code lists of provinces and cantons have tens to hundreds of rows, so
they are broadcast and the fact table is never shuffled for enrichment.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cohort(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """Rows whose ``column`` is exactly one of ``values`` (NULL never matches)."""
    return df.where(F.col(column).isin(list(values)))


def where_all(df: DataFrame, *conditions: Column) -> DataFrame:
    """Rows meeting every condition (a NULL condition drops the row)."""
    for condition in conditions:
        df = df.where(condition)
    return df


class Lookup(NamedTuple):
    """A code list to join: ``fact_key`` in the facts equals ``lookup_key``."""

    table: DataFrame
    fact_key: str
    lookup_key: str


def enrich(
    facts: DataFrame,
    lookups: Sequence[Lookup],
    drop_codes: bool = True,
) -> DataFrame:
    """Inner-join each lookup in turn and (by default) drop the code columns.

    Output columns: the fact columns (minus the codes), then each lookup's
    attributes in lookup order.  A lookup column whose name already exists
    in the facts is ignored, so the fact's own value wins (for example a
    canton list that also carries a province code).
    """
    out = facts
    kept_fact_cols = [c for c in facts.columns if not (drop_codes and c in {l.fact_key for l in lookups})]
    attribute_cols: list[str] = []
    for i, lookup in enumerate(lookups):
        taken = set(out.columns)
        extra = [c for c in lookup.table.columns if c != lookup.lookup_key and c not in taken]
        key_alias = f"__lookup_key_{i}"
        side = lookup.table.select(F.col(lookup.lookup_key).alias(key_alias), *extra)
        out = out.join(side, F.col(lookup.fact_key) == F.col(key_alias), "inner").drop(key_alias)
        attribute_cols.extend(extra)
    return out.select(*kept_fact_cols, *attribute_cols)

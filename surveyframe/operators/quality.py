"""Record-quality checks run before analysis.

* ``duplicate_records``  -- keys held by several rows, and how many distinct versions.
* ``unmatched_codes``    -- fact rows an inner lookup join would silently drop.
* ``duplicate_keys``     -- lookup codes listed more than once (they multiply fact rows).
* ``label_variants``     -- category labels that split one category by spelling.

Each is one or two grouped aggregations with map-side combining; a key
holding a large share of the rows is reduced before it is shuffled.  The
lookup key lists are joined as ``enrich`` joins lookups: broadcast when
Spark's size check finds them small.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.operators.prepare import Lookup


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """SHA-256 of a row over ``columns``: equal for equal rows, NULLs equal to NULLs.

    Adding zero turns -0.0 into 0.0, which compare equal.
    """
    is_real = {f.name for f in df.schema if isinstance(f.dataType, (T.DoubleType, T.FloatType))}
    values = F.struct(*[(F.col(c) + F.lit(0.0)).alias(c) if c in is_real else F.col(c) for c in columns])
    return F.unhex(F.sha2(F.to_json(values, {"ignoreNullFields": "false"}), 256))


def duplicate_records(df: DataFrame, key: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Per non-NULL ``key`` with two or more rows: n_rows and n_versions.

    A version is a distinct row over ``columns`` (all columns by default),
    NULLs equal to NULLs.  Rows are first reduced to (key, digest, copies), so
    only the key and 32 bytes of each distinct row travel.
    """
    digest = row_digest(df, columns or df.columns).alias("__digest")
    versions = df.where(F.col(key).isNotNull()).select(key, digest).groupBy(key, "__digest").agg(
        F.count(F.lit(1)).alias("__copies")
    )
    per_key = versions.groupBy(key).agg(
        F.sum("__copies").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
    )
    return per_key.where(F.col("n_rows") >= 2)


def unmatched_codes(facts: DataFrame, lookups: Sequence[Lookup], flags: Sequence[str]) -> DataFrame:
    """Fact rows that an inner join with every lookup would drop, per code combination.

    For each lookup, ``flags[i]`` is true when the row's code is NULL or has
    no lookup row.  One row per distinct combination of the fact codes among
    dropped rows (NULL its own value), with the flags and ``n_rows``.  Rows are
    counted per combination first; only the combinations meet the lookups.
    """
    codes = [lookup.fact_key for lookup in lookups]
    out = facts.groupBy(*codes).agg(F.count(F.lit(1)).alias("n_rows"))
    flag_cols = []
    for i, (lookup, flag) in enumerate(zip(lookups, flags)):
        alias = f"__known_{i}"
        keys = lookup.table.select(F.col(lookup.lookup_key).alias(alias)).distinct()
        out = out.join(keys, F.col(lookup.fact_key) == F.col(alias), "left")
        flag_cols.append(F.col(alias).isNull().alias(flag))
    flagged = out.select(*codes, *flag_cols, "n_rows")
    return flagged.where(reduce(or_, [F.col(flag) for flag in flags]))


def duplicate_keys(lookup: DataFrame, key: str, name: str) -> DataFrame:
    """Codes with two or more rows: n_rows and the number of distinct names."""
    per_key = lookup.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(name).alias("n_names"),
    )
    return per_key.where(F.col("n_rows") >= 2)


@F.pandas_udf(T.StringType())
def canonical_label(labels: pd.Series) -> pd.Series:
    """Unicode NFC form, surrounding spaces removed, lower case."""
    return labels.str.normalize("NFC").str.strip(" ").str.lower()


def label_variants(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Category labels that differ only in accent form, surrounding spaces or case.

    Each (column, label) pair is counted first (a map-side combine over all
    rows); only those distinct labels, a small table, are normalised (Spark
    has no built-in Unicode normalisation) and grouped by their canonical
    form.  One row per label whose canonical form is shared by another label
    of the same column: column_name, label, canonical, n_rows, n_variants.
    """
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("label")) for c in columns])
    )
    labels = df.select(pairs.alias("pair")).select("pair.column_name", "pair.label").where(F.col("label").isNotNull())
    counted = labels.groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n_rows"))
    keyed = counted.withColumn("canonical", canonical_label(F.col("label")))
    same = Window.partitionBy("column_name", "canonical")
    return keyed.withColumn("n_variants", F.count(F.lit(1)).over(same)).where(F.col("n_variants") > 1).select(
        "column_name", "label", "canonical", "n_rows", "n_variants"
    )

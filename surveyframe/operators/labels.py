"""One spelling for each category label.

Field offices write the same category in several ways: accents as one character or
two, spaces around the label, another case.  Every exact match then sees several
categories.  ``settled_spellings`` works out, from the distinct labels and their
counts alone, what each label should read; ``respell`` applies that to whole tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed_and_trimmed(labels: pd.Series) -> pd.Series:
    """Unicode NFC form without outer white space; NULL if nothing is left."""
    clean = labels.str.normalize("NFC").str.strip()
    return clean.where(clean != "", None)


def settled_spellings(tables: Sequence[DataFrame], columns: Sequence[str]) -> DataFrame:
    """What to change: column_name, label (as stored) and settled (as it should read).

    Labels are composed (NFC) and trimmed.  Those of one column that then differ only
    in case take the spelling found most often in all ``tables`` together, ties going
    to the first by code point.  An empty label becomes NULL.  Labels that already read
    as they should give no row, so the result is small however many rows there are.
    Python sees each distinct label once.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("label")) for c in columns]))
    labels = reduce(DataFrame.unionByName, [t.select(pairs.alias("p")).select("p.*") for t in tables])
    counted = labels.where(F.col("label").isNotNull()).groupBy("column_name", "label").agg(F.count(F.lit(1)).alias("n"))
    same_text = Window.partitionBy("column_name", "clean")
    same_word = Window.partitionBy("column_name", F.lower("clean")).orderBy(F.desc("n_clean"), "clean")
    settled = (
        counted.withColumn("clean", composed_and_trimmed("label"))
        .withColumn("n_clean", F.sum("n").over(same_text))
        .withColumn("settled", F.first("clean").over(same_word))
    )
    return settled.where(~F.col("settled").eqNullSafe(F.col("label"))).select("column_name", "label", "settled")


def respell(df: DataFrame, columns: Sequence[str], spellings: DataFrame) -> DataFrame:
    """``df`` with the labels of ``columns`` as ``spellings`` (see above) says; all else unchanged.

    Pass ``spellings`` as a written table: the planner then knows its size and
    broadcasts it when small.
    """
    out = df
    for c in columns:
        changes = spellings.where(F.col("column_name") == c).select(
            F.col("label").alias("__label"), F.col("settled").alias("__settled")
        )
        settled = F.when(F.col("__label").isNotNull(), F.col("__settled")).otherwise(F.col(c))
        out = out.join(changes, F.col(c) == F.col("__label"), "left").withColumn(c, settled).drop("__label", "__settled")
    return out

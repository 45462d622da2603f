"""Delimited text files: the survey file and the code lists.

``read_delimited`` is Spark's CSV reader configured as the survey files need:
a header line, a separator, and either a declared schema bound by position
(permissive: an unparsable field becomes NULL and the row stays) or types
inferred from the data.

``restore_text_file`` writes the stored lines of one delivered file back as a
text file (in line order), so the same reader can load files that were
archived line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def read_delimited(
    spark: SparkSession,
    path: str,
    sep: str,
    schema: T.StructType | None = None,
    header: bool = True,
) -> DataFrame:
    """Read delimited text with a header.

    With ``schema`` the columns bind by position and header names are
    ignored; without it, column names come from the header and types are
    inferred by one pass over the data (as a code list is loaded).
    """
    reader = spark.read.option("sep", sep).option("header", str(header).lower()).option("mode", "PERMISSIVE")
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def restore_text_file(lines: DataFrame, file_name: str, path: str) -> str:
    """Write the lines of ``file_name`` (columns file_name, line_no, line) to ``path``.

    The lines are sorted by ``line_no`` and written as one text file, which
    suits code lists and single deliveries; returns ``path``.
    """
    (
        lines.where(F.col("file_name") == file_name)
        .orderBy("line_no")
        .select("line")
        .coalesce(1)
        .write.mode("errorifexists")
        .text(path)
    )
    return path

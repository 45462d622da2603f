"""Exact copies, found by merging sorted runs of digests along a tree.

Every task sorts the SHA-256 digests of its texts into a run with one entry per distinct
text: how often it occurs and which row stays.  In each round, groups of ``FAN`` tasks
exchange parts of their runs by one digit of the digest and merge what they get; after
the last round each digest lies in one place.  A text that a third of all rows hold is
one entry in each run from the start, so no task ever gathers its copies.

Equality is that of all 256 bits of the digest, at every level.  Of equal texts the row
with the largest (or smallest) ``doc_id`` stays; of rows that also share that id, the
first of the table.

Defined results: a missing text counts as empty; a missing ``doc_id`` loses to any other;
an empty table gives no rows; other columns are not read, and keep their names and values
when copies are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

FAN = 8
RUN_SCHEMA = "digest binary, keep_id long, keep_row long, group_size long"


def digest(text: str = "text") -> F.Column:
    """The SHA-256 of a text; a missing one counts as empty."""
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def merged(entries: Iterator[tuple], largest: bool) -> Iterator[tuple]:
    """One entry per digest of sorted ``(digest, keep_id, keep_row, group_size)``."""

    def standing(entry: tuple) -> tuple:
        _, keep_id, keep_row, _ = entry
        if keep_id is None:
            return (1, 0, keep_row)
        return (0, -keep_id if largest else keep_id, keep_row)

    for digest, group in groupby(entries, itemgetter(0)):
        best = next(group)
        size = best[3]
        for entry in group:
            size += entry[3]
            best = min(best, entry, key=standing)
        yield digest, best[1], best[2], size


def merge_runs(keep: str):
    """A function for ``mapInArrow``: merge rows that Spark has sorted by digest."""
    names = [column.split()[0] for column in RUN_SCHEMA.split(", ")]
    types = [pa.binary(), pa.int64(), pa.int64(), pa.int64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (
            entry for batch in batches for entry in zip(*(column.to_pylist() for column in batch.columns), strict=True)
        )
        rows = []

        def batch() -> pa.RecordBatch:
            columns = zip(*rows, strict=True)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

        for entry in merged(entries, keep == "largest"):
            rows.append(entry)
            if len(rows) == 10_000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    return run


def merge_tree(digests: DataFrame, tasks: int, keep: str = "largest") -> DataFrame:
    """One entry per digest of ``digests(doc_id, row, digest)``.

    A task's number is read as digits of base ``FAN``.  Round ``k`` sends an entry to the
    task whose ``k``-th digit is that of the digest and whose other digits are the
    sender's, so each task hears from ``FAN`` others.
    """
    rounds = 1
    while FAN**rounds < tasks:
        rounds += 1
    entries = digests.select(
        "digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("keep_row"), F.lit(1).cast("long").alias("size")
    )
    runs = entries.sortWithinPartitions("digest").mapInArrow(merge_runs(keep), RUN_SCHEMA)
    bucket = F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long")
    for turn in range(rounds):
        unit = FAN**turn
        sender = F.spark_partition_id() % F.lit(FAN**rounds)
        own_digit = F.floor(sender / unit) % FAN
        digit = F.floor(bucket / unit) % FAN
        receiver = (sender + (digit - own_digit) * unit).cast("int")
        runs = (
            runs.repartitionById(FAN**rounds, receiver)
            .sortWithinPartitions("digest")
            .mapInArrow(merge_runs(keep), RUN_SCHEMA)
        )
    return runs


def with_keeper(digests: DataFrame, keep: str) -> DataFrame:
    """The written ``digests(doc_id, row, digest)`` with the entry of each one's text."""
    tasks = int(digests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return digests.join(merge_tree(digests, tasks, keep), "digest")


def find_copies(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """Per document: which row of its equals stays, their number, and its SHA-256.

    The digests are written first, so that row numbers stay the same when a task is run
    again.
    """
    folder = work_dir(docs.sparkSession, "digests")
    docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.monotonically_increasing_id().alias("row"),
        digest().alias("digest"),
    ).write.parquet(folder)
    digests = docs.sparkSession.read.schema("doc_id long, row long, digest binary").parquet(folder)
    return with_keeper(digests, keep).select(
        "doc_id",
        "keep_id",
        "group_size",
        (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` as written with a number for every row, and the free name of that column.

    Rows can then be dropped by number alone, so whole texts are sent around once at most.
    """
    name, folder = "row_number", work_dir(docs.sparkSession, "numbered")
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    rows = docs.withColumn(name, F.monotonically_increasing_id())
    rows.write.parquet(folder)
    return docs.sparkSession.read.schema(rows.schema).parquet(folder), name


def keep_one_of_equals(docs: DataFrame, keep: str = "largest") -> DataFrame:
    """The documents without exact copies, with all their columns."""
    rows, number = numbered(docs)
    folder = work_dir(docs.sparkSession, "digests")
    rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(number).alias("row"), digest().alias("digest")).write.parquet(folder)
    digests = docs.sparkSession.read.schema("doc_id long, row long, digest binary").parquet(folder)
    copies = with_keeper(digests, keep).where("row <> keep_row").select(F.col("row").alias(number))
    return rows.join(copies, number, "left_anti").drop(number)


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The exact copies among all ``documents``; the largest id of equal texts stays."""
    return find_copies(read_table(spark, base_dir, "documents"))

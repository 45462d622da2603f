"""What each of several corpus filters removes, in every order they could be applied.

A filter that looks useful may only repeat what another one does, or cost many good
documents.  For every order of the filters and every step this report counts what is kept,
removed, removed earlier already, and lost among good and toxic documents.

Which filters a document fails is one of a few masks.  In each order a document is removed
at the step of its first failing filter, so its mask alone says the outcome of all steps.
``packed`` maps a mask to one big integer with a field of ``FIELD`` bits per step, 1 where
the document is removed.  These integers are summed per part of the corpus; a field can
hold any count of rows, so the sums never run over and are simply cut apart again.

The last filter removes texts that an earlier document has too.  The smallest id of each
text is found by its digest, in one grouped pass; no document meets another.

Defined results: a missing text counts as empty, a missing part as the empty string; a row
whose id repeats an earlier row with the same text is its copy, and rows without an id come
last; very long texts are split into words once, in memory; labels of an id that repeats
count if any row sets them; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.sources.tables import read_table

# A: too few words; B: repetitive; C: many capitals; D: odd symbols; E: copy of an earlier text.
FILTERS = "ABCDE"
COPY = 1 << FILTERS.index("E")
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Every code point in UTF-8 has one byte that is not among these.
FOLLOWING = bytes(range(0x80, 0xC0))

ORDERS = ["".join(order) for order in permutations(FILTERS)]
STEPS = [(order, step) for order in ORDERS for step in range(len(FILTERS))]
FIELD = 64

RESULT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def text_mask(text: bytes) -> int:
    """Which of the filters A to D a text (in UTF-8) fails, as bits."""
    words = text.split()  # of bytes: at ASCII white space only
    letters = len(text.translate(None, FOLLOWING))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (
        len(words) < LEAST_WORDS,
        100 * len(set(words)) < LEAST_DISTINCT_PERCENT * len(words),
        100 * capitals > MOST_CAPITALS_PERCENT * letters,
        len(text) != len(text.translate(None, SYMBOLS)),
    )
    return sum(1 << i for i, failed in enumerate(fails) if failed)


def packed(mask: int) -> int:
    """One field per order and step, 1 where a document that fails the filters of ``mask`` is removed."""
    total = 0
    for place, (order, step) in enumerate(STEPS):
        first = next((i for i, name in enumerate(order) if mask >> FILTERS.index(name) & 1), None)
        if first == step:
            total |= 1 << place * FIELD
    return total


def unpacked(total: int) -> np.ndarray:
    """The fields of a sum, by order and step."""
    fields = np.frombuffer(total.to_bytes(len(STEPS) * FIELD // 8, "little"), "<u8")
    return fields.astype(np.int64).reshape(len(ORDERS), len(FILTERS))


def part_report(counted: pa.Table) -> pa.Table:
    """All steps of one part, from its documents counted by mask and label (128 rows at most)."""
    everyone, good, toxic = 0, 0, 0
    fails, alone, size = np.zeros(len(FILTERS), np.int64), np.zeros(len(FILTERS), np.int64), 0
    for row in counted.to_pylist():
        mask, n = row["mask"], row["n"]
        outcome = packed(mask) * n
        everyone += outcome
        good += outcome * row["good"]
        toxic += outcome * row["toxic"]
        failed = np.array([mask >> i & 1 for i in range(len(FILTERS))])
        fails += failed * n
        alone += failed * n * (failed.sum() == 1)
        size += n
    removed = unpacked(everyone)
    letter = np.array([[FILTERS.index(name) for name in order] for order in ORDERS])
    shapley = np.bincount(letter.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
    report = {
        "kept": size - removed.cumsum(1),
        "removed": removed,
        "redundant": fails[letter] - removed,
        "unique_fails": alone[letter],
        "good_lost": unpacked(good),
        "toxic_lost": unpacked(toxic),
        "shapley": shapley[letter],
    }
    return pa.table(
        {
            "part": pa.array([counted["part"][0].as_py()] * len(STEPS), pa.string()),
            "filter_order": [order for order, _ in STEPS],
            "step": pa.array([step + 1 for _, step in STEPS], pa.int32()),
            **{name: values.ravel() for name, values in report.items()},
        }
    )


def masked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces the text by the mask of the filters A to D."""
    for batch in batches:
        masks = [text_mask(text.as_buffer().to_pybytes()) for text in batch.column("text")]
        names = [name for name in batch.schema.names if name != "text"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(name) for name in names), pa.array(masks, pa.int32())], [*names, "mask"]
        )


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "lang") -> DataFrame:
    """Counts per value of ``part``, filter order and step.

    ``docs`` has ``doc_id``, ``text`` and the column ``part``; ``labels`` has ``doc_id``,
    ``quality`` and ``toxic``.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    ).mapInArrow(masked, "doc_id long, part string, digest binary, mask int")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    marked = rows.join(marks, F.col("doc_id") == F.col("labelled"), "left").select(
        "digest", "doc_id", "part", "mask", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("good", "toxic")]
    )
    # Equal texts have equal masks.  All rows count as copies at first; the first row of each
    # text is then moved from the copies to the others.
    kinds = ["part", "mask", "good", "toxic"]
    texts = marked.groupBy("digest", *kinds).agg(F.count(F.lit(1)).alias("n"), F.min("doc_id").alias("first_id"))
    first = F.min(F.struct(F.col("first_id").isNull(), "first_id", *kinds)).alias("first")
    per_text = texts.groupBy("digest").agg(first, F.collect_list(F.struct(*kinds, "n")).alias("copies"))
    is_copy = F.lit(COPY)

    def moved(by: int, mask: F.Column) -> F.Column:
        at = [F.col(f"first.{c}").alias(c) for c in ("part", "good", "toxic")]
        return F.struct(at[0], mask.alias("mask"), *at[1:], F.lit(by).cast("long").alias("n"))

    of_copies = F.transform("copies", lambda c: c.withField("mask", c["mask"].bitwiseOR(is_copy)))
    of_first = F.array(moved(1, F.col("first.mask")), moved(-1, F.col("first.mask").bitwiseOR(is_copy)))
    counted = (
        per_text.select(F.explode(F.concat(of_copies, of_first)).alias("c")).select("c.*").groupBy(*kinds).agg(F.sum("n").alias("n"))
    )
    return counted.where(F.col("n") > 0).groupBy("part").applyInArrow(part_report, RESULT)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The report for all ``documents``, by language."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))

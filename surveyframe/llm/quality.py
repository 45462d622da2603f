"""Text quality, scored by a factorisation machine.

The features of a text are its words, hashed into buckets and weighted by their share of
all words, statistics of its structure (capitals, digits, marks, repeated lines and words),
and its length.  Each feature has a weight and a short vector; the score adds the inner
products of the vectors of all pairs of features.  By the identity ``2 * sum of pairs =
(sum)^2 - sum of squares`` that takes one pass over the words.

It learns from a sample of at most ``SAMPLE`` labelled documents, chosen by a hash of
their id.  However long a text is, it sends the driver at most one number and one weight
for each of the ``BUCKETS``.  Labels, language, source and ids are never features.

Defined results: a missing text counts as empty and is scored like any other; repeated
rows get the same score; without labelled documents every score is 0.5; an empty table
gives no rows; columns of the documents keep their names and values when filtering.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from operator import eq
from string import ascii_uppercase, digits, punctuation
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.workers import held
from surveyframe.sources.tables import read_table

BUCKETS = 1 << 14
FACTORS = 8
SAMPLE = 10_000
LEAST_EPOCHS, LEAST_BATCHES = 6, 400
THRESHOLD = 0.3
FOLDS = 5
CHARACTER_CLASSES = [*(kind.encode() for kind in (ascii_uppercase, digits, punctuation, "\n")), bytes(range(128, 256))]
STATISTICS = len(CHARACTER_CLASSES) + 6


class Buckets(dict):
    """Remembers the bucket of each word; forgets all when it holds ``capacity``."""

    def __init__(self, capacity: int = 500_000):
        super().__init__()
        self.capacity = capacity

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.capacity:
            self.clear()
        bucket = self[word] = crc32(word) % BUCKETS
        return bucket


class Features(NamedTuple):
    """The buckets that a text's words fall into, each once, with their shares of all words; its statistics."""

    buckets: np.ndarray
    shares: np.ndarray
    statistics: np.ndarray


def features(text: bytes | None) -> Features:
    """The features of a whole text in UTF-8; statistics go from 0 to about 1."""
    text = text or b""
    words, lines = text.split(), text.split(b"\n")
    size, count = max(1, len(text)), max(1, len(words))
    shares = [1 - len(text.translate(None, kind)) / size if text else 0.0 for kind in CHARACTER_CLASSES]
    more = [
        len(set(words)) / count,
        sum(map(eq, words, words[1:])) / count,
        len(set(lines)) / len(lines),
        min(1.0, len(text) / count / 20),
        np.log1p(len(text)) / 20,
        1.0 / len(lines),
    ]
    found = np.fromiter(map(held("quality", Buckets).__getitem__, words), np.uint16, len(words))
    buckets, times = np.unique(found, return_counts=True)
    return Features(buckets, (times / count).astype(np.float32), np.array(shares + more))


class Machine(NamedTuple):
    """Row ``k`` of ``table`` has the vector of feature ``k`` and then its weight.

    The first ``BUCKETS`` rows are words, then come the statistics.
    """

    bias: float
    table: np.ndarray

    def score(self, text: Features) -> float:
        """The probability of good quality."""
        rows = np.concatenate([self.table[text.buckets], self.table[BUCKETS:]])
        values = np.concatenate([text.shares, text.statistics])
        total = values @ rows
        squares = values**2 @ (rows[:, :-1] ** 2).sum(1)
        raw = self.bias + total[-1] + ((total[:-1] ** 2).sum() - squares) / 2
        return float(1 / (1 + np.exp(-np.clip(raw, -30, 30))))


def train(examples: list[Features], labels: np.ndarray) -> Machine:
    """Fit by gradient steps over small batches, each weight with its own step size.

    A small sample is gone through more often.
    """
    random = np.random.default_rng(7)
    table = random.normal(0, 0.05, (BUCKETS + STATISTICS, FACTORS + 1))
    table[:, -1] = 0
    if not len(labels) or labels.min() == labels.max():
        return Machine(0.0 if not len(labels) else 4.0 * (2 * float(labels[0]) - 1), np.zeros_like(table, np.float32))
    rate = labels.mean()
    bias, seen, bias_seen = float(np.log(rate / (1 - rate))), np.full_like(table, 1e-6), 1e-6
    batches = max(1, len(labels) // 128)
    for _ in range(max(LEAST_EPOCHS, LEAST_BATCHES // batches)):
        for batch in np.array_split(random.permutation(len(labels)), batches):
            texts = [examples[k] for k in batch]
            lengths = np.array([len(t.buckets) + STATISTICS for t in texts])
            ids = np.concatenate(
                [part for t in texts for part in (t.buckets, np.arange(BUCKETS, BUCKETS + STATISTICS))]
            ).astype(np.int64)
            values = np.concatenate([part for t in texts for part in (t.shares, t.statistics)])
            rows = table[ids] * values[:, None]
            begins = np.cumsum(lengths) - lengths
            total = np.add.reduceat(rows, begins)
            squares = np.add.reduceat((rows[:, :-1] ** 2).sum(1), begins)
            raw = bias + total[:, -1] + ((total[:, :-1] ** 2).sum(1) - squares) / 2
            error = (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[batch]) / len(batch)
            slope = np.repeat(total, lengths, 0) - rows
            slope[:, -1] = 1
            slope *= (np.repeat(error, lengths) * values)[:, None]
            step = np.stack([np.bincount(ids, slope[:, k], len(table)) for k in range(FACTORS + 1)], 1)
            seen += step**2
            table -= 0.1 * step / np.sqrt(seen)
            bias_seen += error.sum() ** 2
            bias -= 0.1 * error.sum() / np.sqrt(bias_seen)
    return Machine(bias, table.astype(np.float32))


def fold(folds: int) -> F.Column:
    """The fold of a document: the crc32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Machine:
    """Learn from at most ``sample`` labelled documents outside the held-out fold 0."""
    chosen = (
        labels.where(F.col("quality").isNotNull() & (fold(FOLDS) != 0))
        .select("doc_id", "quality")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(sample)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            found = [features(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("quality"), *[pa.array([part.tobytes() for part in parts], pa.binary()) for parts in zip(*found)]],
                ["quality", *Features._fields],
            )

    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
    rows = (
        texts.select(F.col("quality").cast("int").alias("quality"), "text")
        .mapInArrow(run, "quality int, buckets binary, shares binary, statistics binary")
        .toArrow()
        .sort_by([(name, "ascending") for name in (*Features._fields, "quality")])
    )
    examples = [
        Features(*map(np.frombuffer, parts, (np.uint16, np.float32, np.float64)))
        for parts in zip(*[rows[name].to_pylist() for name in Features._fields], strict=True)
    ]
    return train(examples, rows["quality"].to_numpy())


def scorer(machine: Machine) -> Callable[[pa.RecordBatch], np.ndarray]:
    def scores(batch: pa.RecordBatch) -> np.ndarray:
        return np.array([machine.score(features(as_bytes(text))) for text in batch.column("text")], np.float64)

    return scores


def as_bytes(text: pa.Scalar) -> bytes | None:
    return text.as_buffer().to_pybytes() if text.is_valid else None


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Per document: its score, the decision, and whether its fold was held out."""
    scores = scorer(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = scores(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(found), pa.array((found >= threshold).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"],
            )

    held_out = F.coalesce(fold(FOLDS) == 0, F.lit(False)).alias("held_out")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out, "text").mapInArrow(
        run, "doc_id long, held_out boolean, score double, predicted int"
    )


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents whose score reaches the threshold, with all their columns."""
    scores = scorer(fit(docs, labels))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(scores(batch) >= threshold))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score all ``documents``, having learnt from ``labels``."""
    return score_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))

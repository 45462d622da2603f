"""Gradient-boosted decision trees on whole-number features.

A level of a tree needs only sums over the examples, per node, feature and value.  Spark adds
them up for a table of any length (``train_on``); what comes to the driver has a fixed size.
A short table is added up without Spark, which gives the same trees sooner.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 40
DEPTH = 3
RATE = 0.3
# Feature values from 0 to BINS - 1; larger ones count as the last.
BINS = 32
LEAST_WEIGHT = 1.0
# Sums are kept in whole units of 1 / UNIT, so that they do not depend on the order of adding.
UNIT = 2**24
# Up to this many different examples, adding them up in one place is faster than a job per level.
FEW = 20_000


class Boosted(NamedTuple):
    """Full binary trees: ``feature`` and ``cut`` per inner node, ``value`` per leaf.

    A row goes to the right child where its feature is above the cut.
    """

    start: float
    feature: np.ndarray
    cut: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probabilities of the positive class."""
        rows, raw = clipped(rows), np.full(len(rows), self.start)
        for feature, cut, value in zip(self.feature, self.cut, self.value, strict=True):
            raw += value[nodes(rows, feature, cut, DEPTH) - len(feature)]
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def clipped(rows: np.ndarray) -> np.ndarray:
    return np.clip(rows, 0, BINS - 1).astype(np.int64)


def nodes(rows: np.ndarray, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """The node of a tree that each row reaches at a level."""
    node, every = np.zeros(len(rows), np.int64), np.arange(len(rows))
    for _ in range(level):
        node = 2 * node + 1 + (rows[every, feature[node]] > cut[node])
    return node


class Growing(NamedTuple):
    """Finished trees, and the next one down to a level."""

    trees: Boosted
    feature: np.ndarray
    cut: np.ndarray
    level: int

    def sums(self, rows: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Slope and weight of the logistic loss, summed per node of the level, feature and value."""
        rows, many, width = clipped(rows), 2**self.level, rows.shape[1] * BINS
        guess = self.trees.score(rows)
        slope, weight = labels - guess, np.maximum(guess * (1 - guess), 1e-6)
        node = nodes(rows, self.feature, self.cut, self.level) - (many - 1)
        places = (node[:, None] * width + rows + np.arange(rows.shape[1]) * BINS).ravel()
        return np.stack(
            [np.bincount(places, np.repeat(np.rint(v * UNIT) * counts, rows.shape[1]), many * width) for v in (slope, weight)]
        ).astype(np.int64)


def grow(rate: float, sums: Callable[[Growing], np.ndarray]) -> Boosted:
    """Newton steps on the logistic loss, from the share of positive examples and the sums over all examples."""
    inner, rate = 2**DEPTH - 1, np.clip(rate, 1e-3, 1 - 1e-3)
    none = np.zeros((0, inner), np.int64)
    trees = Boosted(float(np.log(rate / (1 - rate))), none, none, np.zeros((0, inner + 1)))
    for _ in range(ROUNDS):
        feature, cut = np.zeros(inner, np.int64), np.full(inner, BINS)
        for level in range(DEPTH):
            first, many = 2**level - 1, 2**level
            # Sums over the rows at or below each value, per node and feature.
            left = sums(Growing(trees, feature, cut, level)).reshape(2, many, -1, BINS).cumsum(3) / UNIT
            every = left[..., -1:]
            (left_slope, right_slope, all_slope), (left_weight, right_weight, all_weight) = zip(left, every - left, every, strict=True)
            gain = left_slope**2 / (left_weight + 1) + right_slope**2 / (right_weight + 1) - all_slope**2 / (all_weight + 1)
            best = gain.reshape(many, -1).argmax(1)
            useful = gain.reshape(many, -1)[np.arange(many), best] > 1e-6
            feature[first : first + many] = np.where(useful, best // BINS, 0)
            cut[first : first + many] = np.where(useful, best % BINS, BINS)
        # Without a useful cut all rows go to the left, as they do at the last value.
        below = left.reshape(2, many, -1)[:, np.arange(many), np.where(useful, best, BINS - 1)]
        slope, weight = np.stack([below, every[:, :, 0, 0] - below], 2).reshape(2, -1)
        value = RATE * slope / (weight + LEAST_WEIGHT)
        trees = Boosted(trees.start, *(np.vstack(part) for part in zip(trees[1:], (feature, cut, value), strict=True)))
    return trees


def train(rows: np.ndarray, labels: np.ndarray) -> Boosted:
    """Fit to labels 0 and 1 of examples in memory."""
    return grow(labels.mean(), lambda growing: growing.sums(rows, labels, np.ones(len(rows))))


def packed(row: list[int]) -> bytes:
    """A row of features as ``train_on`` reads it, a byte each."""
    return bytes(min(value, BINS - 1) for value in row)


def unpacked(features: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(features.to_pylist()), np.uint8).reshape(len(features), -1)


def batch_sums(growing: Growing, batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return growing.sums(unpacked(batch["features"]), batch["label"].to_numpy(), batch["examples"].to_numpy())


def train_on(examples: DataFrame) -> Boosted:
    """Fit to all of ``examples(features binary, label int, examples long)``, the last being how many are equal."""

    def sums(growing: Growing) -> np.ndarray:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                slope, weight = batch_sums(growing, batch)
                places = np.arange(len(slope))
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in (places, slope, weight)], ["place", "slope", "weight"])

        found = examples.mapInArrow(run, "place long, slope long, weight long").groupBy("place")
        table = found.agg(F.sum("slope").alias("slope"), F.sum("weight").alias("weight")).toArrow().sort_by("place")
        return np.stack([table["slope"].to_numpy(), table["weight"].to_numpy()])

    different, good, every = examples.agg(
        F.count("*"), F.sum(F.col("label") * F.col("examples")), F.sum("examples")
    ).first()
    if different <= FEW:
        table = examples.toArrow()
        return grow(good / every, lambda growing: batch_sums(growing, table))
    return grow(good / every, sums)

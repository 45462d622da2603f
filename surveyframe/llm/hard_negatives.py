"""Hard negatives for contrastive training, found exactly with a multiway hyperplane tree.

For an anchor and each of its nearest rows of the same label (its positives), the hard
negatives are the best-scoring rows of other labels whose score lies in a window below
the positive's: near enough to teach something, not so near that they may be mislabelled.
Scores are inner products of integer vectors and exact.

The tree parts the rows at every node by the nearest of ``BRANCHES`` split points.  Each
split point stores the smallest and largest distance to the rows below every sibling.  A
window of scores is a ring around the anchor; a sibling whose stored range no ring point
can have is left out.  Inner products become distances once all rows are brought to one
length by an added component.  Split points come from a sample of at most ``SAMPLE`` rows,
the stored ranges from all rows, so nothing in a window is ever left out.  The same
sample gives each anchor a first idea of its best scores, which narrows the rings.

Rows below a leaf are dealt over blocks of bounded size, and an anchor is sent once to
each block that it must see; equal vectors in any number are thus spread over tasks.

Defined results: rows without an id, a label or a vector, and vectors of another length than
most or with a missing component take no part; a repeated row is a candidate each time, but
an anchor id counts once (with its smallest vector) and never meets rows of its own id; ties
go to the smaller id; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

POSITIVES = 5
NEGATIVES = 10
# A negative's score lies between these hundredths of the positive's.
WINDOW = (30, 90)
SAMPLE = 4000
BRANCHES = 8
LEAF_SIZE = 8192
ROW_BLOCK = 32_768
ANCHOR_BLOCK = 4096
AT_ONCE = 128
# Integers up to here are exact as doubles.
EXACT = 2.0**53

ROWS = "id long, label long, vector array<long>"


class Tree(NamedTuple):
    """``points[l]`` has the split points of each node at level ``l``, lengthened.

    ``ranges[l][node, i, j]`` is the smallest and largest distance from split point ``i`` to
    the rows below its sibling ``j`` (its own included).
    """

    longest: float
    points: list[np.ndarray]
    ranges: list[np.ndarray]

    def lengthen(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], 1)

    def descend(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """At each level: the node of every row, its distances to the split points, the branch taken."""
        rows, node = self.lengthen(vectors), np.zeros(len(vectors), np.int64)
        for points in self.points:
            away = np.sqrt(((points[node] - rows[:, None]) ** 2).sum(2))
            branch = away.argmin(1)
            yield node, away, branch
            node = node * BRANCHES + branch

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        node, _, branch = list(self.descend(vectors))[-1]
        return node * BRANCHES + branch

    def reached(self, anchors: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """For each anchor: which leaves may hold rows that score between ``low`` and ``high``."""
        slack = 1e-6 * self.longest
        both = (anchors**2).sum(1) + self.longest**2
        inner = np.sqrt(np.maximum(both - 2 * high, 0))[:, None, None] - slack
        outer = np.sqrt(np.maximum(both - 2 * low, 0))[:, None, None] + slack
        alive = np.ones((len(anchors), 1), bool)
        for points, ranges in zip(self.points, self.ranges, strict=True):
            flat = points.reshape(-1, points.shape[2])
            squares = (anchors**2).sum(1)[:, None] + (flat**2).sum(1) - 2 * anchors @ flat[:, :-1].T
            away = np.sqrt(np.maximum(squares, 0)).reshape(len(anchors), *points.shape[:2])
            least, most = np.maximum(inner - away, away - outer) - slack, away + outer + slack
            meets = (ranges[..., 0] <= most[..., None]) & (ranges[..., 1] >= least[..., None])
            alive = (alive[:, :, None] & meets.all(2)).reshape(len(anchors), -1)
        return alive


def spread_points(rows: np.ndarray) -> np.ndarray:
    """Up to ``BRANCHES`` rows far from each other; the first one repeats if there are fewer."""
    chosen, away = [0], np.full(len(rows), np.inf)
    while len(chosen) < BRANCHES:
        away = np.minimum(away, ((rows - rows[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(away.argmax()) if away.max() > 0 else 0)
    return rows[chosen]


def plant(sample: np.ndarray, longest: float, n_rows: int) -> Tree:
    """A tree over the sample, deep enough for leaves of about ``LEAF_SIZE`` of all rows (three levels at most)."""
    levels = int(np.clip(round(np.log(max(1, n_rows / LEAF_SIZE)) / np.log(BRANCHES)), 1, 3))
    tree = Tree(longest, [], [])
    rows, node = tree.lengthen(sample), np.zeros(len(sample), np.int64)
    for level in range(levels):
        points = np.stack([spread_points(rows[node == n] if (node == n).any() else rows) for n in range(BRANCHES**level)])
        tree.points.append(points)
        node = node * BRANCHES + ((points[node] - rows[:, None]) ** 2).sum(2).argmin(1)
    return tree


def matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.float64)


def at_leaves(tree: Tree, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every row with its leaf."""
    for batch in batches:
        for begin in range(0, batch.num_rows, 1024):
            part = batch.slice(begin, 1024)
            yield part.append_column("leaf", pa.array(tree.leaves(matrix(part.column("vector")))))


def measured(tree: Tree, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distance ranges over the rows of a task: level, place in the level's table, least, most."""
    shapes = [(len(p), BRANCHES, BRANCHES) for p in tree.points]
    least, most = [np.full(s, np.inf) for s in shapes], [np.full(s, -np.inf) for s in shapes]
    for batch in batches:
        for begin in range(0, batch.num_rows, 1024):
            vectors = matrix(batch.column("vector").slice(begin, 1024))
            for level, (node, away, branch) in enumerate(tree.descend(vectors)):
                at = (node[:, None], np.arange(BRANCHES), branch[:, None])
                np.minimum.at(least[level], at, away)
                np.maximum.at(most[level], at, away)
    for level, (low, high) in enumerate(zip(least, most, strict=True)):
        places = np.flatnonzero(np.isfinite(low))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(places), level)), pa.array(places), pa.array(low.ravel()[places]), pa.array(high.ravel()[places])],
            ["level", "place", "least", "most"],
        )


def with_ranges(tree: Tree, rows: DataFrame) -> Tree:
    """The tree with the distance ranges of all rows."""
    found = (
        rows.select("vector")
        .mapInArrow(partial(measured, tree), "level long, place long, least double, most double")
        .groupBy("level", "place")
        .agg(F.min("least").alias("least"), F.max("most").alias("most"))
        .collect()
    )
    ranges = [np.tile([np.inf, -np.inf], (len(p), BRANCHES, BRANCHES, 1)) for p in tree.points]
    for r in found:
        ranges[r.level].reshape(-1, 2)[r.place] = r.least, r.most
    return tree._replace(ranges=ranges)


def products(anchors: np.ndarray, rows: np.ndarray, longest: float) -> np.ndarray:
    """Exact inner products of integer vectors."""
    if longest**2 < EXACT:
        return anchors @ rows.T
    return anchors.astype(np.int64) @ rows.astype(np.int64).T


def best(scores: np.ndarray, ids: np.ndarray, fits: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` greatest fitting scores, greatest first, ties by smaller id."""
    places = np.flatnonzero(fits)
    if len(places) > count:
        found = scores[places]
        places = places[found >= np.partition(found, len(found) - count)[len(found) - count]]
    return places[np.lexsort((ids[places], -scores[places]))][:count]


def window_fits(scores: np.ndarray, positive: int) -> np.ndarray:
    """Which scores lie in the window below a positive's score."""
    low, high = -(-WINDOW[0] * positive // 100), WINDOW[1] * positive // 100
    return (scores >= low) & (scores <= high)


class Sample(NamedTuple):
    """Some rows, known to every task."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def positive_floor(scores: np.ndarray, like: np.ndarray) -> float:
    """A score that the last positive surely reaches, as ``POSITIVES`` known rows do."""
    found = scores[like]
    return np.partition(found, len(found) - POSITIVES)[len(found) - POSITIVES] if len(found) >= POSITIVES else -np.inf


def visits(tree: Tree, sample: Sample, with_positives: bool, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor once for every leaf that may hold one of its positives, or of its negatives."""
    for batch in batches:
        for begin in range(0, batch.num_rows, AT_ONCE):
            part = batch.slice(begin, AT_ONCE)
            anchors = matrix(part.column("vector"))
            known = products(anchors, sample.vectors, tree.longest)
            ids, labels = part.column("id").to_numpy(), part.column("label").to_numpy()
            alike, others = labels[:, None] == sample.labels, ids[:, None] != sample.ids
            if with_positives:
                alive = np.zeros((len(anchors), BRANCHES ** len(tree.points)), bool)
                rings = [
                    (a, positive) for a, found in enumerate(part.column("positive_scores").to_pylist()) for positive in found
                ]
                low, high = np.zeros(len(rings)), np.zeros(len(rings))
                for k, (a, positive) in enumerate(rings):
                    low[k], high[k] = -(-WINDOW[0] * positive // 100), WINDOW[1] * positive // 100
                    inside = known[a][~alike[a] & others[a] & window_fits(known[a], positive)]
                    if len(inside) >= NEGATIVES:
                        low[k] = np.partition(inside, len(inside) - NEGATIVES)[len(inside) - NEGATIVES]
                if rings:
                    owner = np.array([a for a, _ in rings])
                    some = low <= high
                    np.logical_or.at(alive, owner[some], tree.reached(anchors[owner[some]], low[some], high[some]))
            else:
                low = np.array([positive_floor(*pair) for pair in zip(known, alike & others, strict=True)])
                alive = tree.reached(anchors, low, np.full(len(low), np.inf))
            rows, leaves = np.nonzero(alive)
            yield part.take(pa.array(rows)).append_column("leaf", pa.array(leaves))


def block_positives(longest: float, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows of its label for each anchor of a block among those of another block."""
    out = []
    if len(anchors) and len(rows):
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
        own, group = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        for begin in range(0, len(anchors), AT_ONCE):
            some = matrix(anchors["vector"].slice(begin, AT_ONCE))
            for a, scores in enumerate(products(some, vectors, longest), begin):
                places = best(scores, ids, (labels == group[a]) & (ids != own[a]), POSITIVES)
                out.append((np.full(len(places), own[a]), ids[places], scores[places].astype(np.int64)))
    return columns(out, ["anchor_id", "positive_id", "positive_score"])


def block_negatives(longest: float, anchors: pa.Table, rows: pa.Table) -> pa.Table:
    """The best rows in the window of each positive of each anchor, among those of a block."""
    out = []
    if len(anchors) and len(rows):
        ids, labels, vectors = rows["id"].to_numpy(), rows["label"].to_numpy(), matrix(rows["vector"])
        own, group = anchors["id"].to_numpy(), anchors["label"].to_numpy()
        positives = anchors["positive_scores"].to_pylist()
        for begin in range(0, len(anchors), AT_ONCE):
            some = matrix(anchors["vector"].slice(begin, AT_ONCE))
            for a, scores in enumerate(products(some, vectors, longest), begin):
                other = (labels != group[a]) & (ids != own[a])
                for turn, positive in enumerate(positives[a]):
                    places = best(scores, ids, other & window_fits(scores, positive), NEGATIVES)
                    n = len(places)
                    out.append((np.full(n, own[a]), np.full(n, turn), ids[places], scores[places].astype(np.int64)))
    return columns(out, ["anchor_id", "turn", "negative_id", "negative_score"])


def columns(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """The parts below each other; no parts give an empty table."""
    whole = [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.empty(0, np.int64)] * len(names)
    return pa.table(dict(zip(names, whole, strict=True)))


def compare(anchors: DataFrame, rows: DataFrame, block, schema: str) -> DataFrame:
    """Apply ``block`` to every pair of an anchor block and a row block at the same leaf."""
    sizes = rows.groupBy("leaf").agg(F.ceil(F.count("*") / ROW_BLOCK).alias("row_blocks")).join(
        anchors.groupBy("leaf").agg(F.ceil(F.count("*") / ANCHOR_BLOCK).alias("anchor_blocks")), "leaf"
    )
    keys = ["leaf", "row_block", "anchor_block"]

    def every(number: str) -> F.Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(number) - 1))

    sizes = F.broadcast(sizes)  # one row per leaf, 512 at most
    held = rows.join(sizes, "leaf").withColumn("row_block", F.col("row") % F.col("row_blocks"))
    asked = anchors.join(sizes, "leaf").withColumn("anchor_block", F.pmod(F.xxhash64("id"), "anchor_blocks"))
    held = held.withColumn("anchor_block", every("anchor_blocks")).select(*keys, "id", "label", "vector")
    asked = asked.withColumn("row_block", every("row_blocks")).drop("row_blocks", "anchor_blocks")
    return asked.groupBy(*keys).cogroup(held.groupBy(*keys)).applyInArrow(block, schema)


def mine(rows: DataFrame, anchor_every: int = 100) -> DataFrame:
    """Hard negatives of each positive of the rows whose id is divisible by ``anchor_every``.

    ``rows`` has ``id``, ``label`` and an integer ``vector``.  Result: anchor_id, positive_id,
    rank (from 1), negative_id, positive_score, negative_score.
    """
    spark, folder = rows.sparkSession, work_dir(rows.sparkSession, "hard-negatives")
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    usable = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).where(
        "id IS NOT NULL AND label IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    )
    length = usable.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    if length is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == length)
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    n_rows, longest = usable.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if longest**2 >= 2.0**63:
        raise ValueError("inner products of these vectors do not fit into 64 bits")
    some = usable.orderBy(F.xxhash64("id", "vector"), "id", "vector", "label").limit(SAMPLE).toArrow()
    sample = Sample(some["id"].to_numpy(), some["label"].to_numpy(), matrix(some["vector"]))
    # An id that repeats would count twice towards the scores that other rows surely reach.
    sample = Sample(*[part[np.unique(sample.ids, return_index=True)[1]] for part in sample])
    tree = plant(sample.vectors, longest, n_rows)
    placed = usable.mapInArrow(partial(at_leaves, tree), f"{ROWS}, leaf long")
    placed.withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/rows")
    held = spark.read.schema(f"{ROWS}, leaf long, row long").parquet(f"{folder}/rows")
    tree = with_ranges(tree, held)

    first = F.min(F.struct("vector", "label")).alias("first")
    anchors = held.where(F.col("id") % anchor_every == 0).groupBy("id").agg(first).select("id", "first.label", "first.vector")
    near = compare(
        anchors.mapInArrow(partial(visits, tree, sample, False), f"{ROWS}, leaf long"),
        held,
        partial(block_positives, longest),
        "anchor_id long, positive_id long, positive_score long",
    )
    by_score = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    positives = near.withColumn("turn", F.row_number().over(by_score) - 1).where(F.col("turn") < POSITIVES)
    positives.write.parquet(f"{folder}/positives")
    positives = spark.read.schema("anchor_id long, positive_id long, positive_score long, turn int").parquet(f"{folder}/positives")
    listed = positives.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("turn", "positive_score"))).alias("p"))
    asking = anchors.join(listed, F.col("id") == F.col("anchor_id")).select(
        "id", "label", "vector", F.col("p.positive_score").alias("positive_scores")
    )
    found = compare(
        asking.mapInArrow(partial(visits, tree, sample, True), f"{ROWS}, positive_scores array<long>, leaf long"),
        held,
        partial(block_negatives, longest),
        "anchor_id long, turn long, negative_id long, negative_score long",
    )
    ranked = Window.partitionBy("anchor_id", "turn").orderBy(F.desc("negative_score"), "negative_id")
    negatives = found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= NEGATIVES)
    return negatives.join(positives, ["anchor_id", "turn"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def embedding_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of ``embeddings``.

    Each component becomes a whole number of 256ths.  The labels of every seventh row are
    moved on by one, a known share of wrong labels.
    """
    vectors = read_table(spark, base_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    component = F.col("embedding").cast("array<double>")
    finite = ~F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.when(finite, F.transform(component, lambda x: F.floor(x * 256)))
    return mine(vectors.select(F.col("vec_id").alias("id"), label.alias("label"), whole.alias("vector")))

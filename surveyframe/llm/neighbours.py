"""Nearest neighbours by inner product, with multiprobe p-stable hashing.

Each table projects a vector on ``PROJECTIONS`` random Gaussian directions and cuts every
projection into cells of one width; a bucket is a combination of cells.  A query visits
its own bucket first and then perturbed ones in order of estimated success: the smaller
the squared distance from the query to the cells it would have to enter, the earlier.
What the tables find is merged and ranked by exact inner products in double precision.

Hashing finds near points by distance, so the vectors are first brought to one length by
an added component; then the nearest is the one with the largest inner product.

How many buckets a query visits is fitted on a sample of at most ``SAMPLE`` vectors, so
that it finds at least ``RECALL`` of the neighbours there.  All vectors are indexed; with
more of them the true neighbours are nearer and easier to find than in the sample.  A
query that finds too few visits all buckets.

Buckets are compared in blocks of bounded size, so a bucket of any size is spread over
tasks.  Equal vectors are one entry, with their smallest ids, which are all that can be
among the nearest.

Defined results: vectors that are missing, zero, or hold a missing or non-finite component
take no part, nor do rows without an id; a repeated row counts once; of an id with several
vectors each is a candidate, and its queries are answered by the smallest vector; an empty
table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

NEAREST = 20
TABLES = 2
CELLS = 3
BUCKET_SIZE = 8192
SAMPLE = 4000
RECALL = 0.96
BLOCK = 8192
QUERY_EVERY = 20


class Index(NamedTuple):
    """``directions[t]`` project the lengthened vectors; ``edges`` part the cells of a projection.

    A query visits its ``visits`` likeliest buckets in each table.
    """

    longest: float
    directions: np.ndarray
    edges: np.ndarray
    visits: int

    @property
    def size(self) -> int:
        """The number of buckets in a table."""
        return CELLS ** self.directions.shape[2]

    def project(self, vectors: np.ndarray) -> np.ndarray:
        """Projections of vectors brought to one length, by table, vector and direction."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(1), 0))
        return np.concatenate([vectors, rest[:, None]], 1) @ self.directions

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """The bucket of each vector in each table."""
        return np.digitize(self.project(vectors), self.edges) @ CELLS ** np.arange(self.directions.shape[2])

    def order(self, queries: np.ndarray) -> np.ndarray:
        """For each table and query: all buckets, the likeliest to hold a neighbour first."""
        places = np.arange(self.directions.shape[2])
        cells = np.arange(self.size)[:, None] // CELLS**places % CELLS
        lower, upper = np.append(-np.inf, self.edges), np.append(self.edges, np.inf)
        # A query keeps its direction but needs no added length.
        at = (queries @ self.directions[:, :-1])[..., None]
        away = np.maximum(np.maximum(lower - at, at - upper), 0) ** 2
        return sum(away[:, :, k, cells[:, k]] for k in places).argsort(2, kind="stable")


def top(scores: np.ndarray, count: int) -> np.ndarray:
    """The places of the largest values of each row."""
    count = min(count, scores.shape[1])
    return np.argpartition(-scores, count - 1, axis=1)[:, :count]


def fit(sample: np.ndarray, longest: float, vectors: int, recall: float = RECALL) -> Index:
    """Cells for buckets of about ``BUCKET_SIZE`` of all vectors, and the visits that reach ``recall``."""
    random = np.random.default_rng(11)
    projections = max(1, round(np.log(max(1, vectors / BUCKET_SIZE)) / np.log(CELLS)))
    directions = random.normal(size=(TABLES, sample.shape[1] + 1, projections))
    index = Index(longest, directions, np.zeros(CELLS - 1), 1)
    # Cells of one width, the outer ones open, so that the middle one holds a third.
    values = index.project(sample)
    index = index._replace(edges=np.quantile(values, np.arange(1, CELLS) / CELLS))
    chosen = np.arange(0, len(sample), max(1, len(sample) // 200))
    scores = sample[chosen] @ sample.T
    scores[np.arange(len(chosen)), chosen] = -np.inf
    nearest = top(scores, NEAREST)
    turn = index.order(sample[chosen]).argsort(2)  # when each bucket is visited
    buckets = index.buckets(sample)
    found = np.min([turn[t][np.arange(len(chosen))[:, None], buckets[t][nearest]] for t in range(TABLES)], 0)
    return index._replace(visits=int(np.quantile(found, recall, method="higher")) + 1)


def matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.flatten()).reshape(len(column), -1).astype(np.float64)


def place(index: Index, as_queries: bool):
    """A function for ``mapInArrow``: each entry at its bucket in each table, or at those that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 512):
                part = batch.slice(begin, 512)
                vectors = matrix(part.column("vector"))
                buckets = index.order(vectors)[:, :, : index.visits] if as_queries else index.buckets(vectors)[..., None]
                for table, found in enumerate(buckets):
                    rows = pa.array(np.repeat(np.arange(len(vectors)), found.shape[1]))
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(found.ravel() + table * index.size),
                            *(part.column(name).take(rows) for name in ("entry", "first_id", "vector")),
                        ],
                        ["bucket", "entry", "first_id", "vector"],
                    )

    return run


def best_pairs(queries: pa.Table, entries: pa.Table) -> pa.Table:
    """The nearest entries of a block for each query of a block, with exact scores."""
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(entries):
        entries = entries.sort_by("first_id")  # of equal scores the smaller id comes first
        asked, held = matrix(queries["vector"].combine_chunks()), matrix(entries["vector"].combine_chunks())
        most = min(NEAREST + 1, len(held))
        for begin in range(0, len(asked), 512):
            for row, scores in enumerate(asked[begin : begin + 512] @ held.T, begin):
                least = np.partition(scores, len(held) - most)[len(held) - most]
                near = np.flatnonzero(scores >= least - 1e-9 * abs(least))
                exact = np.einsum("ij,j->i", held[near], asked[row])
                best = np.argsort(-exact, kind="stable")[:most]
                found.append((np.full(len(best), row), near[best], exact[best]))
    rows, near, scores = (np.concatenate(column) for column in zip(*found, strict=True))
    return pa.table(
        {
            "query": queries["entry"].take(rows),
            "entry": entries["entry"].take(near),
            "first_id": entries["first_id"].take(near),
            "score": scores,
        }
    )


def in_blocks(side: DataFrame, own: str, sizes: DataFrame, other: str) -> DataFrame:
    """Deal the rows of each bucket over its own blocks, once for every block of the other side."""
    return (
        side.join(sizes, "bucket")
        .withColumn(own, F.pmod(F.xxhash64("entry"), F.col(f"{own}s")))
        .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}s") - 1)))
        .select("bucket", "entry_block", "query_block", "entry", "first_id", "vector")
    )


def compare(queries: DataFrame, entries: DataFrame) -> DataFrame:
    """The ``NEAREST + 1`` best entries of each query among those that share a bucket with it."""
    blocks = F.ceil(F.count("*") / BLOCK)
    sizes = (
        entries.groupBy("bucket")
        .agg(blocks.alias("entry_blocks"))
        .join(queries.groupBy("bucket").agg(blocks.alias("query_blocks")), "bucket")
    )
    keys = ["bucket", "entry_block", "query_block"]
    asked = in_blocks(queries, "query_block", sizes, "entry_block").groupBy(*keys)
    held = in_blocks(entries, "entry_block", sizes, "query_block").groupBy(*keys)
    pairs = asked.cogroup(held).applyInArrow(best_pairs, "query long, entry long, first_id long, score double")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first_id", "entry")
    return (
        pairs.groupBy("query", "entry", "first_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= NEAREST + 1)
        .drop("place")
    )


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (doubles) of the rows that take part."""
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector")
    )
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return rows.where(F.col("vec_id").isNotNull() & ~bad & F.exists("vector", lambda x: x != 0))


def distinct_vectors(rows: DataFrame, folder: str) -> DataFrame:
    """One numbered entry per distinct vector, with the smallest ids that have it."""
    spark = rows.sparkSession
    turn = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    firsts = rows.distinct().withColumn("turn", turn).where(F.col("turn") <= NEAREST + 1)
    ids = firsts.groupBy("vector").agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
    ids.select(
        F.monotonically_increasing_id().alias("entry"), F.col("ids")[0].alias("first_id"), "vector", "ids"
    ).write.parquet(folder)
    return spark.read.schema("entry long, first_id long, vector array<double>, ids array<long>").parquet(folder)


def search(entries: DataFrame, asked: DataFrame, folder: str) -> DataFrame:
    """The nearest entries of each entry in ``asked``, itself included."""
    spark = entries.sparkSession
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    vectors, longest = entries.agg(F.count("*"), F.max(length)).first()
    placed = "bucket long, entry long, first_id long, vector array<double>"
    columns = ["entry", "first_id", "vector"]
    sample = entries.select("vector").orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE).toArrow()
    if not vectors:
        return spark.createDataFrame([], "query long, entry long, first_id long, score double")
    index = fit(matrix(sample["vector"].combine_chunks()), longest, vectors)
    held = entries.select(columns).mapInArrow(place(index, False), placed)
    compare(asked.select(columns).mapInArrow(place(index, True), placed), held).write.parquet(folder)
    found = spark.read.parquet(folder)
    enough = found.groupBy("query").count().where(F.col("count") > min(NEAREST, vectors - 1))
    short = asked.select(columns).join(enough, F.col("entry") == F.col("query"), "left_anti")
    if short.isEmpty():
        return found
    everywhere = short.mapInArrow(place(index._replace(visits=index.size), True), placed)
    return found.join(short, F.col("query") == short["entry"], "left_anti").union(compare(everywhere, held))


def nearest_neighbours(vectors: DataFrame, query_every: int = QUERY_EVERY) -> DataFrame:
    """The nearest vectors of every row whose id is divisible by ``query_every``."""
    folder = work_dir(vectors.sparkSession, "neighbours")
    rows = usable(vectors)
    entries = distinct_vectors(rows, f"{folder}/entries")
    queries = (
        rows.where(F.col("vec_id") % query_every == 0)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.min("vector").alias("vector"))
        .join(entries.select("vector", F.col("entry").alias("query")), "vector")
        .select("query_id", "query")
    )
    asked = entries.join(queries, F.col("entry") == F.col("query"), "left_semi")
    found = search(entries, asked, f"{folder}/found")
    # The best ids for each distinct vector first: one more than needed, as its own query drops out.
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    ids = (
        found.select("query", "entry", "score")
        .join(entries.select("entry", "ids"), "entry")
        .select("query", "score", F.explode("ids").alias("vec_id"))
        .groupBy("query", "vec_id")
        .agg(F.max("score").alias("score"))
        .withColumn("place", F.row_number().over(best))
        .where(F.col("place") <= NEAREST + 1)
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (
        queries.join(ids, "query")
        .where("vec_id <> query_id")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .where(F.col("rank") <= NEAREST)
    )


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The neighbours of every twentieth row of ``embeddings`` among all rows."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"))

"""Near copies by SimHash, with fingerprints compared around anchor points.

A fingerprint has 64 bits, one per majority vote of the hashes of all word shingles.
Two of them link when at most ``3`` bits differ.  Then at least one of two blocks of 31
bits differs in at most one bit.  In a block the anchors are the words of the Hamming
code (31, 26), which cover every value within one bit.  Each fingerprint has its home
at the nearest anchor, and a copy goes to every anchor within two bits (the covering
radius plus the one bit that may differ): 16 at most.  So of any linked pair, one meets
the other at its home, and only fingerprints at one anchor are compared.

Equal fingerprints are one row from the start.  Within an anchor the links found are
those that join what is not joined yet, never all pairs.  The fingerprints of a crowded
anchor are dealt over blocks, and every two blocks are compared by themselves, so a task
holds about two blocks at a time however many texts resemble each other.

Defined results: a missing text counts as empty; texts without words have fingerprint
zero and link like any other; with fewer words than a shingle has, the whole sequence is
one shingle; repeated rows get the same answer; a missing ``doc_id`` is nobody's smallest
id unless all are missing; an empty table gives no rows; other columns are not read, and keep their names and
values when near copies are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surveyframe.llm.components import connected_components
from surveyframe.llm.copies import numbered
from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
FINGERPRINTS = "doc_id long, row long, print long"
BLOCK = 1 << 15
BLOCK_BITS = 31
BLOCKS = (0, 32)  # where the two blocks begin; bits 31 and 63 lie in neither
BLOCK_MASK = np.uint64((1 << BLOCK_BITS) - 1)


def fingerprint(text: bytes | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text in UTF-8.

    Words are what ASCII white space separates; of letters only A-Z are lower-cased.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(word) + 1 for word in found])
    begins = [0, *ends[: max(0, len(found) - words)].tolist()]
    stops = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    hashes = np.array([xxh64_intdigest(joined[b:e], SEED) for b, e in zip(begins, stops, strict=True)], "<u8")
    votes = np.zeros(64, np.int64)
    for k in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[k : k + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, row: Column, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, the number ``row`` and ``print`` (the SimHash as a signed long) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), words) for text in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("row"), pa.array(prints.view(np.int64))],
                ["doc_id", "row", "print"],
            )

    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), row.alias("row"), F.col("text").cast("binary").alias("text")
    )
    return columns.mapInArrow(run, FINGERPRINTS)


def syndromes(block: np.ndarray) -> np.ndarray:
    """Which bit (from 1) leads to the nearest anchor; 0 for an anchor itself."""
    found = np.zeros(len(block), np.uint64)
    for k in range(5):
        mask = np.uint64(sum(1 << (bit - 1) for bit in range(1, BLOCK_BITS + 1) if bit >> k & 1))
        found |= (np.bitwise_count(block & mask).astype(np.uint64) & np.uint64(1)) << np.uint64(k)
    return found


def flip(block: np.ndarray, bit: np.ndarray) -> np.ndarray:
    """Flip the given bits, counted from 1; 0 flips none."""
    return block ^ (np.uint64(1) << bit >> np.uint64(1))


def anchors(prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
    """All anchors within two bits, as (keys, fingerprints, whether it is their home)."""
    for number, begin in enumerate(BLOCKS):
        block = prints >> np.uint64(begin) & BLOCK_MASK
        syndrome, tag = syndromes(block), np.uint64(number << BLOCK_BITS)
        yield flip(block, syndrome) | tag, prints, True
        off = syndrome > 0  # around an anchor itself the next ones are three bits away
        block, syndrome, away = block[off], syndrome[off], prints[off]
        for bit in range(1, BLOCK_BITS + 1):
            other = syndrome ^ np.uint64(bit)
            pair = other > bit
            yield flip(flip(block[pair], np.uint64(bit)), other[pair]) | tag, away[pair], False


def at_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch.column("print").to_numpy(zero_copy_only=False).view(np.uint64)
        for keys, away, is_home in anchors(prints):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(keys.view(np.int64)),
                    pa.array(away.view(np.int64)),
                    pa.array(np.full(len(keys), is_home)),
                ],
                ["anchor", "print", "is_home"],
            )


def joining_links(prints: np.ndarray, is_home: np.ndarray, most_bits: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of an anchor which its home ones connect."""
    links, open_ = [], np.ones(len(prints), bool)
    while (open_ & is_home).any():
        front = [int((open_ & is_home).argmax())]
        open_[front[0]] = False
        while front:
            one = front.pop()
            others = np.flatnonzero(open_ if is_home[one] else open_ & is_home)
            near = others[np.bitwise_count(prints[others] ^ prints[one]) <= most_bits]
            if len(near):
                links += [(int(prints[one]), int(other)) for other in prints[near]]
                open_[near] = False
                front += near.tolist()
    return links


def link_finder(most_bits: int):
    """A function for ``mapInArrow`` over rows sorted by group: the links in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # the rows of the last group, which may go on
        for batch in batches:
            rows = np.stack([column.to_numpy(zero_copy_only=False).astype(np.int64) for column in batch.columns])
            if held and len(rows[0]) and rows[0, -1] == held[0][0, 0]:
                held.append(rows)
                continue
            rows = np.concatenate([*held, rows], 1)
            last = int(np.searchsorted(rows[0], rows[0, -1])) if rows.size else 0
            held = [rows[:, last:]] if rows.size else []
            yield links_of(rows[:, :last])
        if held:
            yield links_of(np.concatenate(held, 1))

    def links_of(rows: np.ndarray) -> pa.RecordBatch:
        keys, prints, is_home = rows[0], rows[1].view(np.uint64), rows[2].astype(bool)
        begins = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.empty(0, int)
        ends = np.append(begins[1:], len(keys))
        homes = np.concatenate(([0], np.cumsum(is_home)))
        busy = (ends - begins > 1) & (homes[ends] > homes[begins])
        links = set()
        for begin, end in zip(begins[busy].tolist(), ends[busy].tolist(), strict=True):
            links.update(joining_links(prints[begin:end], is_home[begin:end], most_bits))
        found = np.array(sorted(links), np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(found[:, 0].copy()), pa.array(found[:, 1].copy())], ["a", "b"])

    return run


def in_blocks(placed: DataFrame, block: int) -> DataFrame:
    """What to compare together, by ``group``: an anchor, or two blocks of a crowded one.

    Two groups that share a number by chance are compared as one, which changes no result.
    """
    folder = work_dir(placed.sparkSession, "crowded-anchors")
    sizes = placed.groupBy("anchor").agg(F.ceil(F.count("*") / block).alias("blocks"))
    sizes.where("blocks > 1").write.parquet(folder)
    crowded = placed.sparkSession.read.schema("anchor long, blocks long").parquet(folder)
    own, other = F.pmod(F.xxhash64("print"), F.col("blocks")), F.col("other")
    pair = F.xxhash64("anchor", F.least("own", other), F.greatest("own", other))
    return (
        placed.join(crowded, "anchor", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("blocks", F.lit(1)) - 1)))
        .where(F.col("blocks").isNull() | (F.col("own") != other))
        .select(F.when(F.col("blocks").isNull(), F.col("anchor")).otherwise(pair).alias("group"), "print", "is_home")
    )


def check_reach(most_bits: int) -> None:
    """The anchors meet all pairs up to ``MOST_BITS`` bits apart; beyond that, links would be lost."""
    if most_bits > MOST_BITS:
        raise ValueError(f"most_bits is {most_bits}; links are complete up to {MOST_BITS} only")


def near_links(prints: DataFrame, most_bits: int = MOST_BITS, block: int = BLOCK) -> DataFrame:
    """Links ``(a, b)`` that connect the distinct fingerprints of ``prints`` like all links do."""
    check_reach(most_bits)
    placed = prints.mapInArrow(at_anchors, "anchor long, print long, is_home boolean")
    return (
        in_blocks(placed, block)
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(link_finder(most_bits), "a long, b long")
    )


def written_groups(docs: DataFrame, row: Column, words: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """The written fingerprints of all documents, and ``root`` for each distinct ``print``."""
    check_reach(most_bits)
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")
    fingerprints(docs, row, words).write.parquet(folder)
    written = spark.read.schema(FINGERPRINTS).parquet(folder)
    distinct = written.select("print").distinct()
    roots = connected_components(near_links(distinct, most_bits)).withColumnRenamed("node", "print")
    return written, distinct.join(roots, "print", "left").select("print", F.coalesce("root", "print").alias("root"))


def find_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Per document: its fingerprint, and the smallest id among all that links lead to."""
    written, roots = written_groups(docs, F.monotonically_increasing_id(), words, most_bits)
    rooted = roots.join(written.groupBy("print").agg(F.min("doc_id").alias("first_id")), "print")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return written.join(rooted.join(firsts, "root").select("print", "component_id"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """The document with the smallest id of each group of near copies, with all its columns."""
    rows, number = numbered(docs)
    written, roots = written_groups(rows, F.col(number), words, most_bits)
    standing = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    # By fingerprint first, so that a group of any size is small before it meets its root.
    firsts = written.groupBy("print").agg(F.min(standing).alias("first")).join(roots, "print")
    kept = firsts.groupBy("root").agg(F.min("first").alias("first"))
    return rows.join(kept.select(F.col("first.row").alias(number)), number, "left_semi").drop(number)


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near copies among all ``documents``."""
    return find_near_copies(read_table(spark, base_dir, "documents"))

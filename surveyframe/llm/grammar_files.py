"""Token ids in compressed files: a Re-Pair grammar for every block of ids.

Documents are dealt out by range of ``doc_id``, so the files hold them in ascending
order.  Each task encodes its documents and closes a block of ids about every
``block_tokens``; a document never lies in two blocks.  Within a block the most
frequent pairs of neighbouring ids are replaced by new symbols, again and again.  A
block keeps its rules, how many ids each symbol stands for, and the remaining
sequence, so any range of ids can be read without expanding the rest.

The files are Parquet, one row a block: Spark's commit protocol keeps them whole when
an executor is lost, and any store that Spark reaches can hold them.

Defined results: a missing text counts as empty (one end id); documents without a
``doc_id`` come first; repeated rows are each written; an empty table gives no rows;
columns other than the two named are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain, count, repeat, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.words import ID, word_encoder
from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

END_ID = 2
BLOCK_TOKENS = 1 << 20
LEAST_COUNT = 24

BLOCK_SCHEMA = (
    "part int, block int, part_start long, doc_ids array<long>, doc_tokens array<long>,"
    " first_rule long, rules binary, lengths binary, width int, symbols binary"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids_crc32 long"


class Grammar(NamedTuple):
    """``symbols`` of ids below ``first_rule`` and of rules; rule ``k`` is the pair ``rules[k]``."""

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    symbols: np.ndarray


def pairs_at(symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The pairs of neighbours that begin at the given places, as ``left << 32 | right``."""
    return symbols[at].astype(np.uint64) << np.uint64(32) | symbols[at + 1]


def crowded_places(symbols: np.ndarray, least: int) -> np.ndarray:
    """Where pairs begin whose hash, and so perhaps they themselves, occurs ``least`` times."""
    bits = max(8, len(symbols).bit_length() - 3)
    hashes = symbols[:-1] * np.uint32(0x9E3779B1)
    hashes += symbols[1:] * np.uint32(0x85EBCA6B)
    hashes >>= np.uint32(32 - bits)
    return np.flatnonzero((np.bincount(hashes, minlength=1 << bits) >= least)[hashes])


def count_pairs(pairs: np.ndarray, least: int) -> np.ndarray:
    """The distinct pairs found at least ``least`` times, ascending."""
    if not len(pairs):
        return pairs
    pairs = np.sort(pairs)
    firsts = np.flatnonzero(np.concatenate(([True], pairs[1:] != pairs[:-1])))
    return pairs[firsts[np.diff(np.append(firsts, len(pairs))) >= least]]


def frequent_pairs(symbols: np.ndarray, least: int) -> np.ndarray:
    """Neighbouring pairs seen at least ``least`` times, ascending."""
    return count_pairs(pairs_at(symbols, crowded_places(symbols, least)), least)


def replace_pairs(symbols: np.ndarray, at: np.ndarray, rule: np.ndarray, first_new: int) -> np.ndarray:
    """Put symbol ``first_new + rule`` for the pairs at the given places, from left to right without overlaps."""
    # Of pairs that overlap in a chain, every second one is replaced.
    new_chain = np.concatenate(([True], np.diff(at) > 1))
    place = np.arange(len(at)) - np.maximum.accumulate(np.where(new_chain, np.arange(len(at)), 0))
    at, rule = at[place % 2 == 0], rule[place % 2 == 0]
    symbols = symbols.copy()
    symbols[at] = first_new + rule
    stays = np.ones(len(symbols), bool)
    stays[at + 1] = False
    return symbols[stays]


def compress(ids: np.ndarray, least: int = LEAST_COUNT) -> Grammar:
    """Re-Pair in rounds: the most frequent pairs first, then ever rarer ones, until none occurs ``least`` times.

    Replacing a pair everywhere leaves none of it and adds no other old pair.  So once all
    pairs have been counted against ``least``, only those with a symbol of the last round are.
    """
    first_rule = int(ids.max()) + 1 if len(ids) else 0
    symbols, rules, lengths = ids.astype(np.uint32), [], [np.ones(first_rule, np.int64)]
    known, newest = first_rule, 0
    bounds = chain(takewhile(lambda bound: bound > least, (len(ids) >> (8 + 2 * turn) for turn in count())), repeat(least))
    for bound in bounds:
        if newest:
            fresh = symbols >= newest
            at = np.flatnonzero(fresh[:-1] | fresh[1:])
        else:
            at = crowded_places(symbols, bound) if len(symbols) > 1 else np.empty(0, np.int64)
        found = pairs_at(symbols, at)
        pairs = count_pairs(found, bound)
        if bound == least:
            newest = known
        if not len(pairs):
            if bound == least:
                break
            continue
        rule = np.searchsorted(pairs, found)
        hit = pairs[np.minimum(rule, len(pairs) - 1)] == found
        symbols = replace_pairs(symbols, at[hit], rule[hit], known)
        both = np.stack([pairs >> np.uint64(32), pairs & np.uint64(0xFFFFFFFF)], 1).astype(np.int64)
        rules.append(both)
        so_far = np.concatenate(lengths)
        lengths = [so_far, so_far[both[:, 0]] + so_far[both[:, 1]]]
        known += len(pairs)
    found = np.concatenate(rules) if rules else np.empty((0, 2), np.int64)
    return Grammar(first_rule, found, np.concatenate(lengths)[first_rule:], symbols)


class Expander:
    """Reads ranges of ids from a grammar."""

    def __init__(self, grammar: Grammar):
        first, rules = grammar.first_rule, grammar.rules
        self.lengths = np.concatenate([np.ones(first, np.int64), grammar.lengths])
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.flat = np.empty(int(self.lengths.sum()), np.uint32)
        self.flat[:first] = np.arange(first)
        done = first
        while done < len(self.lengths):
            # All rules whose two sides are already written out.
            ready = rules[done - first :].max(1) < done
            stop = done + (len(ready) if ready.all() else int(ready.argmin()))
            self.flat[self.begins[done] : self.begins[stop - 1] + self.lengths[stop - 1]] = self._gather(
                rules[done - first : stop - first].ravel()
            )
            done = stop
        self.symbols = grammar.symbols
        self.ends = np.cumsum(self.lengths[self.symbols])

    def _gather(self, symbols: np.ndarray) -> np.ndarray:
        lengths = self.lengths[symbols]
        shift = self.begins[symbols] - (np.cumsum(lengths) - lengths)
        return self.flat[np.repeat(shift, lengths) + np.arange(int(lengths.sum()))]

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from ``start`` up to ``stop``, expanding only the symbols that cover them."""
        if stop <= start:
            return np.empty(0, np.uint32)
        first, last = np.searchsorted(self.ends, [start, stop - 1], side="right")
        before = int(self.ends[first - 1]) if first else 0
        return self._gather(self.symbols[first : last + 1])[start - before : stop - before]


def encode_blocks(tokenizer_path: str, block_tokens: int):
    """A function for ``mapInArrow``: documents in order to compressed blocks."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([END_ID], ID).tobytes()
        part, block, written = TaskContext.get().partitionId(), 0, 0
        doc_ids, texts, tokens = [], [], 0

        def close() -> pa.RecordBatch:
            grammar = compress(np.frombuffer(b"".join(texts), ID))
            width = 2 if grammar.first_rule + len(grammar.rules) <= 1 << 16 else 4
            row = {
                "part": part,
                "block": block,
                "part_start": written,
                "doc_ids": doc_ids,
                "doc_tokens": [len(ids) // ID.itemsize for ids in texts],
                "first_rule": grammar.first_rule,
                "rules": grammar.rules.astype(ID).tobytes(),
                "lengths": grammar.lengths.astype(ID).tobytes(),
                "width": width,
                "symbols": grammar.symbols.astype(f"<u{width}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = encoder.encode(text.as_py()) + end
                doc_ids.append(doc_id)
                texts.append(ids)
                tokens += len(ids) // ID.itemsize
                if tokens >= block_tokens:
                    yield close()
                    block, written, doc_ids, texts, tokens = block + 1, written + tokens, [], [], 0
        if texts:
            yield close()

    return write


BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()),
        ("block", pa.int32()),
        ("part_start", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("first_rule", pa.int64()),
        ("rules", pa.binary()),
        ("lengths", pa.binary()),
        ("width", pa.int32()),
        ("symbols", pa.binary()),
    ]
)


def write_token_files(
    docs: DataFrame, folder: str, tokenizer_path: str, block_tokens: int = BLOCK_TOKENS
) -> None:
    """Write the ids of all documents to ``folder``, in ascending order of ``doc_id``."""
    ties = F.xxhash64("text")
    ordered = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id", ties)
        .sortWithinPartitions("doc_id", ties)
    )
    ordered.mapInArrow(encode_blocks(tokenizer_path, block_tokens), BLOCK_SCHEMA).write.parquet(folder)


def open_grammar(row: dict) -> Grammar:
    return Grammar(
        row["first_rule"],
        np.frombuffer(row["rules"], ID).reshape(-1, 2).astype(np.int64),
        np.frombuffer(row["lengths"], ID).astype(np.int64),
        np.frombuffer(row["symbols"], f"<u{row['width']}"),
    )


def read_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand every document of every block; its place and checksum."""
    for batch in batches:
        for row in range(batch.num_rows):
            block = batch.slice(row, 1).to_pylist()[0]
            expander = Expander(open_grammar(block))
            counts = np.array(block["doc_tokens"], np.int64)
            begins = np.cumsum(counts) - counts
            ids = expander.ids(0, int(counts.sum())).astype(ID)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": pa.array(block["doc_ids"], pa.int64()),
                    "start": begins + block["part_start"] + block["before"],
                    "n_tokens": counts,
                    "ids_crc32": pa.array(
                        [zlib.crc32(ids[b : b + n]) for b, n in zip(begins, counts, strict=True)], pa.int64()
                    ),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it.  The sums per written part
    that it needs are one small row for each task that wrote.
    """
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    tokens = F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    parts = blocks.groupBy("part").agg(F.sum(tokens).alias("tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("tokens").over(earlier), F.lit(0)).alias("before"))
    return blocks.join(F.broadcast(parts), "part").mapInArrow(read_documents, DOCUMENT_SCHEMA)


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and report each document as read back."""
    folder = work_dir(spark, "token-files")
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, base_dir, "documents"), folder, tokenizer_path)
    return read_token_files(spark, folder)

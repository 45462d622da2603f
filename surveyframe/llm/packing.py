"""Packing examples into training sequences under several limits at once.

A sequence holds at most ``tokens`` ids, ``segments`` pieces and ``loss`` ids that bear
loss.  Vector bin packing with the dot-product heuristic fills it: of the examples that
still fit, it takes the one whose needs point most in the direction of the room left.
When none fits whole, one is cut so that the sequence ends full.  A sequence that still
ends short is cut into lengths that are powers of two, which need no padding.

Each task packs pools of its own documents, so nothing is shuffled and a repeated or
lopsided key has no effect.  Sequence ids are unique over all tasks.

Defined results: a missing text counts as empty and gives its end id alone; repeated
rows are packed each; an empty table gives no rows; columns other than the named ones
are not read.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.words import ID, word_encoder
from surveyframe.sources.tables import read_table

END_ID = 2
POOL = 1024


class Limits(NamedTuple):
    tokens: int = 4096
    segments: int = 128
    loss: int = 4096


class Piece(NamedTuple):
    """``length`` ids of an example from ``start``, at ``offset`` of a sequence."""

    example: int
    start: int
    length: int
    sequence: int
    offset: int


PIECE_SCHEMA = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)
PIECE_ARROW = pa.schema([(column.split()[0], pa.int64()) for column in PIECE_SCHEMA.split(", ")])


def fill(tokens: np.ndarray, prompts: np.ndarray, limits: Limits) -> Iterator[list[tuple[int, int, int]]]:
    """Sequences as lists of (example, start, length); every id lies in exactly one.

    ``prompts`` counts the first ids of each example that bear no loss.
    """
    start, left = np.zeros(len(tokens), np.int64), tokens.astype(np.int64)
    free = np.minimum(prompts, tokens).astype(np.int64)  # ids without loss still to come
    while left.any():
        pieces, room, loss_room = [], limits.tokens, limits.loss
        while room and len(pieces) < limits.segments:
            loss = left - free
            match = (
                left * (room / limits.tokens**2)
                + (limits.segments - len(pieces)) / limits.segments**2
                + loss * (loss_room / limits.loss**2)
            )
            fits = (left > 0) & (left <= room) & (loss <= loss_room)
            # The last segment has to fill the sequence, so it may be a cut one.
            last = len(pieces) == limits.segments - 1
            if fits.any() and not last:
                example = int(np.where(fits, match, -1.0).argmax())
                length = int(left[example])
            else:
                lengths = np.minimum(np.minimum(left, room), free + loss_room)
                example = int(lengths.argmax())
                length = int(lengths[example])
                if not length:
                    break
            pieces.append((example, int(start[example]), length))
            room -= length
            loss_room -= max(0, length - int(free[example]))
            start[example] += length
            left[example] -= length
            free[example] = max(0, free[example] - length)
        yield pieces


def powers_of_two(length: int) -> list[int]:
    """The powers of two that add up to ``length``, largest first."""
    return [1 << bit for bit in range(length.bit_length() - 1, -1, -1) if length >> bit & 1]


def pack(tokens: np.ndarray, prompts: np.ndarray, limits: Limits) -> Iterator[Piece]:
    """Place every id of every example; sequences are full or as long as a power of two."""
    sequence = 0
    for pieces in fill(tokens, prompts, limits):
        total = sum(length for _, _, length in pieces)
        sizes = iter([total] if total == limits.tokens else powers_of_two(total))
        size, offset = next(sizes), 0
        for example, start, length in pieces:
            while length:
                if offset == size:
                    size, offset, sequence = next(sizes), 0, sequence + 1
                part = min(length, size - offset)
                yield Piece(example, start, part, sequence, offset)
                start, length, offset = start + part, length - part, offset + part
        sequence += 1


def pack_documents(
    docs: DataFrame, tokenizer_path: str, limits: Limits = Limits(), pool: int = POOL, prompt: str | None = None
) -> DataFrame:
    """Encode ``text`` and pack the ids.

    For instruction data, ``prompt`` names the column whose ids come before those of the text
    and bear no loss.  Returns one row per piece, with the checksum of its ids.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer_path), np.array([END_ID], ID).tobytes()
        next_sequence = TaskContext.get().partitionId() << 33
        doc_ids, prompts, texts = [], [], []

        def close() -> pa.RecordBatch:
            nonlocal next_sequence
            tokens = np.array([len(ids) // ID.itemsize for ids in texts])
            rows = [
                (
                    doc_ids[p.example],
                    p.start,
                    p.length,
                    zlib.crc32(memoryview(texts[p.example])[p.start * 4 : (p.start + p.length) * 4]),
                    int(tokens[p.example]),
                    next_sequence + p.sequence,
                    p.offset,
                )
                for p in pack(tokens, np.array(prompts), limits)
            ]
            next_sequence = rows[-1][5] + 1
            columns = [pa.array(column, pa.int64()) for column in zip(*rows, strict=True)]
            return pa.RecordBatch.from_arrays(columns, schema=PIECE_ARROW)

        for batch in batches:
            for row in range(batch.num_rows):
                before = encoder.encode(batch.column("before")[row].as_py()) if prompt else b""
                doc_ids.append(batch.column("doc_id")[row].as_py())
                prompts.append(len(before) // ID.itemsize)
                texts.append(before + encoder.encode(batch.column("text")[row].as_py()) + end)
                if len(texts) == pool:
                    yield close()
                    doc_ids, prompts, texts = [], [], []
        if texts:
            yield close()

    before = [F.col(prompt).alias("before")] if prompt else []
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), *before, "text").mapInArrow(run, PIECE_SCHEMA)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack all ``documents`` into sequences of at most 4096 ids."""
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_documents(read_table(spark, base_dir, "documents"), tokenizer_path)

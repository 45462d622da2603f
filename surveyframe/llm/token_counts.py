"""Token counts of whole texts, huge ones in overlapping chunks.

A SentencePiece model is fast on short texts and needs memory in proportion to what it
encodes at once.  A long text is therefore encoded in chunks that overlap.  In the
overlap the two encodings are joined at a boundary that both have and that is proven
stable: no piece of the vocabulary holds the two characters around it next to each
other, so no merge can cross it, whatever stands on either side.  The ids then equal
those of the whole text.  Without such a boundary the overlap is doubled, in the end up
to the whole chunk, and then the chunk itself grows.

Defined results: a missing text counts as empty (no bytes, no tokens); repeated rows are
each counted; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from surveyframe.llm.workers import held
from surveyframe.sources.tables import read_table

SPACE = "▁"
TOKEN_LIMIT = 4096
COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"


class ChunkedCounter:
    """Counts the ids of texts of any length; ``chunk`` and ``overlap`` are in characters."""

    def __init__(self, model_path: str, chunk: int = 16_384, overlap: int = 128):
        self.model = SentencePieceProcessor(model_file=model_path)
        self.chunk, self.overlap = chunk, overlap
        sample = "ﬁ  ½\tx "
        if self.model.normalize(sample) != SPACE + sample.replace(" ", SPACE):
            raise ValueError(f"{model_path}: offsets need a model that leaves characters as they are")
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        is_byte = [self.model.is_byte(i) for i in range(len(pieces))]
        #: Neighbouring characters that some piece holds.
        self.joined = {p[k : k + 2] for p, b in zip(pieces, is_byte, strict=True) if not b for k in range(len(p) - 1)}
        #: Characters that each id covers; of the bytes of one character, the first covers it.
        self.covers = np.array(
            [not 0x80 <= int(p[3:5], 16) < 0xC0 if b else len(p) for p, b in zip(pieces, is_byte, strict=True)],
            np.int64,
        )

    def begins(self, text: str) -> np.ndarray:
        """Where in ``text`` each of its ids begins; the mark put before a text is at -1."""
        covers = self.covers[self.model.encode(text, return_type="numpy")]
        return np.cumsum(covers) - covers - 1

    def is_stable(self, text: str, at: int) -> bool:
        """Whether no merge can cross the boundary before character ``at``."""
        return text[at - 1 : at + 1].replace(" ", SPACE) not in self.joined

    def common_boundary(self, text: str, left: np.ndarray, right: np.ndarray) -> int | None:
        """The first stable boundary that both encodings have (positions in ``text``)."""
        return next((int(at) for at in np.intersect1d(left, right) if self.is_stable(text, int(at))), None)

    def count(self, text: str) -> int:
        """The number of ids of the whole text."""
        if len(text) <= self.chunk:
            return len(self.model.encode(text, return_type="numpy"))
        total, cut, start, stop = 0, -1, 0, self.chunk
        begins = self.begins(text[:stop])
        while stop < len(text):
            overlap, boundary = self.overlap, None
            while boundary is None and stop - overlap > max(cut, start):
                after = stop - overlap
                following = self.begins(text[after : after + self.chunk]) + after
                inside = begins[(begins > after) & (begins < stop)]
                boundary = self.common_boundary(text, inside, following)
                overlap *= 2
            if boundary is None:
                stop = min(len(text), start + 2 * (stop - start))
                begins = self.begins(text[start:stop]) + start
                continue
            total += index_of(begins, boundary) - (index_of(begins, cut) if cut >= 0 else 0)
            cut, start, stop, begins = boundary, after, min(len(text), after + self.chunk), following
        return total + len(begins) - (index_of(begins, cut) if cut >= 0 else 0)


def index_of(begins: np.ndarray, at: int) -> int:
    """The id that begins at ``at``: the last one, as further bytes of the character before cover nothing."""
    return int(np.searchsorted(begins, at, side="right")) - 1


def chunked_counter(model_path: str) -> ChunkedCounter:
    """One counter per Python worker, kept between tasks."""
    return held(("counts", model_path), lambda: ChunkedCounter(model_path))


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """Per document: its UTF-8 bytes, its ids, and whether these are more than ``limit``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = chunked_counter(model_path)
        for batch in batches:
            counts = np.array([counter.count(text.as_py()) for text in batch.column("text")], np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts), pa.array(counts > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    text = F.coalesce("text", F.lit(""))
    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.octet_length(text).cast("long").alias("n_bytes"),
        text.alias("text"),
    )
    return columns.mapInArrow(run, COUNT_SCHEMA)


def document_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all ``documents`` under the 32,000-piece model."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base_dir, "documents"), model_path)

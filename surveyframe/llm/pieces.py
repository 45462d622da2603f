"""SentencePiece encoding and decoding with an automaton over the pieces.

An Aho-Corasick automaton finds, in one pass over a text, every piece that ends at each
position (its output links lead from the longest to the shorter ones).  Each of them
relaxes the best score at that position, and the best path backwards gives the ids.

Models of merges (BPE) have ranks in place of probabilities.  For them a piece counts
only if it is stable beside the best piece before it, that is, if merging the text of
the two by rank gives just these two.  One piece per position passes, and the ids equal
those of merging the whole text.  The kind of a model is read from its file; a file whose
ids would differ from the library's is refused.

No piece goes on from another character into a space, so texts are encoded in units of
spaces and what follows them, and common units are remembered.

Defined results: a missing text counts as empty (no ids); repeated rows are each
encoded; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from surveyframe.llm.workers import held
from surveyframe.sources.tables import read_table

SPACE = "▁"
UNIT = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
LONGEST_KEPT = 64
BYTES = -1  # in place of an id: a character by its bytes
UNKNOWN_PENALTY = 10.0
PIECES_SCHEMA = "doc_id long, n_tokens long, ids array<int>, is_exact boolean"


class PieceCodec:
    """Encodes and decodes texts with the given pieces: ``{piece: (id, score)}``.

    ``byte_ids`` are the ids of the 256 bytes, for characters that no piece has.
    """

    def __init__(
        self, pieces: dict[str, tuple[int, float]], byte_ids: list[int], merges: bool, capacity: int = 300_000
    ):
        self.pieces, self.byte_ids, self.merges, self.capacity = pieces, byte_ids, merges, capacity
        self.automaton = ahocorasick.Automaton()
        for piece, (number, score) in pieces.items():
            self.automaton.add_word(piece, (piece, number, len(piece), score))
        if not merges:
            # A character that only longer pieces have can also stand by its bytes, at the library's price.
            price = min((score for _, score in pieces.values()), default=0.0) - UNKNOWN_PENALTY
            for character in {c for piece in pieces for c in piece} - pieces.keys():
                self.automaton.add_word(character, (character, BYTES, 1, price))
        self.automaton.make_automaton()
        self.characters = {c for piece in pieces for c in piece}
        self.stable_pairs: dict[tuple[str, str], bool] = {}
        self.units: dict[str, bytes] = {}
        self.bytes_of = {number: piece.replace(SPACE, " ").encode() for piece, (number, _) in pieces.items()}
        self.bytes_of |= {number: bytes([value]) for value, number in enumerate(byte_ids)}

    @classmethod
    def from_file(cls, model_path: str) -> PieceCodec:
        """The pieces of a model of merges or of probabilities, with byte fallback."""
        model = SentencePieceProcessor(model_file=model_path)
        sample = "ﬁ  ½\tx "
        if model.normalize(sample) != SPACE + sample.replace(" ", SPACE):
            raise ValueError(f"{model_path}: ids need a model that leaves characters as they are")
        proto = ModelProto.FromString(model.serialized_model_proto())
        kind, types = proto.trainer_spec.model_type, ModelProto.SentencePiece
        if kind not in (TrainerSpec.BPE, TrainerSpec.UNIGRAM):
            raise ValueError(f"{model_path}: neither a model of merges nor of probabilities")
        if not proto.trainer_spec.byte_fallback:
            raise ValueError(f"{model_path}: characters without a piece need byte fallback")
        pieces = {p.piece: (i, p.score) for i, p in enumerate(proto.pieces) if p.type == types.NORMAL}
        if any(p.type in (types.USER_DEFINED, types.UNUSED) for p in proto.pieces) or any(
            SPACE in piece.lstrip(SPACE) for piece in pieces
        ):
            raise ValueError(f"{model_path}: pieces set by hand, unused or across words are not supported")
        byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        return cls(pieces, byte_ids, merges=kind == TrainerSpec.BPE)

    def merge(self, text: str) -> list[str]:
        """Merge neighbours by rank until no two form a piece; the first goes first on a tie."""
        parts = list(text)
        while True:
            found = [
                (-self.pieces[both][1], k)
                for k in range(len(parts) - 1)
                if (both := parts[k] + parts[k + 1]) in self.pieces
            ]
            if not found:
                return parts
            _, k = min(found)
            parts[k : k + 2] = [parts[k] + parts[k + 1]]

    def are_stable(self, left: str, right: str) -> bool:
        stable = self.stable_pairs.get((left, right))
        if stable is None:
            if len(self.stable_pairs) >= self.capacity:
                self.stable_pairs.clear()
            stable = self.stable_pairs[left, right] = self.merge(left + right) == [left, right]
        return stable

    def best_path(self, text: str) -> list[int]:
        """The ids of a text whose characters all have pieces."""
        best = [None] * (len(text) + 1)
        best[0] = (0.0, "", 0, 0)
        for last, (piece, number, length, score) in self.automaton.iter(text):
            before, now = best[last + 1 - length], best[last + 1]
            if before is None or now is not None and (self.merges or before[0] + score <= now[0]):
                continue
            if not self.merges or self.are_stable(before[1], piece) or not before[1]:
                best[last + 1] = (before[0] + score, piece, number, last + 1 - length)
        ids, at = [], len(text)
        while at:
            _, piece, number, at = best[at]
            if number == BYTES:
                ids += [self.byte_ids[value] for value in reversed(piece.encode())]
            else:
                ids.append(number)
        return ids[::-1]

    def unit_ids(self, unit: str) -> bytes:
        ids = self.units.get(unit)
        if ids is None:
            if self.characters.issuperset(unit):
                numbers = self.best_path(unit)
            else:
                numbers, known = [], ""
                for character in [*unit, ""]:
                    if character and character in self.characters:
                        known += character
                        continue
                    numbers += self.best_path(known) if known else []
                    numbers += [self.byte_ids[value] for value in character.encode()]
                    known = ""
            ids = struct.pack(f"<{len(numbers)}i", *numbers)
            if len(unit) <= LONGEST_KEPT:
                if len(self.units) >= self.capacity:
                    self.units.clear()
                self.units[unit] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """The ids of a text; a space is put before it, as models expect."""
        if not text:
            return np.empty(0, np.int32)
        marked = SPACE + text.replace(" ", SPACE)
        return np.frombuffer(b"".join(map(self.unit_ids, UNIT.findall(marked))), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist()))[1:].decode(errors="replace")


def piece_codec(model_path: str) -> PieceCodec:
    """One codec per Python worker, kept between tasks."""
    return held(("pieces", model_path), lambda: PieceCodec.from_file(model_path))


def encode_pieces(docs: DataFrame, model_path: str) -> DataFrame:
    """Per document: its ids, and whether decoding them gives its text again.

    Only a text that itself holds the space mark "▁" does not come back exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = piece_codec(model_path)
        for batch in batches:
            texts = [text.as_py() or "" for text in batch.column("text")]
            found = [codec.encode(text) for text in texts]
            counts = np.array([len(ids) for ids in found], np.int64)
            ids = pa.ListArray.from_arrays(
                np.concatenate(([0], np.cumsum(counts))).astype(np.int32),
                np.concatenate([*found, np.empty(0, np.int32)]),
            )
            exact = [codec.decode(ids) == text for ids, text in zip(found, texts, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts), ids, pa.array(exact, pa.bool_())],
                ["doc_id", "n_tokens", "ids", "is_exact"],
            )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, PIECES_SCHEMA)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ids of all ``documents`` under the 32,000-piece model."""
    model_path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_pieces(read_table(spark, base_dir, "documents"), model_path)

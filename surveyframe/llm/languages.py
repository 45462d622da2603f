"""Languages of texts, word by word, so that mixed texts show their spans.

The script of a word (by ranges of characters) leaves only the languages written in it.
Each of them scores the word by its three-letter groups.  Over the words of a text,
Viterbi finds the best sequence of languages, where each change costs ``SWITCH``; words
that sound like another language by chance thus stay in their span.

The groups are learnt from at most ``SAMPLE`` documents of each language, chosen by a hash
of their id.  Language, source and ids of a document take no part in its prediction.

Defined results: a missing text, or one without a letter, is ``und`` with score 0, and so
is every text if nothing was learnt; repeated rows get the same answer; an empty table
gives no rows; columns of the documents keep their names and values when filtering.
Letters of a script that no learnt language uses count for none, so a text wholly in such a
script has score 0 and is not known.
"""

from __future__ import annotations

import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveyframe.llm.workers import held, let_go
from surveyframe.sources.tables import read_table

GROUPS = 1 << 15
SAMPLE = 1500
SLICE = 2000
SWITCH = 12.0
FOLDS, HELD_OUT = 4, 2
UNKNOWN = "und"
EXCLUDED = -1e4
LEAST_SHARE = 0.01

# First code point of each script's range, ascending, and the script up to the next one.
SCRIPT_RANGES = [
    (0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"), (0x0590, "hebrew"),
    (0x0600, "arabic"), (0x0900, "devanagari"), (0x0980, "other"), (0x0E00, "thai"), (0x0E80, "other"),
    (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"), (0x1E00, "latin"), (0x1F00, "greek"),
    (0x2000, "other"), (0x3040, "kana"), (0x3100, "han"), (0xAC00, "hangul"), (0xD7B0, "other"), (0xF900, "han"),
    (0xFB00, "other"), (0x20000, "han"),
]
RANGE_BEGINS = [begin for begin, _ in SCRIPT_RANGES]
SCRIPTS = sorted({script for _, script in SCRIPT_RANGES})


def letters_of(word: str) -> str:
    return word.lower() if word.isalpha() else "".join(filter(str.isalpha, word)).lower()


def script_of(letters: str) -> int:
    """The number of the script of the first letter."""
    return SCRIPTS.index(SCRIPT_RANGES[bisect_right(RANGE_BEGINS, ord(letters[0])) - 1][1])


def letter_groups(letters: str) -> list[int]:
    """The buckets of all three-letter groups, with the ends of the word marked."""
    marked = f" {letters} ".encode("utf-32-le")
    return [crc32(marked[k : k + 12]) % GROUPS for k in range(0, len(marked) - 8, 4)]


class LanguageModel(NamedTuple):
    """``groups[g, l]``: log probability of a group in language ``l``; ``allowed[s, l]``: written in script ``s``.

    Python workers tell models apart by ``key``.
    """

    key: str
    names: list[str]
    groups: np.ndarray
    allowed: np.ndarray


class WordScores(dict):
    """Numbers words as they come and scores the new ones of a batch together."""

    def __init__(self, model: LanguageModel, capacity: int = 400_000):
        super().__init__()
        self.model, self.capacity = model, capacity
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.scores = np.empty((0, len(self.model.names)), np.float32)
        self.letters = np.empty(0, np.int32)
        self.learnt = np.empty(0, bool)

    def __missing__(self, word: str) -> int:
        number = self[word] = len(self)
        self.new.append(word)
        return number

    def score_new(self) -> None:
        """Extend ``scores``, ``letters`` and ``learnt`` (is the script) to all numbered words."""
        found = [letters_of(word) for word in self.new]
        scores = np.zeros((len(found), len(self.model.names)), np.float32)
        learnt = np.zeros(len(found), bool)
        spelt = [k for k, letters in enumerate(found) if letters]
        groups = [letter_groups(found[k]) for k in spelt]
        if spelt:
            begins = np.cumsum([0, *map(len, groups[:-1])])
            sums = np.add.reduceat(self.model.groups[np.concatenate(groups).astype(np.int64)], begins)
            allowed = self.model.allowed[[script_of(found[k]) for k in spelt]]
            learnt[spelt] = allowed.any(1)
            sums -= sums.max(1, keepdims=True)
            scores[spelt] = np.where(allowed, sums, EXCLUDED) * allowed.any(1, keepdims=True)
        self.scores = np.concatenate([self.scores, scores])
        self.letters = np.concatenate([self.letters, np.array([len(x) for x in found], np.int32)])
        self.learnt = np.concatenate([self.learnt, learnt])
        self.new = []


def best_languages(scores: np.ndarray, words: np.ndarray, lengths: np.ndarray, switch: float) -> np.ndarray:
    """The language of each word of several texts, one step of Viterbi for all texts at a time.

    ``words`` holds the word numbers of the texts one after another, rows of ``scores``.
    """
    order = np.argsort(-lengths, kind="stable")
    begins = (np.cumsum(lengths) - lengths)[order]
    active = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), side="left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    back = []
    for step, count in enumerate(active.tolist()):
        now = total[:count]
        best = now.argmax(1)
        jump = now[np.arange(count), best] - np.float32(switch)
        stays = now >= jump[:, None]
        back.append((best.astype(np.int16), np.packbits(stays, axis=1)))
        total[:count] = np.where(stays, now, jump[:, None]) + scores[words[begins[:count] + step]]
    chosen, state = np.empty(len(words), np.int16), total.argmax(1)
    for step in range(len(active) - 1, -1, -1):
        count = active[step]
        now, (best, stays) = state[:count], back[step]
        chosen[begins[:count] + step] = now
        stayed = stays[np.arange(count), now >> 3] >> (7 - (now & 7)) & 1
        state[:count] = np.where(stayed, now, best)
    return chosen


class Labelled(NamedTuple):
    """For a batch of texts: language number (-1: none), share of letters in it, and the label of each word."""

    language: np.ndarray
    share: np.ndarray
    lengths: np.ndarray
    words: np.ndarray


def in_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fewer texts at a time, as all their new words are scored together."""
    for batch in batches:
        for begin in range(0, batch.num_rows, SLICE):
            yield batch.slice(begin, SLICE)


def label_texts(table: WordScores, texts: list[str | None], switch: float = SWITCH) -> Labelled:
    if len(table) >= table.capacity:
        table.reset()
    numbers = []
    for text in texts:
        found = (text or "").split()
        numbers.append(np.fromiter(map(table.__getitem__, found), np.int32, len(found)))
    lengths = np.array([len(x) for x in numbers], np.int64)
    words = np.concatenate([*numbers, np.empty(0, np.int32)])
    names = len(table.model.names)
    if not names:
        return Labelled(np.full(len(texts), -1), np.zeros(len(texts)), lengths, np.full(len(words), -1))
    table.score_new()
    chosen = best_languages(table.scores, words, lengths, switch)
    text = np.repeat(np.arange(len(texts)), lengths)
    found = table.letters[words]
    letters = np.bincount(text * names + chosen, found * table.learnt[words], len(texts) * names).reshape(-1, names)
    whole = np.bincount(text, found, len(texts))
    return Labelled(
        np.where(whole > 0, letters.argmax(1), -1), letters.max(1) / np.maximum(whole, 1), lengths, chosen
    )


def fold() -> F.Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS


def fit(docs: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """Learn from at most ``sample`` documents of each language, none of them held out."""
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & (fold() != HELD_OUT))
    # One row a language, of which the model holds a column each.
    sizes = usable.groupBy("lang").agg(F.count("*").alias("size"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / (1 << 40)
    # About twice as many as needed pass, so that a common language is never sorted as a whole.
    likely = (
        usable.select("doc_id", "lang", place.alias("place"))
        .join(F.broadcast(sizes), "lang")
        .where(F.col("place") * F.col("size") < 2 * sample)
        .select("doc_id", "lang", "place")
        .distinct()
    )
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("place", "doc_id"))
    chosen = likely.withColumn("turn", turn).where(F.col("turn") <= sample).select("doc_id", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        counts: Counter = Counter()
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for word, times in Counter(text.split()).items():
                    if letters := letters_of(word):
                        counts[lang, GROUPS + script_of(letters)] += times
                        for group in letter_groups(letters):
                            counts[lang, group] += times
        if counts:
            rows = [(lang, group, times) for (lang, group), times in counts.items()]
            columns = [pa.array(column) for column in zip(*rows, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "group", "times"])

    counts = (
        usable.select("doc_id", "lang", "text")
        .join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi")
        .select("lang", "text")
        .mapInArrow(run, "lang string, group long, times long")
        .groupBy("lang", "group")
        .agg(F.sum("times").alias("times"))
        .toArrow()
    )
    names = sorted(set(counts["lang"].to_pylist()))
    table = np.zeros((GROUPS + len(SCRIPTS), len(names)))
    table[counts["group"].to_numpy(), [names.index(x) for x in counts["lang"].to_pylist()]] = counts["times"].to_numpy()
    groups, scripts = table[:GROUPS] + 0.5, table[GROUPS:]
    return LanguageModel(
        uuid.uuid4().hex,
        names,
        np.log(groups / groups.sum(0)).astype(np.float32),
        scripts >= LEAST_SHARE * np.maximum(scripts.sum(0), 1),
    )


def spans(found: Labelled, names: list[str]) -> pa.Array:
    """Per text: its runs of words of one language."""
    text = np.repeat(np.arange(len(found.lengths)), found.lengths)
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (found.words[1:] != found.words[:-1])
    at = np.flatnonzero(new)
    runs = pa.StructArray.from_arrays(
        [
            pa.array([names[k] if k >= 0 else UNKNOWN for k in found.words[at]], pa.string()),
            pa.array(np.diff(np.append(at, len(text))).astype(np.int32)),
        ],
        ["lang", "words"],
    )
    return pa.ListArray.from_arrays(np.searchsorted(text[at], np.arange(len(found.lengths) + 1)).astype(np.int32), runs)


def identify_languages(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Per document: its main language, the share of letters in it, and the spans of all languages."""
    model = fit(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(("languages", model.key), lambda: WordScores(model))
        for batch in in_slices(batches):
            found = label_texts(table, batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array([model.names[k] if k >= 0 else UNKNOWN for k in found.language], pa.string()),
                    pa.array(found.share),
                    spans(found, model.names),
                ],
                ["doc_id", "held_out", "lang_pred", "score", "spans"],
            )

    held_out = F.coalesce(fold() == HELD_OUT, F.lit(False)).alias("held_out")
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out, "text").mapInArrow(
        run,
        "doc_id long, held_out boolean, lang_pred string, score double, spans array<struct<lang: string, words: int>>",
    )


def keep_known(docs: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents with a known language, with all their columns."""
    model = fit(docs, sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = held(("languages", model.key), lambda: WordScores(model))
        for batch in in_slices(batches):
            yield batch.filter(pa.array(label_texts(table, batch.column("text").to_pylist()).share > 0))

    return docs.mapInArrow(run, docs.schema)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The languages of all ``documents``."""
    return identify_languages(read_table(spark, base_dir, "documents"))

"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Fixed patterns find what is written plainly (``plain_spans``).  They miss data that runs
into other numbers, such as two card numbers beside each other, or is written differently.
So generators propose many overlapping spans (``candidates``), boosted trees score each by
its format and the words before it, and a threshold per kind decides.  A span is added if
it overlaps none found already; what the patterns found always stays.

The trees learn from the patterns' own decisions: a proposed span is an example for its kind
if a pattern accepts just that span, and a counterexample if no rejected match covers it.
Spans inside rejected matches are not learnt from; those are what the trees are for.  They
learn from every other span of two thirds of the documents.  The thresholds are the lowest that
keep a precision of ``PRECISION`` on those of the last third, which the trees have not seen;
a kind without examples adds nothing.

Defined results: a missing text counts as empty and has no spans; each row is treated by
itself, whether it repeats or has no id; very long texts are read once from start to end, in
time that grows with their length; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.llm.boosting import Boosted, packed, train_on, unpacked
from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)

PRECISION = 0.99
# Scores are told apart to this part of one when thresholds are chosen.
STEPS = 10_000

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
# A match never begins inside a run of digits, as it would have begun with the run.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD_LIKE = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE_LIKE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGITS = re.compile("[0-9]+")

# Generators: how the sign between name and host may be written, and the host after it.
AT = re.compile(r"\x20?(?:\(at\)|\[at\])\x20?|@", re.IGNORECASE)
HOST = re.compile(r"[A-Za-z0-9-]+(?:(?:\.|\x20?[\[(]dot[\])]\x20?)[A-Za-z0-9-]+)*", re.IGNORECASE)
MOST_GROUPS = 8
MOST_GAP = 3
CONTEXT = 24
# Words that often stand before each kind of data.
HINTS = [
    re.compile(words, re.IGNORECASE)
    for words in ("mail|contact|write|correo|courriel", r"\bip\b|addr|host|server", "card|visa|credit|tarjeta|carte|karte", "tel|phone|call|fax|mobil")
]

Span = tuple[int, int, int]  # start, kind, end


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * v - 9 * (v > 4) for v in values[1::2])) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGITS.findall(text))


def plain_spans(text: str) -> tuple[list[Span], list[Span]]:
    """What the patterns accept, and what they match but reject."""
    found: tuple[list[Span], list[Span]] = ([], [])
    begin, at = 0, text.find("@")
    while at >= 0:
        name = text[begin:at]
        start = begin + len(name.rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found[0].append((start, EMAIL, domain.end()))
        begin = domain.end() if domain else at + 1
        at = text.find("@", begin)
    if not DIGITS.search(text):
        return found
    for m in ADDRESS.finditer(text):
        wrong = any(len(part.lstrip("0")) > 3 or int(part) > 255 for part in m[0].split("."))
        found[wrong].append((m.start(), IP, m.end()))
    for m in CARD_LIKE.finditer(text):
        if m.end() - m.start() >= 14:
            digits = digits_of(m[0])
            found[not (14 <= len(digits) <= 19 and luhn(digits))].append((m.start(), CARD, m.end()))
    if "+" in text:
        for m in PHONE_LIKE.finditer(text):
            found[not 10 <= len(digits_of(m[0])) <= 15].append((m.start(), PHONE, m.end()))
    return tuple(map(sorted, found))


def edge(text: str, at: int) -> int:
    """What stands at a place beside a span: nothing or a space, a sign, a letter or digit."""
    if not 0 <= at < len(text) or text[at].isspace():
        return 0
    return 2 if text[at].isalnum() else 1


def candidates(text: str) -> Iterator[tuple[Span, list[int]]]:
    """Every span that could be personal data, with its features.  Spans overlap."""

    def described(start: int, kind: int, end: int, shape: list[int]) -> tuple[Span, list[int]]:
        hinted = HINTS[kind].search(text, max(0, start - CONTEXT), start) is not None
        return (start, kind, end), [kind, edge(text, start - 1), edge(text, end), int(hinted), end - start, *shape]

    if "@" in text or "at)" in text.lower() or "at]" in text.lower():
        begin = 0
        for sign in AT.finditer(text):
            name, host = text[begin : sign.start()], HOST.match(text, sign.end())
            length = len(name) - len(name.rstrip(LOCAL))
            begin = sign.end()
            if length and host:
                labels = re.split(r"[^A-Za-z0-9-]+(?:dot[^A-Za-z0-9-]+)?", host[0], flags=re.IGNORECASE)
                shape = [length, len(labels), len(labels[-1]), int(labels[-1].isalpha()), 0, 0, 0, 0]
                yield described(sign.start() - length, EMAIL, host.end(), shape)
    groups = [m.span() for m in DIGITS.finditer(text)]
    gaps = [text[a[1] : min(b[0], a[1] + MOST_GAP + 1)] for a, b in pairwise(groups)]
    for i, (start, _) in enumerate(groups):
        digits, between, low, high = "", "", 99, 0
        for j in range(i, min(i + MOST_GROUPS, len(groups))):
            if j > i:
                gap = gaps[j - 1]
                if len(gap) > MOST_GAP or gap.strip(" ().-/"):
                    break
                between += gap
            a, end = groups[j]
            if len(digits) + end - a > 19:
                break
            digits += text[a:end]
            low, high = min(low, end - a), max(high, end - a)
            lead = 2 if text[max(0, start - 2) : start] == "+(" else int(text[max(0, start - 1) : start] in ("+", "("))
            plus = int("+" in text[start - lead : start])
            same = len(set(between)) <= 1
            if j == i + 3 and between == "...":
                small = sum(int(text[x:y]) <= 255 for x, y in groups[i : j + 1])
                yield described(start, IP, end, [len(digits), 4, low, high, plus, int(same), small, 0])
            shape = [len(digits), j - i + 1, low, high, plus, int(same), len(set(between))]
            if len(digits) >= 13:
                yield described(start, CARD, end, [*shape, int(luhn(digits))])
            if 7 <= len(digits) <= 15:
                yield described(start - lead, PHONE, end, [*shape, 0])


class Detector(NamedTuple):
    """Trees and the lowest accepted score of each kind."""

    trees: Boosted | None
    thresholds: list[float]

    def spans(self, texts: list[str]) -> list[tuple[list[Span], list[Span]]]:
        """For each text: the plain spans, and all spans."""
        plain = [plain_spans(text)[0] for text in texts]
        if self.trees is None:
            return [(found, found) for found in plain]
        proposed = [(k, *candidate) for k, text in enumerate(texts) for candidate in candidates(text)]
        added: list[list[tuple[float, Span]]] = [[] for _ in texts]
        for begin in range(0, len(proposed), 50_000):
            some = proposed[begin : begin + 50_000]
            for (k, span, _), score in zip(some, self.trees.score(np.array([row for *_, row in some])), strict=True):
                if score >= self.thresholds[span[1]]:
                    added[k].append((-score, span))
        return [(found, merged(found, [span for _, span in sorted(more)])) for found, more in zip(plain, added, strict=True)]


def merged(found: list[Span], more: list[Span]) -> list[Span]:
    """``found`` and those of ``more``, the best first, that overlap nothing taken before."""
    if not more:
        return found
    starts = np.array([s for s, _, _ in more])
    ends = np.array([e for *_, e in more])
    free = np.ones(len(more), bool)
    for start, _, end in found:
        free &= (ends <= start) | (starts >= end)
    taken = list(found)
    for k, span in enumerate(more):
        if free[k]:
            taken.append(span)
            free &= (ends <= span[0]) | (starts >= span[2])
    return sorted(taken)


def examples(text: str) -> Iterator[tuple[int, list[int]]]:
    """Labelled candidates of a text: 1 if a pattern accepts just that span."""
    accepted, rejected = plain_spans(text)
    good = set(accepted)
    # Matches of one kind do not overlap, so only the last to start at or before a candidate can cover it.
    matches = [[(s, e) for s, of, e in rejected if of == kind] for kind in (IP, CARD, PHONE)]
    for span, row in candidates(text):
        start, _, end = span
        before = [some[k - 1] for some in matches if (k := bisect_right(some, (start, len(text))))]
        # A rejected match longer than the candidate may hide good data; one of its size is simply wrong.
        unclear = any(end <= e and (s, e) != (start, end) for s, e in before)
        if span in good or not unclear:
            yield int(span in good), row


EXAMPLES = "held_out boolean, label int, features binary, examples long"


def counted_examples(docs: DataFrame) -> DataFrame:
    """The examples of all documents, equal ones counted; those of every third id are held out."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(
                (held_out, label, packed(row))
                for held_out, text in zip(batch["held_out"].to_pylist(), batch["text"].to_pylist(), strict=True)
                for label, row in examples(text or "")
            )
            if found:
                columns = [*zip(*found, strict=True), found.values()]
                types = [pa.bool_(), pa.int32(), pa.binary(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, t in zip(columns, types, strict=True)], ["held_out", "label", "features", "examples"]
                )

    held_out = F.coalesce(F.col("doc_id").cast("long") % 3 == 0, F.lit(False)).alias("held_out")
    found = docs.select(held_out, "text").mapInArrow(run, EXAMPLES)
    return found.groupBy("held_out", "label", "features").agg(F.sum("examples").alias("examples"))


def fit(docs: DataFrame) -> Detector:
    """Learn from the patterns' decisions on all documents."""
    folder = work_dir(docs.sparkSession, "personal-data")
    counted_examples(docs).write.parquet(folder)
    found = docs.sparkSession.read.schema(EXAMPLES).parquet(folder)
    seen, held_out = found.where("not held_out"), found.where("held_out")
    if seen.select("label").distinct().count() < 2 or held_out.isEmpty():
        return Detector(None, [np.inf] * len(KINDS))
    trees = train_on(seen)
    return Detector(trees, thresholds(trees, held_out))


def thresholds(trees: Boosted, held_out: DataFrame) -> list[float]:
    """Per kind, the lowest score from which on at least ``PRECISION`` of the examples are good, at least a half."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            rows = unpacked(batch["features"])
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows[:, 0].astype(np.int32)), pa.array(trees.score(rows)), batch["label"], batch["examples"]],
                ["kind", "score", "label", "examples"],
            )

    scored = held_out.mapInArrow(run, "kind int, score double, label int, examples long")
    steps = scored.groupBy("kind", F.floor(F.col("score") * STEPS).alias("step")).agg(
        F.min("score").alias("score"), F.sum(F.col("label") * F.col("examples")).alias("good"), F.sum("examples").alias("all")
    )
    table = steps.toPandas().sort_values("step", ascending=False)
    lowest = [np.inf] * len(KINDS)
    for kind, of in table.groupby("kind"):
        fine = of.score[of.good.cumsum() >= PRECISION * of["all"].cumsum()]
        if len(fine):
            lowest[kind] = max(0.5, float(fine.iloc[-1]))
    return lowest


def listed(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per document: how much of each kind the patterns find, and all spans.

    ``plain`` and ``spans`` list kind:start:end in code points, ordered by start and kind; the
    first has what the patterns find, the second also what the trees add.
    """
    detector = fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = detector.spans([text or "" for text in batch.column("text").to_pylist()])
            counts = [[sum(kind == k for _, kind, _ in plain) for plain, _ in found] for k in range(len(KINDS))]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    *(pa.array(c, pa.int64()) for c in counts),
                    pa.array([listed(plain) for plain, _ in found], pa.string()),
                    pa.array([listed(spans) for _, spans in found], pa.string()),
                ],
                ["doc_id", *(f"n_{kind}" for kind in KINDS), "plain", "spans"],
            )

    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, f"doc_id long, {counts}, plain string, spans string"
    )


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in brackets; all columns stay."""
    detector = fit(docs)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            clean = []
            for text, (_, spans) in zip(texts, detector.spans([t or "" for t in texts]), strict=True):
                parts, at = [], 0
                for start, kind, end in spans:
                    if end > at:
                        parts += [(text or "")[at:start], f"[{KINDS[kind]}]"]
                        at = end
                clean.append(None if text is None else "".join(parts) + text[at:])
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, batch.schema.field(place), pa.array(clean, batch.schema.field(place).type))

    return docs.mapInArrow(run, docs.schema)


def document_personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in all ``documents``, with a digest of what the patterns find."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))
    counts = [f"n_{kind}" for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans")

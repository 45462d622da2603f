"""Personal data: the patterns against plain regular expressions, the trees on data they must recover."""

import random
import re

import numpy as np

from llm.rows import SCHEMA, documents
from surveyframe.llm import boosting
from surveyframe.llm.personal_data import KINDS, find_personal_data, luhn, plain_spans, redact

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, text):
    digits = re.sub("[^0-9]", "", text)
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        return 14 <= len(digits) <= 19 and luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def test_patterns_equal_plain_regular_expressions():
    chance = random.Random(8)
    pieces = ["1", "23", "456", "255", ".", ".", " ", "-", "+", "(", ")", "@", "a", "b-c", "٣", "é", "4539578763621486", "%"]
    for _ in range(20_000):
        text = "".join(chance.choices(pieces, k=chance.randint(0, 14)))
        wanted = [
            (m.start(), k, m.end())
            for k, kind in enumerate(KINDS)
            for m in re.finditer(PATTERNS[kind], text)
            if accepted(kind, m[0])
        ]
        assert plain_spans(text)[0] == sorted(wanted), text


def card(chance):
    """A made-up number with a right check digit."""
    digits = "".join(chance.choices("0123456789", k=15))
    return next(digits + d for d in "0123456789" if luhn(digits + d))


def test_trees_add_what_runs_together(spark):
    chance = random.Random(2)
    rows = []
    for k in range(900):  # all personal data here is made up for the test
        item = [
            card(chance), "".join(chance.choices("0123456789", k=16)), f"+1 ({chance.randint(100, 999)}) 555-{chance.randint(1000, 9999)}",
            f"joe.{k}@mail{k % 7}.example.com", ".".join(str(chance.randint(1, 400)) for _ in range(4)), f"joe@{k}", str(k) * 3,
        ][k % 7]
        rows.append((5000 + k, f"some words {item} and more", "en", "mine"))
    first, second = card(chance), card(chance)
    joined = f"both {first} {second} here"
    rows += [(9000, joined, "en", None), (9001, joined, "en", None), (9002, f"{first[:-1]}{(int(first[-1]) + 1) % 10} is no card", "en", None)]
    odd, _ = documents(spark)
    docs = spark.createDataFrame(rows + odd, SCHEMA)
    found = {r.doc_id: r for r in find_personal_data(docs).collect()}
    assert found[9000].plain == "" and found[9000].spans == found[9001].spans == "card:5:21,card:22:38"
    assert found[9002].spans == "" and found[5000].spans == found[5000].plain == "card:11:27"
    assert all(set(filter(None, r.plain.split(","))) <= set(r.spans.split(",")) for r in found.values())
    texts = {r.doc_id: r.text for r in redact(docs).collect()}
    assert texts[9000] == "both [card] [card] here" and texts[5003] == "some words [email] and more" and texts[5006] == rows[6][1]
    assert find_personal_data(spark.createDataFrame([], SCHEMA)).count() == 0


def test_trees_learn_from_every_span_of_a_text(spark):
    chance = random.Random(4)

    def crowded():
        """Thirty made-up card numbers among thousands of others that are no personal data."""
        numbers = [f"{chance.randint(100, 999)} {chance.randint(1000, 9999)}" for _ in range(6000)] + [card(chance) for _ in range(30)]
        chance.shuffle(numbers)
        return " and ".join(numbers)

    joined = f"both {card(chance)} {card(chance)} here"
    docs = spark.createDataFrame([(1, crowded(), "en", None), (3, crowded(), "en", None), (5, joined, "en", None)], SCHEMA)
    assert {r.doc_id: r.spans for r in find_personal_data(docs).collect()}[5] == "card:5:21,card:22:38"


def test_boosted_trees_learn_a_rule_of_two_features():
    rows = np.random.default_rng(0).integers(0, 40, (3000, 5))
    labels = ((rows[:, 1] > 12) & (rows[:, 3] < 20)).astype(int)
    trees = boosting.train(rows[:2000], labels[:2000])
    assert ((trees.score(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.99


def test_trees_are_the_same_wherever_examples_are_added_up(spark, monkeypatch):
    rows = np.random.default_rng(1).integers(0, 40, (500, 4))
    labels = ((rows[:, 0] > 12) & (rows[:, 2] < 20)).astype(int)
    counts = np.arange(500) % 3 + 1
    monkeypatch.setattr(boosting, "ROUNDS", 3)
    table = spark.createDataFrame(
        [(boosting.packed(row), label, count) for row, label, count in zip(rows.tolist(), labels.tolist(), counts.tolist(), strict=True)],
        "features binary, label int, examples long",
    ).repartition(3)
    wanted = boosting.train(rows.repeat(counts, 0), labels.repeat(counts))
    here = boosting.train_on(table)
    monkeypatch.setattr(boosting, "FEW", 0)
    for trees in (here, boosting.train_on(table)):
        assert all(np.array_equal(part, other) for part, other in zip(trees, wanted, strict=True))

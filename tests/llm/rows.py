"""Small made-up documents for the tests of the corpus operators."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, digest string"
WORDS = "river stone market winter garden letter silver window bridge forest candle harbour".split()
ODD_TEXTS = [None, "", " \n\t", "a", "don't 'stop' <|endoftext|> É漢字 ½ x\x1cy", "it it it it it " * 900, "漢字𠀀" * 700, "x" * 5000]


def documents(spark, count: int = 60):
    """Random texts, odd ones, repeated rows and a missing id; ``digest`` is a column that clashes."""
    chance = random.Random(5)
    texts = [" ".join(chance.choices(WORDS, k=chance.randint(1, 400))) for _ in range(count)] + ODD_TEXTS
    texts += texts[:5] + texts[:5]
    rows = [(k, text, "en", "mine") for k, text in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[4], None, None), (None, "lonely", None, None)]
    return rows, spark.createDataFrame(rows, SCHEMA).repartition(5)

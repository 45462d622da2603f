"""Page text, languages and quality on made-up texts."""

import random
from itertools import combinations

import numpy as np
import pytest
from llm.rows import SCHEMA
from surveyframe.llm.languages import identify_languages, keep_known
from surveyframe.llm.page_text import Token, article_slots, extract_text, host_slots, page_tokens
from surveyframe.llm.quality import BUCKETS, FACTORS, STATISTICS, Machine, features, keep_good, score_quality

PAGE = """<html><head><title>T</title><script>var a = "<p>no</p>"</script></head><body><nav><a href=x>Home</a></nav>
<div id="cookie-notice">We use cookies</div><div class="wrap"><div class="story"><h1>Head &amp; tail {k}</h1>
<p>One&nbsp;two
 three<p>Four <b>five</b><br>six and some more words of the text<form>Mail</form>
<div class="comments"><p>nice</div></div><aside>More</aside></div><footer>&copy; us</footer>"""


def test_only_the_article_of_a_page_stays(spark):
    rows = [(k, "https://a.example/x", PAGE.replace("{k}", str(k))) for k in range(12)]
    rows += [(20, None, None), (21, "no url", ""), (22, "https://b.example", "plain < text"), rows[0]]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "Head & tail {}\nOne two three\nFour five six and some more words of the text"
    expected = [(k, text.format(k)) for k in range(12)] + [(20, ""), (21, ""), (22, "plain < text"), (0, text.format(0))]
    assert sorted((r.page_id, r.text) for r in found) == sorted(expected)
    assert all(r.n_chars == len(r.text) for r in found)


STORY = "The river rose in the night and the market stayed shut until noon. " * 3


def texts_of(spark, pages):
    rows = [(k, f"https://{k}.example/", html) for k, html in enumerate(pages)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r.text.split("\n") for r in sorted(found, key=lambda r: r.page_id)]


def test_an_article_in_a_form_or_a_layout_element_stays(spark):
    story, comments = f"<h1>Flood</h1><p>{STORY}</p>", f"<div class=comments><p>{STORY * 20}</p></div>"
    pages = [
        f"<body><form><nav><a href=x>Home</a></nav>{story}</form><footer>us</footer>",
        f'<body><div class="layout has-sidebar"><div>{story}</div><div class="sidebar">More</div></div>',
        f"<body><form><div>{story}</div>{comments}</form>",
        f"<body><article>{story}</article>{comments}",
    ]
    assert texts_of(spark, pages) == [["Flood", STORY.strip()]] * 4


def test_title_and_lead_beside_the_body_stay(spark):
    table = f"<table><tr><td>{STORY}</table>"
    pages = [
        f"<article><h1>Flood</h1><p>Lead</p><div class=body><p>{STORY}</div></article>",
        f"<div id=top><a href=x>Home page</a></div><article><header><h1><a href=y>Flood</a></h1></header><p>Lead</p>{table}",
        f"<div><h1>Flood</h1></div><div><p>Lead</p></div><div><ul><li>{STORY}</ul></div>",
    ]
    assert texts_of(spark, pages) == [["Flood", "Lead", STORY.strip()]] * 3


def shared_layout(k, story):
    """A page whose notice, advert and footer have no telling names."""
    return (
        f"<body><div class=top><p>We count visits. {STORY * 2}</p></div><div class=story><h1>Day {k}</h1><p>{story}</p>"
        f"<p>Standing words.</p></div><div class=low><p>All about day {k}</p></div></body>"
    )


def test_text_outside_the_slot_of_the_article_goes(spark):
    rows = [(k, f"https://c.example/{k}", shared_layout(k, f"{k} {STORY * 3}")) for k in range(12)]
    rows += [(50, "https://c.example/other", f"<main><h1>Odd one</h1><p>{STORY}</p></main>")]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    expected = {k: f"Day {k}\n{k} {STORY * 3}".strip() + "\nStanding words." for k in range(12)}
    assert {r.page_id: r.text for r in found} == expected | {50: f"Odd one\n{STORY}".strip()}


def test_an_article_at_several_addresses_stays_whole(spark):
    parts = f"<section><p>{STORY}</p></section><section><p>{STORY * 2}</p></section>"
    rows = [(k, f"https://d.example/{k}", f"<article><h1>Flood</h1>{parts}<p>Print {k}</p></article>") for k in range(6)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {k: f"Flood\n{STORY.strip()}\n{(STORY * 2).strip()}\nPrint {k}" for k in range(6)}


def test_slots_equal_those_found_with_all_pages_of_a_host_at_once(spark):
    """The plain version compares whole occurrence vectors and texts instead of sums of hashes."""
    chance = random.Random(6)
    pages = {}
    for host in range(8):
        kinds = [chance.sample(["<nav><a>x</a></nav>", "<div class=note><p>Same words</p></div>", "<section><p>{k} more</p></section>"], 2) for _ in range(2)]
        pages[f"{host}.example"] = [
            "".join(chance.choice(kinds)).replace("{k}", str(k)) + f"<div class=text><h1>{k}</h1><div><p>{k} {STORY * chance.randint(1, 3)}</p></div></div>"
            for k in range(chance.randint(1, 9))
        ]
    rows = [(k, f"https://{host}/{k}", html) for host, some in pages.items() for k, html in enumerate(some)]
    found = host_slots(spark.createDataFrame(rows, "page_id long, url string, html string"))
    expected = {}
    for host, some in pages.items():
        seen = {}
        for k, html in enumerate(some):
            for token in page_tokens(html, str(k)):
                seen.setdefault((token.token, token.around), {})[k] = token
        vectors = {}
        tokens = []
        for of_pages in seen.values():
            if len(of_pages) >= len(some) / 4:
                vector = tuple(of_pages[k].single if k in of_pages else 0 for k in range(len(some)))
                total = [sum(column) for column in zip(*[token[2:9] for token in of_pages.values()])]
                total[1] = vectors.setdefault(vector, len(vectors))
                texts = {token.least for token in of_pages.values()}
                tokens.append(Token(*next(iter(of_pages.values()))[:2], *total, min(texts), max(texts)))
        expected[host] = sorted(article_slots(tokens))
    assert {r.host: sorted(r.slots) for r in found.collect()} == {host: slots for host, slots in expected.items() if slots}


def test_empty_table_and_a_very_long_page(spark):
    schema = "page_id long, url string, html string"
    assert extract_text(spark.createDataFrame([], schema)).count() == 0
    long = f"<article><h1>Long</h1>{'<p>word</p>' * 50_000}</article>"
    assert extract_text(spark.createDataFrame([(1, "https://e.example", long)], schema)).first().n_chars == 4 + 5 * 50_000


def test_languages_and_their_spans(spark):
    chance = random.Random(1)
    sounds = {"aa": ["lora", "mita", "sena", "tolira"], "bb": ["kzuk", "wrov", "zwik", "kruvz"], "cc": ["мир", "дома", "лес"]}
    rows = [(k, " ".join(chance.choices(sounds[lang], k=30)), lang, "") for k in range(150) for lang in [[*sounds][k % 3]]]
    mixed = " ".join(["lora mita sena tolira"] * 8 + ["kzuk wrov zwik kruvz"] * 5)
    rows += [(900, mixed, None, None), (901, None, "aa", None), (902, "12 !!", "aa", None), (903, "", None, None)]
    rows += [(904, "λόγος άνθρωπος", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert all(found[doc_id].lang_pred == lang for doc_id, _, lang, _ in rows[:150])
    assert [tuple(span) for span in found[900].spans] == [("aa", 32), ("bb", 20)]
    assert [(found[k].lang_pred, found[k].score) for k in (901, 902, 903)] == [("und", 0.0)] * 3
    assert found[904].lang_pred in sounds and found[904].score == 0
    assert keep_known(docs).count() == 151 and keep_known(docs).columns == docs.columns
    assert identify_languages(docs.where("doc_id < 0")).count() == 0
    assert {r.lang_pred for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}


def test_quality_on_held_out_documents(spark):
    chance = random.Random(2)
    words = "river stone market winter garden letter silver window bridge forest".split()
    rows, labels = [], []
    for k in range(400):
        text = " ".join(chance.choices(words, k=40))
        rows.append((k, text if k % 4 else text.upper().replace(" ", "!! "), "en", "x"))
        labels.append((k, int(k % 4 > 0)))
    rows += [(900, None, None, None), (901, "", None, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    known = spark.createDataFrame([*labels, (1, None)], "doc_id long, quality int")
    found = [r for r in score_quality(docs, known).collect() if r.held_out and r.doc_id < 400]
    assert len(found) > 40 and all(r.predicted == int(r.doc_id % 4 > 0) for r in found)
    assert 300 <= keep_good(docs, known).count() <= 302
    assert {r.score for r in score_quality(docs, known.where("quality = 7")).collect()} == {0.5}
    repeated = docs.where("doc_id < 2").union(docs.where("doc_id < 2"))
    assert len({(r.doc_id, r.score) for r in score_quality(repeated, known).collect()}) == 2
    assert score_quality(docs.where("doc_id < 0"), known).count() == 0


def test_quality_score_equals_the_sum_over_all_pairs_of_features():
    table = np.random.default_rng(5).normal(0, 0.5, (BUCKETS + STATISTICS, FACTORS + 1))
    for text in (None, b"", b"one", b"one two two THREE, two\nfour four"):
        found = features(text)
        values = [*zip(found.buckets, found.shares), *zip(range(BUCKETS, BUCKETS + STATISTICS), found.statistics)]
        raw = 0.3 + sum(x * table[k, -1] for k, x in values)
        raw += sum(x * y * (table[k, :-1] @ table[m, :-1]) for (k, x), (m, y) in combinations(values, 2))
        assert Machine(0.3, table).score(found) == pytest.approx(1 / (1 + np.exp(-raw)))


def test_a_very_long_text_has_no_more_features_than_buckets():
    found = features(" ".join(f"word{k}" for k in range(300_000)).encode())
    assert len(found.buckets) == len(found.shares) <= BUCKETS and found.shares.sum() == pytest.approx(1, rel=1e-4)

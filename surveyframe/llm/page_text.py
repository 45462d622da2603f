"""Main text of web pages, found in the template that the pages of a host share.

A page is a tree of containers (elements that hold blocks of text).  The tokens of a page are
its containers, told apart by their path, each with the running text below it.  Tokens of a
host with equal occurrence vectors (as often in each page) form a class.  A class is valid if
each of its tokens occurs once on a page and they all lie in one place: below one container,
which comes with them always.  Valid classes nest into the template, from the whole page down.

The containers of the template are slots.  The article's slot is the innermost one that has the
main heading, if pages have one, and nearly all of the running text of the slot
around it.  Text that is the same on all pages does not count there, so a long notice beside the
article hides nothing.  What lies in the article's slot is never dropped for being shared:
mirrored articles and standing paragraphs stay.

Names, such as "nav" or "comments", are hints for parts inside the slot that are not the article.
A page that has neither its main heading nor most of its text in its host's slot is judged by these
hints alone.

Occurrence vectors are compared by a sum of hashes, one for each page and count.  Such sums
add up over any split of the pages, so a host with a third of all pages is aggregated like
any other and no task holds its pages.

Defined results: a missing or empty page has an empty text; pages without a host form one
group; repeated rows get the same text; a very long page is read once from start to end; an
empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from html import unescape
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|select|title)\b.*?(?:</\1\s*>|\Z)"
    r"|<[!?][^>]*>"
    r"|<(/?)([a-z][\w:-]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>",
    re.S | re.I,
)
NAMED = re.compile(r"\b(class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")

CONTAINERS = frozenset(
    "html head body main article section div nav header footer aside form table ul ol dl figure details dialog".split()
)
BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th pre blockquote hr figcaption summary address option".split())
NEVER_ARTICLE = frozenset("head nav header footer aside form dialog button".split())
# Words of a class, id or role that mark parts which are not the article.
NEVER_ARTICLE_WORDS = frozenset(
    "ad ads advert advertisement sponsor sponsored promo banner cookie consent notice alert popup modal newsletter"
    " subscribe sidebar menu nav navigation navbar breadcrumb breadcrumbs header masthead footer comment comments"
    " respond disqus share sharing social related login search form widget complementary contentinfo".split()
)
HEADINGS = frozenset("h1 h2".split())
# Running text beside a part that is too little to be an article: as a share of the part, and in characters.
LITTLE_SHARE, LITTLE = 0.05, 80
# Running text outside the article's slot, as a share of that in it.
BESIDE_SHARE = 0.1
# Tokens on a smaller share of a host's pages are not looked at.
LEAST_SHARE = 0.25
HASH_BITS = 44
SALTS = 16

# Inside an article these name its own header, with its title.
OWN_HEADER = frozenset("header masthead".split())


class Element(NamedTuple):
    """A container: its path, the number of the one around it, and whether its name says that it is not the article."""

    path: str
    around: int
    is_hinted: bool


class Block(NamedTuple):
    """A text and the number of its container; ``plain`` counts the characters outside links."""

    element: int
    text: str
    plain: int
    tag: str

    @property
    def is_running(self) -> bool:
        return self.tag in HEADINGS or 2 * self.plain > len(self.text)


def words_of(attributes: str) -> list[str]:
    """The words in the class, id and role of an element."""
    return [word.lower() for found in NAMED.findall(attributes) for word in WORD.findall("".join(found[1:]))]


def outline(html: str | None) -> tuple[list[Element], list[Block]]:
    """The containers of a page as they open, and its blocks of text with white space made single."""
    elements, stack, blocks = [Element("", 0, False)], [("", 0)], []
    parts, in_link, link_length, end, tag = [], False, 0, 0, ""

    def close_block() -> None:
        nonlocal link_length
        text = " ".join(unescape("".join(parts)).split())
        if text:
            blocks.append(Block(stack[-1][1], text, max(0, len(text) - link_length), tag))
        parts.clear()
        link_length = 0

    html = html or ""
    for token in TOKEN.finditer(html):
        text, end = html[end : token.start()], token.end()
        if text:
            parts.append(text)
            link_length += len(text) * in_link
        name = (token[3] or "").lower()
        if name == "br":
            parts.append(" ")
        elif name == "a":
            in_link = not token[2]
        elif name in BLOCKS:
            close_block()
            tag = "" if token[2] else name
        elif name == "button" or name in CONTAINERS:
            close_block()
            in_link, tag = False, ""
            if not token[2]:
                words, around = words_of(token[4]), stack[-1][1]
                hints = {name} & NEVER_ARTICLE
                if name not in ("html", "body"):
                    hints |= NEVER_ARTICLE_WORDS.intersection(words)
                if any(outer == "article" for outer, _ in stack):
                    hints -= OWN_HEADER
                stack.append((name, len(elements)))
                elements.append(Element(f"{elements[around].path}/{'.'.join([name, *words])}", around, bool(hints)))
            elif any(name == inner for inner, _ in stack):
                while stack.pop()[0] != name:
                    pass
    parts.append(html[end:])
    close_block()
    return elements, blocks


def barred(elements: list[Element], blocks: list[Block]) -> list[bool]:
    """Which containers are not the article.

    A name is only a hint, as a form or an element "has-sidebar" may be wrapped around the
    whole article.  Such a part stays if two of these hold: it has most text of the page, it
    has a main heading, and there is hardly any running text beside it.
    """
    size, beside, titled = [0] * len(elements), [0] * len(elements), [False] * len(elements)
    for block in blocks:
        size[block.element] += block.plain
        beside[block.element] += block.plain * (block.tag not in HEADINGS)
        titled[block.element] |= block.tag == "h1"
    for k in range(len(elements) - 1, 0, -1):
        around = elements[k].around
        size[around] += size[k]
        titled[around] |= titled[k]
        beside[around] += beside[k] * (not elements[k].is_hinted)
    out = [False] * len(elements)
    for k, element in enumerate(elements[1:], 1):
        free = beside[element.around]
        out[k] = out[element.around]
        if element.is_hinted and not out[k]:
            out[k] = (2 * size[k] > size[0]) + titled[k] + (free <= min(LITTLE, LITTLE_SHARE * size[k])) < 2
        # From here on: all running text around what lies in this container.
        beside[k] = free + beside[k] * element.is_hinted
    return out


def innermost_around(elements: list[Element], inner: set[int]) -> int:
    """The innermost container that holds all the given ones."""
    inner = set(inner)
    while len(inner) > 1:
        last = max(inner)  # opened last, so none of the others lies in it
        inner.remove(last)
        inner.add(elements[last].around)
    return inner.pop() if inner else 0


def contents(elements: list[Element], outer: int) -> list[bool]:
    """Which containers are ``outer`` or lie in it."""
    inside = [k == outer for k in range(len(elements))]
    for k, element in enumerate(elements[1:], 1):
        inside[k] |= inside[element.around]
    return inside


def number_of(token: str) -> int:
    return xxh64_intdigest(token) >> 1


ROOT = number_of("")


def extract(html: str | None, slots: Collection[int] = ()) -> str:
    """The blocks of the article, one a line; ``slots`` are those around the article on its host."""
    elements, blocks = outline(html)
    out = barred(elements, blocks)
    blocks = [block for block in blocks if not out[block.element]]
    if slots:
        deepest = 0
        for k, element in enumerate(elements[1:], 1):
            if element.around == deepest and number_of(element.path) in slots:
                deepest = k
        inside = contents(elements, deepest)
        own = [block for block in blocks if inside[block.element]]
        if any(b.tag == "h1" for b in own) or 2 * sum(b.plain for b in own) > sum(b.plain for b in blocks):
            blocks = own
    slot = innermost_around(elements, {block.element for block in blocks if block.is_running})
    within = contents(elements, slot)
    return "\n".join(block.text for block in blocks if within[block.element])


class Token(NamedTuple):
    """A container path, added up over pages.

    ``vector`` sums a hash for each page and count; ``single`` counts the pages with one such
    container.  ``chars`` is the running text below it and ``titled`` the pages whose main heading
    is there; the same of the container around it follow.  ``least`` and ``most`` are bounds of the
    digests of its text, equal if the text is always the same.
    """

    token: int
    around: int
    pages: int
    vector: int
    single: int
    chars: int
    titled: int
    around_chars: int
    around_titled: int
    least: int
    most: int

    @property
    def is_fixed(self) -> bool:
        return self.least == self.most


TOKEN_SCHEMA = ", ".join(f"{name} long" for name in Token._fields)


def page_tokens(html: str | None, address: str) -> list[Token]:
    """The tokens of one page."""
    elements, blocks = outline(html)
    chars, titled, digest = [0] * len(elements), [0] * len(elements), [0] * len(elements)
    for block in blocks:
        if block.is_running:
            chars[block.element] += block.plain
            digest[block.element] += number_of(block.text)
        titled[block.element] |= block.tag == "h1"
    for k in range(len(elements) - 1, 0, -1):
        around = elements[k].around
        chars[around] += chars[k]
        titled[around] |= titled[k]
        digest[around] += digest[k]
    same: dict[str, list[int]] = {}
    for k, element in enumerate(elements):
        same.setdefault(element.path, []).append(k)
    found = []
    for path, places in same.items():
        around = elements[places[0]].around
        part = xxh64_intdigest(f"{address} {len(places)}") >> (64 - HASH_BITS)
        text = sum(digest[k] for k in places) % (1 << 62)
        found.append(
            Token(
                number_of(path), number_of(elements[around].path), 1, part, int(len(places) == 1), sum(chars[k] for k in places),
                int(any(titled[k] for k in places)), chars[around], int(titled[around]), text, text,
            )
        )
    return found


def added(one: Token, other: Token) -> Token:
    sums = [a + b for a, b in zip(one[2:9], other[2:9], strict=True)]
    return Token(*one[:2], *sums, min(one.least, other.least), max(one.most, other.most))


def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the tokens of each host in a batch."""
    for batch in batches:
        sums: dict[tuple[str, int, int], Token] = {}
        for host, address, html in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            for token in page_tokens(html, str(address)):
                key = (host, token.token, token.around)
                sums[key] = added(sums[key], token) if key in sums else token
        if sums:
            rows = [(host, *total) for (host, *_), total in sums.items()]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows, strict=True)], ["host", *Token._fields])


def article_slots(tokens: list[Token]) -> list[int]:
    """The slots of a host's template that are around its articles, from the outermost in."""
    classes: dict[int, list[Token]] = {}
    for token in tokens:
        classes.setdefault(token.vector, []).append(token)
    below: dict[int, list[Token]] = {}
    for same in classes.values():
        members = {token.token for token in same}
        places = {token.around for token in same if token.around not in members or token.token == ROOT}
        if len(places) == 1 and all(token.single == token.pages for token in same):
            for token in same:
                if token.token != ROOT:
                    below.setdefault(token.around, []).append(token)
    found, open_ = [], [token for token in tokens if token.token == ROOT]
    while open_:
        slot = open_.pop(0)
        inner = below.get(slot.token, [])
        # Text a page, the same on all pages, that does not count.
        fixed = 0.0 if slot.is_fixed else sum(t.chars / t.pages for t in inner if t.is_fixed and t.vector == slot.vector)
        for token in inner:
            beside = token.around_chars - token.chars - fixed * token.pages
            if (slot.is_fixed or not token.is_fixed) and token.titled == token.around_titled and beside <= BESIDE_SHARE * token.chars:
                if token.chars:
                    found.append(token.token)
                    open_.append(token)
    return found


def deduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The article's slots of each host that has any."""
    for batch in batches:
        rows = zip(*(column.to_pylist() for column in batch.columns), strict=True)
        tokens = ((host, [Token(**{**t, "vector": int(t["vector"])}) for t in found]) for host, _, found in rows)
        slots = [(host, found) for host, some in tokens if (found := article_slots(some))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([host for host, _ in slots], pa.string()), pa.array([x for _, x in slots], pa.list_(pa.int64()))],
            ["host", "slots"],
        )


def host_of(url: str) -> F.Column:
    return F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def host_slots(pages: DataFrame) -> DataFrame:
    """``host`` and the template ``slots`` around its articles, from all pages.

    Only tokens that a quarter of a host's pages have are gathered, which are no more than
    four times as many as a page has.
    """
    spark = pages.sparkSession
    folder = work_dir(spark, "page-templates")
    address = F.xxhash64(F.coalesce("url", F.col("page_id").cast("string")))
    sums = [F.sum(c).alias(c) for c in Token._fields[4:9]]
    (
        pages.select(host_of("url").alias("host"), address.alias("address"), "html")
        .mapInArrow(count_tokens, f"host string, {TOKEN_SCHEMA}")
        .groupBy("host", "token", "around")
        .agg(
            F.sum("pages").alias("pages"),
            F.sum(F.col("vector").cast("decimal(38,0)")).cast("string").alias("vector"),
            *sums,
            F.min("least").alias("least"),
            F.max("most").alias("most"),
        )
        .write.parquet(f"{folder}/tokens")
    )
    schema = f"host string, {TOKEN_SCHEMA}".replace("vector long", "vector string")
    counts = spark.read.schema(schema).parquet(f"{folder}/tokens")
    # Every page has the outermost container.
    sizes = counts.where(F.col("token") == ROOT).select("host", F.col("pages").alias("all_pages"))
    (
        counts.join(sizes, "host")
        .where(F.col("pages") >= F.col("all_pages") * LEAST_SHARE)
        .groupBy("host", "all_pages")
        .agg(F.collect_list(F.struct(*Token._fields)).alias("tokens"))
        .mapInArrow(deduce, "host string, slots array<long>")
        .write.parquet(f"{folder}/slots")
    )
    # Written, so that the planner sees how small it is before it moves pages for a join.
    return spark.read.schema("host string, slots array<long>").parquet(f"{folder}/slots")


def extract_text(pages: DataFrame) -> DataFrame:
    """Per page: its main text and the number of its characters."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract(html.as_py(), frozenset(slots.as_py() or ()))
                for html, slots in zip(batch.column("html"), batch.column("slots"), strict=True)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    # The pages of a large host meet copies of its slots in several places.
    slots = host_slots(pages).withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salt = F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).cast("int").alias("salt")
    return (
        pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html", host_of("url").alias("host"), salt)
        .join(slots, ["host", "salt"], "left")
        .select("page_id", "url", "html", "slots")
        .mapInArrow(run, "page_id long, url string, text string, n_chars long")
    )


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of all ``pages``."""
    return extract_text(read_table(spark, base_dir, "pages"))

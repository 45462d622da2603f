"""Exact and near copies, and neighbours, against comparing all pairs."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from llm.rows import SCHEMA, documents
from surveyframe.llm.components import connected_components
from surveyframe.llm.copies import find_copies, keep_one_of_equals
from surveyframe.llm.near_copies import find_near_copies, keep_one_of_each_group, near_links
from surveyframe.llm.neighbours import nearest_neighbours


def groups(nodes, links):
    """The smallest node that each one reaches."""
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_the_largest_id_of_equal_texts_stays(spark):
    rows, docs = documents(spark)
    ids = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids[text or ""].append(doc_id)
    found = find_copies(docs).collect()
    assert len(found) == len(rows)
    expected = {(max((i for i in same if i is not None), default=None), len(same)) for same in ids.values()}
    assert {(r.keep_id, r.group_size) for r in found} == expected
    assert sum(r.kept for r in found) == len(ids) and all(r.doc_id == r.keep_id for r in found if r.kept)
    kept = keep_one_of_equals(docs)
    assert kept.columns == docs.columns and kept.count() == len(ids)
    assert find_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_near_copies_match_comparing_all_pairs(spark):
    rows, docs = documents(spark)
    rows = [row for row in rows if row[0] is not None]
    prints = {doc_id: simhash(text) for doc_id, text, *_ in rows}
    links = [(a, b) for a, b in combinations(prints, 2) if (prints[a] ^ prints[b]).bit_count() <= 3]
    root = groups(prints, links)
    found = find_near_copies(docs.where("doc_id is not null")).collect()
    assert {(r.doc_id, r.fingerprint, r.component_id) for r in found} == {
        (d, f"{prints[d]:016x}", root[d]) for d in prints
    }
    assert keep_one_of_each_group(docs.where("doc_id is not null")).count() == len(set(root.values()))
    assert find_near_copies(spark.createDataFrame([], SCHEMA)).count() == 0


def test_links_beyond_the_reach_of_anchors_are_refused(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for run in (find_near_copies, keep_one_of_each_group):
        with pytest.raises(ValueError, match="most_bits"):
            run(docs, most_bits=4)
    with pytest.raises(ValueError, match="most_bits"):
        near_links(spark.createDataFrame([], "print long"), most_bits=4)


def test_anchors_lose_no_link(spark):
    random = np.random.default_rng(3)
    centres = random.integers(0, 1 << 63, 40, dtype=np.uint64)
    prints = {int(c) for c in centres}
    for centre in centres.tolist():  # chains of steps of up to three bits
        for _ in range(12):
            for bit in random.integers(0, 64, random.integers(1, 5)).tolist():
                centre ^= 1 << bit
            prints.add(centre)
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    links = [(a, b) for a, b in combinations(signed, 2) if ((a ^ b) & ((1 << 64) - 1)).bit_count() <= 3]
    frame = spark.createDataFrame([(p,) for p in signed], "print long").repartition(3)
    for block in (1 << 15, 4):  # anchors whole, and dealt over blocks
        found = {r.node: r.root for r in connected_components(near_links(frame, block=block)).collect()}
        assert {p: found.get(p, p) for p in signed} == groups(signed, links)


def test_neighbours_are_exact_and_nearly_all_found(spark):
    random = np.random.default_rng(4)
    vectors = random.integers(-9, 10, (300, 8)).astype(float)
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(k, vectors[0].tolist()) for k in range(300, 340)]
    odd = [(400, None), (420, [0.0] * 8), (440, [float("nan")] * 8), (460, [None] + [1.0] * 7), (None, [1.0] * 8), rows[20]]
    found = defaultdict(list)
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    for r in nearest_neighbours(frame).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, round(r.score, 9)))
    assert sorted(found) == list(range(0, 340, 20))
    hits = 0
    for query in found:
        scores = {k: round(float(np.dot(v, rows[query][1])), 9) for k, v in rows if k != query}
        assert len(found[query]) == 20 and all(scores[k] == s for k, s in found[query])
        assert found[query] == sorted(found[query], key=lambda x: (-x[1], x[0]))
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:20]
        hits += len(set(best) & set(found[query]))
    assert hits >= 0.9 * 20 * len(found)
    few = frame.where("vec_id < 5")
    assert nearest_neighbours(few).count() == 4
    assert nearest_neighbours(few.where("vec_id < 0")).count() == 0

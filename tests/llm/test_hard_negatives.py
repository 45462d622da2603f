"""Hard negatives against scoring all pairs."""

import numpy as np
import pytest

from surveyframe.llm import hard_negatives
from surveyframe.llm.hard_negatives import mine

SCHEMA = "id long, label long, vector array<long>, leaf string"


def all_pairs(rows, every):
    """The result by its definition; rows are (id, label, vector)."""
    for own, label, vector in rows:
        if own % every:
            continue
        scored = [(-int(np.dot(vector, other)), k, group) for k, group, other in rows if k != own]
        for positive, positive_id, _ in sorted(row for row in scored if row[2] == label)[:5]:
            window = [row for row in scored if row[2] != label and -30 * positive <= -100 * row[0] <= -90 * positive]
            for rank, (negative, negative_id, _) in enumerate(sorted(window)[:10], 1):
                yield own, positive_id, rank, negative_id, -positive, -negative


@pytest.mark.parametrize("clusters", [0, 6])
def test_hard_negatives_equal_scoring_all_pairs(spark, monkeypatch, clusters):
    monkeypatch.setattr(hard_negatives, "LEAF_SIZE", 40)
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 50)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)
    chance = np.random.default_rng(3)
    centres = chance.normal(0, 60, (max(1, clusters), 6)) * (clusters > 0)
    vectors = np.floor(centres[chance.integers(0, len(centres), 700)] + chance.normal(0, 20, (700, 6))).astype(int)
    vectors[300:420] = vectors[300]  # many equal vectors
    vectors[5] = 0
    rows = [(k, int(chance.integers(0, 4)), v.tolist()) for k, v in enumerate(vectors)]
    odd = [(None, 1, rows[1][2]), (900, None, rows[1][2]), (910, 1, None), (920, 1, [1, None, 1, 1, 1, 1]), (930, 1, [1]), (940, 1, [])]
    table = spark.createDataFrame([(*row, "mine") for row in rows + odd], SCHEMA).repartition(3)
    found = mine(table, 10).collect()
    assert sorted(map(tuple, found)) == sorted(all_pairs(rows, 10))


def test_no_rows_and_few_rows(spark):
    assert mine(spark.createDataFrame([], SCHEMA)).count() == 0
    few = spark.createDataFrame([(0, 1, [1, 2], ""), (1, 1, [3, 4], ""), (2, 2, [2, 2], "")], SCHEMA)
    assert list(map(tuple, mine(few).collect())) == [(0, 1, 1, 2, 11, 6)]


def test_far_leaves_are_left_out():
    chance = np.random.default_rng(1)
    centres = chance.normal(0, 1000, (8, 4))
    rows = np.floor(np.repeat(centres, 50, 0) + chance.normal(0, 5, (400, 4)))
    tree = hard_negatives.plant(rows, float(np.sqrt((rows**2).sum(1).max())), 10**5)
    ranges = [np.tile([np.inf, -np.inf], (len(p), 8, 8, 1)) for p in tree.points]
    for level, (node, away, branch) in enumerate(tree.descend(rows)):
        at = (node[:, None], np.arange(8), branch[:, None])
        np.minimum.at(ranges[level][..., 0], at, away)
        np.maximum.at(ranges[level][..., 1], at, away)
    tree = tree._replace(ranges=ranges)
    own = (rows[:1] ** 2).sum()
    reached = tree.reached(rows[:1], np.array([own * 0.98]), np.array([own * 1.02]))[0]
    assert reached[tree.leaves(rows[:1])[0]] and reached.mean() < 0.5

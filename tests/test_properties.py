"""Properties checked against brute-force answers on generated rows."""

from __future__ import annotations

import math
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from surveyframe.operators.outliers import iterative_trim
from surveyframe.operators.pivots import crosstab
from surveyframe.operators.stats import approx_quartiles, cumulative_counts, summary

GROUPS = st.sampled_from(["a", "b", "c", None])
VALUES = st.one_of(st.none(), st.integers(min_value=-50, max_value=50))
ROWS = st.lists(st.tuples(GROUPS, VALUES), min_size=1, max_size=60)
SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows=ROWS)
def test_crosstab_cells_sum_to_row_count(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int").withColumn("k", F.col("v") % 3)
    out = crosstab(df, "k", "g", [None, "a", "b", "c"])
    total = out.select(sum(F.coalesce(F.col(c), F.lit(0)) for c in ["null", "a", "b", "c"]).alias("t"))
    assert total.agg(F.sum("t")).first()[0] == len(rows)


def _quartile(sorted_values, p):
    return sorted_values[math.ceil(p * len(sorted_values)) - 1]


@SETTINGS
@given(rows=ROWS)
def test_summary_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int").repartition(3)
    got = {r.g: r for r in summary(df, "v", "g").collect()}
    assert set(got) == {g for g, _ in rows}
    for g, row in got.items():
        values = sorted(v for h, v in rows if h == g and v is not None)
        assert row.n == len(values)
        if not values:
            assert row.mean is None and row.q1 is None
            continue
        assert (row.min, row.max) == (values[0], values[-1])
        assert [row.q1, row.median, row.q3] == [_quartile(values, p) for p in (0.25, 0.5, 0.75)]
        assert math.isclose(row.mean, statistics.fmean(values), rel_tol=1e-12, abs_tol=1e-12)
        if len(values) >= 2:
            assert math.isclose(row.stddev, statistics.stdev(values), rel_tol=1e-9, abs_tol=1e-9)
        else:
            assert row.stddev is None


def _trim_brute_force(values, k=3.0):
    rounds = 0
    while True:
        if len(values) < 2:
            break
        mean, sd = statistics.fmean(values), statistics.stdev(values)
        kept = [v for v in values if mean - k * sd < v < mean + k * sd]
        if len(kept) == len(values):
            break
        rounds += 1
        values = kept
    return rounds, values


TAILED = st.lists(
    st.tuples(st.sampled_from(["a", "b"]), st.one_of(st.integers(0, 20), st.integers(0, 5000))),
    min_size=1,
    max_size=80,
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=TAILED)
def test_iterative_trim_matches_brute_force(spark, rows):
    df = spark.createDataFrame(rows, "g string, v int")
    got = {r.g: r for r in iterative_trim(df, "v", "g").collect()}
    for g in {g for g, _ in rows}:
        rounds, kept = _trim_brute_force([v for h, v in rows if h == g])
        row = got[g]
        assert (row.rounds, row.n) == (rounds, len(kept))
        if kept:
            assert math.isclose(row.mean, statistics.fmean(kept), rel_tol=1e-12)
        else:
            assert row.mean is not None and row.stddev is None


def test_approx_quartiles_rank_error(spark):
    values = [(i * 7919) % 1000 for i in range(5000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    row = approx_quartiles(df, "v", "g", accuracy=100).first()
    ordered = sorted(values)
    n = len(ordered)
    for p, got in zip((0.25, 0.5, 0.75), (row.q1, row.median, row.q3)):
        exact_rank = math.ceil(p * n)
        ranks = [i + 1 for i, v in enumerate(ordered) if v == got]
        assert min(abs(r - exact_rank) for r in ranks) <= math.ceil(n / 100)


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(
    values=st.lists(st.one_of(st.none(), st.integers(-30, 30)), min_size=1, max_size=120),
    width=st.integers(1, 9),
)
def test_running_counts_cross_range_width(spark, values, width):
    rows = [("hot" if i % 5 else None, v) for i, v in enumerate(values)]
    counts = spark.createDataFrame(rows, "g string, v int").groupBy("g", "v").count().withColumnRenamed("count", "cnt")
    got = {(r.g, r.v): (r.cum, r.n) for r in cumulative_counts(counts, "v", "g", width=width).collect()}
    for (g, v), (cum, n) in got.items():
        known = [x for h, x in rows if h == g and x is not None]
        assert n == (len(known) or None)
        if v is not None:
            assert cum == sum(1 for x in known if x <= v)

"""Edge cases of the operators, on small rows built by each test."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from surveyframe.functions.numbers import percent, percent_label, round_half_up
from surveyframe.operators.frequencies import labelled_share, share, top_k
from surveyframe.operators.outliers import sigma_bounds, trim, trimmed_describe, upper_outliers
from surveyframe.operators.pivots import crosstab, crosstab_discovered, pivot_aggregate
from surveyframe.operators.prepare import Lookup, enrich
from surveyframe.operators.quality import duplicate_records, label_variants
from surveyframe.operators.stats import describe, summary
from surveyframe.plans.extended import weighted_low_income_share_by_group
from surveyframe.plans.inputs import SurveyInputs


def _outlier_rows():
    rows = []
    rows += [("high tail", 10)] * 20 + [("high tail", 1000), ("high tail", None)]
    rows += [("low tail", 1000)] * 20 + [("low tail", 10)]
    rows += [("on the bound", 0)] * 17 + [("on the bound", 3), ("on the bound", -3)]
    rows += [("constant", 5)] * 3
    rows += [("one row", 7)]
    rows += [("all null", None)]
    return rows


@pytest.fixture(scope="module")
def outlier_df(spark):
    # one partition in a fixed order, so the "on the bound" deviation is exactly 1
    return spark.createDataFrame(_outlier_rows(), "g string, v int").coalesce(1)


def test_sigma_bounds(outlier_df):
    got = {r.g: (r.lower, r.upper) for r in sigma_bounds(outlier_df, "v", "g").collect()}
    assert got["high tail"][0] == pytest.approx(-590.96, abs=0.01)
    assert got["high tail"][1] == pytest.approx(705.25, abs=0.01)
    assert got["low tail"][0] == pytest.approx(304.75, abs=0.01)
    assert got["low tail"][1] == pytest.approx(1600.96, abs=0.01)
    assert got["on the bound"] == (-3.0, 3.0)
    assert got["constant"] == (5.0, 5.0)
    assert got["one row"] == (None, None)
    assert got["all null"] == (None, None)


def test_upper_outliers_and_trim(outlier_df):
    upper = upper_outliers(outlier_df, "v", "g").groupBy("g").count().collect()
    inside = trim(outlier_df, "v", "g").groupBy("g").count().collect()
    assert {r.g: r["count"] for r in upper} == {"high tail": 1}
    assert {r.g: r["count"] for r in inside} == {"high tail": 20, "low tail": 20, "on the bound": 17}


def test_outliers_and_trim_are_disjoint(outlier_df):
    both = upper_outliers(outlier_df, "v", "g").intersectAll(trim(outlier_df, "v", "g"))
    assert both.count() == 0


def test_trimmed_describe_keeps_emptied_groups(outlier_df):
    got = {r.g: r for r in trimmed_describe(outlier_df, "v", "g").collect()}
    assert set(got) == {"high tail", "low tail", "on the bound", "constant", "one row"}
    assert got["constant"].n == 0 and got["constant"].mean is None
    assert got["one row"].n == 0
    assert got["high tail"].n == 20 and got["high tail"].max == 10


def test_null_group_keeps_its_rows(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), (None, 1), (None, 100)] * 5, "g string, v int")
    assert upper_outliers(df, "v", "g").count() == 0
    assert trim(df, "v", "g").count() == 20


def _income_rows(spark):
    return spark.createDataFrame([("g", None), ("g", 0), ("g", 399), ("g", 400), ("g", 1000)], "g string, v int")


def test_shares_count_null_incomes_in_the_denominator(spark):
    df = _income_rows(spark)
    low = F.col("v") < 400
    assert share(df, low, "g").first().pct == pytest.approx(40.0)
    assert share(df, F.col("v").isNull(), "g").first().pct == pytest.approx(20.0)
    assert share(df, low, "g", given=F.col("v").isNotNull()).first().pct == pytest.approx(50.0)


def test_predicate_buckets(spark):
    df = _income_rows(spark).withColumn("low", F.col("v") < 400)
    row = crosstab(df, "g", "low", {"null": None, "false": False, "true": True}).first()
    assert (row["null"], row["false"], row["true"]) == (1, 2, 2)


def test_share_label_rounds_half_up(spark):
    df = spark.createDataFrame([(0.125, "g"), (2.5, "h"), (None, "n")], "pct double, g string")
    labels = [r.label for r in df.select(percent_label(F.col("pct"), F.col("g")).alias("label")).collect()]
    assert labels == ["0.13% g", "2.50% h", None]
    rounded = [r.x for r in df.select(round_half_up(F.col("pct")).alias("x")).collect()]
    assert rounded == [0.0, 3.0, None]


def test_labelled_share(spark):
    df = spark.createDataFrame([("6 - Mestizo", 100)] * 3 + [("6 - Mestizo", 500)] * 5, "g string, v int")
    row = labelled_share(df, F.col("v") < 400, "g").first()
    assert row.label == "37.50% 6 - Mestizo"


def _cross_rows(spark):
    rows = [("a", "x"), ("a", "x"), ("a", None), ("b", "y.z"), ("b", "x"), (None, "x")]
    return spark.createDataFrame(rows, "g string, c string")


def test_crosstab_nulls_are_rows_and_empty_cells_are_null(spark):
    got = {r.c: (r["null"], r.a, r.b) for r in crosstab(_cross_rows(spark), "c", "g", [None, "a", "b"]).collect()}
    assert got == {None: (None, 1, None), "x": (1, 2, 1), "y.z": (None, None, 1)}


def test_discovered_pivot_names_columns_after_values(spark):
    out = crosstab_discovered(_cross_rows(spark), "g", "c")
    assert out.columns == ["g", "null", "x", "y.z"]
    got = {r.g: tuple(r[1:]) for r in out.collect()}
    assert got["b"] == (None, 1, 1)


def test_pivot_aggregate_rounds_mean_half_up(spark):
    df = spark.createDataFrame([(2020, "a", 2), (2020, "a", 3), (2020, "b", None)], "y int, g string, v int")
    row = pivot_aggregate(df, "y", "g", {"a": "a", "b": "b"}, "v", "rounded_mean").first()
    assert (row.a, row.b) == (3.0, None)


def test_top_k_ties_go_to_lower_category_null_first(spark):
    rows = [("c",)] * 3 + [(None,)] * 2 + [("a",)] * 2 + [("b",)] * 2
    df = spark.createDataFrame(rows, "c string").withColumn("g", F.lit("g"))
    got = [r.c for r in top_k(df, "c", 3, "g").orderBy("rank").collect()]
    assert got == ["c", None, "a"]
    ungrouped = [r.c for r in top_k(df, "c", 3).orderBy("rank").collect()]
    assert ungrouped == ["c", None, "a"]


def test_summary_quartiles_are_not_interpolated(spark):
    df = spark.createDataFrame([("g", v) for v in [1, 2, 3, 4]] + [("e", None)], "g string, v int")
    got = {r.g: r for r in summary(df, "v", "g").collect()}
    g = got["g"]
    assert (g.n, g.min, g.q1, g.median, g.q3, g.max) == (4, 1, 1, 2, 3, 4)
    assert g.mean == 2.5 and g.stddev == pytest.approx(1.29099, abs=1e-5)
    e = got["e"]
    assert e.n == 0 and e.mean is None and e.q1 is None and e.stddev is None


def test_describe_single_value_has_no_deviation(spark):
    df = spark.createDataFrame([("g", 7)], "g string, v int")
    row = describe(df, "v", "g").first()
    assert (row.n, row.mean, row.stddev, row.min, row.max) == (1, 7.0, None, 7, 7)


def test_inner_lookups_drop_unmatched_and_repeat_duplicates(spark):
    facts = spark.createDataFrame([(1, "p"), (2, "q"), (9, "r"), (None, "s")], "code int, who string")
    lookup = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux")], "key int, name string")
    out = enrich(facts, [Lookup(lookup, "code", "key")])
    assert out.columns == ["who", "name"]
    assert sorted(r.who for r in out.collect()) == ["p", "q", "q"]


def test_lookup_column_clashing_with_a_fact_column_is_ignored(spark):
    facts = spark.createDataFrame([(1, 101, "p")], "prov int, canton int, who string")
    cantons = spark.createDataFrame([(101, "C", 5, "x")], "code int, name string, prov int, who string")
    out = enrich(facts, [Lookup(cantons, "canton", "code")])
    assert out.columns == ["prov", "who", "name"]
    assert out.first().prov == 1 and out.first().who == "p"


def test_summary_quartile_rule_matches_brute_force(spark):
    values = [5, 1, 9, 9, 3, 7, 7, 7, 2, 10, 4]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v int")
    row = summary(df, "v", "g").first()
    ordered = sorted(values)
    n = len(ordered)
    expected = [ordered[math.ceil(p * n) - 1] for p in (0.25, 0.5, 0.75)]
    assert [row.q1, row.median, row.q3] == expected


def test_label_variants_join_accent_space_and_case(spark):
    # made-up labels for the test: one precomposed and one decomposed accent, a trailing space, capitals
    rows = [("1 - Indígena",), ("1 - Indígena",), ("6 - Mestizo",), ("6 - Mestizo ",), ("A",), ("a",), ("B",), (None,)]
    df = spark.createDataFrame(rows, "g string")
    got = sorted((r.canonical, r.label, r.n_variants) for r in label_variants(df, ["g"]).collect())
    assert got == [
        ("1 - indígena", "1 - Indígena", 2),
        ("1 - indígena", "1 - Indígena", 2),
        ("6 - mestizo", "6 - Mestizo", 2),
        ("6 - mestizo", "6 - Mestizo ", 2),
        ("a", "A", 2),
        ("a", "a", 2),
    ]


def test_percent_keeps_exact_halves(spark):
    row = spark.range(1).select(percent_label(percent(F.lit(23), F.lit(160)), F.lit("x")).alias("label")).first()
    assert row.label == "14.38% x"


def test_quartiles_do_not_depend_on_exchange_reuse(spark):
    df = spark.range(0, 1_200_000, 1, 6).select((F.col("id") * 7 % 1_200_000).alias("v"), F.lit("g").alias("g"))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        row = summary(df, "v", "g").first()
        assert (row.n, row.q1, row.median, row.q3) == (1_200_000, 299_999, 599_999, 899_999)
    spark.conf.unset("spark.sql.exchange.reuse")


def test_a_group_without_low_incomes_has_weighted_share_zero(spark):
    columns = "etnia string, ingreso_laboral int, factor_expansion double"
    rows = [("1 - Indígena", 900, 2.0), ("1 - Indígena", 800, 1.0), ("7 - Blanco", 100, 1.0), ("7 - Blanco", 500, 3.0)]
    persons = spark.createDataFrame(rows, columns)
    found = weighted_low_income_share_by_group(SurveyInputs(spark, persons=persons)).collect()
    assert [(r.pct_low, r.pct_low_weighted) for r in found] == [(0.0, 0.0), (50.0, 25.0)]


def test_versions_of_a_record_treat_nulls_and_signed_zeros_as_equal(spark):
    rows = [(1, None, "a", 0.0), (1, None, "a", -0.0), (1, "a", None, 0.0), (2, "x", "y", 1.0), (None, "x", "y", 1.0)]
    found = duplicate_records(spark.createDataFrame(rows, "id int, a string, b string, v double"), "id").collect()
    assert [tuple(r) for r in found] == [(1, 3, 2)]

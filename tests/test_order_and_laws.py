"""Result order where it is part of the answer, and laws tying results together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from surveyframe.plans import catalogue, early, final, middle, reports
from surveyframe.plans.inputs import SurveyInputs


def test_group_sizes_largest_first(spark, sf001):
    counts = [r["count"] for r in final.group_sizes(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_sort_by_key_puts_null_first_then_text_order(spark, sf001):
    keys = [r[0] for r in catalogue.sort_by_key(spark, sf001).collect()]
    assert keys[0] is None
    assert keys[1:] == sorted(keys[1:])


def test_sort_by_count_descending(spark, sf001):
    counts = [r["count"] for r in catalogue.sort_by_count(spark, sf001).collect()]
    assert counts == sorted(counts, reverse=True)


def test_rankings_are_ordered_within_groups(spark, sf001):
    rows = early.raw8_top_occupations(spark, sf001).collect()
    by_group = {}
    for r in rows:
        by_group.setdefault(r.etnia, []).append(r)
    for ranked in by_group.values():
        assert [r["rank"] for r in ranked] == list(range(1, len(ranked) + 1))
        counts = [r["count"] for r in ranked]
        assert counts == sorted(counts, reverse=True)


@pytest.mark.parametrize(
    "fn", [reports.province_profile, reports.high_earning_professionals, reports.high_earning_postgraduates]
)
def test_sql_reports_ascend_by_rows(spark, sf001, fn):
    counts = [r.n_rows for r in fn(spark, sf001).collect()]
    assert counts == sorted(counts)


def test_crosstab_cells_sum_to_cohort_rows(spark, sf001):
    table = final.occupation_counts(spark, sf001)
    total = table.select(
        sum(F.coalesce(F.col(c), F.lit(0)) for c in ["indigena", "montubio", "mestizo", "blanco"]).alias("t")
    ).agg(F.sum("t")).first()[0]
    geo4_rows = sum(r["count"] for r in final.group_sizes(spark, sf001).collect()
                    if r.etnia in ("1 - Indígena", "5 - Montubio", "6 - Mestizo", "7 - Blanco"))
    assert total == geo4_rows


def test_shares_agree_with_predicate_counts(spark, sf001):
    counts = {r.etnia: r for r in middle.raw3_low_income_counts(spark, sf001).collect()}
    shares = {r.etnia: r.pct for r in middle.raw3_low_income_share(spark, sf001).collect()}
    for etnia, row in counts.items():
        cells = [row["null"] or 0, row["false"] or 0, row["true"] or 0]
        assert shares[etnia] == pytest.approx(100.0 * cells[2] / sum(cells))


def test_grouped_result_equals_per_group_results(spark, sf001):
    grouped = {r.etnia: r.income_max for r in final.income_max(spark, sf001).collect()}
    geo4 = SurveyInputs(spark, sf001).geo4
    for etnia, value in grouped.items():
        alone = geo4.where(F.col("etnia") == etnia).agg(F.max("ingreso_laboral")).first()[0]
        assert alone == value


def test_outliers_and_trimmed_rows_never_overlap(spark, sf001):
    outliers = catalogue.outliers_upper(spark, sf001)
    trimmed = catalogue.outliers_trim(spark, sf001)
    assert outliers.intersectAll(trimmed).count() == 0

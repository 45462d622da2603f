"""The physical plans have the shape the analyses are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from surveyframe.plans import early, extended, final, middle


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


ANALYSES = [
    final.income_outliers_by_province,
    final.income_summary,
    final.occupation_counts,
    final.income_mean_by_year,
    middle.raw3_income_trimmed,
    early.raw8_top_occupations,
    extended.province_group_income_cube,
    extended.income_outlier_profile_long,
]


@pytest.mark.parametrize("fn", ANALYSES, ids=lambda f: f.__name__)
def test_no_python_or_cartesian_work(spark, sf0001, fn):
    plan = plan_of(fn(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_flagship_pushes_group_filter_and_prunes_columns(spark, sf0001):
    plan = plan_of(final.income_outliers_by_province(spark, sf0001))
    persons_scans = [block for block in plan.split("Scan parquet") if "persons.parquet" in block]
    assert persons_scans
    for scan in persons_scans:
        assert "In(etnia" in scan
        read_schema = scan.split("ReadSchema:")[1].splitlines()[0]
        assert "estado_civil" not in read_schema and "factor_expansion" not in read_schema
    assert "BroadcastHashJoin" in plan


def test_crosstab_is_one_aggregation_without_pivot(spark, sf0001):
    plan = plan_of(final.occupation_counts(spark, sf0001))
    assert "pivotfirst" not in plan.lower()
    assert len(re.findall(r"\(\d+\) HashAggregate", plan)) == 2


def test_top_k_limits_per_group_before_sorting_output(spark, sf0001):
    plan = plan_of(early.raw8_top_occupations(spark, sf0001))
    assert "WindowGroupLimit" in plan or "Window" in plan


def executed_persons_scans(df) -> int:
    """Parquet scans of the person table in the plan Spark actually ran.

    The query is run first; adaptive execution then reports its final plan,
    where an exchange computed once and read twice shows as ``ReusedExchange``.
    """
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    final = out.getvalue().split("== Initial Plan ==")[0]
    return len([line for line in final.splitlines() if "FileScan parquet" in line and "persons.parquet" in line])


@pytest.mark.parametrize(
    "fn,scans",
    [
        (early.raw8_low_income_share, 1),
        (early.raw8_top_occupations, 1),
        (final.income_summary, 1),
        (final.occupation_counts, 1),
        (final.income_outliers_by_province, 2),
        (middle.raw3_income_trimmed, 2),
    ],
    ids=lambda x: getattr(x, "__name__", str(x)),
)
def test_fact_table_scans(spark, sf0001, fn, scans):
    assert executed_persons_scans(fn(spark, sf0001)) == scans


@pytest.mark.parametrize("fn", ANALYSES, ids=lambda f: f.__name__)
def test_building_a_plan_starts_no_job(spark, sf0001, fn):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("plan-building", "plans only")
    try:
        fn(spark, sf0001)
        assert list(tracker.getJobIdsForGroup("plan-building")) == []
    finally:
        spark.sparkContext.setJobGroup("", "")

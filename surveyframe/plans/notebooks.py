"""Each study run end to end, writing all of its result tables.

* ``eda_final_notebook``  -- the four-group study over the enriched survey:
  loads the person file and the two code lists (from their delimited files,
  header and inferred types), writes the enriched table once, publishes it
  for SQL and writes the 34 results over it.
* ``eda_middle_notebook`` -- the three-group study: 21 results, no lookups.
* ``eda_early_notebook``  -- the eight-group study: 12 per-group results.

Every result is written as Parquet under one run folder (in the session's
shared checkpoint folder); the returned catalogue lists each result table
with its path and row count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.plans import early, final, middle, reports
from surveyframe.plans.inputs import SurveyInputs, enrich_persons
from surveyframe.plans.loading import CANTON_FILE, PROVINCE_FILE, load_lookup_file
from surveyframe.session import work_dir
from surveyframe.sources.tables import read_table

FINAL_RESULTS: dict[str, Callable[[SurveyInputs], DataFrame]] = {
    "group_sizes": final.group_sizes,
    "income_max": final.income_max,
    "income_min": final.income_min,
    "income_max_by_year": final.income_max_by_year,
    "income_mean": final.income_mean,
    "income_mean_by_year": final.income_mean_by_year,
    "income_missing_counts": final.income_missing_counts,
    "low_income_counts": final.low_income_counts,
    "zero_income_by_sector": final.zero_income_by_sector,
    "occupation_counts": final.occupation_counts,
    "sector_counts": final.sector_counts,
    "education_counts": final.education_counts,
    "university_low_income_counts": final.university_low_income_counts,
    "industry_counts": final.industry_counts,
    "industry_informal": final.industry_informal,
    "industry_primary": final.industry_primary,
    "industry_secondary": final.industry_secondary,
    "women_in_agriculture": final.women_in_agriculture,
    "income_summary": final.income_summary,
    "income_bounds": final.income_bounds,
    "income_outliers": final.income_outliers,
    "income_outliers_min": final.income_outliers_min,
    "income_outliers_by_occupation": final.income_outliers_by_occupation,
    "income_outliers_by_education": final.income_outliers_by_education,
    "income_outliers_by_province": final.income_outliers_by_province,
    "age_summary": final.age_summary,
    "age_bounds": final.age_bounds,
    "age_outliers": final.age_outliers,
    "age_outliers_min": final.age_outliers_min,
    "age_outliers_income": final.age_outliers_income,
    "age_outliers_by_education": final.age_outliers_by_education,
    "province_profile": reports.province_profile,
    "high_earning_professionals": reports.high_earning_professionals,
    "high_earning_postgraduates": reports.high_earning_postgraduates,
}

MIDDLE_RESULTS: dict[str, Callable[[SurveyInputs], DataFrame]] = {
    "raw3_income_stats": middle.raw3_income_stats,
    "raw3_income_max_by_year": middle.raw3_income_max_by_year,
    "raw3_income_min_by_year": middle.raw3_income_min_by_year,
    "raw3_income_mean_by_year": middle.raw3_income_mean_by_year,
    "raw3_low_income_counts": middle.raw3_low_income_counts,
    "raw3_low_income_share": middle.raw3_low_income_share,
    "raw3_income_missing_counts": middle.raw3_income_missing_counts,
    "raw3_income_missing_share": middle.raw3_income_missing_share,
    "raw3_occupation_counts": middle.raw3_occupation_counts,
    "raw3_sector_counts": middle.raw3_sector_counts,
    "raw3_education_counts": middle.raw3_education_counts,
    "raw3_university_low_income_counts": middle.raw3_university_low_income_counts,
    "raw3_university_low_income_share": middle.raw3_university_low_income_share,
    "raw3_industry_wide": middle.raw3_industry_wide,
    "raw3_industry_informal": middle.raw3_industry_informal,
    "raw3_industry_primary": middle.raw3_industry_primary,
    "raw3_industry_secondary": middle.raw3_industry_secondary,
    "raw3_income_summary": middle.raw3_income_summary,
    "raw3_income_trimmed": middle.raw3_income_trimmed,
    "raw3_age_summary": middle.raw3_age_summary,
    "raw3_age_trimmed": middle.raw3_age_trimmed,
}

EARLY_RESULTS: dict[str, Callable[[SurveyInputs], DataFrame]] = {
    "raw8_income_mean": early.raw8_income_mean,
    "raw8_income_range": early.raw8_income_range,
    "raw8_low_income_share": early.raw8_low_income_share,
    "raw8_income_missing_share": early.raw8_income_missing_share,
    "raw8_top_occupations": early.raw8_top_occupations,
    "raw8_sector_ranking": early.raw8_sector_ranking,
    "raw8_top_education": early.raw8_top_education,
    "raw8_university_low_income_share": early.raw8_university_low_income_share,
    "raw8_top_industries": early.raw8_top_industries,
    "raw8_top_industries_informal": early.raw8_top_industries_informal,
    "raw8_top_industries_primary": early.raw8_top_industries_primary,
    "raw8_top_industries_secondary": early.raw8_top_industries_secondary,
}


def write_results(
    spark: SparkSession, inputs: SurveyInputs, results: dict[str, Callable[[SurveyInputs], DataFrame]], root: str
) -> DataFrame:
    """Write every result under ``root`` and return (result, path, n_rows) per table."""
    catalogue = []
    for name, fn in results.items():
        path = f"{root}/{name}"
        fn(inputs).write.parquet(path)
        catalogue.append((name, path, spark.read.parquet(path).count()))
    return spark.createDataFrame(catalogue, "result string, path string, n_rows bigint")


def eda_final_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load, enrich once, then write the 34 results of the four-group study."""
    root = work_dir(spark, "eda_final")
    lookup_lines = read_table(spark, base_dir, "lookup_lines")
    provinces = load_lookup_file(spark, lookup_lines, PROVINCE_FILE, ";")
    cantons = load_lookup_file(spark, lookup_lines, CANTON_FILE, ",")
    persons = read_table(spark, base_dir, "persons")
    geo = reports.write_enriched(spark, enrich_persons(persons, provinces, cantons), f"{root}/enriched")
    inputs = SurveyInputs(spark, persons=persons, provinces=provinces, cantons=cantons, geo=geo)
    return write_results(spark, inputs, FINAL_RESULTS, f"{root}/results").withColumn("study", F.lit("final"))


def eda_middle_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 21 results of the three-group study."""
    inputs = SurveyInputs(spark, base_dir)
    root = work_dir(spark, "eda_middle")
    return write_results(spark, inputs, MIDDLE_RESULTS, f"{root}/results").withColumn("study", F.lit("middle"))


def eda_early_notebook(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 12 per-group results of the eight-group study."""
    inputs = SurveyInputs(spark, base_dir)
    root = work_dir(spark, "eda_early")
    return write_results(spark, inputs, EARLY_RESULTS, f"{root}/results").withColumn("study", F.lit("early"))

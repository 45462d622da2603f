"""Keeping the person table current with delivered corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe.operators.upsert import upsert_table
from surveyframe.plans.loading import PARSED_LINES_SQL_WITH_RECEIPT
from surveyframe.schema import PERSON_COLUMNS
from surveyframe.session import work_dir
from surveyframe.sources.deliveries import parse_survey_lines
from surveyframe.sources.tables import read_table

DELIVERY_ORDER = ["received_at", "file_name", "line_no"]


def deliveries(lines: DataFrame) -> DataFrame:
    """Delivered person rows with their receipt time, file and line."""
    return parse_survey_lines(lines, keep=["received_at"])


def apply_deliveries(spark: SparkSession, table_path: str, lines: DataFrame) -> DataFrame:
    """Merge delivered lines into the person table at ``table_path`` (latest wins)."""
    return upsert_table(spark, table_path, deliveries(lines), "id", DELIVERY_ORDER, PERSON_COLUMNS)


def survey_delivery_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start a person table from the stored persons, then merge every delivery into it."""
    table_path = work_dir(spark, "person_table")
    read_table(spark, base_dir, "persons").withColumn("source", F.lit("persons")).write.parquet(table_path)
    return apply_deliveries(spark, table_path, read_table(spark, base_dir, "survey_lines"))


SURVEY_DELIVERY_UPSERT_SQL = f"""WITH {PARSED_LINES_SQL_WITH_RECEIPT},
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
           FROM parsed WHERE id IS NOT NULL),
latest AS (SELECT {", ".join(PERSON_COLUMNS)} FROM ranked WHERE rn = 1),
untouched AS (SELECT DISTINCT * FROM persons p WHERE p.id IS NULL OR p.id NOT IN (SELECT id FROM latest))
SELECT *, 'persons' AS source FROM untouched
UNION ALL
SELECT *, 'delivery' AS source FROM latest"""

"""Typed tables stored as Parquet, one file or folder per table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from surveyframe.schema import TABLE_SCHEMAS


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Parquet keeps the scan columnar: Catalyst prunes unused columns and pushes
    filters into the reader, so callers never pre-project.  The survey tables
    are read under their declared schemas; other tables infer theirs.
    """
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class SurveyTables(NamedTuple):
    persons: DataFrame
    provinces: DataFrame
    cantons: DataFrame


def survey_tables(spark: SparkSession, base_dir: str) -> SurveyTables:
    """The person fact table and its two code lookups."""
    return SurveyTables(
        read_table(spark, base_dir, "persons"),
        read_table(spark, base_dir, "provinces"),
        read_table(spark, base_dir, "cantons"),
    )

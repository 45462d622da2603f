"""Loading delivered survey files and code lists, and checking deliveries.

* ``survey_tsv_load``       -- typed person rows from delivered lines, written as a table.
* ``survey_tsv_quarantine`` -- malformed lines set apart; well-formed rows written typed.
* ``province_file_load`` / ``canton_file_load`` -- code lists read with a header and
  inferred types, as the files were delivered.
* ``late_delivery_lines``   -- per delivered file, records dated before the month it delivers.

Written tables go to fresh folders under the session's shared checkpoint
folder; each function returns the table read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe.schema import PERSON_SCHEMA
from surveyframe.session import work_dir
from surveyframe.sources.deliveries import QUARANTINE_COLUMNS, checked_lines, delivered_month, parse_survey_lines
from surveyframe.sources.delimited import read_delimited, restore_text_file
from surveyframe.sources.tables import read_table

PROVINCE_FILE = "provincias.csv"
CANTON_FILE = "cantones.csv"


def write_table(spark: SparkSession, df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def survey_tsv_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every delivered data line into a typed person row and write the table."""
    parsed = parse_survey_lines(read_table(spark, base_dir, "survey_lines"))
    return write_table(spark, parsed, work_dir(spark, "survey_tsv_load"))


def split_deliveries(
    spark: SparkSession, lines: DataFrame, root: str, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Write well-formed lines as typed rows and malformed lines apart, in one pass.

    Every data line is parsed and checked once and written under ``root``
    into ``status=typed`` or ``status=quarantine`` (a quarantined line keeps
    its typed fields too, for chasing the defect).  Returns (typed rows with
    the ``keep`` columns of ``lines``, quarantine report), both read back from
    the written table.
    """
    status = F.when(F.col("reason").isNull(), F.lit("typed")).otherwise(F.lit("quarantine"))
    checked = checked_lines(lines, keep).withColumn("status", status)
    checked.write.partitionBy("status").parquet(root)
    table = spark.read.schema(checked.schema).parquet(root)
    typed = table.where(F.col("status") == "typed").select("file_name", "line_no", *keep, *PERSON_SCHEMA.fieldNames())
    quarantine = table.where(F.col("status") == "quarantine").select(*QUARANTINE_COLUMNS)
    return typed, quarantine


def survey_tsv_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write well-formed lines as typed rows and malformed lines apart; return the latter."""
    lines = read_table(spark, base_dir, "survey_lines")
    _, quarantine = split_deliveries(spark, lines, work_dir(spark, "survey_tsv_quarantine"))
    return quarantine


def load_lookup_file(spark: SparkSession, lookup_lines: DataFrame, file_name: str, sep: str) -> DataFrame:
    """Restore one archived code list as a text file and read it with inferred types."""
    path = restore_text_file(lookup_lines, file_name, work_dir(spark, file_name.replace(".", "_")))
    return read_delimited(spark, path, sep)


def province_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``;``-separated province list: provincia, nomProvincia, region."""
    return load_lookup_file(spark, read_table(spark, base_dir, "lookup_lines"), PROVINCE_FILE, ";")


def canton_file_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ``,``-separated canton list: codigoCanton, nomCanton, provincia."""
    return load_lookup_file(spark, read_table(spark, base_dir, "lookup_lines"), CANTON_FILE, ",")


def late_lines(parsed: DataFrame) -> DataFrame:
    """Per file: delivered month, data lines, dated lines, lines dated before that month."""
    month = delivered_month(F.col("file_name"))
    survey_month = F.col("anio").cast("long") * 100 + F.col("mes")
    return parsed.groupBy("file_name").agg(
        F.first(month).alias("delivered_month"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("anio").isNotNull() & F.col("mes").isNotNull()).alias("n_dated"),
        F.count_if(survey_month < month).alias("n_late"),
    )


def late_delivery_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per delivered file, how many records are dated before the month it delivers."""
    parsed = parse_survey_lines(read_table(spark, base_dir, "survey_lines"))
    return late_lines(parsed).orderBy("file_name")


# ---------------------------------------------------------------- DuckDB cross-checks


def _duck_parse(data_type: T.DataType, f: str) -> str:
    if isinstance(data_type, T.DecimalType):
        return f"CASE WHEN regexp_full_match({f}, '[0-9]{{1,26}}') THEN TRY_CAST({f} AS DECIMAL(26, 0)) END"
    if isinstance(data_type, T.IntegerType):
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+') THEN TRY_CAST({f} AS INTEGER) END"
    if isinstance(data_type, T.DoubleType):
        return f"CASE WHEN regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?') THEN TRY_CAST({f} AS DOUBLE) END"
    return f


_DUCK_FIELDS = "\nline_fields AS (SELECT file_name, line_no, received_at, string_split(text, chr(9)) AS f FROM data)"
_DUCK_DATA = (
    "data AS (SELECT file_name, line_no, received_at, regexp_replace(line, '\\r$', '') AS text FROM survey_lines "
    "WHERE line_no <> 1 AND regexp_replace(line, '\\r$', '') <> ''),"
)
_DUCK_TYPED = ",\n  ".join(
    _duck_parse(f.dataType, f"NULLIF(f[{i + 1}], '')") + f" AS {f.name}" for i, f in enumerate(PERSON_SCHEMA.fields)
)
_DUCK_FIRST_BAD = ",\n    ".join(
    f"CASE WHEN NULLIF(f[{i + 1}], '') IS NOT NULL AND ({_duck_parse(f.dataType, f'f[{i + 1}]')}) IS NULL "
    f"THEN '{f.name}' END"
    for i, f in enumerate(PERSON_SCHEMA.fields)
    if not isinstance(f.dataType, T.StringType)
)
PARSED_LINES_SQL = f"{_DUCK_DATA}{_DUCK_FIELDS},\nparsed AS (SELECT file_name, line_no,\n  {_DUCK_TYPED}\nFROM line_fields)"
PARSED_LINES_SQL_WITH_RECEIPT = (
    f"{_DUCK_DATA}{_DUCK_FIELDS},\nparsed AS (SELECT file_name, line_no, received_at,\n  {_DUCK_TYPED}\nFROM line_fields)"
)

SURVEY_TSV_LOAD_SQL = f"WITH {PARSED_LINES_SQL} SELECT * FROM parsed"

SURVEY_TSV_QUARANTINE_SQL = f"""WITH {_DUCK_DATA}{_DUCK_FIELDS},
checked AS (SELECT file_name, line_no, len(f) AS n, COALESCE(
    {_DUCK_FIRST_BAD}) AS bad FROM line_fields),
reasons AS (SELECT file_name, line_no,
    CASE WHEN n <> 17 THEN 'field_count' WHEN bad IS NOT NULL THEN 'bad_value' END AS reason,
    CASE WHEN n = 17 THEN bad END AS bad_column, CAST(n AS INTEGER) AS n_fields FROM checked)
SELECT * FROM reasons WHERE reason IS NOT NULL"""

LATE_DELIVERY_LINES_SQL = f"""WITH {PARSED_LINES_SQL}
SELECT file_name, CAST(regexp_extract(file_name, 'entrega_([0-9]{{6}})', 1) AS INTEGER) AS delivered_month,
       count(*) AS n_lines, count(*) FILTER (WHERE anio IS NOT NULL AND mes IS NOT NULL) AS n_dated,
       count(*) FILTER (WHERE CAST(anio AS BIGINT) * 100 + mes
                        < CAST(regexp_extract(file_name, 'entrega_([0-9]{{6}})', 1) AS INTEGER)) AS n_late
FROM parsed GROUP BY file_name"""

PROVINCE_FILE_LOAD_SQL = """WITH l AS (
  SELECT string_split(line, ';') AS f FROM lookup_lines
  WHERE file_name = 'provincias.csv' AND line_no > 1 AND line <> '')
SELECT CAST(f[1] AS INTEGER) AS provincia, f[2] AS nomProvincia, f[3] AS region FROM l"""

CANTON_FILE_LOAD_SQL = """WITH l AS (
  SELECT line FROM lookup_lines WHERE file_name = 'cantones.csv' AND line_no > 1 AND line <> '')
SELECT CAST(regexp_extract(line, '^([^,]*),', 1) AS INTEGER) AS codigoCanton,
       CASE WHEN regexp_matches(line, '^[^,]*,"') THEN regexp_extract(line, '^[^,]*,"([^"]*)",', 1)
            ELSE regexp_extract(line, '^[^,]*,([^,]*),', 1) END AS nomCanton,
       CAST(regexp_extract(line, ',([^,]*)$', 1) AS INTEGER) AS provincia
FROM l"""

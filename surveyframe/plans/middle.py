"""Analyses of three ethnic groups, no lookups joined.

Input is ``raw3`` (persons of groups 1, 5 and 6, NULL and unmatched codes
kept).  Cross-tables have one column per group (``indigena``, ``montubio``,
``mestizo``); predicate tables name their columns after the predicate's
value (``null``, ``false``, ``true``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.frequencies import labelled_share
from surveyframe.operators.outliers import trimmed_describe
from surveyframe.operators.pivots import crosstab, crosstab_discovered, pivot_aggregate
from surveyframe.operators.stats import group_stats, summary
from surveyframe.plans.final import summary_sql
from surveyframe.plans.inputs import RAW3_SQL, SurveyInputs, analysis
from surveyframe.plans.sql_text import group_cells, labelled_share_sql

GROUPS = S.THREE_GROUPS
LABELS = list(GROUPS.values())


def _low():
    """Income strictly below the basic wage (NULL for a NULL income)."""
    return F.col(S.INCOME) < S.BASIC_WAGE


def _sql_cells(agg: str, nullif_zero: bool = False) -> str:
    return group_cells(GROUPS, agg, nullif_zero)


def _sql_crosstab(row: str, where: str = "TRUE") -> str:
    return f"WITH {RAW3_SQL} SELECT {row}, {_sql_cells('count(*)', True)} FROM raw3 WHERE {where} GROUP BY 1"


def _sql_by_group(cells: dict[str, str], where: str = "TRUE") -> str:
    body = ", ".join(f"NULLIF(count(*) FILTER (WHERE {cond}), 0) AS \"{name}\"" for name, cond in cells.items())
    return f"WITH {RAW3_SQL} SELECT etnia, {body} FROM raw3 WHERE {where} GROUP BY etnia"


def _sql_share(condition: str, where: str = "TRUE") -> str:
    return labelled_share_sql(RAW3_SQL, "raw3", condition, where)


def _counts_by_group(df: DataFrame, rows: str) -> DataFrame:
    return crosstab(df, rows, S.GROUP, GROUPS).orderBy(rows)


@analysis
def raw3_income_stats(inp: SurveyInputs) -> DataFrame:
    """Maximum, minimum and rounded mean income per group."""
    stats = {"income_max": "max", "income_min": "min", "income_mean": "rounded_mean"}
    return group_stats(inp.raw3, S.INCOME, S.GROUP, stats).orderBy(S.GROUP)


RAW3_INCOME_STATS_SQL = (
    f"WITH {RAW3_SQL} SELECT etnia, max(ingreso_laboral) AS income_max, min(ingreso_laboral) AS income_min, "
    "round(avg(ingreso_laboral)) AS income_mean FROM raw3 GROUP BY etnia"
)


@analysis
def raw3_income_max_by_year(inp: SurveyInputs) -> DataFrame:
    """Highest income, survey year x group."""
    return pivot_aggregate(inp.raw3, S.YEAR, S.GROUP, GROUPS, S.INCOME, "max").orderBy(S.YEAR)


RAW3_INCOME_MAX_BY_YEAR_SQL = f"WITH {RAW3_SQL} SELECT anio, {_sql_cells('max(ingreso_laboral)')} FROM raw3 GROUP BY anio"


@analysis
def raw3_income_min_by_year(inp: SurveyInputs) -> DataFrame:
    """Lowest income, survey year x group."""
    return pivot_aggregate(inp.raw3, S.YEAR, S.GROUP, GROUPS, S.INCOME, "min").orderBy(S.YEAR)


RAW3_INCOME_MIN_BY_YEAR_SQL = f"WITH {RAW3_SQL} SELECT anio, {_sql_cells('min(ingreso_laboral)')} FROM raw3 GROUP BY anio"


@analysis
def raw3_income_mean_by_year(inp: SurveyInputs) -> DataFrame:
    """Rounded mean income, survey year x group."""
    return pivot_aggregate(inp.raw3, S.YEAR, S.GROUP, GROUPS, S.INCOME, "rounded_mean").orderBy(S.YEAR)


RAW3_INCOME_MEAN_BY_YEAR_SQL = (
    f"WITH {RAW3_SQL} SELECT anio, "
    + ", ".join(
        f"round(avg(ingreso_laboral) FILTER (WHERE etnia = '{label}')) AS {name}" for name, label in GROUPS.items()
    )
    + " FROM raw3 GROUP BY anio"
)


@analysis
def raw3_low_income_counts(inp: SurveyInputs) -> DataFrame:
    """Per group, rows whose low-income test is NULL, false or true."""
    df = inp.raw3.withColumn("low_income", _low())
    return crosstab(df, S.GROUP, "low_income", {"null": None, "false": False, "true": True}).orderBy(S.GROUP)


RAW3_LOW_INCOME_COUNTS_SQL = _sql_by_group(
    {"null": "ingreso_laboral IS NULL", "false": "ingreso_laboral >= 400", "true": "ingreso_laboral < 400"}
)


@analysis
def raw3_low_income_share(inp: SurveyInputs) -> DataFrame:
    """Percentage below the basic wage (NULL incomes in the denominator), labelled."""
    return labelled_share(inp.raw3, _low(), S.GROUP).orderBy(S.GROUP)


RAW3_LOW_INCOME_SHARE_SQL = _sql_share("ingreso_laboral < 400")


@analysis
def raw3_income_missing_counts(inp: SurveyInputs) -> DataFrame:
    """Per group, rows with (false) and without (true) a reported income."""
    df = inp.raw3.withColumn("income_is_null", F.col(S.INCOME).isNull())
    return crosstab(df, S.GROUP, "income_is_null", {"false": False, "true": True}).orderBy(S.GROUP)


RAW3_INCOME_MISSING_COUNTS_SQL = _sql_by_group(
    {"false": "ingreso_laboral IS NOT NULL", "true": "ingreso_laboral IS NULL"}
)


@analysis
def raw3_income_missing_share(inp: SurveyInputs) -> DataFrame:
    """Percentage with no reported income, labelled."""
    return labelled_share(inp.raw3, F.col(S.INCOME).isNull(), S.GROUP).orderBy(S.GROUP)


RAW3_INCOME_MISSING_SHARE_SQL = _sql_share("ingreso_laboral IS NULL")


@analysis
def raw3_occupation_counts(inp: SurveyInputs) -> DataFrame:
    """Occupation group x three ethnic groups."""
    return _counts_by_group(inp.raw3, S.OCCUPATION)


RAW3_OCCUPATION_COUNTS_SQL = _sql_crosstab("grupo_ocupacion")


@analysis
def raw3_sector_counts(inp: SurveyInputs) -> DataFrame:
    """Employment sector x three ethnic groups."""
    return _counts_by_group(inp.raw3, S.SECTOR)


RAW3_SECTOR_COUNTS_SQL = _sql_crosstab("sectorizacion")


@analysis
def raw3_education_counts(inp: SurveyInputs) -> DataFrame:
    """Education level x three ethnic groups."""
    return _counts_by_group(inp.raw3, S.EDUCATION)


RAW3_EDUCATION_COUNTS_SQL = _sql_crosstab("nivel_de_instruccion")


def _university():
    return F.col(S.EDUCATION) == S.UNIVERSITY_EDUCATION


@analysis
def raw3_university_low_income_counts(inp: SurveyInputs) -> DataFrame:
    """University-educated with known income: not-low (false) and low (true) per group."""
    df = inp.raw3.where(_university() & F.col(S.INCOME).isNotNull()).withColumn("low_income", _low())
    return crosstab(df, S.GROUP, "low_income", {"false": False, "true": True}).orderBy(S.GROUP)


RAW3_UNIVERSITY_LOW_INCOME_COUNTS_SQL = _sql_by_group(
    {"false": "ingreso_laboral >= 400", "true": "ingreso_laboral < 400"},
    "nivel_de_instruccion = '09 - Superior Universitario' AND ingreso_laboral IS NOT NULL",
)


@analysis
def raw3_university_low_income_share(inp: SurveyInputs) -> DataFrame:
    """Percentage with low income among university-educated persons, labelled."""
    return labelled_share(inp.raw3.where(_university()), _low(), S.GROUP).orderBy(S.GROUP)


RAW3_UNIVERSITY_LOW_INCOME_SHARE_SQL = _sql_share(
    "ingreso_laboral < 400", "nivel_de_instruccion = '09 - Superior Universitario'"
)


@analysis
def raw3_industry_wide(inp: SurveyInputs) -> DataFrame:
    """Groups as rows, one column per industry found in the data (NULL -> ``null``)."""
    return crosstab_discovered(inp.raw3, S.GROUP, S.INDUSTRY).orderBy(S.GROUP)


@analysis
def raw3_industry_informal(inp: SurveyInputs) -> DataFrame:
    """Industry x three groups in the informal sector."""
    return _counts_by_group(inp.raw3.where(F.col(S.SECTOR) == S.INFORMAL_SECTOR), S.INDUSTRY)


RAW3_INDUSTRY_INFORMAL_SQL = _sql_crosstab("rama_actividad", "sectorizacion = '2 - Sector Informal'")


@analysis
def raw3_industry_primary(inp: SurveyInputs) -> DataFrame:
    """Industry x three groups among primary-educated persons."""
    return _counts_by_group(inp.raw3.where(F.col(S.EDUCATION) == S.PRIMARY_EDUCATION), S.INDUSTRY)


RAW3_INDUSTRY_PRIMARY_SQL = _sql_crosstab("rama_actividad", "nivel_de_instruccion = '04 - Primaria'")


@analysis
def raw3_industry_secondary(inp: SurveyInputs) -> DataFrame:
    """Industry x three groups among secondary-educated persons."""
    return _counts_by_group(inp.raw3.where(F.col(S.EDUCATION) == S.SECONDARY_EDUCATION), S.INDUSTRY)


RAW3_INDUSTRY_SECONDARY_SQL = _sql_crosstab("rama_actividad", "nivel_de_instruccion = '06 - Secundaria'")


@analysis
def raw3_income_summary(inp: SurveyInputs) -> DataFrame:
    """Income summary with exact quartiles per group."""
    return summary(inp.raw3, S.INCOME, S.GROUP).orderBy(S.GROUP)


RAW3_INCOME_SUMMARY_SQL = summary_sql(RAW3_SQL, "raw3", "ingreso_laboral")


@analysis
def raw3_age_summary(inp: SurveyInputs) -> DataFrame:
    """Age summary with exact quartiles per group."""
    return summary(inp.raw3, S.AGE, S.GROUP).orderBy(S.GROUP)


RAW3_AGE_SUMMARY_SQL = summary_sql(RAW3_SQL, "raw3", "edad")


def _trimmed_sql(measure: str) -> str:
    return f"""WITH {RAW3_SQL},
vals AS (SELECT etnia, {measure} AS v FROM raw3 WHERE {measure} IS NOT NULL),
b AS (SELECT etnia AS b_etnia, avg(v) - 3 * stddev_samp(v) AS lo, avg(v) + 3 * stddev_samp(v) AS hi
      FROM vals GROUP BY etnia),
k AS (SELECT etnia, CASE WHEN v > lo AND v < hi THEN v END AS kv FROM vals JOIN b ON vals.etnia = b.b_etnia)
SELECT etnia, count(kv) AS n, avg(kv) AS mean, stddev_samp(kv) AS stddev, min(kv) AS "min", max(kv) AS "max"
FROM k GROUP BY etnia"""


@analysis
def raw3_income_trimmed(inp: SurveyInputs) -> DataFrame:
    """Income statistics after dropping values outside mean -/+ 3 deviations."""
    return trimmed_describe(inp.raw3, S.INCOME, S.GROUP, groups=LABELS).orderBy(S.GROUP)


RAW3_INCOME_TRIMMED_SQL = _trimmed_sql("ingreso_laboral")


@analysis
def raw3_age_trimmed(inp: SurveyInputs) -> DataFrame:
    """Age statistics after dropping ages outside mean -/+ 3 deviations."""
    return trimmed_describe(inp.raw3, S.AGE, S.GROUP, groups=LABELS).orderBy(S.GROUP)


RAW3_AGE_TRIMMED_SQL = _trimmed_sql("edad")

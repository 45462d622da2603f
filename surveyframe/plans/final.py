"""Analyses of the four largest ethnic groups over the enriched survey.

Input is ``geo4`` (persons with province and canton names, restricted to the
four largest groups) unless stated.  Cross-tables have one column per group
(``indigena``, ``montubio``, ``mestizo``, ``blanco``) holding row counts,
NULL when a cell is empty.  Each analysis has a DuckDB statement of the same
result (``*_SQL``) used by the test suite as an independent check.

Outlier analyses compute each group's bounds once, over all of its rows and
after the lookups are joined, then join them back to select rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.frequencies import frequency
from surveyframe.operators.outliers import sigma_bounds, upper_outliers
from surveyframe.operators.pivots import crosstab, pivot_aggregate
from surveyframe.operators.stats import group_stats, summary
from surveyframe.plans.inputs import GEO4_SQL, GEO_SQL, SurveyInputs, analysis
from surveyframe.plans.sql_text import group_cells

GROUPS = S.FOUR_GROUPS
LABELS = list(GROUPS.values())


def _sql_cells(agg: str, nullif_zero: bool = False) -> str:
    """DuckDB cells of a four-group cross-table: ``agg`` filtered per group."""
    return group_cells(GROUPS, agg, nullif_zero)


def _sql_crosstab(source_ctes: str, source: str, row_expr: str, row_name: str, where: str = "TRUE") -> str:
    return (
        f"WITH {source_ctes} SELECT {row_expr} AS {row_name}, {_sql_cells('count(*)', True)} "
        f"FROM {source} WHERE {where} GROUP BY 1"
    )


def _counts_by_group(df: DataFrame, rows: str) -> DataFrame:
    return crosstab(df, rows, S.GROUP, GROUPS).orderBy(rows)


# ---------------------------------------------------------------- sizes and incomes


@analysis
def group_sizes(inp: SurveyInputs) -> DataFrame:
    """Enriched rows per ethnic group (every stored spelling), largest first."""
    return frequency(inp.geo, S.GROUP).orderBy(F.desc("count"), S.GROUP)


GROUP_SIZES_SQL = f"WITH {GEO_SQL} SELECT etnia, count(*) AS count FROM geo GROUP BY etnia"


@analysis
def income_max(inp: SurveyInputs) -> DataFrame:
    """Highest monthly income per group (sentinel values count as numbers)."""
    return group_stats(inp.geo4, S.INCOME, S.GROUP, {"income_max": "max"}).orderBy(S.GROUP)


INCOME_MAX_SQL = f"WITH {GEO4_SQL} SELECT etnia, max(ingreso_laboral) AS income_max FROM geo4 GROUP BY etnia"


@analysis
def income_min(inp: SurveyInputs) -> DataFrame:
    """Lowest monthly income per group (zeros count)."""
    return group_stats(inp.geo4, S.INCOME, S.GROUP, {"income_min": "min"}).orderBy(S.GROUP)


INCOME_MIN_SQL = f"WITH {GEO4_SQL} SELECT etnia, min(ingreso_laboral) AS income_min FROM geo4 GROUP BY etnia"


@analysis
def income_mean(inp: SurveyInputs) -> DataFrame:
    """Mean monthly income per group, rounded half away from zero."""
    return group_stats(inp.geo4, S.INCOME, S.GROUP, {"income_mean": "rounded_mean"}).orderBy(S.GROUP)


INCOME_MEAN_SQL = f"WITH {GEO4_SQL} SELECT etnia, round(avg(ingreso_laboral)) AS income_mean FROM geo4 GROUP BY etnia"


@analysis
def income_max_by_year(inp: SurveyInputs) -> DataFrame:
    """Highest income, survey year x group."""
    return pivot_aggregate(inp.geo4, S.YEAR, S.GROUP, GROUPS, S.INCOME, "max").orderBy(S.YEAR)


INCOME_MAX_BY_YEAR_SQL = f"WITH {GEO4_SQL} SELECT anio, {_sql_cells('max(ingreso_laboral)')} FROM geo4 GROUP BY anio"


@analysis
def income_mean_by_year(inp: SurveyInputs) -> DataFrame:
    """Rounded mean income, survey year x group."""
    return pivot_aggregate(inp.geo4, S.YEAR, S.GROUP, GROUPS, S.INCOME, "rounded_mean").orderBy(S.YEAR)


INCOME_MEAN_BY_YEAR_SQL = (
    f"WITH {GEO4_SQL} SELECT anio, "
    + ", ".join(
        f"round(avg(ingreso_laboral) FILTER (WHERE etnia = '{label}')) AS {name}" for name, label in GROUPS.items()
    )
    + " FROM geo4 GROUP BY anio"
)


# ---------------------------------------------------------------- predicate cross-tables


@analysis
def income_missing_counts(inp: SurveyInputs) -> DataFrame:
    """Rows with and without a reported income, per group (zero is reported)."""
    df = inp.geo4.withColumn("income_is_null", F.col(S.INCOME).isNull())
    return crosstab(df, "income_is_null", S.GROUP, GROUPS)


INCOME_MISSING_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "ingreso_laboral IS NULL", "income_is_null")


def _low_income(df: DataFrame) -> DataFrame:
    return df.withColumn("low_income", F.col(S.INCOME) < S.BASIC_WAGE)


@analysis
def low_income_counts(inp: SurveyInputs) -> DataFrame:
    """Rows below (true), at or above (false) the basic wage, or unknown (NULL)."""
    return crosstab(_low_income(inp.geo4), "low_income", S.GROUP, GROUPS)


LOW_INCOME_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "ingreso_laboral < 400", "low_income")


@analysis
def university_low_income_counts(inp: SurveyInputs) -> DataFrame:
    """Low, not-low and unknown income among university-educated persons."""
    df = inp.geo4.where(F.col(S.EDUCATION) == S.UNIVERSITY_EDUCATION)
    return crosstab(_low_income(df), "low_income", S.GROUP, GROUPS)


UNIVERSITY_LOW_INCOME_COUNTS_SQL = _sql_crosstab(
    GEO4_SQL, "geo4", "ingreso_laboral < 400", "low_income", "nivel_de_instruccion = '09 - Superior Universitario'"
)


@analysis
def zero_income_by_sector(inp: SurveyInputs) -> DataFrame:
    """Persons reporting zero income, sector x group."""
    return _counts_by_group(inp.geo4.where(F.col(S.INCOME) == 0), S.SECTOR)


ZERO_INCOME_BY_SECTOR_SQL = _sql_crosstab(GEO4_SQL, "geo4", "sectorizacion", "sectorizacion", "ingreso_laboral = 0")


# ---------------------------------------------------------------- category cross-tables


@analysis
def occupation_counts(inp: SurveyInputs) -> DataFrame:
    """Occupation group x ethnic group."""
    return _counts_by_group(inp.geo4, S.OCCUPATION)


OCCUPATION_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "grupo_ocupacion", "grupo_ocupacion")


@analysis
def sector_counts(inp: SurveyInputs) -> DataFrame:
    """Employment sector x ethnic group."""
    return _counts_by_group(inp.geo4, S.SECTOR)


SECTOR_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "sectorizacion", "sectorizacion")


@analysis
def education_counts(inp: SurveyInputs) -> DataFrame:
    """Education level (as stored) x ethnic group."""
    return _counts_by_group(inp.geo4, S.EDUCATION)


EDUCATION_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "nivel_de_instruccion", "nivel_de_instruccion")


@analysis
def industry_counts(inp: SurveyInputs) -> DataFrame:
    """Industry x ethnic group."""
    return _counts_by_group(inp.geo4, S.INDUSTRY)


INDUSTRY_COUNTS_SQL = _sql_crosstab(GEO4_SQL, "geo4", "rama_actividad", "rama_actividad")


@analysis
def industry_informal(inp: SurveyInputs) -> DataFrame:
    """Industry x ethnic group in the informal sector."""
    return _counts_by_group(inp.geo4.where(F.col(S.SECTOR) == S.INFORMAL_SECTOR), S.INDUSTRY)


INDUSTRY_INFORMAL_SQL = _sql_crosstab(
    GEO4_SQL, "geo4", "rama_actividad", "rama_actividad", "sectorizacion = '2 - Sector Informal'"
)


@analysis
def industry_primary(inp: SurveyInputs) -> DataFrame:
    """Industry x ethnic group among primary-educated persons."""
    return _counts_by_group(inp.geo4.where(F.col(S.EDUCATION) == S.PRIMARY_EDUCATION), S.INDUSTRY)


INDUSTRY_PRIMARY_SQL = _sql_crosstab(
    GEO4_SQL, "geo4", "rama_actividad", "rama_actividad", "nivel_de_instruccion = '04 - Primaria'"
)


@analysis
def industry_secondary(inp: SurveyInputs) -> DataFrame:
    """Industry x ethnic group among secondary-educated persons."""
    return _counts_by_group(inp.geo4.where(F.col(S.EDUCATION) == S.SECONDARY_EDUCATION), S.INDUSTRY)


INDUSTRY_SECONDARY_SQL = _sql_crosstab(
    GEO4_SQL, "geo4", "rama_actividad", "rama_actividad", "nivel_de_instruccion = '06 - Secundaria'"
)


@analysis
def women_in_agriculture(inp: SurveyInputs) -> DataFrame:
    """Women working in agriculture, survey year x group."""
    df = inp.geo4.where((F.col(S.GENDER) == S.WOMAN) & (F.col(S.INDUSTRY) == S.AGRICULTURE))
    return _counts_by_group(df, S.YEAR)


WOMEN_IN_AGRICULTURE_SQL = _sql_crosstab(
    GEO4_SQL,
    "geo4",
    "anio",
    "anio",
    "genero = '2 - Mujer' AND rama_actividad = '01 - A. Agricultura, ganadería caza y silvicultura y pesca'",
)


# ---------------------------------------------------------------- summaries and outliers


def summary_sql(ctes: str, source: str, measure: str) -> str:
    """DuckDB summary with quartiles by their definition (smallest v reaching p*n)."""
    return f"""WITH {ctes},
vals AS (SELECT etnia, {measure} AS v FROM {source}),
counted AS (SELECT etnia, v, count(*) AS c FROM vals WHERE v IS NOT NULL GROUP BY etnia, v),
cum AS (SELECT etnia, v, sum(c) OVER (PARTITION BY etnia ORDER BY v) AS cum,
               sum(c) OVER (PARTITION BY etnia) AS n FROM counted),
q AS (SELECT etnia, min(v) FILTER (WHERE cum * 4 >= n) AS q1, min(v) FILTER (WHERE cum * 2 >= n) AS median,
             min(v) FILTER (WHERE cum * 4 >= 3 * n) AS q3 FROM cum GROUP BY etnia),
m AS (SELECT etnia, count(v) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS vmin, max(v) AS vmax
      FROM vals GROUP BY etnia)
SELECT m.etnia, m.n, m.mean, m.stddev, m.vmin AS "min", q.q1, q.median, q.q3, m.vmax AS "max"
FROM m LEFT JOIN q ON m.etnia IS NOT DISTINCT FROM q.etnia"""


def _bounds_sql(ctes: str, source: str, measure: str) -> str:
    return f"""WITH {ctes},
b AS (SELECT etnia, avg({measure}) AS mean, stddev_samp({measure}) AS stddev FROM {source} GROUP BY etnia)
SELECT etnia, mean, stddev, mean - 3 * stddev AS lower, mean + 3 * stddev AS upper FROM b"""


def outliers_sql(measure: str) -> str:
    """DuckDB CTEs ``geo``, ``geo4``, ``bounds`` and ``outliers`` for ``measure``."""
    return f"""{GEO4_SQL},
bounds AS (SELECT etnia AS b_etnia, avg({measure}) + 3 * stddev_samp({measure}) AS upper FROM geo4 GROUP BY etnia),
outliers AS (SELECT geo4.* FROM geo4 JOIN bounds ON geo4.etnia = bounds.b_etnia WHERE {measure} > upper)"""


@analysis
def income_summary(inp: SurveyInputs) -> DataFrame:
    """n, mean, stddev, min, exact quartiles and max of income per group."""
    return summary(inp.geo4, S.INCOME, S.GROUP).orderBy(S.GROUP)


INCOME_SUMMARY_SQL = summary_sql(GEO4_SQL, "geo4", "ingreso_laboral")


@analysis
def income_bounds(inp: SurveyInputs) -> DataFrame:
    """Mean, sample deviation and mean -/+ 3 deviations of income per group."""
    return sigma_bounds(inp.geo4, S.INCOME, S.GROUP).orderBy(S.GROUP)


INCOME_BOUNDS_SQL = _bounds_sql(GEO4_SQL, "geo4", "ingreso_laboral")


def income_outlier_rows(inp: SurveyInputs) -> DataFrame:
    return upper_outliers(inp.geo4, S.INCOME, S.GROUP, groups=LABELS)


@analysis
def income_outliers(inp: SurveyInputs) -> DataFrame:
    """Whole enriched rows above their group's upper income bound."""
    return income_outlier_rows(inp)


INCOME_OUTLIERS_SQL = f"WITH {outliers_sql('ingreso_laboral')} SELECT * FROM outliers"


@analysis
def income_outliers_min(inp: SurveyInputs) -> DataFrame:
    """Smallest outlying income per group: where 'unusually high' starts."""
    return group_stats(income_outlier_rows(inp), S.INCOME, S.GROUP, {"min_income": "min"}).orderBy(S.GROUP)


INCOME_OUTLIERS_MIN_SQL = (
    f"WITH {outliers_sql('ingreso_laboral')} SELECT etnia, min(ingreso_laboral) AS min_income "
    "FROM outliers GROUP BY etnia"
)


@analysis
def income_outliers_by_occupation(inp: SurveyInputs) -> DataFrame:
    """High-income outliers, occupation x group."""
    return _counts_by_group(income_outlier_rows(inp), S.OCCUPATION)


INCOME_OUTLIERS_BY_OCCUPATION_SQL = _sql_crosstab(
    outliers_sql("ingreso_laboral"), "outliers", "grupo_ocupacion", "grupo_ocupacion"
)


@analysis
def income_outliers_by_education(inp: SurveyInputs) -> DataFrame:
    """High-income outliers, education x group."""
    return _counts_by_group(income_outlier_rows(inp), S.EDUCATION)


INCOME_OUTLIERS_BY_EDUCATION_SQL = _sql_crosstab(
    outliers_sql("ingreso_laboral"), "outliers", "nivel_de_instruccion", "nivel_de_instruccion"
)


@analysis
def income_outliers_by_province(inp: SurveyInputs) -> DataFrame:
    """In which provinces each group's unusually high earners live."""
    return _counts_by_group(income_outlier_rows(inp), S.PROVINCE_NAME)


INCOME_OUTLIERS_BY_PROVINCE_SQL = _sql_crosstab(
    outliers_sql("ingreso_laboral"), "outliers", "nomProvincia", "nomProvincia"
)


@analysis
def age_summary(inp: SurveyInputs) -> DataFrame:
    """n, mean, stddev, min, exact quartiles and max of age per group."""
    return summary(inp.geo4, S.AGE, S.GROUP).orderBy(S.GROUP)


AGE_SUMMARY_SQL = summary_sql(GEO4_SQL, "geo4", "edad")


@analysis
def age_bounds(inp: SurveyInputs) -> DataFrame:
    """Mean, sample deviation and mean -/+ 3 deviations of age per group."""
    return sigma_bounds(inp.geo4, S.AGE, S.GROUP).orderBy(S.GROUP)


AGE_BOUNDS_SQL = _bounds_sql(GEO4_SQL, "geo4", "edad")


def age_outlier_rows(inp: SurveyInputs) -> DataFrame:
    return upper_outliers(inp.geo4, S.AGE, S.GROUP, groups=LABELS)


@analysis
def age_outliers(inp: SurveyInputs) -> DataFrame:
    """Whole enriched rows above their group's upper age bound."""
    return age_outlier_rows(inp)


AGE_OUTLIERS_SQL = f"WITH {outliers_sql('edad')} SELECT * FROM outliers"


@analysis
def age_outliers_min(inp: SurveyInputs) -> DataFrame:
    """Smallest outlying age per group."""
    return group_stats(age_outlier_rows(inp), S.AGE, S.GROUP, {"min_age": "min"}).orderBy(S.GROUP)


AGE_OUTLIERS_MIN_SQL = f"WITH {outliers_sql('edad')} SELECT etnia, min(edad) AS min_age FROM outliers GROUP BY etnia"


@analysis
def age_outliers_income(inp: SurveyInputs) -> DataFrame:
    """Unrounded mean income of each group's age outliers."""
    return group_stats(age_outlier_rows(inp), S.INCOME, S.GROUP, {"mean_income": "mean"}).orderBy(S.GROUP)


AGE_OUTLIERS_INCOME_SQL = (
    f"WITH {outliers_sql('edad')} SELECT etnia, avg(ingreso_laboral) AS mean_income FROM outliers GROUP BY etnia"
)


@analysis
def age_outliers_by_education(inp: SurveyInputs) -> DataFrame:
    """Age outliers, education x group."""
    return _counts_by_group(age_outlier_rows(inp), S.EDUCATION)


AGE_OUTLIERS_BY_EDUCATION_SQL = _sql_crosstab(
    outliers_sql("edad"), "outliers", "nivel_de_instruccion", "nivel_de_instruccion"
)

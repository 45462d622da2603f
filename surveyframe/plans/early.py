"""Per-group analyses of the eight ethnic groups, no lookups joined.

Input is ``raw8`` (persons whose group is exactly one of the eight labels).
Every result is one grouped plan over all eight groups, and rankings carry
their group and rank on every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.frequencies import labelled_share, share, top_k
from surveyframe.operators.stats import group_stats
from surveyframe.plans.inputs import RAW8_SQL, SurveyInputs, analysis
from surveyframe.plans.sql_text import labelled_share_sql


def _low():
    """Income strictly below the basic wage (NULL for a NULL income)."""
    return F.col(S.INCOME) < S.BASIC_WAGE


def _university():
    return F.col(S.EDUCATION) == S.UNIVERSITY_EDUCATION


def _ranking(df: DataFrame, category: str, k: int) -> DataFrame:
    return top_k(df, category, k, S.GROUP).orderBy(S.GROUP, "rank")


def _sql_ranking(category: str, k: int, where: str = "TRUE") -> str:
    return f"""WITH {RAW8_SQL},
c AS (SELECT etnia, {category}, count(*) AS count FROM raw8 WHERE {where} GROUP BY etnia, {category}),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY etnia ORDER BY count DESC, {category} ASC NULLS FIRST)
                     AS INTEGER) AS rank FROM c)
SELECT etnia, {category}, count, rank FROM r WHERE rank <= {k}"""


def _sql_share(condition: str, where: str = "TRUE", label: bool = True) -> str:
    return labelled_share_sql(RAW8_SQL, "raw8", condition, where, label)


@analysis
def raw8_income_mean(inp: SurveyInputs) -> DataFrame:
    """Unrounded mean income per group."""
    return group_stats(inp.raw8, S.INCOME, S.GROUP, {"income_mean": "mean"}).orderBy(S.GROUP)


RAW8_INCOME_MEAN_SQL = f"WITH {RAW8_SQL} SELECT etnia, avg(ingreso_laboral) AS income_mean FROM raw8 GROUP BY etnia"


@analysis
def raw8_income_range(inp: SurveyInputs) -> DataFrame:
    """Maximum and minimum income per group."""
    stats = {"income_max": "max", "income_min": "min"}
    return group_stats(inp.raw8, S.INCOME, S.GROUP, stats).orderBy(S.GROUP)


RAW8_INCOME_RANGE_SQL = (
    f"WITH {RAW8_SQL} SELECT etnia, max(ingreso_laboral) AS income_max, min(ingreso_laboral) AS income_min "
    "FROM raw8 GROUP BY etnia"
)


@analysis
def raw8_low_income_share(inp: SurveyInputs) -> DataFrame:
    """Percentage below the basic wage, NULL incomes in the denominator, labelled."""
    return labelled_share(inp.raw8, _low(), S.GROUP).orderBy(S.GROUP)


RAW8_LOW_INCOME_SHARE_SQL = _sql_share("ingreso_laboral < 400")


@analysis
def raw8_income_missing_share(inp: SurveyInputs) -> DataFrame:
    """Percentage with no reported income, labelled."""
    return labelled_share(inp.raw8, F.col(S.INCOME).isNull(), S.GROUP).orderBy(S.GROUP)


RAW8_INCOME_MISSING_SHARE_SQL = _sql_share("ingreso_laboral IS NULL")


@analysis
def raw8_university_low_income_share(inp: SurveyInputs) -> DataFrame:
    """Unformatted percentage with low income among university-educated persons."""
    return share(inp.raw8.where(_university()), _low(), S.GROUP).orderBy(S.GROUP)


RAW8_UNIVERSITY_LOW_INCOME_SHARE_SQL = _sql_share(
    "ingreso_laboral < 400", "nivel_de_instruccion = '09 - Superior Universitario'", label=False
)


@analysis
def raw8_top_occupations(inp: SurveyInputs) -> DataFrame:
    """The five most frequent occupation groups of each group."""
    return _ranking(inp.raw8, S.OCCUPATION, 5)


RAW8_TOP_OCCUPATIONS_SQL = _sql_ranking("grupo_ocupacion", 5)


@analysis
def raw8_sector_ranking(inp: SurveyInputs) -> DataFrame:
    """Every sector ranked by frequency within each group (up to 20 ranks)."""
    return _ranking(inp.raw8, S.SECTOR, 20)


RAW8_SECTOR_RANKING_SQL = _sql_ranking("sectorizacion", 20)


@analysis
def raw8_top_education(inp: SurveyInputs) -> DataFrame:
    """The five most frequent education levels of each group."""
    return _ranking(inp.raw8, S.EDUCATION, 5)


RAW8_TOP_EDUCATION_SQL = _sql_ranking("nivel_de_instruccion", 5)


@analysis
def raw8_top_industries(inp: SurveyInputs) -> DataFrame:
    """The five most frequent industries of each group."""
    return _ranking(inp.raw8, S.INDUSTRY, 5)


RAW8_TOP_INDUSTRIES_SQL = _sql_ranking("rama_actividad", 5)


@analysis
def raw8_top_industries_informal(inp: SurveyInputs) -> DataFrame:
    """The eight most frequent industries in the informal sector, per group."""
    return _ranking(inp.raw8.where(F.col(S.SECTOR) == S.INFORMAL_SECTOR), S.INDUSTRY, 8)


RAW8_TOP_INDUSTRIES_INFORMAL_SQL = _sql_ranking("rama_actividad", 8, "sectorizacion = '2 - Sector Informal'")


@analysis
def raw8_top_industries_primary(inp: SurveyInputs) -> DataFrame:
    """The eight most frequent industries among primary-educated persons, per group."""
    return _ranking(inp.raw8.where(F.col(S.EDUCATION) == S.PRIMARY_EDUCATION), S.INDUSTRY, 8)


RAW8_TOP_INDUSTRIES_PRIMARY_SQL = _sql_ranking("rama_actividad", 8, "nivel_de_instruccion = '04 - Primaria'")


@analysis
def raw8_top_industries_secondary(inp: SurveyInputs) -> DataFrame:
    """The eight most frequent industries among secondary-educated persons, per group."""
    return _ranking(inp.raw8.where(F.col(S.EDUCATION) == S.SECONDARY_EDUCATION), S.INDUSTRY, 8)


RAW8_TOP_INDUSTRIES_SECONDARY_SQL = _sql_ranking("rama_actividad", 8, "nivel_de_instruccion = '06 - Secundaria'")

"""One query per operator, over the survey tables.

Each function shows a single operator on its own, applied to whole tables
(persons unless stated), so it can be read, run and checked in isolation.
The study analyses in ``final``, ``middle`` and ``early`` compose the same
operators.  Queries run over every group as stored, NULL and spelling
variants included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.functions.numbers import round_half_up
from surveyframe.operators.frequencies import frequency, labelled_share, share, top_k
from surveyframe.operators.outliers import sigma_bounds, trim, trimmed_describe, upper_outliers
from surveyframe.operators.pivots import crosstab, crosstab_discovered, pivot_aggregate
from surveyframe.operators.prepare import cohort, where_all
from surveyframe.operators.stats import describe, group_stats, summary
from surveyframe.plans.final import summary_sql
from surveyframe.plans.inputs import GEO_SQL, SurveyInputs, analysis
from surveyframe.plans.sql_text import group_cells

EIGHT = {label: label for label in S.ETHNIC_GROUPS}
EIGHT_SQL_CELLS = group_cells(EIGHT, "count(*)", nullif_zero=True, quoted=True)


def _low() -> Column:
    return F.col(S.INCOME) < S.BASIC_WAGE


# ---------------------------------------------------------------- scans and views


@analysis
def temp_view(inp: SurveyInputs) -> DataFrame:
    """Persons published as the view ``persons_view`` and read back through SQL."""
    inp.persons.createOrReplaceTempView("persons_view")
    return inp.spark.table("persons_view")


TEMP_VIEW_SQL = "SELECT * FROM persons"


# ---------------------------------------------------------------- projections and filters


@analysis
def select_columns(inp: SurveyInputs) -> DataFrame:
    """Group, income and age of every person."""
    return inp.persons.select(S.GROUP, S.INCOME, S.AGE)


SELECT_COLUMNS_SQL = "SELECT etnia, ingreso_laboral, edad FROM persons"


@analysis
def drop_columns(inp: SurveyInputs) -> DataFrame:
    """Persons without their province and canton codes."""
    return inp.persons.drop(S.PROVINCE_CODE, S.CANTON_CODE)


DROP_COLUMNS_SQL = "SELECT * EXCLUDE (provincia, canton) FROM persons"


@analysis
def alias_columns(inp: SurveyInputs) -> DataFrame:
    """Highest income per group under a display name with spaces and accents."""
    return inp.persons.groupBy(F.col(S.GROUP).alias("Etnia")).agg(F.max(S.INCOME).alias("Ingreso Laboral Máximo"))


ALIAS_COLUMNS_SQL = 'SELECT etnia AS "Etnia", max(ingreso_laboral) AS "Ingreso Laboral Máximo" FROM persons GROUP BY etnia'


@analysis
def filter_equals(inp: SurveyInputs) -> DataFrame:
    """Persons whose group is exactly '6 - Mestizo'."""
    return inp.persons.where(F.col(S.GROUP) == "6 - Mestizo")


FILTER_EQUALS_SQL = "SELECT * FROM persons WHERE etnia = '6 - Mestizo'"


@analysis
def filter_any_of(inp: SurveyInputs) -> DataFrame:
    """Persons of the four studied groups."""
    return cohort(inp.persons, S.GROUP, list(S.FOUR_GROUPS.values()))


FILTER_ANY_OF_SQL = (
    "SELECT * FROM persons WHERE etnia IN ('1 - Indígena', '5 - Montubio', '6 - Mestizo', '7 - Blanco')"
)


@analysis
def filter_all_of(inp: SurveyInputs) -> DataFrame:
    """Women working in agriculture."""
    return where_all(inp.persons, F.col(S.GENDER) == S.WOMAN, F.col(S.INDUSTRY) == S.AGRICULTURE)


FILTER_ALL_OF_SQL = (
    "SELECT * FROM persons WHERE genero = '2 - Mujer' "
    "AND rama_actividad = '01 - A. Agricultura, ganadería caza y silvicultura y pesca'"
)


@analysis
def filter_threshold(inp: SurveyInputs) -> DataFrame:
    """Persons earning strictly below the basic wage (NULL incomes excluded)."""
    return inp.persons.where(_low())


FILTER_THRESHOLD_SQL = "SELECT * FROM persons WHERE ingreso_laboral < 400"


@analysis
def filter_missing(inp: SurveyInputs) -> DataFrame:
    """Persons with no reported income."""
    return inp.persons.where(F.col(S.INCOME).isNull())


FILTER_MISSING_SQL = "SELECT * FROM persons WHERE ingreso_laboral IS NULL"


@analysis
def filter_open_range(inp: SurveyInputs) -> DataFrame:
    """Persons earning more than nothing but less than the basic wage (both ends open)."""
    income = F.col(S.INCOME)
    return inp.persons.where((income > 0) & (income < S.BASIC_WAGE))


FILTER_OPEN_RANGE_SQL = "SELECT * FROM persons WHERE ingreso_laboral > 0 AND ingreso_laboral < 400"


# ---------------------------------------------------------------- joins


@analysis
def join_using(inp: SurveyInputs) -> DataFrame:
    """Persons joined to provinces on their shared code; the code appears once, first."""
    return inp.persons.join(inp.provinces, S.PROVINCE_CODE, "inner")


JOIN_USING_SQL = (
    "SELECT p.provincia, "
    + ", ".join(f"p.{c}" for c in S.PERSON_COLUMNS if c != "provincia")
    + ", pr.nomProvincia, pr.region FROM persons p JOIN provinces pr ON p.provincia = pr.provincia"
)


@analysis
def join_on_keys(inp: SurveyInputs) -> DataFrame:
    """Persons joined to cantons on canton = codigoCanton; both keys kept."""
    cantons = inp.cantons.select(
        S.CANTON_LOOKUP_CODE, "nomCanton", F.col(S.PROVINCE_CODE).alias("provinciaCanton")
    )
    return inp.persons.join(cantons, inp.persons[S.CANTON_CODE] == cantons[S.CANTON_LOOKUP_CODE], "inner")


JOIN_ON_KEYS_SQL = (
    "SELECT p.*, c.codigoCanton, c.nomCanton, c.provincia AS provinciaCanton "
    "FROM persons p JOIN cantons c ON p.canton = c.codigoCanton"
)


@analysis
def enrich_lookups(inp: SurveyInputs) -> DataFrame:
    """Persons with province and canton names in place of their codes."""
    return inp.geo


ENRICH_LOOKUPS_SQL = f"WITH {GEO_SQL} SELECT * FROM geo"


# ---------------------------------------------------------------- aggregations


@analysis
def row_count(inp: SurveyInputs) -> DataFrame:
    """Number of person rows, rows with NULLs included."""
    return inp.persons.agg(F.count(F.lit(1)).alias("n_rows"))


ROW_COUNT_SQL = "SELECT count(*) AS n_rows FROM persons"


@analysis
def global_stats(inp: SurveyInputs) -> DataFrame:
    """Mean, maximum and minimum income over all persons."""
    income = F.col(S.INCOME)
    return inp.persons.agg(
        F.avg(income).alias("income_mean"), F.max(income).alias("income_max"), F.min(income).alias("income_min")
    )


GLOBAL_STATS_SQL = (
    "SELECT avg(ingreso_laboral) AS income_mean, max(ingreso_laboral) AS income_max, "
    "min(ingreso_laboral) AS income_min FROM persons"
)


@analysis
def frequency_query(inp: SurveyInputs) -> DataFrame:
    """Rows per sector (NULL is a category)."""
    return frequency(inp.persons, S.SECTOR)


FREQUENCY_QUERY_SQL = "SELECT sectorizacion, count(*) AS count FROM persons GROUP BY sectorizacion"


@analysis
def group_extremes(inp: SurveyInputs) -> DataFrame:
    """Highest and lowest income per group."""
    return group_stats(inp.persons, S.INCOME, S.GROUP, {"income_max": "max", "income_min": "min"})


GROUP_EXTREMES_SQL = (
    "SELECT etnia, max(ingreso_laboral) AS income_max, min(ingreso_laboral) AS income_min FROM persons GROUP BY etnia"
)


@analysis
def group_mean(inp: SurveyInputs) -> DataFrame:
    """Mean income per group, unrounded and rounded half up."""
    return group_stats(inp.persons, S.INCOME, S.GROUP, {"income_mean": "mean", "income_mean_rounded": "rounded_mean"})


GROUP_MEAN_SQL = (
    "SELECT etnia, avg(ingreso_laboral) AS income_mean, round(avg(ingreso_laboral)) AS income_mean_rounded "
    "FROM persons GROUP BY etnia"
)


@analysis
def group_stddev(inp: SurveyInputs) -> DataFrame:
    """Mean and sample standard deviation of income per group."""
    return group_stats(inp.persons, S.INCOME, S.GROUP, {"mean": "mean", "stddev": "stddev"})


GROUP_STDDEV_SQL = (
    "SELECT etnia, avg(ingreso_laboral) AS mean, stddev_samp(ingreso_laboral) AS stddev FROM persons GROUP BY etnia"
)


@analysis
def group_count_distinct(inp: SurveyInputs) -> DataFrame:
    """Distinct groups present in each province of the enriched survey."""
    return group_stats(inp.geo, S.GROUP, S.PROVINCE_NAME, {"n_groups": "distinct"})


GROUP_COUNT_DISTINCT_SQL = f"WITH {GEO_SQL} SELECT nomProvincia, count(DISTINCT etnia) AS n_groups FROM geo GROUP BY nomProvincia"


@analysis
def group_summary(inp: SurveyInputs) -> DataFrame:
    """Income summary with exact quartiles for every group as stored."""
    return summary(inp.persons, S.INCOME, S.GROUP)


GROUP_SUMMARY_SQL = summary_sql("p AS (SELECT * FROM persons)", "p", "ingreso_laboral")


@analysis
def group_describe(inp: SurveyInputs) -> DataFrame:
    """Count, mean, deviation and extremes of age per group."""
    return describe(inp.persons, S.AGE, S.GROUP)


GROUP_DESCRIBE_SQL = (
    'SELECT etnia, count(edad) AS n, avg(edad) AS mean, stddev_samp(edad) AS stddev, min(edad) AS "min", '
    'max(edad) AS "max" FROM persons GROUP BY etnia'
)


@analysis
def share_below(inp: SurveyInputs) -> DataFrame:
    """Percentage of each group below the basic wage (NULL incomes in the denominator)."""
    return share(inp.persons, _low(), S.GROUP)


SHARE_BELOW_SQL = (
    "SELECT etnia, CAST(count(*) FILTER (WHERE ingreso_laboral < 400) AS DOUBLE) * 100 / count(*) AS pct "
    "FROM persons GROUP BY etnia"
)


@analysis
def share_missing(inp: SurveyInputs) -> DataFrame:
    """Percentage of each group with no reported income."""
    return share(inp.persons, F.col(S.INCOME).isNull(), S.GROUP)


SHARE_MISSING_SQL = (
    "SELECT etnia, CAST(count(*) FILTER (WHERE ingreso_laboral IS NULL) AS DOUBLE) * 100 / count(*) AS pct "
    "FROM persons GROUP BY etnia"
)


@analysis
def share_conditional(inp: SurveyInputs) -> DataFrame:
    """Percentage below the basic wage among each group's university-educated persons."""
    university = F.col(S.EDUCATION) == S.UNIVERSITY_EDUCATION
    return share(inp.persons, _low(), S.GROUP, given=university)


SHARE_CONDITIONAL_SQL = (
    "SELECT etnia, CAST(count(*) FILTER (WHERE ingreso_laboral < 400 "
    "AND nivel_de_instruccion = '09 - Superior Universitario') AS DOUBLE) "
    "* 100 / NULLIF(count(*) FILTER (WHERE nivel_de_instruccion = '09 - Superior Universitario'), 0) AS pct "
    "FROM persons GROUP BY etnia"
)


# ---------------------------------------------------------------- cross-tables


@analysis
def crosstab_count(inp: SurveyInputs) -> DataFrame:
    """Occupation x the eight groups, one column per group label."""
    return crosstab(inp.persons, S.OCCUPATION, S.GROUP, EIGHT)


CROSSTAB_COUNT_SQL = f"SELECT grupo_ocupacion, {EIGHT_SQL_CELLS} FROM persons GROUP BY grupo_ocupacion"


@analysis
def crosstab_filtered(inp: SurveyInputs) -> DataFrame:
    """Industry x the eight groups in the informal sector."""
    return crosstab(inp.persons.where(F.col(S.SECTOR) == S.INFORMAL_SECTOR), S.INDUSTRY, S.GROUP, EIGHT)


CROSSTAB_FILTERED_SQL = (
    f"SELECT rama_actividad, {EIGHT_SQL_CELLS} FROM persons "
    "WHERE sectorizacion = '2 - Sector Informal' GROUP BY rama_actividad"
)


@analysis
def pivot_extremes(inp: SurveyInputs) -> DataFrame:
    """Lowest income, year x the eight groups."""
    return pivot_aggregate(inp.persons, S.YEAR, S.GROUP, EIGHT, S.INCOME, "min")


PIVOT_EXTREMES_SQL = "SELECT anio, " + ", ".join(
    f"min(ingreso_laboral) FILTER (WHERE etnia = '{g}') AS \"{g}\"" for g in S.ETHNIC_GROUPS
) + " FROM persons GROUP BY anio"


@analysis
def pivot_mean(inp: SurveyInputs) -> DataFrame:
    """Rounded mean income, year x the eight groups."""
    return pivot_aggregate(inp.persons, S.YEAR, S.GROUP, EIGHT, S.INCOME, "rounded_mean")


PIVOT_MEAN_SQL = "SELECT anio, " + ", ".join(
    f"round(avg(ingreso_laboral) FILTER (WHERE etnia = '{g}')) AS \"{g}\"" for g in S.ETHNIC_GROUPS
) + " FROM persons GROUP BY anio"


@analysis
def crosstab_predicate_rows(inp: SurveyInputs) -> DataFrame:
    """Low income (NULL, false, true) as rows x the eight groups."""
    return crosstab(inp.persons.withColumn("low_income", _low()), "low_income", S.GROUP, EIGHT)


CROSSTAB_PREDICATE_ROWS_SQL = f"SELECT ingreso_laboral < 400 AS low_income, {EIGHT_SQL_CELLS} FROM persons GROUP BY 1"


@analysis
def crosstab_predicate_columns(inp: SurveyInputs) -> DataFrame:
    """Every group as stored x low income as columns ``null``, ``false``, ``true``."""
    df = inp.persons.withColumn("low_income", _low())
    return crosstab(df, S.GROUP, "low_income", {"null": None, "false": False, "true": True})


CROSSTAB_PREDICATE_COLUMNS_SQL = (
    'SELECT etnia, NULLIF(count(*) FILTER (WHERE ingreso_laboral IS NULL), 0) AS "null", '
    'NULLIF(count(*) FILTER (WHERE ingreso_laboral >= 400), 0) AS "false", '
    'NULLIF(count(*) FILTER (WHERE ingreso_laboral < 400), 0) AS "true" FROM persons GROUP BY etnia'
)


@analysis
def crosstab_discovered_query(inp: SurveyInputs) -> DataFrame:
    """Every group as stored x one column per sector found in the data."""
    return crosstab_discovered(inp.persons, S.GROUP, S.SECTOR)


# ---------------------------------------------------------------- outliers


def _outlier_sql(select: str) -> str:
    return f"""WITH b AS (SELECT etnia AS b_etnia, avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lower,
                       avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS upper
                FROM persons GROUP BY etnia),
j AS (SELECT persons.*, lower, upper FROM persons JOIN b ON persons.etnia IS NOT DISTINCT FROM b.b_etnia)
{select}"""


@analysis
def sigma_bounds_query(inp: SurveyInputs) -> DataFrame:
    """Three-sigma income bounds of every group as stored (NULL group included)."""
    return sigma_bounds(inp.persons, S.INCOME, S.GROUP)


SIGMA_BOUNDS_QUERY_SQL = (
    "SELECT etnia, avg(ingreso_laboral) AS mean, stddev_samp(ingreso_laboral) AS stddev, "
    "avg(ingreso_laboral) - 3 * stddev_samp(ingreso_laboral) AS lower, "
    "avg(ingreso_laboral) + 3 * stddev_samp(ingreso_laboral) AS upper FROM persons GROUP BY etnia"
)


@analysis
def outliers_upper(inp: SurveyInputs) -> DataFrame:
    """Whole person rows above their own group's upper income bound."""
    return upper_outliers(inp.persons, S.INCOME, S.GROUP)


OUTLIERS_UPPER_SQL = _outlier_sql(
    f"SELECT {', '.join(S.PERSON_COLUMNS)} FROM j WHERE ingreso_laboral > upper"
)


@analysis
def outliers_trim(inp: SurveyInputs) -> DataFrame:
    """Whole person rows strictly inside their group's income bounds."""
    return trim(inp.persons, S.INCOME, S.GROUP)


OUTLIERS_TRIM_SQL = _outlier_sql(
    f"SELECT {', '.join(S.PERSON_COLUMNS)} FROM j WHERE ingreso_laboral > lower AND ingreso_laboral < upper"
)


@analysis
def trimmed_describe_query(inp: SurveyInputs) -> DataFrame:
    """Income statistics per group after two-sided three-sigma trimming."""
    return trimmed_describe(inp.persons, S.INCOME, S.GROUP)


TRIMMED_DESCRIBE_QUERY_SQL = _outlier_sql(
    "SELECT etnia, count(kv) AS n, avg(kv) AS mean, stddev_samp(kv) AS stddev, min(kv) AS \"min\", "
    "max(kv) AS \"max\" FROM (SELECT etnia, CASE WHEN ingreso_laboral > lower AND ingreso_laboral < upper "
    "THEN ingreso_laboral END AS kv FROM j WHERE ingreso_laboral IS NOT NULL) GROUP BY etnia"
)


@analysis
def outlier_stats(inp: SurveyInputs) -> DataFrame:
    """Per group, the smallest outlying income and the outliers' mean age."""
    outliers = upper_outliers(inp.persons, S.INCOME, S.GROUP)
    return outliers.groupBy(S.GROUP).agg(F.min(S.INCOME).alias("min_income"), F.avg(S.AGE).alias("mean_age"))


OUTLIER_STATS_SQL = _outlier_sql(
    "SELECT etnia, min(ingreso_laboral) AS min_income, avg(edad) AS mean_age FROM j "
    "WHERE ingreso_laboral > upper GROUP BY etnia"
)


@analysis
def outlier_crosstab(inp: SurveyInputs) -> DataFrame:
    """High-income outliers, sector x the eight groups."""
    return crosstab(upper_outliers(inp.persons, S.INCOME, S.GROUP), S.SECTOR, S.GROUP, EIGHT)


OUTLIER_CROSSTAB_SQL = _outlier_sql(
    f"SELECT sectorizacion, {EIGHT_SQL_CELLS} FROM j WHERE ingreso_laboral > upper GROUP BY sectorizacion"
)


# ---------------------------------------------------------------- sorts and rankings


@analysis
def sort_by_key(inp: SurveyInputs) -> DataFrame:
    """Rows per education level, by level (NULL first)."""
    return frequency(inp.persons, S.EDUCATION).orderBy(F.col(S.EDUCATION).asc_nulls_first())


SORT_BY_KEY_SQL = "SELECT nivel_de_instruccion, count(*) AS count FROM persons GROUP BY 1 ORDER BY 1 NULLS FIRST"


@analysis
def sort_by_count(inp: SurveyInputs) -> DataFrame:
    """Rows per group as stored, most frequent first (ties by group text)."""
    return frequency(inp.persons, S.GROUP).orderBy(F.desc("count"), F.col(S.GROUP).asc_nulls_first())


SORT_BY_COUNT_SQL = "SELECT etnia, count(*) AS count FROM persons GROUP BY 1 ORDER BY 2 DESC, 1 NULLS FIRST"


@analysis
def top_k_per_group(inp: SurveyInputs) -> DataFrame:
    """The three most frequent occupations of every group as stored."""
    return top_k(inp.persons, S.OCCUPATION, 3, S.GROUP)


TOP_K_PER_GROUP_SQL = """WITH c AS (SELECT etnia, grupo_ocupacion, count(*) AS count FROM persons GROUP BY 1, 2),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY etnia ORDER BY count DESC, grupo_ocupacion ASC NULLS FIRST)
                     AS INTEGER) AS rank FROM c)
SELECT * FROM r WHERE rank <= 3"""


# ---------------------------------------------------------------- scalar functions


@analysis
def round_half_up_query(inp: SurveyInputs) -> DataFrame:
    """Mean age per group rounded half away from zero to whole years."""
    return inp.persons.groupBy(S.GROUP).agg(round_half_up(F.avg(S.AGE)).alias("mean_age"))


ROUND_HALF_UP_QUERY_SQL = "SELECT etnia, round(avg(edad)) AS mean_age FROM persons GROUP BY etnia"


@analysis
def scaled_measure(inp: SurveyInputs) -> DataFrame:
    """Mean annual income (monthly x 12, widened before multiplying) per province."""
    annual = F.col(S.INCOME).cast("long") * 12
    return inp.geo.groupBy(S.PROVINCE_NAME).agg(F.avg(annual).alias("mean_annual_income"))


SCALED_MEASURE_SQL = (
    f"WITH {GEO_SQL} SELECT nomProvincia, avg(CAST(ingreso_laboral AS BIGINT) * 12) AS mean_annual_income "
    "FROM geo GROUP BY nomProvincia"
)


@analysis
def percent_label_query(inp: SurveyInputs) -> DataFrame:
    """Percentage of each gender with zero income, printed with two decimals and the gender."""
    known = inp.persons.where(F.col(S.GENDER).isNotNull())
    return labelled_share(known, F.col(S.INCOME) == 0, S.GENDER)


PERCENT_LABEL_QUERY_SQL = """WITH s AS (
  SELECT genero, CAST(count(*) FILTER (WHERE ingreso_laboral = 0) AS DOUBLE) * 100 / count(*) AS pct
  FROM persons WHERE genero IS NOT NULL GROUP BY genero)
SELECT genero, pct, printf('%.2f%% %s', CAST(CAST(pct AS VARCHAR) AS DECIMAL(18, 2)), genero) AS label FROM s"""


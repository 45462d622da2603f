"""Analyses that extend the study for very large survey files.

* ``income_quartiles_approx``            -- quartiles from a mergeable sketch.
* ``distinct_persons_by_province_approx`` -- distinct ids per province from HyperLogLog++.
* ``weighted_population_by_group``       -- population estimates with the sampling weight.
* ``province_group_income_cube``         -- every province x group subtotal in one job.
* ``income_outlier_profile_long``        -- all outlier profiles from one pass, long format.
* ``group_income_shares_by_year``        -- low, zero and missing income shares per year.
* ``income_iterative_trim``              -- trimming repeated until stable.
* ``weighted_low_income_share_by_group`` -- low-income share of the sample and of the population.
* ``income_gap_by_education``            -- each group's mean income against its education level's.
* ``household_income_by_group``          -- household income per member, by group.
* ``high_earner_combinations``           -- combinations of traits common among high-income outliers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.functions.numbers import percent
from surveyframe.operators.combinations import common_combinations
from surveyframe.operators.outliers import iterative_trim, sigma_bounds
from surveyframe.operators.stats import approx_quartiles
from surveyframe.plans.final import outliers_sql, income_outlier_rows
from surveyframe.plans.inputs import GEO4_SQL, GEO_SQL, RAW8_SQL, SurveyInputs, analysis
from surveyframe.plans.loading import write_table
from surveyframe.session import work_dir

# Relative standard error of the distinct-id sketch: 1% keeps every
# province's estimate well inside 5% of the exact count.
DISTINCT_IDS_RSD = 0.01

# The dimensions profiled for high-income outliers, in report order.
OUTLIER_PROFILE_DIMENSIONS = [S.OCCUPATION, S.EDUCATION, S.PROVINCE_NAME, S.SECTOR, S.INDUSTRY]

# The traits whose combinations are compared between high earners and everyone, and the
# part of a group's high earners that must share a combination for it to be listed.
TRAITS = [S.GENDER, S.AREA, S.EDUCATION, S.OCCUPATION, S.SECTOR, S.INDUSTRY, S.PROVINCE_NAME]
LEAST_PERCENT = 5


@analysis
def income_quartiles_approx(inp: SurveyInputs) -> DataFrame:
    """Approximate income quartiles per group (rank error at most n / 10000)."""
    return approx_quartiles(inp.geo4, S.INCOME, S.GROUP, accuracy=10000).orderBy(S.GROUP)


@analysis
def distinct_persons_by_province_approx(inp: SurveyInputs) -> DataFrame:
    """Rows (exact) and approximate distinct person ids per province."""
    return inp.geo.groupBy(S.PROVINCE_NAME).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.approx_count_distinct("id", rsd=DISTINCT_IDS_RSD).alias("approx_ids"),
    ).orderBy(S.PROVINCE_NAME)


@analysis
def weighted_population_by_group(inp: SurveyInputs) -> DataFrame:
    """Per year and group: rows, weighted population and weighted mean income."""
    weight, income = F.col(S.WEIGHT), F.col(S.INCOME)
    weighted_income = F.try_divide(F.sum(weight * income), F.sum(F.when(income.isNotNull(), weight)))
    return inp.geo.groupBy(S.YEAR, S.GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(weight).alias("population"),
        weighted_income.alias("weighted_income"),
    ).orderBy(S.YEAR, S.GROUP)


WEIGHTED_POPULATION_BY_GROUP_SQL = f"""WITH {GEO_SQL}
SELECT anio, etnia, count(*) AS n_rows, sum(factor_expansion) AS population,
       sum(factor_expansion * ingreso_laboral)
         / sum(CASE WHEN ingreso_laboral IS NOT NULL THEN factor_expansion END) AS weighted_income
FROM geo GROUP BY anio, etnia"""


@analysis
def province_group_income_cube(inp: SurveyInputs) -> DataFrame:
    """Rows and mean income for every province x group, each alone, and the total.

    Persons are summed up per province and group first; only these few rows are
    expanded into the four grouping sets.  ``level`` tells the grouping set
    apart from a real NULL group.
    """
    income = F.col(S.INCOME)
    cells = inp.geo.groupBy(S.PROVINCE_NAME, S.GROUP).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(income).alias("n_income"),
        F.sum(income.cast("long")).alias("total"),
    )
    cube = cells.cube(S.PROVINCE_NAME, S.GROUP).agg(
        F.sum("n_rows").alias("n_rows"),
        F.try_divide(F.sum("total").cast("double"), F.sum("n_income").cast("double")).alias("mean_income"),
        F.grouping_id().alias("_gid"),
    )
    level = (
        F.when(F.col("_gid") == 0, "both")
        .when(F.col("_gid") == 1, "province")
        .when(F.col("_gid") == 2, "group")
        .otherwise("total")
    )
    return cube.select(level.alias("level"), S.PROVINCE_NAME, S.GROUP, "n_rows", "mean_income")


PROVINCE_GROUP_INCOME_CUBE_SQL = f"""WITH {GEO_SQL}
SELECT CASE GROUPING(nomProvincia, etnia) WHEN 0 THEN 'both' WHEN 1 THEN 'province' WHEN 2 THEN 'group'
            ELSE 'total' END AS level,
       nomProvincia, etnia, count(*) AS n_rows, avg(ingreso_laboral) AS mean_income
FROM geo GROUP BY CUBE (nomProvincia, etnia)"""


@analysis
def income_outlier_profile_long(inp: SurveyInputs) -> DataFrame:
    """Outlier counts per (dimension, category, group) for five dimensions, one pass.

    Each outlier row is unpivoted into one (dimension, category) pair per
    dimension and all pairs are counted in a single aggregation.
    """
    outliers = income_outlier_rows(inp)
    pairs = F.explode(
        F.array(
            *[
                F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("category"))
                for d in OUTLIER_PROFILE_DIMENSIONS
            ]
        )
    ).alias("pair")
    long = outliers.select(S.GROUP, pairs).select("pair.dimension", "pair.category", S.GROUP)
    return long.groupBy("dimension", "category", S.GROUP).agg(F.count(F.lit(1)).alias("n_rows")).orderBy(
        "dimension", "category", S.GROUP
    )


INCOME_OUTLIER_PROFILE_LONG_SQL = f"WITH {outliers_sql('ingreso_laboral')} " + " UNION ALL ".join(
    f"SELECT '{d}' AS dimension, {d} AS category, etnia, count(*) AS n_rows FROM outliers GROUP BY {d}, etnia"
    for d in OUTLIER_PROFILE_DIMENSIONS
)


@analysis
def group_income_shares_by_year(inp: SurveyInputs) -> DataFrame:
    """Per year and group: rows and shares of low, zero and missing income."""
    income = F.col(S.INCOME)
    n = F.count(F.lit(1))
    return inp.raw8.groupBy(S.YEAR, S.GROUP).agg(
        n.alias("n_rows"),
        percent(F.count_if(income < S.BASIC_WAGE), n).alias("pct_low"),
        percent(F.count_if(income == 0), n).alias("pct_zero"),
        percent(F.count_if(income.isNull()), n).alias("pct_missing"),
    ).orderBy(S.YEAR, S.GROUP)


GROUP_INCOME_SHARES_BY_YEAR_SQL = f"""WITH {RAW8_SQL}
SELECT anio, etnia, count(*) AS n_rows,
       CAST(count(*) FILTER (WHERE ingreso_laboral < 400) AS DOUBLE) * 100 / count(*) AS pct_low,
       CAST(count(*) FILTER (WHERE ingreso_laboral = 0) AS DOUBLE) * 100 / count(*) AS pct_zero,
       CAST(count(*) FILTER (WHERE ingreso_laboral IS NULL) AS DOUBLE) * 100 / count(*) AS pct_missing
FROM raw8 GROUP BY anio, etnia"""


@analysis
def income_iterative_trim(inp: SurveyInputs) -> DataFrame:
    """Two-sided 3-sigma income trimming per group, repeated until stable."""
    return iterative_trim(inp.geo4, S.INCOME, S.GROUP).orderBy(S.GROUP)


@analysis
def weighted_low_income_share_by_group(inp: SurveyInputs) -> DataFrame:
    """Per group, share below the basic wage among reported incomes: sample and population.

    ``pct_low`` counts persons; ``pct_low_weighted`` weighs each person by the
    sampling weight, estimating the share of the population the group stands for.
    """
    income, weight = F.col(S.INCOME), F.col(S.WEIGHT)
    reported = inp.raw8.where(income.isNotNull())
    low = income < S.BASIC_WAGE
    return reported.groupBy(S.GROUP).agg(
        F.count(F.lit(1)).alias("n_reported"),
        percent(F.count_if(low), F.count(F.lit(1))).alias("pct_low"),
        percent(F.sum(F.when(low, weight).otherwise(weight * 0)), F.sum(weight)).alias("pct_low_weighted"),
    ).orderBy(S.GROUP)


WEIGHTED_LOW_INCOME_SHARE_BY_GROUP_SQL = f"""WITH {RAW8_SQL}
SELECT etnia, count(*) AS n_reported,
       CAST(count(*) FILTER (WHERE ingreso_laboral < 400) AS DOUBLE) * 100 / count(*) AS pct_low,
       sum(CASE WHEN ingreso_laboral < 400 THEN factor_expansion ELSE 0 * factor_expansion END) * 100
         / sum(factor_expansion) AS pct_low_weighted
FROM raw8 WHERE ingreso_laboral IS NOT NULL GROUP BY etnia"""


@analysis
def income_gap_by_education(inp: SurveyInputs) -> DataFrame:
    """Each group's mean income against all four groups' mean at the same education level.

    ``gap_pct`` is how far (in %) a group's mean lies above (+) or below (-)
    the mean of its education level.  Level totals come from a window over
    the aggregated (education, group) rows, never over raw rows.
    """
    income = F.col(S.INCOME)
    cells = inp.geo4.groupBy(S.EDUCATION, S.GROUP).agg(
        F.count(income).alias("n"), F.sum(income.cast("long")).alias("total")
    )
    level = Window.partitionBy(S.EDUCATION)
    mean = F.try_divide(F.col("total").cast("double"), F.col("n").cast("double"))
    level_mean = F.try_divide(F.sum("total").over(level).cast("double"), F.sum("n").over(level).cast("double"))
    out = cells.select(
        S.EDUCATION, S.GROUP, "n", mean.alias("mean_income"), level_mean.alias("education_mean")
    )
    gap = (F.try_divide(F.col("mean_income"), F.col("education_mean")) - 1) * 100
    return out.withColumn("gap_pct", gap).orderBy(S.EDUCATION, S.GROUP)


INCOME_GAP_BY_EDUCATION_SQL = f"""WITH {GEO4_SQL},
cells AS (SELECT nivel_de_instruccion, etnia, count(ingreso_laboral) AS n, sum(ingreso_laboral) AS total
          FROM geo4 GROUP BY nivel_de_instruccion, etnia),
means AS (SELECT nivel_de_instruccion, etnia, n, CAST(total AS DOUBLE) / n AS mean_income,
                 CAST(sum(total) OVER (PARTITION BY nivel_de_instruccion) AS DOUBLE)
                   / sum(n) OVER (PARTITION BY nivel_de_instruccion) AS education_mean
          FROM cells)
SELECT *, (mean_income / education_mean - 1) * 100 AS gap_pct FROM means"""


@analysis
def household_income_by_group(inp: SurveyInputs) -> DataFrame:
    """Household income per member, averaged over the persons of each group.

    A household is all persons (distinct ids) whose ids agree in all but the last
    two digits, so it has at most a hundred members.  A person's income is the mean
    of its distinct reported values (NULL and the not-reported code are none); who
    reports none adds nothing but counts as a member, and households without any
    reported income are left out.  A person counts in each group its rows name.
    """
    income = F.when(F.col(S.INCOME) != S.NOT_REPORTED_INCOME, F.col(S.INCOME)).alias("income")
    group = F.when(F.col(S.GROUP).isin(S.ETHNIC_GROUPS), F.col(S.GROUP)).alias(S.GROUP)
    facts = inp.persons.where(F.col("id").isNotNull()).select("id", income, group).distinct()
    people = facts.groupBy("id").agg(
        F.expr("avg(DISTINCT income)").alias("income"), F.collect_set(S.GROUP).alias("groups")
    )
    household = Window.partitionBy("household")
    members = people.withColumn("household", F.col("id") - F.col("id") % 100).select(
        "household",
        "groups",
        (F.sum("income").over(household) / F.count(F.lit(1)).over(household)).alias("per_member"),
    )
    return (
        members.where(F.col("per_member").isNotNull())
        .select("household", "per_member", F.explode("groups").alias(S.GROUP))
        .groupBy(S.GROUP)
        .agg(
            F.count(F.lit(1)).alias("n_persons"),
            F.count_distinct("household").alias("n_households"),
            F.avg("per_member").alias("income_per_member"),
        )
        .orderBy(S.GROUP)
    )


HOUSEHOLD_INCOME_BY_GROUP_SQL = f"""WITH {RAW8_SQL},
people AS (SELECT id, CAST(id AS HUGEINT) // 100 AS household,
                  avg(DISTINCT CASE WHEN ingreso_laboral <> 999999 THEN ingreso_laboral END) AS income
           FROM persons WHERE id IS NOT NULL GROUP BY id),
homes AS (SELECT household, sum(income) / count(*) AS per_member FROM people GROUP BY household
          HAVING count(income) > 0),
named AS (SELECT DISTINCT id, etnia FROM raw8)
SELECT etnia, count(*) AS n_persons, count(DISTINCT household) AS n_households, avg(per_member) AS income_per_member
FROM named JOIN people USING (id) JOIN homes USING (household) GROUP BY etnia"""


@analysis
def high_earner_combinations(inp: SurveyInputs) -> DataFrame:
    """Combinations of two or more traits that many of a group's unusually high earners share.

    High earners lie above their group's mean + 3 deviations of reported incomes.  ``lift``
    is how much more common the combination is among them than among all earners of the
    group.  Traits outside a combination are NULL.
    """
    income = F.col(S.INCOME)
    earners = inp.geo4.where(income.isNotNull() & (income != S.NOT_REPORTED_INCOME)).select(S.GROUP, *TRAITS, S.INCOME)
    # One row for each of the four groups.
    upper = F.broadcast(sigma_bounds(earners, S.INCOME, S.GROUP).select(S.GROUP, "upper"))
    cells = earners.join(upper, S.GROUP).groupBy(S.GROUP, *TRAITS).agg(
        F.count_if(income > F.col("upper")).alias("n_outliers"), F.count(F.lit(1)).alias("n_rows")
    )
    cells = write_table(inp.spark, cells, work_dir(inp.spark, "trait_cells"))
    return common_combinations(cells, S.GROUP, TRAITS, "n_outliers", "n_rows", LEAST_PERCENT)


_UNUSED = " + ".join(f"GROUPING({t})" for t in TRAITS)
HIGH_EARNER_COMBINATIONS_SQL = f"""WITH {GEO4_SQL},
base AS (SELECT *, ingreso_laboral > avg(ingreso_laboral) OVER g + 3 * stddev_samp(ingreso_laboral) OVER g AS high
         FROM geo4 WHERE ingreso_laboral <> 999999 WINDOW g AS (PARTITION BY etnia)),
totals AS (SELECT etnia, count(*) FILTER (WHERE high) AS outliers, count(*) AS everyone FROM base GROUP BY etnia),
sets AS (SELECT etnia, {", ".join(TRAITS)}, count(*) FILTER (WHERE high) AS n_outliers, count(*) AS n_rows
         FROM base GROUP BY etnia, CUBE ({", ".join(TRAITS)})
         HAVING {_UNUSED} <= {len(TRAITS) - 2} AND {_UNUSED} = {" + ".join(f"CAST({t} IS NULL AS INT)" for t in TRAITS)})
SELECT sets.*, (n_outliers / outliers) / (n_rows / everyone) AS lift
FROM sets JOIN totals USING (etnia) WHERE n_outliers > 0 AND 100 * n_outliers >= {LEAST_PERCENT} * outliers"""

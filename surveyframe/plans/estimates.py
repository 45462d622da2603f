"""Estimates that tell real differences between groups from artefacts of the sample.

* ``income_mean_precision``        -- weighted mean income with its sampling error.
* ``income_inequality_by_year``    -- Gini and Theil measures within and between groups.
* ``income_nonresponse_adjustment`` -- respondents reweighted to stand for everyone surveyed.
* ``adjusted_income_gap``          -- income gaps between persons alike in other respects.
* ``canton_group_income_estimates`` -- mean incomes in places with few or no persons surveyed.
* ``labour_market_indicators``     -- the labour force and its shares in work, with all totals.

Rows are summed up per household, per distinct income or per combination of codes
first; everything after works on those sums.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.functions.numbers import percent
from surveyframe.operators.regression import least_squares, pair_sums
from surveyframe.operators.small_areas import small_area_means
from surveyframe.operators.stats import cumulative_counts, null_safe_join, value_counts
from surveyframe.operators.weights import calibrate, factor_column
from surveyframe.plans.inputs import RAW8_SQL, SurveyInputs, analysis
from surveyframe.plans.loading import write_table
from surveyframe.session import work_dir

# Half width of a 95% confidence interval, in standard errors.
NORMAL_95 = 1.96

MESTIZO = S.FOUR_GROUPS["mestizo"]

# Columns whose category totals the respondents' weights must meet.
MARGINS = [S.GROUP, S.YEAR, S.GENDER, S.AREA, S.PROVINCE_CODE, "education"]

# What the compared persons are alike in, besides age.
CONTROLS = [S.YEAR, S.PROVINCE_NAME, S.AREA, S.GENDER, S.EDUCATION, S.OCCUPATION, S.SECTOR]


def reported(income: str = S.INCOME) -> Column:
    """True where an income was reported."""
    return F.col(income).isNotNull() & (F.col(income) != S.NOT_REPORTED_INCOME)


@analysis
def income_mean_precision(inp: SurveyInputs) -> DataFrame:
    """Weighted mean income per year and group with its standard error and 95% interval.

    Members of a household are interviewed together, so households are the sampling
    units: ids that agree in all but the last two digits.  A row without an id is a
    household of its own.
    """
    weight, cell = F.col(S.WEIGHT), [S.YEAR, S.GROUP]
    homes = (
        inp.raw8.where(reported() & (weight > 0))
        .groupBy(
            *cell,
            (F.col("id") - F.col("id") % 100).alias("home"),
            F.when(F.col("id").isNull(), F.monotonically_increasing_id()).alias("lone_row"),
        )
        .agg(F.count(F.lit(1)).alias("n"), F.sum(weight).alias("w"), F.sum(weight * F.col(S.INCOME)).alias("wy"))
    )
    means = homes.groupBy(*cell).agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_households"),
        F.sum("w").alias("total"),
        (F.sum("wy") / F.sum("w")).alias("mean_income"),
    )
    error = (F.col("wy") - F.col("mean_income") * F.col("w")) / F.col("total")
    spread = null_safe_join(homes.select(*cell, "w", "wy"), means, cell).groupBy(*cell).agg(
        *[F.first(c).alias(c) for c in ("n_rows", "n_households", "mean_income")], F.sum(error * error).alias("squares")
    )
    m = F.col("n_households")
    out = spread.withColumn("std_error", F.when(m > 1, F.sqrt(F.col("squares") * F.try_divide(m, m - 1))))
    return out.select(
        *cell, "n_rows", "n_households", "mean_income", "std_error",
        (F.col("mean_income") - NORMAL_95 * F.col("std_error")).alias("lower"),
        (F.col("mean_income") + NORMAL_95 * F.col("std_error")).alias("upper"),
    ).orderBy(*cell)


INCOME_MEAN_PRECISION_SQL = f"""WITH {RAW8_SQL},
r AS (SELECT *, coalesce(CAST(CAST(id AS HUGEINT) // 100 AS VARCHAR), 'row ' || row_number() OVER ()) AS home
      FROM raw8 WHERE ingreso_laboral IS NOT NULL AND ingreso_laboral <> 999999 AND factor_expansion > 0),
cells AS (SELECT anio, etnia, count(*) AS n_rows, count(DISTINCT home) AS m, sum(factor_expansion) AS w,
                 sum(factor_expansion * ingreso_laboral) / sum(factor_expansion) AS mean_income
          FROM r GROUP BY anio, etnia),
homes AS (SELECT c.anio, c.etnia, sum(r.factor_expansion * (r.ingreso_laboral - c.mean_income)) / any_value(c.w) AS e
          FROM r JOIN cells c ON c.etnia = r.etnia AND c.anio IS NOT DISTINCT FROM r.anio
          GROUP BY c.anio, c.etnia, r.home),
errors AS (SELECT anio, etnia, sqrt(count(*) / nullif(count(*) - 1, 0) * sum(e * e)) AS std_error
           FROM homes GROUP BY anio, etnia)
SELECT c.anio, c.etnia, n_rows, m AS n_households, mean_income, std_error,
       mean_income - 1.96 * std_error AS lower, mean_income + 1.96 * std_error AS upper
FROM cells c JOIN errors e ON e.etnia = c.etnia AND e.anio IS NOT DISTINCT FROM c.anio"""


@analysis
def income_inequality_by_year(inp: SurveyInputs) -> DataFrame:
    """Gini and Theil measure per year and group, and per year over all groups (group NULL).

    ``between_share`` is the part of a year's Theil measure that differences between the
    groups' means explain.  Incomes are counted per distinct value; the running counts of
    the sorted values give the Gini measure without comparing persons with each other.
    """
    cell = [S.YEAR, S.GROUP]
    counts = value_counts(inp.raw8.where(reported() & (F.col(S.INCOME) >= 0)), S.INCOME, cell)
    both = F.explode(F.array(F.col(S.GROUP), F.lit(None).cast("string"))).alias(S.GROUP)
    values = counts.select(S.YEAR, both, S.INCOME, "cnt").groupBy(*cell, S.INCOME).agg(F.sum("cnt").alias("cnt"))
    ranked = cumulative_counts(values, S.INCOME, cell)
    income, cnt, n, mean = F.col(S.INCOME), F.col("cnt"), F.col("n"), F.col("mean")
    # A value below the middle of its group enters with a minus, one above it with a plus.
    above_less_below = (2 * F.col("cum") - cnt - n).cast("decimal(20,0)")
    ratio = F.try_divide(income.cast("double"), mean)
    measures = ranked.groupBy(*cell).agg(
        F.first("n").alias("n"),
        F.first("mean").alias("mean_income"),
        F.sum((income.cast("long") * cnt).cast("decimal(18,0)") * above_less_below).cast("double").alias("gaps"),
        F.sum(F.when(income > 0, cnt * ratio * F.ln(ratio)).otherwise(0.0)).alias("theil"),
        (F.min(income) == F.max(income)).alias("equal"),
    )
    some = F.col("mean_income") > 0
    total = F.col("n") * F.col("mean_income")
    out = measures.select(
        *cell, "n", "mean_income", "equal",
        F.when(some, F.try_divide("gaps", F.col("n") * total)).alias("gini"),
        F.when(some, F.col("theil") / F.col("n")).alias("theil"),
    )
    within = F.sum(F.when(F.col(S.GROUP).isNotNull(), total * F.col("theil"))).over(Window.partitionBy(S.YEAR))
    between = F.when(F.col(S.GROUP).isNull() & ~F.col("equal"), 1 - F.try_divide(within, total * F.col("theil")))
    return out.withColumn("between_share", between).drop("equal").orderBy(*cell)


INCOME_INEQUALITY_BY_YEAR_SQL = f"""WITH {RAW8_SQL},
r AS (SELECT anio, etnia, CAST(ingreso_laboral AS DOUBLE) AS x FROM raw8
      WHERE ingreso_laboral >= 0 AND ingreso_laboral <> 999999),
both_ways AS (SELECT * FROM r UNION ALL SELECT anio, NULL, x FROM r),
ranked AS (SELECT *, row_number() OVER (PARTITION BY anio, etnia ORDER BY x) AS i,
                  count(*) OVER (PARTITION BY anio, etnia) AS n, avg(x) OVER (PARTITION BY anio, etnia) AS m FROM both_ways),
cells AS (SELECT anio, etnia, count(*) AS n, avg(x) AS mean_income,
                 CASE WHEN max(m) > 0 THEN sum((2 * i - n - 1) * x) / (max(n) * sum(x)) END AS gini,
                 CASE WHEN max(m) > 0 THEN avg(CASE WHEN x > 0 THEN x / m * ln(x / m) ELSE 0 END) END AS theil,
                 min(x) = max(x) AS equal
          FROM ranked GROUP BY anio, etnia),
within_groups AS (SELECT anio, sum(n * mean_income * theil) AS t FROM cells WHERE etnia IS NOT NULL GROUP BY anio)
SELECT c.anio, c.etnia, c.n, c.mean_income, c.gini, c.theil,
       CASE WHEN c.etnia IS NULL AND NOT c.equal THEN 1 - w.t / (c.n * c.mean_income * c.theil) END AS between_share
FROM cells c JOIN within_groups w ON w.anio IS NOT DISTINCT FROM c.anio"""


@analysis
def income_nonresponse_adjustment(inp: SurveyInputs) -> DataFrame:
    """Mean income per group before and after reweighting who reports an income.

    The new weights of the respondents sum to the surveyed persons' weights for every
    value of every margin; they are written as a table beside the person columns.  Rows
    with a missing margin, or with a value that no respondent has, are left out.  Fails
    with a ValueError if no positive weights meet all margins.
    """
    spark, folder, weight = inp.spark, work_dir(inp.spark, "nonresponse"), F.col(S.WEIGHT)
    margins = [f"margin_{m}" for m in MARGINS]
    rows = inp.raw8.where(weight > 0).withColumn("education", F.substring(S.EDUCATION, 1, 2))
    rows = rows.select(*S.PERSON_COLUMNS, *[F.col(m).cast("string").alias(name) for m, name in zip(MARGINS, margins)])
    rows = rows.where(reduce(and_, [F.col(m).isNotNull() for m in margins]))
    counted = rows.groupBy(*margins).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(reported()).alias("n_respondents"),
        F.sum(weight).alias("everyone"),
        F.sum(F.when(reported(), weight).otherwise(0.0)).alias("respondents"),
    )
    cells = write_table(spark, counted, f"{folder}/cells")
    answered: dict[str, list[str]] = {m: [] for m in margins}
    for r in pair_sums(cells, margins, {"n": F.col("n_respondents")}).where("size(pair) = 1 AND n > 0").collect():
        answered[margins[r.pair[0]]].append(r[margins[r.pair[0]]])
    represented = reduce(and_, [F.col(m).isin(values) for m, values in answered.items()])
    cells = cells.where(represented)
    logs = calibrate(cells, margins, "respondents", "everyone")
    factor = factor_column(margins, logs) if logs else F.lit(1.0)
    respondents = rows.where(reported() & represented).withColumn("new_weight", weight * factor).drop(*margins)
    respondents = write_table(spark, respondents, f"{folder}/respondents")

    def mean(by: str) -> Column:
        return F.sum(F.col(by) * F.col(S.INCOME)) / F.sum(by)

    means = respondents.groupBy(S.GROUP).agg(mean(S.WEIGHT).alias("mean_before"), mean("new_weight").alias("mean_after"))
    sizes = cells.groupBy(F.col(margins[0]).alias(S.GROUP)).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_respondents").alias("n_respondents")
    )
    return sizes.join(means, S.GROUP).orderBy(S.GROUP)


@analysis
def adjusted_income_gap(inp: SurveyInputs) -> DataFrame:
    """Each group's income gap to the largest group, as it is and between persons alike.

    The adjusted gap is the group's coefficient in a least-squares fit of income on group,
    age, age squared and the controls.  It and its standard error are NULL where the data
    do not determine it.
    """
    factors = [*CONTROLS, S.GROUP]
    complete = reduce(and_, [F.col(c).isNotNull() for c in [*factors, S.AGE]])
    whole = {name: F.col(c).cast("decimal(38,0)") for name, c in (("a", S.AGE), ("y", S.INCOME))}
    a, y = whole["a"], whole["y"]
    one = F.lit(1).cast("long")
    measures = {"n": one, "a": a, "aa": a * a, "aaa": a * a * a, "aaaa": a * a * a * a}
    measures |= {"y": y, "ay": a * y, "aay": a * a * y, "yy": y * y}
    sums = pair_sums(inp.geo4.where(reported() & complete), factors, measures).collect()
    everyone = next((r for r in sums if not r.pair), None)
    singles = {(r.pair[0], r[factors[r.pair[0]]]): r for r in sums if len(r.pair) == 1}
    schema = f"{S.GROUP} string, n_rows long, raw_gap double, adjusted_gap double, std_error double"
    if not singles:
        return inp.spark.createDataFrame([], schema)
    last = len(factors) - 1
    groups = {key: r for key, r in singles.items() if key[0] == last}
    largest = groups.pop((last, MESTIZO), None)
    # Regressors in order: constant, age, its square, all control values, the groups; then the response.
    values = [key for key in singles if key[0] != last] + list(groups)
    place = {key: i + 3 for i, key in enumerate(values)}
    size = len(values) + 4
    products = [[0] * size for _ in range(size)]

    def put(i: int, j: int, value: object) -> None:
        products[i][j] = products[j][i] = int(value)

    e = everyone
    for i, row in enumerate([(e.n, e.a, e.aa, e.y), (e.a, e.aa, e.aaa, e.ay), (e.aa, e.aaa, e.aaaa, e.aay)]):
        for j, value in zip((0, 1, 2, size - 1), row):
            put(i, j, value)
    put(size - 1, size - 1, e.yy)
    for key, i in place.items():
        r = singles[key]
        for j, value in zip((0, 1, 2, i, size - 1), (r.n, r.a, r.aa, r.n, r.y)):
            put(i, j, value)
    for r in sums:
        pair = [(i, r[factors[i]]) for i in r.pair]
        if len(pair) == 2 and pair[0] in place and pair[1] in place:
            put(place[pair[0]], place[pair[1]], r.n)
    fitted = least_squares(products, len(groups), e.n)
    found = [
        (key[1], r.n, float(r.y) / r.n - float(largest.y) / largest.n if largest else None, *coefficient)
        for (key, r), coefficient in zip(groups.items(), fitted)
    ]
    return inp.spark.createDataFrame(sorted(found), schema)


@analysis
def canton_group_income_estimates(inp: SurveyInputs) -> DataFrame:
    """Mean income of each of the four groups in every listed canton, leaning on its other cantons.

    ``direct_mean`` is the mean of the persons surveyed there, NULL if there are none.
    ``estimate`` lies between it and the group's common mean, closer to the latter the
    fewer persons there are; it is NULL if a group's incomes within cantons do not vary.
    """
    groups = list(S.FOUR_GROUPS.values())
    cantons = inp.cantons.select(F.col(S.CANTON_LOOKUP_CODE).alias(S.CANTON_CODE)).distinct()
    rows = inp.persons.where(F.col(S.GROUP).isin(groups) & reported())
    means = small_area_means(rows, S.INCOME, S.GROUP, S.CANTON_CODE, cantons, groups)
    return means.select(
        S.GROUP, S.CANTON_CODE, F.col("n").alias("n_income"), F.col("mean").alias("direct_mean"), "estimate"
    ).orderBy(S.GROUP, S.CANTON_CODE)


# Leading digit of the employment status for each published share of the labour force.
WORK_STATUS = {"pct_adequate": ["1"], "pct_underemployed": ["2", "3"], "pct_unemployed": ["7", "8"]}


@analysis
def labour_market_indicators(inp: SurveyInputs) -> DataFrame:
    """Labour force and its shares by work status, per year, province and group, with all totals.

    A NULL province or group means all of them together.  Persons are summed up per year,
    province and group first; the totals are taken from these few sums.
    """
    weight, status = F.col(S.WEIGHT), F.substring(S.ACTIVITY, 1, 1)
    rows = inp.raw8.where(F.col(S.YEAR).isNotNull() & F.col(S.ACTIVITY).isNotNull() & (weight > 0))
    keys = [S.YEAR, S.PROVINCE_NAME, S.GROUP]
    cells = rows.join(inp.provinces.select(S.PROVINCE_CODE, S.PROVINCE_NAME), S.PROVINCE_CODE).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(weight).alias("labour_force"),
        *[F.sum(F.when(status.isin(codes), weight).otherwise(0.0)).alias(name) for name, codes in WORK_STATUS.items()],
    )
    year, province, group = (F.col(k) for k in keys)
    force = F.sum("labour_force")
    totals = cells.groupingSets([[year, province, group], [year, province], [year, group], [year]], *keys).agg(
        F.sum("n_rows").alias("n_rows"), force.alias("labour_force"), *[percent(F.sum(n), force).alias(n) for n in WORK_STATUS]
    )
    return totals.orderBy(*keys)


LABOUR_MARKET_INDICATORS_SQL = f"""WITH {RAW8_SQL},
r AS (SELECT raw8.*, nomProvincia, left(condicion_actividad, 1) AS status FROM raw8 JOIN provinces USING (provincia)
      WHERE anio IS NOT NULL AND condicion_actividad IS NOT NULL AND factor_expansion > 0)
SELECT anio, nomProvincia, etnia, count(*) AS n_rows, sum(factor_expansion) AS labour_force,
       100 * coalesce(sum(factor_expansion) FILTER (WHERE status = '1'), 0) / sum(factor_expansion) AS pct_adequate,
       100 * coalesce(sum(factor_expansion) FILTER (WHERE status IN ('2', '3')), 0) / sum(factor_expansion) AS pct_underemployed,
       100 * coalesce(sum(factor_expansion) FILTER (WHERE status IN ('7', '8')), 0) / sum(factor_expansion) AS pct_unemployed
FROM r GROUP BY anio, CUBE (nomProvincia, etnia)"""

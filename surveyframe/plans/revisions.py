"""How deliveries revised the published figures, month by month.

Deliveries correct earlier records, so each month's figures rest on a different
version of some persons.  Instead of rebuilding the person table as it stood after
every month, each id gives a few changes (one version leaves, the next one enters),
and the figures of a month are running sums of the changes up to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.plans.inputs import SurveyInputs, analysis
from surveyframe.plans.loading import PARSED_LINES_SQL_WITH_RECEIPT, SURVEY_TSV_QUARANTINE_SQL
from surveyframe.plans.maintenance import DELIVERY_ORDER
from surveyframe.sources.deliveries import checked_lines

MONTHLY_FIGURES = ["n_persons", "n_income", "total"]


def version_changes(lines: DataFrame) -> DataFrame:
    """(as_of, anio, etnia) with the change of persons, reported incomes and their total.

    Of each id only its latest line of every month is kept, before anything is sent
    around, so an id delivered any number of times has one version a month at most.
    """
    month = F.date_format("received_at", "yyyy-MM")
    income = F.when(F.col(S.INCOME) != S.NOT_REPORTED_INCOME, F.col(S.INCOME).cast("long"))
    version = F.struct(*DELIVERY_ORDER, S.YEAR, S.GROUP, income.alias("income"))
    good = checked_lines(lines, keep=["received_at"]).where(F.col("reason").isNull() & F.col("id").isNotNull())
    monthly = good.groupBy("id", month.alias("as_of")).agg(F.max(version).alias("new"))
    history = monthly.withColumn("old", F.lag("new").over(Window.partitionBy("id").orderBy("as_of")))

    def change(side: str, sign: int) -> Column:
        value = F.col(f"{side}.income")
        return F.struct(
            F.col(f"{side}.{S.YEAR}").alias(S.YEAR),
            F.col(f"{side}.{S.GROUP}").alias(S.GROUP),
            F.lit(sign).cast("long").alias("n_persons"),
            F.when(value.isNotNull(), sign).otherwise(0).cast("long").alias("n_income"),
            (F.coalesce(value, F.lit(0)) * sign).cast("long").alias("total"),
        )

    both = F.array(change("new", 1), F.when(F.col("old").isNotNull(), change("old", -1)))
    changes = history.select("as_of", F.explode(F.array_compact(both)).alias("c")).select("as_of", "c.*")
    return changes.groupBy("as_of", S.YEAR, S.GROUP).agg(*[F.sum(c).alias(c) for c in MONTHLY_FIGURES])


def revision_history(lines: DataFrame) -> DataFrame:
    """Per delivery month, year and group: the figures as of that month and the revision.

    A month without a change in some cell still shows that cell: its last state is
    repeated for the delivery months until the next change.  The list of delivery
    months is one short array, read as a scalar.
    """
    month = F.date_format("received_at", "yyyy-MM")
    months = lines.select(month.alias("m")).agg(F.sort_array(F.collect_set("m")).alias("months")).scalar()
    cell = Window.partitionBy(S.YEAR, S.GROUP).orderBy("as_of")
    states = version_changes(lines).select(
        "as_of", S.YEAR, S.GROUP, F.lead("as_of").over(cell).alias("until"), *[F.sum(c).over(cell).alias(c) for c in MONTHLY_FIGURES]
    )
    numbered = F.transform("months", lambda m, i: F.struct(m.alias("as_of"), i.alias("turn")))
    lasting = F.filter(
        numbered, lambda m: (m["as_of"] >= F.col("as_of")) & (F.col("until").isNull() | (m["as_of"] < F.col("until")))
    )
    figures = states.where(F.col("n_persons") > 0).withColumn("months", months).select(
        F.explode(lasting).alias("at"), S.YEAR, S.GROUP, "n_persons", "n_income",
        F.try_divide(F.col("total").cast("double"), F.col("n_income").cast("double")).alias("mean_income"),
    )
    figures = figures.select("at.*", S.YEAR, S.GROUP, "n_persons", "n_income", "mean_income")
    by_turn = Window.partitionBy(S.YEAR, S.GROUP).orderBy("turn")
    before = F.when(F.lag("turn").over(by_turn) == F.col("turn") - 1, F.lag("mean_income").over(by_turn))
    return figures.withColumn("revision", F.col("mean_income") - before).drop("turn")


@analysis
def income_revision_history(inp: SurveyInputs) -> DataFrame:
    """Group incomes as they stood after every delivery month, with the revision."""
    return revision_history(inp.table("survey_lines")).orderBy("as_of", S.YEAR, S.GROUP)


INCOME_REVISION_HISTORY_SQL = f"""WITH {PARSED_LINES_SQL_WITH_RECEIPT},
malformed AS ({SURVEY_TSV_QUARANTINE_SQL}),
good AS (SELECT * FROM parsed ANTI JOIN malformed USING (file_name, line_no) WHERE id IS NOT NULL),
months AS (SELECT as_of, row_number() OVER (ORDER BY as_of) AS turn
           FROM (SELECT DISTINCT strftime(received_at, '%Y-%m') AS as_of FROM survey_lines)),
versions AS (SELECT m.as_of, m.turn, g.anio, g.etnia, NULLIF(g.ingreso_laboral, 999999) AS income,
                    row_number() OVER (PARTITION BY m.as_of, g.id
                                       ORDER BY g.received_at DESC, g.file_name DESC, g.line_no DESC) AS rn
             FROM months m JOIN good g ON strftime(g.received_at, '%Y-%m') <= m.as_of),
figures AS (SELECT as_of, turn, anio, etnia, count(*) AS n_persons, count(income) AS n_income, avg(income) AS mean_income
            FROM versions WHERE rn = 1 GROUP BY ALL)
SELECT f.as_of, f.anio, f.etnia, f.n_persons, f.n_income, f.mean_income, f.mean_income - b.mean_income AS revision
FROM figures f LEFT JOIN figures b
  ON b.turn = f.turn - 1 AND b.anio IS NOT DISTINCT FROM f.anio AND b.etnia IS NOT DISTINCT FROM f.etnia"""

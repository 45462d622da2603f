"""Person records fit to hand out.

The file holds no ids, and records are coarsened until no combination of identifying
traits points to a few persons.  It gets its name only after a check of what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.disclosure import coarsen, levels_of_rare, refuse_rare
from surveyframe.plans.inputs import SurveyInputs, analysis
from surveyframe.plans.loading import write_table
from surveyframe.session import work_dir
from surveyframe.sources.folders import put_in_place

AGE_FROM = "edad_desde"

# From the trait shown at every level to the one hidden first.
TRAITS = [S.YEAR, S.GENDER, S.GROUP, AGE_FROM, S.EDUCATION, S.PROVINCE_CODE, S.OCCUPATION, S.CANTON_CODE]
LEVELS = 5
LEAST_PERSONS = 5


def single_version_persons(persons: DataFrame) -> DataFrame:
    """One row, without its id, for each id whose rows are all equal."""
    row = F.struct(*[c for c in S.PERSON_COLUMNS if c != "id"])
    ids = persons.where(F.col("id").isNotNull()).groupBy("id").agg(F.min(row).alias("row"), F.max(row).alias("last"))
    return ids.where(F.col("row").eqNullSafe(F.col("last"))).select("row.*")


def release_persons(spark: SparkSession, persons: DataFrame, folder: str) -> DataFrame:
    """Write the public-use file of ``persons`` as ``release`` under the new ``folder`` and return it.

    Persons whom even the last level leaves in too small a company are left out.  Raises
    ValueError, without a release, if a written combination has fewer than five persons.
    """
    age_from = (F.col(S.AGE) - F.pmod(F.col(S.AGE), F.lit(10))).alias(AGE_FROM)
    people = single_version_persons(persons).select(
        *[age_from if t == AGE_FROM else t for t in TRAITS], S.INCOME, S.WEIGHT
    )
    people = write_table(spark, people, f"{folder}/people")
    rare = write_table(spark, levels_of_rare(people, TRAITS, LEVELS, LEAST_PERSONS), f"{folder}/rare")
    checked = write_table(spark, coarsen(people, TRAITS, rare), f"{folder}/unchecked")
    refuse_rare(checked, ["level", *TRAITS], LEAST_PERSONS)
    put_in_place(spark, f"{folder}/unchecked", f"{folder}/release")
    return spark.read.schema(checked.schema).parquet(f"{folder}/release")


@analysis
def public_use_file(inp: SurveyInputs) -> DataFrame:
    """Person records without ids, each combination of traits shared by five persons or more."""
    return release_persons(inp.spark, inp.persons, work_dir(inp.spark, "public_use"))


def _level_sql(level: int) -> str:
    """CTEs ``released_n`` and ``left_n``: who is released at a level, and who is not yet."""
    shown = TRAITS[: len(TRAITS) + 1 - level]
    return f"""counted_{level} AS (SELECT *, count(*) OVER (PARTITION BY {", ".join(shown)}) AS n FROM left_{level - 1}),
released_{level} AS (SELECT {level} AS level, {", ".join(t if t in shown else f"NULL AS {t}" for t in TRAITS)},
                      ingreso_laboral, factor_expansion FROM counted_{level} WHERE n >= {LEAST_PERSONS}),
left_{level} AS (SELECT * EXCLUDE n FROM counted_{level} WHERE n < {LEAST_PERSONS})"""


PUBLIC_USE_FILE_SQL = f"""WITH once AS (SELECT DISTINCT * FROM persons WHERE id IS NOT NULL),
left_0 AS (SELECT *, CAST(floor(edad / 10) * 10 AS INT) AS edad_desde
           FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM once) WHERE versions = 1),
{", ".join(_level_sql(level) for level in range(1, LEVELS + 1))}
{" UNION ALL ".join(f"SELECT * FROM released_{level}" for level in range(1, LEVELS + 1))}"""

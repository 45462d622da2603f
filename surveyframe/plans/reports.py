"""The enriched survey as a table and view, and the SQL reports over it.

``enriched_survey`` writes the enriched table once (so a session running
many analyses reads names instead of re-joining codes) and publishes it as
the view ``EDU_TABLE``.  The three reports are Spark SQL over that view;
their literals are bound as named parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveyframe import schema as S
from surveyframe.plans.inputs import GEO_SQL, SurveyInputs, analysis
from surveyframe.session import work_dir


def publish_enriched(inp: SurveyInputs) -> DataFrame:
    """Publish the (lazy) enriched survey under the view name ``EDU_TABLE``."""
    inp.geo.createOrReplaceTempView(S.ENRICHED_VIEW)
    return inp.geo


def write_enriched(spark: SparkSession, geo: DataFrame, path: str) -> DataFrame:
    """Write the enriched survey as Parquet at ``path``, publish and return it."""
    geo.write.mode("errorifexists").parquet(path)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(S.ENRICHED_VIEW)
    return table


@analysis
def enriched_survey(inp: SurveyInputs) -> DataFrame:
    """Persons with province and canton names, written as a table and published.

    The table goes to a fresh folder under the session's shared checkpoint
    folder; the returned DataFrame reads it back.
    """
    return write_enriched(inp.spark, inp.geo, work_dir(inp.spark, "enriched_survey"))


ENRICHED_SURVEY_SQL = f"WITH {GEO_SQL} SELECT * FROM geo"

# Spark SQL of the three reports over the published view.
PROVINCE_PROFILE_QUERY = """
SELECT nomProvincia,
       count(DISTINCT etnia) AS n_groups,
       avg(CAST(ingreso_laboral AS BIGINT) * 12) AS mean_annual_income,
       count(*) AS n_rows
FROM EDU_TABLE
GROUP BY nomProvincia
ORDER BY n_rows
"""

HIGH_EARNING_PROFESSIONALS_QUERY = """
SELECT nomProvincia, count(*) AS n_rows
FROM EDU_TABLE
WHERE ingreso_laboral > :income_floor AND grupo_ocupacion = :occupation
GROUP BY nomProvincia
ORDER BY n_rows
"""

HIGH_EARNING_POSTGRADUATES_QUERY = """
SELECT grupo_ocupacion, count(*) AS n_rows
FROM EDU_TABLE
WHERE (nomProvincia = :province_a OR nomProvincia = :province_b)
  AND nivel_de_instruccion = :education
  AND ingreso_laboral > :income_floor
GROUP BY grupo_ocupacion
ORDER BY n_rows
"""


@analysis
def province_profile(inp: SurveyInputs) -> DataFrame:
    """Per province: groups present, mean annual income (x12, no overflow), rows."""
    publish_enriched(inp)
    return inp.spark.sql(PROVINCE_PROFILE_QUERY)


PROVINCE_PROFILE_SQL = f"""WITH {GEO_SQL}
SELECT nomProvincia, count(DISTINCT etnia) AS n_groups,
       avg(CAST(ingreso_laboral AS BIGINT) * 12) AS mean_annual_income, count(*) AS n_rows
FROM geo GROUP BY nomProvincia"""


@analysis
def high_earning_professionals(inp: SurveyInputs) -> DataFrame:
    """Per province, scientific and intellectual professionals earning over 20000."""
    publish_enriched(inp)
    return inp.spark.sql(
        HIGH_EARNING_PROFESSIONALS_QUERY,
        args={"income_floor": S.PROFESSIONAL_INCOME_FLOOR, "occupation": S.PROFESSIONALS},
    )


HIGH_EARNING_PROFESSIONALS_SQL = f"""WITH {GEO_SQL}
SELECT nomProvincia, count(*) AS n_rows FROM geo
WHERE ingreso_laboral > 20000 AND grupo_ocupacion = '02 - Profesionales científicos e intelectuales'
GROUP BY nomProvincia"""


@analysis
def high_earning_postgraduates(inp: SurveyInputs) -> DataFrame:
    """Occupations of postgraduates earning over 10000 in the two largest provinces."""
    publish_enriched(inp)
    province_a, province_b = S.LARGEST_PROVINCES
    return inp.spark.sql(
        HIGH_EARNING_POSTGRADUATES_QUERY,
        args={
            "province_a": province_a,
            "province_b": province_b,
            "education": S.POSTGRADUATE_EDUCATION,
            "income_floor": S.POSTGRADUATE_INCOME_FLOOR,
        },
    )


HIGH_EARNING_POSTGRADUATES_SQL = f"""WITH {GEO_SQL}
SELECT grupo_ocupacion, count(*) AS n_rows FROM geo
WHERE (nomProvincia = 'PICHINCHA' OR nomProvincia = 'GUAYAS')
  AND nivel_de_instruccion = '10 - Post-grado' AND ingreso_laboral > 10000
GROUP BY grupo_ocupacion"""

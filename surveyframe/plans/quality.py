"""Quality reports on the person table and its code lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveyframe import schema as S
from surveyframe.operators.prepare import Lookup
from surveyframe.operators.quality import duplicate_keys, duplicate_records, label_variants, unmatched_codes
from surveyframe.plans.inputs import SurveyInputs, analysis


@analysis
def duplicate_person_records(inp: SurveyInputs) -> DataFrame:
    """Person ids held by two or more rows, with the number of distinct versions.

    ``id`` is shown as its decimal text (all 26 digits, no float conversion).
    """
    dups = duplicate_records(inp.persons, "id", S.PERSON_COLUMNS)
    return dups.select(F.col("id").cast("string").alias("id"), "n_rows", "n_versions")


DUPLICATE_PERSON_RECORDS_SQL = f"""WITH v AS (
  SELECT id, count(*) AS c FROM persons WHERE id IS NOT NULL GROUP BY {", ".join(S.PERSON_COLUMNS)})
SELECT CAST(id AS VARCHAR) AS id, CAST(sum(c) AS BIGINT) AS n_rows, count(*) AS n_versions
FROM v GROUP BY id HAVING sum(c) >= 2"""


@analysis
def unmatched_lookup_codes(inp: SurveyInputs) -> DataFrame:
    """Person rows the province and canton lookups would drop, per code pair."""
    return unmatched_codes(
        inp.persons,
        [
            Lookup(inp.provinces, S.PROVINCE_CODE, S.PROVINCE_CODE),
            Lookup(inp.cantons, S.CANTON_CODE, S.CANTON_LOOKUP_CODE),
        ],
        ["no_province", "no_canton"],
    ).orderBy(S.PROVINCE_CODE, S.CANTON_CODE)


UNMATCHED_LOOKUP_CODES_SQL = """SELECT p.provincia, p.canton, pr.provincia IS NULL AS no_province,
       c.codigoCanton IS NULL AS no_canton, count(*) AS n_rows
FROM persons p
LEFT JOIN (SELECT DISTINCT provincia FROM provinces) pr ON p.provincia = pr.provincia
LEFT JOIN (SELECT DISTINCT codigoCanton FROM cantons) c ON p.canton = c.codigoCanton
WHERE pr.provincia IS NULL OR c.codigoCanton IS NULL
GROUP BY 1, 2, 3, 4"""


@analysis
def lookup_duplicate_keys(inp: SurveyInputs) -> DataFrame:
    """Lookup codes listed more than once, with how many distinct names they carry."""
    provinces = duplicate_keys(inp.provinces, S.PROVINCE_CODE, S.PROVINCE_NAME).select(
        F.lit("provinces").alias("lookup"), F.col(S.PROVINCE_CODE).alias("code"), "n_rows", "n_names"
    )
    cantons = duplicate_keys(inp.cantons, S.CANTON_LOOKUP_CODE, "nomCanton").select(
        F.lit("cantons").alias("lookup"), F.col(S.CANTON_LOOKUP_CODE).alias("code"), "n_rows", "n_names"
    )
    return provinces.unionByName(cantons)


LOOKUP_DUPLICATE_KEYS_SQL = """
SELECT 'provinces' AS lookup, provincia AS code, count(*) AS n_rows, count(DISTINCT nomProvincia) AS n_names
FROM provinces GROUP BY provincia HAVING count(*) >= 2
UNION ALL
SELECT 'cantons' AS lookup, codigoCanton AS code, count(*) AS n_rows, count(DISTINCT nomCanton) AS n_names
FROM cantons GROUP BY codigoCanton HAVING count(*) >= 2"""


# Categorical person columns whose labels are checked for spelling variants.
CATEGORY_COLUMNS = [
    S.AREA, S.GENDER, "estado_civil", S.EDUCATION, S.GROUP, "condicion_actividad", S.SECTOR, S.OCCUPATION, S.INDUSTRY,
]


@analysis
def category_label_variants(inp: SurveyInputs) -> DataFrame:
    """Labels of one category spelled differently (accent form, spaces, case), with row counts.

    Every analysis matches labels exactly, so such variants form categories
    of their own; this report shows which ones and how many rows they hold.
    """
    return label_variants(inp.persons, CATEGORY_COLUMNS).orderBy("column_name", "canonical", "label")


CATEGORY_LABEL_VARIANTS_SQL = (
    "WITH pairs AS ("
    + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS label FROM persons" for c in CATEGORY_COLUMNS)
    + """),
counted AS (SELECT column_name, label, count(*) AS n_rows FROM pairs WHERE label IS NOT NULL GROUP BY 1, 2),
keyed AS (SELECT *, lower(trim(nfc_normalize(label), ' ')) AS canonical FROM counted),
grouped AS (SELECT *, count(*) OVER (PARTITION BY column_name, canonical) AS n_variants FROM keyed)
SELECT column_name, label, canonical, n_rows, n_variants FROM grouped WHERE n_variants > 1"""
)

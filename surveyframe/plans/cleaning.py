"""From stored persons and new deliveries to one clean, enriched person table.

Deliveries correct earlier records, offices spell categories differently, and some
records contradict each other or name places that do not exist.  ``clean_persons``
merges the corrections, unifies the labels and keeps one row per person; what cannot
be settled is written apart, each row with its reason, never silently dropped.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from surveyframe import schema as S
from surveyframe.operators.labels import respell, settled_spellings
from surveyframe.operators.upsert import latest_versions, undelivered_rows
from surveyframe.plans.inputs import SurveyInputs, analysis
from surveyframe.plans.loading import PARSED_LINES_SQL_WITH_RECEIPT, SURVEY_TSV_QUARANTINE_SQL, split_deliveries, write_table
from surveyframe.plans.maintenance import DELIVERY_ORDER
from surveyframe.session import work_dir

LABEL_COLUMNS = [f.name for f in S.PERSON_SCHEMA if isinstance(f.dataType, T.StringType)]
CLEAN_COLUMNS = [c for c in S.PERSON_COLUMNS if c not in (S.PROVINCE_CODE, S.CANTON_CODE)] + [
    S.PROVINCE_NAME, "region", "nomCanton",
]

# Why a person row is set aside; the first that applies is given.
NO_ID = "no_id"
SEVERAL_VERSIONS = "several_versions"
UNKNOWN_PLACE = "unknown_place"


class CleanPersons(NamedTuple):
    """The three tables that cleaning writes."""

    persons: DataFrame
    set_aside: DataFrame
    malformed: DataFrame


def with_places(rows: DataFrame, provinces: DataFrame, cantons: DataFrame) -> DataFrame:
    """Add nomProvincia, region and nomCanton, NULL where a code is in no list.

    A code listed under several names takes the first of them, so no row is repeated.
    """
    places = provinces.groupBy(F.col(S.PROVINCE_CODE).alias("__province")).agg(
        F.min(F.struct(S.PROVINCE_NAME, "region")).alias("__place")
    )
    names = cantons.groupBy(F.col(S.CANTON_LOOKUP_CODE).alias("__canton")).agg(F.min("nomCanton").alias("nomCanton"))
    return (
        rows.join(places, F.col(S.PROVINCE_CODE) == F.col("__province"), "left")
        .join(names, F.col(S.CANTON_CODE) == F.col("__canton"), "left")
        .select(*rows.columns, F.col("__place")[S.PROVINCE_NAME].alias(S.PROVINCE_NAME), "__place.region", "nomCanton")
    )


def clean_persons(spark: SparkSession, inp: SurveyInputs, folder: str) -> CleanPersons:
    """Clean the persons and deliveries of ``inp`` into tables under the new ``folder``.

    1. Malformed delivered lines are written apart with their reason.
    2. The latest good line of an id replaces all stored rows of that id.
    3. The not-reported income code becomes NULL; labels get one spelling each.
    4. Equal rows count once.  Rows without an id, all rows of an id that still has
       several, and rows in no listed province or canton are set aside.

    The result depends on the rows alone, so running it again gives the same tables.
    """
    lines, malformed = split_deliveries(spark, inp.table("survey_lines"), f"{folder}/lines", keep=["received_at"])
    good = lines.where(F.col("id").isNotNull())
    spellings = write_table(spark, settled_spellings([inp.persons, good], LABEL_COLUMNS), f"{folder}/spellings")
    income = F.when(F.col(S.INCOME) != S.NOT_REPORTED_INCOME, F.col(S.INCOME))
    # Cleaned before they are compared, persons are dealt out by id just once.
    stored, delivered = (respell(t.withColumn(S.INCOME, income), LABEL_COLUMNS, spellings) for t in (inp.persons, good))
    stored = stored.select(*S.PERSON_COLUMNS)
    versions = F.count(F.lit(1)).over(Window.partitionBy("id"))
    rows = (
        undelivered_rows(stored, good, "id").withColumn("__n", versions)
        .unionByName(stored.where(F.col("id").isNull()).distinct().withColumn("__n", F.lit(1).cast("long")))
        .unionByName(latest_versions(delivered, "id", DELIVERY_ORDER, S.PERSON_COLUMNS).withColumn("__n", F.lit(1).cast("long")))
    )
    placed = with_places(rows, inp.provinces, inp.cantons)
    reason = (
        F.when(F.col("id").isNull(), NO_ID)
        .when(F.col("__n") > 1, SEVERAL_VERSIONS)
        .when(F.col(S.PROVINCE_NAME).isNull() | F.col("nomCanton").isNull(), UNKNOWN_PLACE)
    )
    judged = placed.withColumn("reason", reason).drop("__n").withColumn("settled", F.col("reason").isNull())
    judged.write.partitionBy("settled").parquet(f"{folder}/persons")
    written = spark.read.schema(judged.schema).parquet(f"{folder}/persons")
    return CleanPersons(
        written.where(F.col("settled")).select(*CLEAN_COLUMNS),
        written.where(~F.col("settled")).select(*S.PERSON_COLUMNS, "reason"),
        malformed,
    )


@analysis
def clean_person_table(inp: SurveyInputs) -> DataFrame:
    """One clean, enriched row per person; see ``clean_persons``."""
    return clean_persons(inp.spark, inp, work_dir(inp.spark, "clean_persons")).persons


_LABELS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS label FROM {table}" for c in LABEL_COLUMNS for table in ("persons", "good")
)
_SETTLED_SQL = ",\n       ".join(
    f"(SELECT s.settled FROM settled s WHERE s.column_name = '{c}' AND s.label = m.{c}) AS {c}"
    if c in LABEL_COLUMNS else f"NULLIF(m.{c}, 999999) AS {c}" if c == S.INCOME else f"m.{c}"
    for c in S.PERSON_COLUMNS
)
CLEAN_PERSON_TABLE_SQL = f"""WITH {PARSED_LINES_SQL_WITH_RECEIPT},
malformed AS ({SURVEY_TSV_QUARANTINE_SQL}),
good AS (SELECT * FROM parsed ANTI JOIN malformed USING (file_name, line_no) WHERE id IS NOT NULL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at DESC, file_name DESC, line_no DESC) AS rn
           FROM good),
latest AS (SELECT {", ".join(S.PERSON_COLUMNS)} FROM ranked WHERE rn = 1),
merged AS (SELECT * FROM latest UNION ALL
           SELECT * FROM persons p WHERE p.id IS NULL OR p.id NOT IN (SELECT id FROM latest)),
clean AS (SELECT column_name, label, NULLIF(regexp_replace(nfc_normalize(label), '^\\s+|\\s+$', '', 'g'), '') AS clean,
                 count(*) AS n FROM ({_LABELS_SQL}) WHERE label IS NOT NULL GROUP BY ALL),
totals AS (SELECT column_name, clean, sum(n) AS n FROM clean GROUP BY ALL),
best AS (SELECT column_name, lower(clean) AS word, clean AS settled,
                row_number() OVER (PARTITION BY column_name, lower(clean) ORDER BY n DESC, clean) AS rn FROM totals),
settled AS (SELECT c.column_name, c.label, b.settled FROM clean c JOIN best b
            ON b.column_name = c.column_name AND b.word = lower(c.clean) AND b.rn = 1),
rows AS (SELECT DISTINCT {_SETTLED_SQL}
         FROM merged m),
places AS (SELECT codigoCanton, min(nomCanton) AS nomCanton FROM cantons GROUP BY codigoCanton)
SELECT {", ".join(CLEAN_COLUMNS)}
FROM (SELECT *, count(*) OVER (PARTITION BY id) AS versions FROM rows WHERE id IS NOT NULL) r
JOIN provinces p ON p.provincia = r.provincia JOIN places c ON c.codigoCanton = r.canton
WHERE versions = 1"""

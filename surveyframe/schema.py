"""Survey schema, category labels and thresholds used by the analyses.

Every survey-specific name lives here so that the operators stay free of
them.  Category values are stored as ``"<code> - <label>"`` text and are
matched exactly (case, spacing and accent form matter).
"""

from __future__ import annotations

from pyspark.sql import types as T

# The fixed 17-column person schema, in delivery (file) order.
PERSON_SCHEMA = T.StructType(
    [
        T.StructField("id", T.DecimalType(26, 0), True),
        T.StructField("anio", T.IntegerType(), True),
        T.StructField("mes", T.IntegerType(), True),
        T.StructField("provincia", T.IntegerType(), True),
        T.StructField("canton", T.IntegerType(), True),
        T.StructField("area", T.StringType(), True),
        T.StructField("genero", T.StringType(), True),
        T.StructField("edad", T.IntegerType(), True),
        T.StructField("estado_civil", T.StringType(), True),
        T.StructField("nivel_de_instruccion", T.StringType(), True),
        T.StructField("etnia", T.StringType(), True),
        T.StructField("ingreso_laboral", T.IntegerType(), True),
        T.StructField("condicion_actividad", T.StringType(), True),
        T.StructField("sectorizacion", T.StringType(), True),
        T.StructField("grupo_ocupacion", T.StringType(), True),
        T.StructField("rama_actividad", T.StringType(), True),
        T.StructField("factor_expansion", T.DoubleType(), True),
    ]
)
PERSON_COLUMNS = [f.name for f in PERSON_SCHEMA.fields]

# Declared schemas of the stored survey tables, so reading them needs no
# schema inference (no job to read file footers before the query runs).
TABLE_SCHEMAS = {
    "persons": PERSON_SCHEMA,
    "provinces": T.StructType(
        [
            T.StructField("provincia", T.IntegerType(), True),
            T.StructField("nomProvincia", T.StringType(), True),
            T.StructField("region", T.StringType(), True),
        ]
    ),
    "cantons": T.StructType(
        [
            T.StructField("codigoCanton", T.IntegerType(), True),
            T.StructField("nomCanton", T.StringType(), True),
            T.StructField("provincia", T.IntegerType(), True),
        ]
    ),
    "survey_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("line_no", T.LongType(), True),
            T.StructField("received_at", T.TimestampType(), True),
            T.StructField("line", T.StringType(), True),
        ]
    ),
    "lookup_lines": T.StructType(
        [
            T.StructField("file_name", T.StringType(), True),
            T.StructField("line_no", T.IntegerType(), True),
            T.StructField("line", T.StringType(), True),
        ]
    ),
}

# Column roles.
GROUP = "etnia"
INCOME = "ingreso_laboral"
AGE = "edad"
YEAR = "anio"
MONTH = "mes"
WEIGHT = "factor_expansion"
PROVINCE_CODE = "provincia"
CANTON_CODE = "canton"
CANTON_LOOKUP_CODE = "codigoCanton"
PROVINCE_NAME = "nomProvincia"
EDUCATION = "nivel_de_instruccion"
OCCUPATION = "grupo_ocupacion"
SECTOR = "sectorizacion"
INDUSTRY = "rama_actividad"
ACTIVITY = "condicion_actividad"
GENDER = "genero"
AREA = "area"

# The eight self-declared ethnic groups, in code order.
ETHNIC_GROUPS = [
    "1 - Indígena",
    "2 - Afroecuatoriano",
    "3 - Negro",
    "4 - Mulato",
    "5 - Montubio",
    "6 - Mestizo",
    "7 - Blanco",
    "8 - Otro",
]

# The four most frequent groups, studied over the enriched survey, with the
# short column names their cross-table columns carry.
FOUR_GROUPS = {
    "indigena": "1 - Indígena",
    "montubio": "5 - Montubio",
    "mestizo": "6 - Mestizo",
    "blanco": "7 - Blanco",
}

# The three groups studied without lookups.
THREE_GROUPS = {
    "indigena": "1 - Indígena",
    "montubio": "5 - Montubio",
    "mestizo": "6 - Mestizo",
}

# Monthly basic wage in dollars; "low income" is strictly below it.
BASIC_WAGE = 400

# Category literals the analyses filter on.
INFORMAL_SECTOR = "2 - Sector Informal"
PRIMARY_EDUCATION = "04 - Primaria"
SECONDARY_EDUCATION = "06 - Secundaria"
UNIVERSITY_EDUCATION = "09 - Superior Universitario"
POSTGRADUATE_EDUCATION = "10 - Post-grado"
WOMAN = "2 - Mujer"
AGRICULTURE = "01 - A. Agricultura, ganadería caza y silvicultura y pesca"
PROFESSIONALS = "02 - Profesionales científicos e intelectuales"
LARGEST_PROVINCES = ["PICHINCHA", "GUAYAS"]

# Income code some field offices store for "not reported"; models treat it
# as missing rather than as an income.
NOT_REPORTED_INCOME = 999999

# Income thresholds of the two high-earner SQL reports.
PROFESSIONAL_INCOME_FLOOR = 20000
POSTGRADUATE_INCOME_FLOOR = 10000

# Name under which the enriched survey is published for SQL.
ENRICHED_VIEW = "EDU_TABLE"

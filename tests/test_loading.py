"""Parsing delivered lines and delimited files."""

from __future__ import annotations

from decimal import Decimal
from pathlib import Path

import pytest
from surveyframe.schema import PERSON_SCHEMA
from surveyframe.sources.delimited import read_delimited

GOOD = [
    "10000000000000000000000101", "2019", "07", "17", "1701", "1 - Urbana", "2 - Mujer", "34", "1 - Casado(a)",
    "09 - Superior Universitario", "6 - Mestizo", "1250", "1 - Empleo", "1 - Sector Formal", "02 - Grupo",
    "01 - A. Agricultura, ganadería caza y silvicultura y pesca", "123.5",
]


def _line(**changes):
    fields = list(GOOD)
    for name, value in changes.items():
        fields[PERSON_SCHEMA.fieldNames().index(name)] = value
    return "\t".join(fields)


@pytest.fixture(scope="module")
def delivered(spark):
    # made-up delivery lines for the test, one per parsing rule
    rows = [
        ("entrega_201908_a.tsv", 1, "ID\tANIO\tmes"),
        ("entrega_201908_a.tsv", 2, _line()),
        ("entrega_201908_a.tsv", 3, _line() + "\r"),
        ("entrega_201908_a.tsv", 4, ""),
        ("entrega_201908_a.tsv", 5, "\r"),
        ("entrega_201908_a.tsv", 6, _line(edad="34.5")),
        ("entrega_201908_a.tsv", 7, _line(edad=" 34")),
        ("entrega_201908_a.tsv", 8, _line(ingreso_laboral="1,250")),
        ("entrega_201908_a.tsv", 9, _line(id="1" * 27)),
        ("entrega_201908_a.tsv", 10, _line(area="", genero=" ")),
        ("entrega_201908_a.tsv", 11, "\t".join(GOOD[:8])),
        ("entrega_201908_a.tsv", 12, _line() + "\textra"),
        ("entrega_201908_a.tsv", 13, _line(factor_expansion="1e3")),
        ("entrega_201908_a.tsv", 14, _line() + "\r\r"),
        ("entrega_201909_b.tsv", 1, "﻿id\tanio"),
        ("entrega_201909_b.tsv", 2, _line(mes="-3")),
    ]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line string")


def _by_line(df):
    return {(r.file_name, r.line_no): r for r in df.collect()}


def test_delimited_file_binds_schema_by_position(spark, tmp_path):
    # made-up survey file for the test; header names differ from the schema
    header = "\t".join(f"col{i}" for i in range(17))
    lines = [
        header,
        "\t".join(["1" * 26, "2019", "07", "17", "1701", "", " "] + ["x"] * 10),
        "\t".join(["1" * 27, "2019", "12.5"]),
    ]
    path = Path(tmp_path) / "survey.tsv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = read_delimited(spark, str(path), "\t", schema=PERSON_SCHEMA).collect()
    assert len(rows) == 2
    first, second = rows
    assert first.id == Decimal("1" * 26) and first.mes == 7
    assert first.area is None and first.genero == " "
    assert second.id is None and second.mes is None and second.etnia is None


def test_lookup_file_types_are_inferred(spark, tmp_path):
    # made-up code list for the test
    path = Path(tmp_path) / "cantones.csv"
    path.write_text('codigoCanton,nomCanton,provincia\n101, NORTE,01\n9999,"SIN NOMBRE, PROVISIONAL",99\n\n')
    df = read_delimited(spark, str(path), ",")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "string", "int"]
    assert [tuple(r) for r in df.collect()] == [(101, " NORTE", 1), (9999, "SIN NOMBRE, PROVISIONAL", 99)]

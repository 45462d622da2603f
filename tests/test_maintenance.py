"""Merging deliveries into the person table."""

from __future__ import annotations

from decimal import Decimal

import pytest
from compare import most_exchanges
from pyspark.sql import functions as F

from surveyframe.operators.upsert import exchange_folders, merge_latest, upsert_table

COLUMNS = ["id", "v"]
ORDER = ["received_at", "file_name", "line_no"]


def _deliveries(spark):
    rows = [
        (Decimal(1), 10, "2020-01-01 00:00:00", "a.tsv", 5),
        (Decimal(1), 11, "2020-02-01 00:00:00", "b.tsv", 2),
        (Decimal(1), 12, "2020-02-01 00:00:00", "a.tsv", 9),
        (Decimal(3), 30, "2020-01-01 00:00:00", "a.tsv", 7),
        (None, 99, "2020-03-01 00:00:00", "c.tsv", 1),
    ]
    df = spark.createDataFrame(rows, "id decimal(26,0), v int, received_at string, file_name string, line_no bigint")
    return df.withColumn("received_at", F.to_timestamp("received_at"))


def _current(spark):
    rows = [(Decimal(1), 1), (Decimal(1), 2), (Decimal(2), 20), (Decimal(2), 20), (None, 0), (None, 0)]
    return spark.createDataFrame(rows, "id decimal(26,0), v int")


def test_latest_delivery_replaces_every_row_of_its_id(spark):
    merged = merge_latest(_current(spark), _deliveries(spark), "id", ORDER, COLUMNS)
    got = sorted((-1 if r.id is None else int(r.id), r.v, r.source) for r in merged.collect())
    assert got == [(-1, 0, "persons"), (1, 11, "delivery"), (2, 20, "persons"), (3, 30, "delivery")]


def test_a_merge_shuffles_current_rows_once(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        assert most_exchanges(merge_latest(_current(spark), _deliveries(spark), "id", ORDER, COLUMNS)) == 1
    finally:
        spark.conf.set(threshold, before)


def test_upsert_rewrites_in_place_and_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "persons")
    _current(spark).write.parquet(table)
    first = sorted(str(tuple(r)) for r in upsert_table(spark, table, _deliveries(spark), "id", ORDER, COLUMNS).collect())
    second = sorted(str(tuple(r)) for r in upsert_table(spark, table, _deliveries(spark), "id", ORDER, COLUMNS).collect())
    assert first == second
    assert len(first) == 4


def test_the_table_stays_when_its_successor_cannot_take_its_place(spark, tmp_path):
    table = str(tmp_path / "persons")
    _current(spark).write.parquet(table)
    with pytest.raises(OSError, match="unchanged"):
        exchange_folders(spark, table, str(tmp_path / "absent"), str(tmp_path / "before"))
    assert spark.read.parquet(table).count() == 6


def test_the_version_before_an_upsert_is_kept(spark, tmp_path):
    table = str(tmp_path / "persons")
    _current(spark).write.parquet(table)
    upsert_table(spark, table, _deliveries(spark), "id", ORDER, COLUMNS)
    (before,) = tmp_path.glob("persons-before-*")
    assert spark.read.parquet(str(before)).count() == 6

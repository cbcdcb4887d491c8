"""Versioned stored tables and the CSV export."""

from __future__ import annotations

import csv
import datetime as dt
import os
import tempfile

import pytest

from touchpoints.sources.store import TableStore, read_report_csv, write_single_csv


def _store(spark):
    return TableStore(spark, tempfile.mkdtemp(prefix="store-test-"))


def test_replace_and_read(spark):
    store = _store(spark)
    assert store.read("t") is None
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    store.replace("t", spark.createDataFrame([(2,), (3,)], "x int"))
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]


def test_empty_keeps_current_version(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    assert store.replace("t", spark.createDataFrame([], "x int"), keep_if_empty=True) is None
    assert [r["x"] for r in store.read("t").collect()] == [1]


def test_uncommitted_version_is_invisible(spark):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    # a writer stopped before its commit leaves a version folder and no record
    spark.createDataFrame([(9,)], "x int").write.parquet(f"{store.root}/t/v99999999999999999999-dead")
    assert [r["x"] for r in store.read("t").collect()] == [1]


def test_csv_export_round_trip(spark):
    store = _store(spark)
    df = spark.createDataFrame(
        [("\tSearch ", dt.date(2023, 9, 1), 1.0, 0.0, 0.0, None, 0.0001)],
        "channel_name string, date date, cost double, ihc double, ihc_revenue double, CPO double, ROAS double",
    )
    path = store.export_csv("report", df)
    assert path.endswith("/report.csv") and os.path.isfile(path)
    with open(path) as fh:
        assert fh.readline().strip() == "channel_name,date,cost,ihc,ihc_revenue,CPO,ROAS"
    back = read_report_csv(spark, path).collect()
    assert back == df.collect()
    assert store.latest_export("report") == path


def test_empty_export_writes_nothing(spark):
    store = _store(spark)
    empty = spark.createDataFrame([], "channel_name string")
    assert store.export_csv("report", empty) is None
    assert store.latest_export("report") is None


def test_single_csv_refuses_to_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    path = os.path.join(folder, "out.csv")
    df = spark.createDataFrame([(1,)], "x int")
    write_single_csv(df, path)
    with pytest.raises(FileExistsError):
        write_single_csv(df, path)


def test_ensure_creates_empty_tables_once(spark):
    from touchpoints.plans.run import ATTRIBUTION_TABLE, REPORT_TABLE, ensure_tables

    store = _store(spark)
    assert ensure_tables(store) == [ATTRIBUTION_TABLE, REPORT_TABLE]
    assert store.read(ATTRIBUTION_TABLE).count() == 0
    assert ensure_tables(store) == []


def test_typed_read_fails_on_a_missing_column(spark):
    from touchpoints.sources.tables import MissingColumnError, read_table

    folder = tempfile.mkdtemp(prefix="missing-col-")
    spark.createDataFrame([("c1", "u1", "2026-03-01", 1.0)], "conv_id string, user_id string, conv_date string, revenue double").write.parquet(
        f"{folder}/conversions.parquet"
    )
    with pytest.raises(MissingColumnError, match="conv_time"):
        read_table(spark, folder, "conversions")


def test_a_writer_with_a_slow_clock_is_still_the_newest(spark, monkeypatch):
    store = _store(spark)
    store.replace("t", spark.createDataFrame([(1,)], "x int"))
    monkeypatch.setattr("touchpoints.sources.store._seq", lambda: 5)
    TableStore(spark, store.root).replace("t", spark.createDataFrame([(2,)], "x int"))
    assert [r["x"] for r in TableStore(spark, store.root).read("t").collect()] == [2]


def test_csv_export_doubles_quotes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-test-"), "out.csv")
    write_single_csv(spark.createDataFrame([('a "b", c', 1)], "name string, x int"), path)
    with open(path, newline="") as f:
        assert list(csv.reader(f)) == [["name", "x"], ['a "b", c', "1"]]

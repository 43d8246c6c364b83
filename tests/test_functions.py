"""Column functions give NULL, never an error, for bad text, with ANSI mode on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tillflow import functions as tf


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    previous = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", previous)


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_plain_int(spark, ansi):
    values = ["8", "08", "+8", "-1", " 8", "2.0", "8h", "x", "", None, "99999999999"]
    assert one_column(spark, values, tf.plain_int) == [8, 8, 8, -1, None, None, None, None, None, None, None]


def test_iso_date(spark, ansi):
    values = ["2025-03-04", "2025-02-30", "04/03/2025", "2025-3-4", "oops", "", None, " 2025-03-04"]
    assert one_column(spark, values, tf.iso_date) == [dt.date(2025, 3, 4)] + [None] * 7


def test_parse_latlng(spark, ansi):
    values = ["(48.85,2.35)", "(48.85, 2.35)", "( 47.21 , -1.55 )", "(43.3)", "unknown", None, "45.1,6.2"]
    got = one_column(spark, values, tf.parse_latlng)
    pairs = [(r.lat, r.lng) if r is not None else None for r in got]
    assert pairs[0] == pytest.approx((48.85, 2.35))
    assert pairs[1] == pairs[0]
    assert pairs[2] == pytest.approx((47.21, -1.55))
    assert pairs[3][0] == pytest.approx(43.3) and pairs[3][1] is None
    assert pairs[4] == (None, None)
    assert pairs[5] == (None, None)
    assert pairs[6] == pytest.approx((45.1, 6.2))


def test_whole_degrees_truncate_toward_zero(spark, ansi):
    df = spark.createDataFrame([(48.85,), (-1.55,), (48.9999999,)], "f float")
    assert [r[0] for r in df.select(tf.whole_degrees("f")).collect()] == [48, -1, 49]


def test_file_name_date_and_hour(spark, ansi):
    paths = [
        "landing/n00/transactions_2025-03-04_8.csv",
        "wasbs://c@a/retry/transactions_2025-03-04_08.csv",
        "landing/transactions_2025-02-30_8.csv",
        "landing/transactions_export_manual.csv",
        "landing/archive_transactions_2025-03-04_8.csv",
        "landing/transactions_2025-03-04_8xcsv",
        "landing/transactions_2025-03-04_123.csv",
    ]
    dates = one_column(spark, paths, tf.file_date)
    hours = one_column(spark, paths, tf.file_hour)
    assert dates == [dt.date(2025, 3, 4), dt.date(2025, 3, 4), None, None, None, None, None]
    assert hours == [8, 8, 8, None, None, None, None]


def test_clock_text_and_event_time(spark, ansi):
    rows = [
        (dt.date(2025, 3, 4), 8, 5),
        (None, 8, 5),
        (dt.date(2025, 3, 4), None, 5),
        (dt.date(2025, 3, 4), 123, 5),
        (dt.date(2025, 3, 4), 24, 0),
        (dt.date(2025, 3, 4), 8, 60),
        (dt.date(2025, 3, 4), -1, 0),
    ]
    df = spark.createDataFrame(rows, "d date, h int, m int")
    got = df.select(
        tf.format_clock("d", "h", "m").alias("text"),
        tf.event_timestamp("d", "h", "m").alias("ts"),
        tf.clock_fault("d", "h", "m").alias("fault"),
    ).collect()
    assert [r.text for r in got] == [
        "2025-03-04 08:05:00",
        "08:05:00",
        "2025-03-04 null:05:00",
        "2025-03-04 123:05:00",
        "2025-03-04 24:00:00",
        "2025-03-04 08:60:00",
        "2025-03-04 -1:00:00",
    ]
    assert got[0].ts == dt.datetime(2025, 3, 4, 8, 5)
    assert [r.ts for r in got[1:]] == [None] * 6
    assert [r.fault for r in got] == [
        None,
        None,
        "hour_missing",
        "hour_out_of_range",
        "hour_out_of_range",
        "minute_out_of_range",
        "hour_out_of_range",
    ]

"""Column expressions on small rows built here, including awkward values."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.functions.keys import log_company_key, pad_key, strip_ws
from footfall.functions.numbers import lenient_double
from footfall.functions.times import (
    Alignment,
    bucket_labels,
    epoch_millis,
    epoch_seconds,
    parse_log_time,
    round_to_width,
    week_from_day,
)


def one(spark, expr, value, ddl="v STRING"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("out")).first()["out"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2017-06-29 10:29:59", dt.datetime(2017, 6, 29, 10, 29, 59)),
        ("2016-02-29 00:00:00", dt.datetime(2016, 2, 29)),
        ("2017-02-30 10:00:00", None),
        ("2017-06-29 25:61:00", None),
        ("2017-06-29 24:00:00", None),
        ("2017-06-29 10:29", None),
        ("2017/06/29 10:29:59", None),
        ("2017-6-29 10:29:59", None),
        ("2017-06-29  10:29:59", None),
        (" 2017-06-29 10:29:59", None),
    ],
)
def test_parse_log_time_is_strict(spark, text, expected):
    date, time = text.split(" ", 1) if " " in text.strip() else (text, "")
    df = spark.createDataFrame([(date, time)], "d STRING, t STRING")
    assert df.select(parse_log_time(F.col("d"), F.col("t")).alias("ts")).first()["ts"] == expected


def test_parse_log_time_null_parts(spark):
    df = spark.createDataFrame([("2017-06-29", None), (None, "10:00:00"), ("", "")], "d STRING, t STRING")
    assert [r.ts for r in df.select(parse_log_time(F.col("d"), F.col("t")).alias("ts")).collect()] == [None, None, None]


@pytest.mark.parametrize(
    "text, expected",
    [("68.0", 68.0), ("1e3", 1000.0), ("  5 ", 5.0), ("", 0.0), (None, 0.0), ("abc", 0.0), ("-", 0.0), ("1d", 0.0), ("-2.5", -2.5)],
)
def test_lenient_double(spark, text, expected):
    assert one(spark, lenient_double, text) == expected


def test_lenient_double_non_finite(spark):
    import math

    assert math.isnan(one(spark, lenient_double, "nan"))
    assert one(spark, lenient_double, "inf") == float("inf")


@pytest.mark.parametrize("text, expected", [("42", "0000000042"), ("0000000042", "0000000042"), ("123456789012", "123456789012")])
def test_pad_key_never_cuts(spark, text, expected):
    assert one(spark, pad_key, text) == expected


@pytest.mark.parametrize("text, expected", [("1234567.0", "0001234567"), ("12.0.0", None), ("", None), (None, None), ("abc", None), ("42", "0000000042")])
def test_log_company_key(spark, text, expected):
    assert one(spark, log_company_key, text) == expected


def test_strip_ws_removes_tabs_and_carriage_returns(spark):
    assert one(spark, strip_ws, " \t Beta, Inc\r") == "Beta, Inc"


@pytest.mark.parametrize(
    "ts, hour, day, month",
    [
        ("2017-06-29 10:29:59", "2017-06-29 10:00:00", "2017-06-29 00:00:00", "2017-06-01 00:00:00"),
        ("2017-06-29 10:30:00", "2017-06-29 11:00:00", "2017-06-29 00:00:00", "2017-06-01 00:00:00"),
        ("2017-06-29 23:30:00", "2017-06-30 00:00:00", "2017-06-30 00:00:00", "2017-06-01 00:00:00"),
        ("2017-06-30 11:29:59", "2017-06-30 11:00:00", "2017-06-30 00:00:00", "2017-06-01 00:00:00"),
        ("2017-06-30 11:30:00", "2017-06-30 12:00:00", "2017-07-01 00:00:00", "2017-07-01 00:00:00"),
        ("2017-12-31 23:45:00", "2018-01-01 00:00:00", "2018-01-01 00:00:00", "2018-01-01 00:00:00"),
        # Inside the session zone's daylight-saving gap (the tests run in America/New_York).
        ("2017-03-12 02:30:00", "2017-03-12 03:00:00", "2017-03-12 00:00:00", "2017-03-01 00:00:00"),
        ("2017-03-12 01:45:00", "2017-03-12 02:00:00", "2017-03-12 00:00:00", "2017-03-01 00:00:00"),
    ],
)
def test_nearest_labels(spark, ts, hour, day, month):
    df = spark.createDataFrame([(ts,)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("t"))
    labels = bucket_labels(F.col("t"))
    row = df.select(*[v.cast("string").alias(k) for k, v in labels.items()]).first()
    assert (row["hour"], row["day"], row["month"]) == (hour, day, month)


def test_floor_labels(spark):
    df = spark.createDataFrame([("2017-06-30 23:59:59",)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("t"))
    labels = bucket_labels(F.col("t"), Alignment.FLOOR)
    row = df.select(*[v.cast("string").alias(k) for k, v in labels.items()]).first()
    assert (row["hour"], row["day"], row["month"]) == ("2017-06-30 23:00:00", "2017-06-30 00:00:00", "2017-06-01 00:00:00")


def test_quarter_and_week(spark):
    df = spark.createDataFrame([("2017-06-29 10:07:30",)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("t"))
    row = df.select(round_to_width(F.col("t"), 900).cast("string").alias("q"), week_from_day(F.col("t")).cast("string").alias("w")).first()
    assert (row.q, row.w) == ("2017-06-29 10:15:00", "2017-06-26 00:00:00")


def test_epoch_is_utc_reading(spark):
    df = spark.createDataFrame([("2017-06-04 00:00:00",), ("2017-03-12 02:30:00",)], "s STRING").select(F.col("s").cast("timestamp_ntz").alias("t"))
    got = [(r.s, r.ms) for r in df.select(epoch_seconds(F.col("t")).alias("s"), epoch_millis(F.col("t")).alias("ms")).collect()]
    assert got == [(1496534400, 1496534400000), (1489285800, 1489285800000)]


def test_bad_width_rejected():
    with pytest.raises(ValueError):
        round_to_width(None, 7 * 60)

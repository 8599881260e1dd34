"""Laws of the rollups on small random request sets built by the test."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from footfall.operators import popularity
from footfall.operators.rollups import build_rollups, hourly_bytes
from footfall.functions.times import bucket_labels

BASE = dt.datetime(2017, 6, 28, 0, 0, 0)
SCHEMA = "ip STRING, ts TIMESTAMP_NTZ, company STRING, size DOUBLE"

requests_strategy = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "d", "e", "A", " a", "f.g"]),
        st.integers(min_value=0, max_value=5 * 24 * 3600 - 1),
        st.sampled_from(["0000000001", "0000000002", "0000000003"]),
        st.integers(min_value=0, max_value=1000),
    ),
    min_size=1,
    max_size=40,
)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def frame(spark, rows):
    return spark.createDataFrame([(ip, BASE + dt.timedelta(seconds=s), c, float(z)) for ip, s, c, z in rows], SCHEMA)


def exact(df, label):
    labels = bucket_labels(F.col("ts"))
    keyed = df.select(labels[label].alias("date_time"), F.col("company").alias("cik"), "ip")
    return sorted(tuple(r) for r in keyed.groupBy("date_time", "cik").agg(F.count_distinct("ip")).collect())


def estimates(rows_df):
    return sorted(tuple(r) for r in rows_df.select("date_time", "cik", "unique_requests").collect())


@SETTINGS
@given(rows=requests_strategy)
def test_merged_sketches_count_each_visitor_once(spark, rows):
    df = frame(spark, rows)
    r = build_rollups(df)
    assert estimates(r.hourly) == exact(df, "hour")
    assert estimates(r.daily) == exact(df, "day")
    assert estimates(r.monthly) == exact(df, "month")


@SETTINGS
@given(rows=requests_strategy)
def test_repeated_requests_add_no_visitors(spark, rows):
    once = build_rollups(frame(spark, rows))
    twice = build_rollups(frame(spark, rows + rows))
    assert estimates(once.daily) == estimates(twice.daily)


@SETTINGS
@given(rows=requests_strategy)
def test_hourly_bytes_add_up(spark, rows):
    total = sum(z for *_, z in rows)
    got = hourly_bytes(frame(spark, rows)).agg(F.sum("size")).first()[0]
    assert got == total


@SETTINGS
@given(rows=requests_strategy, a=st.integers(0, 5 * 24), b=st.integers(0, 5 * 24))
def test_multigrain_equals_hourly_merge(spark, rows, a, b):
    start, end = sorted((BASE + dt.timedelta(hours=a), BASE + dt.timedelta(hours=b)))
    r = build_rollups(frame(spark, rows))
    multi = sorted(tuple(x) for x in popularity.range_uniques_multigrain(r, start, end).collect())
    hourly = sorted(tuple(x) for x in popularity.range_uniques(r, start, end).collect())
    assert multi == hourly


@SETTINGS
@given(rows=requests_strategy)
def test_trend_peak_is_one(spark, rows):
    df = frame(spark, rows)
    r = build_rollups(df)
    companies = spark.createDataFrame([("0000000001", "one"), ("0000000002", "two")], "cik STRING, company_name STRING")
    start, end = BASE, BASE + dt.timedelta(days=6)
    trend = popularity.company_trend(r, companies, start, end)
    values = [p.value for row in popularity.relative_popularity(trend, companies).collect() for p in row.data]
    if values:
        assert max(values) == 1.0

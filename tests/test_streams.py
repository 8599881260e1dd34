"""Streams keep every line, whatever order the lines arrive in. The log lines are invented."""

import os

from footfall.plans.streams import run_hourly_bytes_stream, run_trailing_day_leaderboard
from footfall.streaming.rollups import LOG_TABLE_SCHEMA


def land(spark, root, files):
    """One Parquet file per list of ``(date, visitor)``, landed in the given order."""
    for i, lines in enumerate(files):
        rows = [dict.fromkeys(LOG_TABLE_SCHEMA.names, "0.0") | {"ip": ip, "date": date, "time": "10:00:00", "size": "5.0", "accession": "0000000001-17-000001", "file_name": "log20170601.csv"} for date, ip in lines]
        out = os.path.join(root, f"part={i}")
        spark.createDataFrame([tuple(r[c] for c in LOG_TABLE_SCHEMA.names) for r in rows], LOG_TABLE_SCHEMA).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                os.utime(os.path.join(out, name), (1_700_000_000 + 60 * i,) * 2)
    return root


def days(df):
    return {f"{r.date_time:%m-%d}": r["size"] for r in df.collect()}


def test_a_line_dated_ahead_costs_no_later_line(spark, tmp_path):
    source = land(spark, str(tmp_path / "in"), [[("2017-06-01", "a"), ("2017-09-01", "a")], [("2017-06-02", "a")], [("2017-06-03", "a")]])
    assert days(run_hourly_bytes_stream(spark, source, str(tmp_path / "out"), files_per_batch=1)) == {"06-01": 5, "06-02": 5, "06-03": 5, "09-01": 5}


def test_files_may_arrive_newest_first(spark, tmp_path):
    source = land(spark, str(tmp_path / "in"), [[("2017-06-03", "a")], [("2017-06-02", "a")], [("2017-06-01", "a")]])
    assert days(run_hourly_bytes_stream(spark, source, str(tmp_path / "out"), files_per_batch=1)) == {"06-01": 5, "06-02": 5, "06-03": 5}


def test_the_leaderboard_covers_the_latest_day(spark, tmp_path):
    source = land(spark, str(tmp_path / "in"), [[("2017-06-01", "a"), ("2017-06-01", "b")], [("2017-06-03", "c")]])
    watchlist = spark.createDataFrame([(1, "CIK,Ticker,Name"), (2, "1,,First")], "line_no long, line string")
    lookup = spark.createDataFrame([(1, bytearray(b"FIRST:0000000001:"))], "line_no long, line binary")
    top = run_trailing_day_leaderboard(spark, source, watchlist, lookup, str(tmp_path / "out"), files_per_batch=1).collect()
    assert [(r["rank"], r.company_name, r.sum_unique_requests) for r in top] == [(1, "FIRST", 1)]

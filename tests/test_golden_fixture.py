"""End-to-end checks on a tiny hand-made archive whose answers are worked out by hand.

The rows are invented for the test. They cover rounding at the half hour and
at midday, a header line, a headerless file, a file outside 2010-2019, an
unparseable and an empty size, a filing agent, a duplicate watchlist key, a
quoted comma, a name with a colon, an accented name and a former name.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from footfall.operators import popularity
from footfall.operators.buckets import filter_watchlist
from footfall.operators.requests import OnBad, normalize_requests, quarantine_bad_requests, require_fields
from footfall.operators.rollups import build_rollups, hourly_bytes, rollup_row_counts
from footfall.plans.rollup_job import prepare, run_directory_job
from footfall.sources.access_log import read_log_files, scan_access_logs
from footfall.sources.lookup import company_directory, read_lookup_file, scan_company_lookup
from footfall.sources.watchlist import load_watchlist, read_watchlist_file

LOG_0629 = """ip,date,time,zone,cik,accession,extention,code,size,idx,norefer,noagent,find,crawler,browser
10.0.0.aaa,2017-06-29,10:29:59,0.0,1.0,0000000001-17-000001,a.htm,200.0,100.0,0.0,0.0,0.0,9.0,0.0,
10.0.0.aaa,2017-06-29,10:30:00,0.0,1.0,0000000001-17-000001,a.htm,200.0,200.0,0.0,0.0,0.0,9.0,0.0,
10.0.0.bbb,2017-06-29,11:00:00,0.0,9.0,0000000002-17-000001,b.htm,200.0,10.0,0.0,0.0,0.0,9.0,0.0,
10.0.0.ccc,2017-06-29,11:10:00,0.0,2.0,0000000002-17-000001,b.htm,404.0,abc,0.0,0.0,0.0,9.0,1.0,
10.0.0.ddd,2017-06-29,11:15:00,0.0,3.0,0000000003-17-000001,c.htm,200.0,1000.0,0.0,0.0,0.0,9.0,0.0,
10.0.0.aaa,2017-06-29,11:29:59,0.0,1.0,0000000001-17-000002,a.htm,304.0,,0.0,0.0,0.0,9.0,0.0,
10.0.0.aaa,2017-06-29,11:30:00,0.0,1.0,0000000001-17-000002,a.htm,200.0,50.0,0.0,0.0,0.0,9.0,0.0,
10.0.0.eee,2017-06-29,23:30:00,0.0,4.0,0000000004-17-000001,d.htm,200.0,5.0,0.0,0.0,0.0,9.0,0.0
"""
LOG_0630 = "10.0.0.bbb,2017-06-30,11:30:00,0.0,2.0,0000000002-17-000001,b.htm,200.0,1.0,0.0,0.0,0.0,9.0,0.0,\n"
LOG_OUTSIDE = "10.0.0.zzz,2009-01-01,10:00:00,0.0,1.0,0000000001-09-000001,a.htm,200.0,7.0,0.0,0.0,0.0,9.0,0.0,\n"
WATCHLIST = """CIK,Ticker,Name,Exchange,SIC,Business,Incorporated,IRS
1,OLD,Alpha Old,NASDAQ,1000,CA,DE,1
2,BET,"Beta, Inc",NASDAQ,1000,CA,DE,2
4,DEL,Delta,NASDAQ,1000,CA,DE,4
1,ALP,Alpha,NASDAQ,1000,CA,DE,1
"""
LOOKUP = "ALPHA CAFÉ INC:0000000001:\nBETA, INC:0000000002:\nGAMMA:RAY CORP:0000000003:\nZETA FORMER NAME:0000000001:\n"

C1, C2, C3, C4 = (f"{i:010d}" for i in (1, 2, 3, 4))


def ts(text):
    return dt.datetime.strptime(text, "%m-%d %H:%M").replace(year=2017)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("archive")
    logs = root / "logs"
    logs.mkdir()
    (logs / "log20170629.csv").write_text(LOG_0629)
    (logs / "log20170630.csv").write_text(LOG_0630)
    (logs / "log20090101.csv").write_text(LOG_OUTSIDE)
    (root / "watchlist.csv").write_text(WATCHLIST)
    (root / "lookup.txt").write_bytes(LOOKUP.encode("iso-8859-1"))
    raw = read_log_files(spark, str(logs))
    watch_lines = read_watchlist_file(spark, str(root / "watchlist.csv"))
    lookup_lines = read_lookup_file(spark, str(root / "lookup.txt"))
    inputs = prepare(raw, watch_lines)
    rollups = build_rollups(inputs.watched)
    directory = company_directory(scan_company_lookup(lookup_lines))
    return {
        "root": root,
        "raw": raw,
        "watch_lines": watch_lines,
        "lookup_lines": lookup_lines,
        "inputs": inputs,
        "rollups": rollups,
        "directory": directory,
    }


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_scan_skips_header_and_other_years(archive):
    lines = scan_access_logs(archive["raw"])
    assert lines.count() == 9
    assert {r.file_name for r in lines.select("file_name").distinct().collect()} == {"log20170629.csv", "log20170630.csv"}


def test_watchlist_last_line_wins_and_quoted_comma(archive):
    got = rows(load_watchlist(archive["watch_lines"]), "cik", "name", "ticker")
    assert got == [(C1, "Alpha", "ALP"), (C2, "Beta, Inc", "BET"), (C4, "Delta", "DEL")]


def test_directory_first_line_wins_colons_and_latin1(archive):
    got = rows(archive["directory"], "cik", "company_name")
    assert got == [(C1, "ALPHA CAFÉ INC"), (C2, "BETA, INC"), (C3, "GAMMA:RAY CORP")]


def test_hourly_bytes_round_to_nearest_hour(archive):
    got = rows(hourly_bytes(archive["inputs"].requests), "date_time", "size")
    assert got == [
        (ts("06-29 10:00"), 100.0),
        (ts("06-29 11:00"), 1210.0),
        (ts("06-29 12:00"), 50.0),
        (ts("06-30 00:00"), 5.0),
        (ts("06-30 12:00"), 1.0),
    ]


def test_hourly_daily_monthly_uniques(archive):
    r = archive["rollups"]
    assert rows(r.hourly, "cik", "date_time", "unique_requests") == [
        (C1, ts("06-29 10:00"), 1), (C1, ts("06-29 11:00"), 1), (C1, ts("06-29 12:00"), 1),
        (C2, ts("06-29 11:00"), 2), (C2, ts("06-30 12:00"), 1),
        (C4, ts("06-30 00:00"), 1),
    ]
    assert rows(r.daily, "cik", "date_time", "unique_requests") == [
        (C1, ts("06-29 00:00"), 1), (C1, ts("06-30 00:00"), 1),
        (C2, ts("06-29 00:00"), 2), (C2, ts("07-01 00:00"), 1),
        (C4, ts("06-30 00:00"), 1),
    ]
    assert rows(r.monthly, "cik", "date_time", "unique_requests") == [
        (C1, ts("06-01 00:00"), 1), (C2, ts("06-01 00:00"), 2), (C2, ts("07-01 00:00"), 1), (C4, ts("06-01 00:00"), 1),
    ]


def test_row_counts(archive):
    counts = dict(rows(rollup_row_counts(hourly_bytes(archive["inputs"].requests), archive["rollups"]), "table_name", "row_count"))
    assert counts == {"bytes_hourly": 5, "uniques_hourly": 6, "uniques_daily": 5, "uniques_monthly": 4}


def test_top_companies_one_day_is_hourly_and_drops_unnamed(archive):
    top = popularity.top_companies(archive["rollups"], archive["directory"], "2017-06-29 00:00", "2017-06-30 00:00")
    assert rows(top, "rank", "cik", "sum_unique_requests") == [(1, C1, 3), (2, C2, 2)]


def test_reranked_order_flips(archive):
    top = popularity.top_companies_reranked(archive["rollups"], archive["directory"], "2017-06-29 00:00", "2017-06-30 00:00")
    assert rows(top, "rank", "cik", "unique_requests") == [(1, C2, 2), (2, C1, 1)]


def test_exactly_seven_days_is_hourly(archive):
    top = popularity.top_companies(archive["rollups"], archive["directory"], "2017-06-24 00:00", "2017-07-01 00:00")
    assert rows(top, "cik", "sum_unique_requests") == [(C1, 3), (C2, 3)]


def test_over_seven_days_is_daily(archive):
    top = popularity.top_companies(archive["rollups"], archive["directory"], "2017-06-24 00:00", "2017-07-01 00:01")
    assert rows(top, "rank", "cik", "sum_unique_requests") == [(1, C2, 3), (2, C1, 2)]


def test_relative_popularity_shared_peak(archive):
    companies = archive["directory"].where(F.col("cik").isin(C1, C2))
    trend = popularity.company_trend(archive["rollups"], companies, "2017-06-29 00:00", "2017-06-30 00:00")
    series = {r.cik: [p.value for p in r.data] for r in popularity.relative_popularity(trend, companies).collect()}
    assert series == {C1: [0.5, 0.5, 0.5], C2: [1.0]}


def test_reversed_range_and_empty_selection(archive):
    assert popularity.rollup_range(archive["rollups"], "2017-06-30 00:00", "2017-06-29 00:00").count() == 0
    none = archive["directory"].where(F.lit(False))
    trend = popularity.company_trend(archive["rollups"], none, "2017-06-29 00:00", "2017-06-30 00:00")
    assert popularity.relative_popularity(trend, none).count() == 0


def test_multigrain_equals_hourly_merge(archive):
    a = rows(popularity.range_uniques_multigrain(archive["rollups"], "2017-06-01 00:00", "2017-07-02 00:00"), "cik", "unique_requests")
    b = rows(popularity.range_uniques(archive["rollups"], "2017-06-01 00:00", "2017-07-02 00:00"), "cik", "unique_requests")
    assert a == b == [(C1, 1), (C2, 2), (C4, 1)]


def test_missing_field_raises(spark):
    df = spark.createDataFrame([("1", "2017-06-29", "10:00:00")], "ip STRING, date STRING, time STRING")
    with pytest.raises(ValueError, match="size"):
        require_fields(df)


def test_short_line_is_quarantined_or_fails(spark, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    (logs / "log20170629.csv").write_text(LOG_0629 + "10.0.0.fff,2017-06-29\n")
    lines = scan_access_logs(read_log_files(spark, str(logs)))
    bad = quarantine_bad_requests(lines).collect()
    assert [(r.ip, r.reason) for r in bad] == [("10.0.0.fff", "bad_time")]
    assert normalize_requests(lines).count() == 8
    with pytest.raises(Exception, match="bad_time"):
        normalize_requests(lines, OnBad.FAIL).collect()


def test_directory_job_replaces_table(archive, spark):
    out = str(archive["root"] / "dir")
    for _ in range(2):
        got = rows(run_directory_job(archive["lookup_lines"], out), "cik", "company_name")
    assert got == [(C1, "ALPHA CAFÉ INC"), (C2, "BETA, INC"), (C3, "GAMMA:RAY CORP")]


def test_watch_filter_uses_accession_not_log_cik(archive):
    watched = filter_watchlist(archive["inputs"].requests, archive["inputs"].watchlist)
    assert sorted({r.company for r in watched.collect()}) == [C1, C2, C4]

"""The block cover used to answer many ranges at once sums exactly the rows a range holds.

Rollup rows and requested ranges are made up for the test, with ranges that
start and end inside blocks, on block edges, across month ends, reversed,
exactly seven days long and a minute longer.
"""

import datetime as dt

from pyspark.sql import functions as F

from footfall.operators import web
from footfall.operators.rollups import Rollups
from footfall.operators.web import parse_ui_requests, range_scores

RANGES = [
    "2017-01-30 13:00 - 2017-03-02 05:00",
    "2017-02-01 00:00 - 2017-02-28 00:00",
    "2017-02-03 07:30 - 2017-02-10 07:30",
    "2017-02-03 07:30 - 2017-02-10 07:31",
    "2017-02-05 00:00 - 2017-02-05 23:00",
    "2017-02-10 00:00 - 2017-02-01 00:00",
    "2016-12-31 23:00 - 2017-03-31 00:00",
    " 2017-02-14 10:00 - 2017-02-14 10:00 ",
]


def test_block_cover_equals_brute_force(spark):
    start = dt.datetime(2017, 1, 25)
    hourly_rows, daily_rows = [], []
    for h in range(0, 24 * 70, 5):
        t = start + dt.timedelta(hours=h)
        hourly_rows.append((t, "0000000001", (h % 7) + 1))
        if h % 3 == 0:
            hourly_rows.append((t, "0000000002", (h % 4) + 1))
    for d in range(70):
        t = start + dt.timedelta(days=d)
        daily_rows.append((t, "0000000001", d % 5 + 1))
        daily_rows.append((t, "0000000002", d % 3 + 1))
    schema = "date_time TIMESTAMP_NTZ, cik STRING, unique_requests BIGINT"
    hourly = spark.createDataFrame(hourly_rows, schema)
    daily = spark.createDataFrame(daily_rows, schema)
    rollups = Rollups(hourly, daily, daily.where(F.lit(False)))
    requests = spark.createDataFrame(
        [(i, dt.datetime(2017, 7, 1), r, []) for i, r in enumerate(RANGES)],
        "request_id BIGINT, submitted_at TIMESTAMP_NTZ, date_time_range STRING, check ARRAY<STRING>",
    )
    parsed = parse_ui_requests(requests)
    got = {(r.request_id, r.cik): r.sum_unique_requests for r in range_scores(rollups, parsed).collect()}

    want = {}
    for p in parsed.collect():
        if not p.valid:
            continue
        rows = daily_rows if p.grain == "daily" else hourly_rows
        for t, cik, n in rows:
            if p.range_start <= t <= p.range_end:
                want[(p.request_id, cik)] = want.get((p.request_id, cik), 0) + n
    assert got == want
    assert {p.request_id: p.grain for p in parsed.collect() if p.valid} == {0: "daily", 1: "daily", 2: "hourly", 3: "daily", 4: "hourly", 6: "daily", 7: "hourly"}


def test_best_companies_of_many_ranges_equal_a_full_ranking(spark, monkeypatch):
    """Few companies per task, equal scores, scores of 0 and companies without a name don't change the ranking."""
    monkeypatch.setattr(web, "COMPANIES_AT_ONCE", {"hourly": 40, "daily": 30})
    start = dt.datetime(2017, 2, 1)
    ciks = [f"{c:010d}" for c in range(150)]
    hourly_rows = [(start + dt.timedelta(hours=(7 * c + 31 * i) % 600), cik, (c * i) % 4) for c, cik in enumerate(ciks) for i in range(6)]
    daily_rows = [(start + dt.timedelta(days=(c + 5 * i) % 25), cik, (c + i) % 3) for c, cik in enumerate(ciks) for i in range(4)]
    schema = "date_time TIMESTAMP_NTZ, cik STRING, unique_requests BIGINT"
    daily = spark.createDataFrame(daily_rows, schema)
    rollups = Rollups(spark.createDataFrame(hourly_rows, schema), daily, daily.where(F.lit(False)))
    spans = [(13 * i % 400, (1, 30, 168, 400)[i % 4]) for i in range(24)]
    wanted = {i: (start + dt.timedelta(hours=at, minutes=i), start + dt.timedelta(hours=at + long)) for i, (at, long) in enumerate(spans)}
    requests = spark.createDataFrame(
        [(i, start, f"{a:%Y-%m-%d %H:%M} - {b:%Y-%m-%d %H:%M}", []) for i, (a, b) in wanted.items()],
        "request_id BIGINT, submitted_at TIMESTAMP_NTZ, date_time_range STRING, check ARRAY<STRING>",
    )
    named = ciks[::2]
    directory = spark.createDataFrame([(cik, f"COMPANY {cik}") for cik in named], "cik STRING, company_name STRING")
    want = set()
    for i, (a, b) in wanted.items():
        scores = {}
        for t, cik, n in daily_rows if b - a > dt.timedelta(days=7) else hourly_rows:
            if a <= t <= b and cik in named:
                scores[cik] = scores.get(cik, 0) + n
        best = sorted(scores.items(), key=lambda found: (-found[1], found[0]))[:5]
        want |= {(i, rank, f"COMPANY {cik}", cik, score) for rank, (cik, score) in enumerate(best, 1)}
    got = web.web_top_companies(rollups, requests, directory, k=5).collect()
    assert len(got) == len(want) and {tuple(row) for row in got} == want
    # Only the best of each range are handed on, not a score for every company.
    assert web.range_scores(rollups, parse_ui_requests(requests), k=5).count() <= 5 * len(wanted)

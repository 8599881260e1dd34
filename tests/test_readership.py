"""Sessions, peers and surges against plain loops over invented requests."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from footfall.operators.readership import interest_surges, reading_sessions, search_peers

START = dt.datetime(2017, 1, 1, 15)
SCHEMA = "ip string, ts timestamp_ntz, company string, accession string"


@pytest.fixture(scope="module")
def requests():
    """One visitor has a third of all requests; many gaps are exactly half an hour."""
    draw, rows = random.Random(5), []
    for visitor in [*"abcdefgh", *["busy"] * 4]:
        at = START
        for _ in range(150):
            at += dt.timedelta(seconds=draw.choice([0, 1, 900, 1800, 1800, 1801, 5400, 90_000, 90_000]))
            company = f"c{draw.randrange(6)}"
            rows.append((visitor, at, company, f"{company}-{draw.randrange(3)}"))
    return rows


@pytest.fixture(scope="module")
def tables(spark, requests):
    watchlist = spark.createDataFrame([(f"c{i}",) for i in range(5)], "cik string")
    directory = spark.createDataFrame([(f"c{i}", f"name {i}") for i in range(1, 6)], "cik string, company_name string")
    return spark.createDataFrame(requests, SCHEMA), watchlist, directory


def test_sessions_equal_a_loop(requests, tables):
    read, last, number = defaultdict(lambda: defaultdict(set)), {}, Counter()
    for ip, ts, company, accession in sorted(requests):
        if ts - last.get(ip, dt.datetime.min) > dt.timedelta(minutes=30):
            number[ip] += 1
        last[ip] = ts
        read[company][ip, number[ip]].add(accession)
    want = {}
    for company, sessions in read.items():
        by_visitor = Counter(ip for ip, _ in sessions)
        documents = [len(found) for found in sessions.values()]
        want[company] = (len(sessions), documents.count(1), pytest.approx(sum(documents) / len(sessions)), len(by_visitor), sum(n > 1 for n in by_visitor.values()))
    want.pop("c5")  # not watched
    assert {r.cik: tuple(r)[1:] for r in reading_sessions(*tables[:2]).collect()} == want


def test_peers_equal_a_loop(requests, tables):
    days = defaultdict(set)
    for ip, ts, company, _ in requests:
        days[company].add((ip, (ts + dt.timedelta(hours=12, minutes=30)).date()))
    want = {}
    for company, own in days.items():
        shared = sorted((-len(own & days[peer]), peer) for peer in days if peer != company and own & days[peer])[:3]
        want |= {(company, peer): (i, -n, pytest.approx(-n / len(own))) for i, (n, peer) in enumerate(shared, 1)}
    got = search_peers(tables[0], tables[2], k=3).collect()
    assert {(r.cik, r.peer_cik): (r["rank"], r.shared_days, r.share) for r in got} == want
    assert all(r.peer_name == (None if r.peer_cik == "c0" else f"name {r.peer_cik[1:]}") for r in got)


def test_surges_equal_a_loop(requests, tables):
    levels = defaultdict(set)
    for ip, ts, company, _ in requests:
        levels[(ts + dt.timedelta(hours=12, minutes=30)).date(), company].add(ip)
    first, want = min(day for day, _ in levels), {}
    for day in {day for day, _ in levels if day >= first + dt.timedelta(days=28)}:
        found = []
        for (other, company), visitors in levels.items():
            usual = sum(len(levels.get((day - dt.timedelta(days=7 * w), company), ())) for w in (1, 2, 3, 4)) / 4
            score = (len(visitors) - usual) / (usual + 1) ** 0.5
            if other == day and company != "c0" and score > 0:
                found.append((-score, company, len(visitors), usual))
        want |= {(day, company): (i, n, usual) for i, (_, company, n, usual) in enumerate(sorted(found)[:2], 1)}
    got = interest_surges(tables[0], tables[0], tables[2], k=2).collect()
    assert want and {(r.date_time.date(), r.cik): (r["rank"], r.unique_requests, r.baseline) for r in got} == want

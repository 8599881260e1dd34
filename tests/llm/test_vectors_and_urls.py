"""Vector searches and url verdicts against brute force, on small invented rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.llm.collision_search import near_neighbours
from footfall.llm.pivot_search import largest_products
from footfall.llm.url_filter import judge_urls

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors():
    random = np.random.default_rng(5)
    rows = random.standard_normal((300, 8)).astype(np.float32)
    rows[40:80] = rows[40]  # many equal vectors, so ties
    return rows


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None, "x"), (920, [None] + [1.0] * 7, "x"), (940, [float("nan")] * 8, "x"), (960, [float("inf")] * 8, "x"), (980, [], "x")]
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(vectors)] + odd, SCHEMA)


def expected(points, k):
    out = {}
    for q in range(0, len(points), 20):
        scores = points @ points[q]
        out[q] = [i for i in np.lexsort((np.arange(len(points)), -scores)) if i != q][:k]
    return out


def found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append(r.vec_id)
    return out


def test_largest_products_equal_brute_force_with_ties(spark, table, vectors):
    got = found(largest_products(table, F.col("vec_id") % 20 == 0, component=lambda x: F.floor(64 * x)))
    assert got == expected(np.floor(64 * vectors.astype(np.float64)), 20)
    assert largest_products(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_near_neighbours_reach_their_recall(spark, table, vectors):
    got, want = found(near_neighbours(table, F.col("vec_id") % 20 == 0)), expected(vectors.astype(np.float64), 20)
    assert set(got) == set(want)
    # Ties among the equal vectors may go to any of them that was found.
    scores = lambda q, ids: sorted((vectors.astype(np.float64)[ids] @ vectors[q].astype(np.float64)).round(9))
    assert np.mean([len(np.intersect1d(scores(q, got[q]), scores(q, want[q]))) / len(set(scores(q, want[q]))) for q in want]) >= 0.9
    assert near_neighbours(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0


def test_near_neighbours_look_past_repeated_rows_of_the_query(spark, vectors):
    rows = [(0, vectors[0].tolist(), "x")] * 400 + [(i, v.tolist(), "x") for i, v in enumerate(vectors[1:40], 1)]
    got = found(near_neighbours(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0))
    assert len(got[0]) == 20 and 0 not in got[0]


def test_urls_follow_the_longest_rule_and_else_their_template(spark):
    rules = {"net/": "block", "a.net/en/": "allow", "b.org/ads/": "block"}
    urls = ["http://X.A.net/en/1?q", "http://a.net/EN/1", "https://a.net", "ftp://bnet/x", None, "no scheme", "http://c.net#f/"]
    urls += [f"http://b.org/ads/{i}" for i in range(40)] + [f"http://b.org/news/{i}" for i in range(40)] + ["http://b.org/ADS/7"]
    rows = {r.page_id: r for r in judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()}
    assert len(rows) == len(urls)
    assert [(r.host, r.path, r.rule) for i, r in sorted(rows.items())][:7] == [
        ("x.a.net", "/en/1", "a.net/en/"), ("a.net", "/EN/1", "net/"), ("a.net", "", None), ("bnet", "/x", None), ("", "", None), ("", "", None), ("c.net", "", None),
    ]
    assert {rows[i].verdict for i in range(7, 47)} == {"block"} and {rows[i].verdict for i in range(47, 87)} == {"allow"}
    assert rows[87].rule is None and rows[87].verdict == "block"  # no rule fits, but its template is full of blocked urls
    assert judge_urls(spark.createDataFrame([], "page_id long, url string"), rules).count() == 0


def test_few_blocked_urls_do_not_block_the_many_beside_them(spark):
    urls = [f"http://small.org/de/{i}" for i in range(4)] + [f"http://small.org/{lang}/{i}" for i in range(15) for lang in ("en", "fr")]
    rows = judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), {"small.org/de/": "block"}).collect()
    assert {r.page_id for r in rows if r.verdict == "block"} == set(range(4))

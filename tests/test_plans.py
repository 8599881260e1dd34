"""The physical plans are the ones wanted at scale.

Scans read only the columns a query needs, the watchlist filter is a broadcast
semi-join, no Python runs per row, rankings use a bounded top-k instead of a
global sort, and stored rollups are pruned by month partition.
"""

import contextlib
import io

from footfall.plans import reports


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def scan_schema(text, table):
    lines = text.splitlines()
    for i, line in enumerate(lines):
        if line.startswith("Location:") and f"{table}.parquet" in line:
            for follow in lines[i:i + 6]:
                if follow.startswith("ReadSchema:"):
                    return follow
    raise AssertionError(f"no scan of {table}")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def test_hourly_rollup_prunes_columns_and_broadcasts_watchlist(spark, sf001):
    text = plan(reports.hourly_uniques_32_registers_report(spark, sf001))
    schema = scan_schema(text, "access_log")
    for unused in ("zone", "extention", "code", "idx", "norefer", "noagent", "find", "crawler", "browser"):
        assert unused not in schema
    assert "BroadcastHashJoin LeftSemi" in text
    assert not any(node in text for node in PYTHON_NODES)


def test_partial_aggregation_before_shuffle(spark, sf001):
    text = plan(reports.traffic_profile_report(spark, sf001))
    assert text.index("ObjectHashAggregate") < text.index("Exchange") or "partial_hll_sketch_agg" in text
    assert "partial_hll_sketch_agg" in text


def test_top_k_is_bounded(spark, sf001):
    text = plan(reports.top_documents_report(spark, sf001))
    assert "TakeOrderedAndProject" in text
    assert "Sort [" not in text.split("TakeOrderedAndProject")[0]


def test_no_python_in_any_report(spark, sf001):
    for name in ("ingest_file_summary", "duplicate_line_audit", "web_checked_companies", "parse_ui_requests", "sketch_registers"):
        text = plan(getattr(reports, f"{name}_report")(spark, sf001))
        assert not any(node in text for node in PYTHON_NODES), name


def test_range_reports_prune_the_log_by_date(spark, sf001):
    from footfall.sources.access_log import lines_around

    log = lines_around(spark.read.parquet(f"{sf001}/access_log.parquet"), "2017-06-03 08:00", "2017-06-16 20:00")
    plan = log._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2017-06-02)" in plan and "LessThanOrEqual(date,2017-06-17)" in plan

"""Named reports over a folder of archive tables.

Every function takes ``(spark, root)`` where ``root`` holds the ``access_log``,
``watchlist``, ``cik_lookup`` and ``ui_requests`` tables (see
``footfall.sources.catalog``), plus optional parameters, and returns a lazy
DataFrame. Range parameters default to the demo range of the web page,
2017-06-03 08:00 to 2017-06-16 08:00. Sketch columns are not returned; the
stored tables keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions import sketch
from footfall.functions.times import Alignment, TimeRange, bucket_labels
from footfall.operators import audits, popularity, readership, web
from footfall.operators.buckets import assign_buckets, filter_watchlist
from footfall.operators.requests import attribute_by_log_cik, quarantine_bad_requests
from footfall.operators.rollups import (
    Rollups,
    daily_uniques,
    document_uniques,
    exact_uniques,
    hourly_bytes,
    hourly_uniques,
    monthly_uniques,
    rollup_row_counts,
    traffic_profile,
    weekly_uniques,
)
from footfall.plans.rollup_job import LogInputs, checkpointed_rollups, prepare, run_directory_job, run_rollup_job
from footfall.plans.workspace import fresh_dir
from footfall.sources import rollup_store
from footfall.sources.access_log import lines_around, scan_access_logs
from footfall.sources.catalog import ArchiveTables
from footfall.sources.lookup import company_directory, company_name_history, scan_company_lookup
from footfall.sources.watchlist import load_watchlist, watchlist_duplicates
from footfall.functions.sketch import COARSE_LG_K, register_sketch_aggs, registers_estimate

DEMO_START = "2017-06-03 08:00"
DEMO_END = "2017-06-16 08:00"
WEEK_START = "2017-03-06 08:00"
WEEK_END = "2017-03-13 08:00"
LONG_START = "2016-08-10 08:00"
LONG_END = "2017-02-20 17:00"


def _inputs(spark: SparkSession, root: str, around: tuple | None = None) -> LogInputs:
    """The log's inputs; with ``around``, a start and end, only the lines that buckets in that range need."""
    t = ArchiveTables(spark, root)
    log = t.access_log if around is None else lines_around(t.access_log, *around)
    return prepare(log, t.watchlist_lines)


def _rollups(
    spark: SparkSession, root: str, lg_k: int = sketch.DEFAULT_LG_K, align: Alignment | str = Alignment.NEAREST, around: tuple | None = None
) -> Rollups:
    """Rollups of the log, with the hourly rollup computed once (see ``checkpointed_rollups``)."""
    return checkpointed_rollups(_inputs(spark, root, around).watched, lg_k, align)


def _directory(spark: SparkSession, root: str) -> DataFrame:
    return company_directory(scan_company_lookup(ArchiveTables(spark, root).lookup_lines))


def _no_sketch(df: DataFrame) -> DataFrame:
    return df.drop("hll")


# Scans and typing -------------------------------------------------------------


def scan_access_logs_report(spark: SparkSession, root: str) -> DataFrame:
    """Data lines of the 2010-2019 files, header lines left out, all fields raw."""
    return scan_access_logs(ArchiveTables(spark, root).access_log)


def normalize_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests, typed."""
    return _inputs(spark, root).requests


def quarantine_bad_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Invalid data lines with their reason."""
    return quarantine_bad_requests(scan_access_logs(ArchiveTables(spark, root).access_log))


def load_watchlist_report(spark: SparkSession, root: str) -> DataFrame:
    """One row per watched key with its last-listed name and ticker."""
    return load_watchlist(ArchiveTables(spark, root).watchlist_lines)


def watchlist_duplicates_report(spark: SparkSession, root: str) -> DataFrame:
    """Watched keys listed on more than one line, with the winning line."""
    return watchlist_duplicates(ArchiveTables(spark, root).watchlist_lines)


def scan_company_lookup_report(spark: SparkSession, root: str) -> DataFrame:
    """Well-formed lookup lines split into name and padded key."""
    return scan_company_lookup(ArchiveTables(spark, root).lookup_lines)


def company_directory_report(spark: SparkSession, root: str) -> DataFrame:
    """One display name per key, from its first lookup line."""
    return _directory(spark, root).select("cik", "company_name")


def company_name_history_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys with several lookup lines, names in line order."""
    return company_name_history(scan_company_lookup(ArchiveTables(spark, root).lookup_lines))


def assign_buckets_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests with quarter-hour, hour, day and month labels."""
    return assign_buckets(_inputs(spark, root).requests).select("ip", "company", "ts", "quarter", "hour", "day", "month")


def filter_watchlist_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid requests of watched companies."""
    return _inputs(spark, root).watched


# Rollups ------------------------------------------------------------------------


def hourly_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes served per hour over all valid requests."""
    return hourly_bytes(_inputs(spark, root).requests)


def hourly_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct visitors per watched company and hour."""
    return _no_sketch(_rollups(spark, root).hourly)


def daily_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily estimates merged from hourly sketches."""
    return _no_sketch(_rollups(spark, root).daily)


def monthly_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Monthly estimates merged from daily sketches."""
    return _no_sketch(_rollups(spark, root).monthly)


def weekly_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Weekly estimates merged from daily sketches, with the previous week's."""
    return weekly_uniques(_rollups(spark, root).daily)


def calendar_rollups_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly, daily and monthly estimates in calendar buckets."""
    return _rollups(spark, root, align=Alignment.FLOOR).stacked()


def hourly_uniques_by_log_cik_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly estimates attributing requests by the log's cik field."""
    inputs = _inputs(spark, root)
    watched = filter_watchlist(attribute_by_log_cik(inputs.requests), inputs.watchlist)
    return _no_sketch(hourly_uniques(watched))


def hourly_uniques_32_registers_report(spark: SparkSession, root: str) -> DataFrame:
    """Hourly estimates at the coarse precision of 32 registers."""
    return _no_sketch(hourly_uniques(_inputs(spark, root).watched, COARSE_LG_K))


def traffic_profile_report(spark: SparkSession, root: str) -> DataFrame:
    """Site-wide bytes and estimated distinct visitors per hour."""
    return _no_sketch(traffic_profile(_inputs(spark, root).requests))


def document_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Per document: company, exact requests and estimated distinct visitors."""
    return document_uniques(_inputs(spark, root).requests)


def rollup_row_counts_report(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of the byte series and the three rollups."""
    return rollup_row_counts(hourly_bytes(_inputs(spark, root).requests), _rollups(spark, root))


def sketch_registers_report(spark: SparkSession, root: str, lg_k: int = COARSE_LG_K) -> DataFrame:
    """A readable register sketch per watched company and hour, with its estimate."""
    watched = _inputs(spark, root).watched
    hour = bucket_labels(F.col("ts"))["hour"]
    grouped = watched.groupBy(hour.alias("date_time"), F.col("company").alias("cik")).agg(
        register_sketch_aggs(F.col("ip"), lg_k).alias("registers")
    )
    return grouped.withColumn("unique_requests", registers_estimate(F.col("registers"), lg_k))


# Range questions --------------------------------------------------------------------


def rollup_range_report(spark: SparkSession, root: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Rollup rows of a range at the grain the range picks."""
    return _no_sketch(popularity.rollup_range(_rollups(spark, root, around=(start, end)), start, end))


def range_totals_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Summed per-bucket estimates per company over a range."""
    return popularity.range_totals(_rollups(spark, root, around=(start, end)), start, end)


def attach_company_names_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Range scores of the companies that have a directory name."""
    totals = popularity.range_totals(_rollups(spark, root, around=(start, end)), start, end)
    return popularity.attach_company_names(totals, _directory(spark, root))


def top_companies_report(
    spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END, k: int = popularity.DEFAULT_K
) -> DataFrame:
    """The ten most popular named watched companies of a range."""
    return popularity.top_companies(_rollups(spark, root, around=(start, end)), _directory(spark, root), start, end, k)


def company_trend_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Counts over time of the range's top companies."""
    rollups = _rollups(spark, root, around=(start, end))
    top = popularity.top_companies(rollups, _directory(spark, root), start, end)
    return popularity.company_trend(rollups, top, start, end)


def relative_popularity_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Peak-scaled series of the range's top companies."""
    rollups = _rollups(spark, root, around=(start, end))
    top = popularity.top_companies(rollups, _directory(spark, root), start, end)
    return popularity.relative_popularity(popularity.company_trend(rollups, top, start, end), top)


def company_sketches_report(spark: SparkSession, root: str, start: str = WEEK_START, end: str = WEEK_END) -> DataFrame:
    """Hourly rows of the range's 20-company shortlist."""
    rollups = _rollups(spark, root, around=(start, end))
    short = popularity.shortlist(rollups, _directory(spark, root), start, end)
    return popularity.company_sketches(rollups, short, start, end).select("date_time", "cik", "unique_requests")


def range_uniques_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Distinct visitors per company over a range, each visitor once."""
    return popularity.range_uniques(_rollups(spark, root, around=(start, end)), start, end)


def range_uniques_multigrain_report(spark: SparkSession, root: str, start: str = LONG_START, end: str = LONG_END, store_root: str | None = None) -> DataFrame:
    """Range distinct visitors from a store's whole months, whole days and leftover hours.

    Without a store of its own, the report first fills one with the lines around the range.
    """
    if store_root is None:
        store_root, t = fresh_dir(spark, "rollups"), ArchiveTables(spark, root)
        run_rollup_job(lines_around(t.access_log, start, end), t.watchlist_lines, store_root)
    return popularity.range_uniques_multigrain(rollup_store.read_cover(spark, store_root, start, end), start, end)


def top_companies_reranked_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Shortlist by summed hourly score, rank by merged distinct visitors."""
    return popularity.top_companies_reranked(_rollups(spark, root, around=(start, end)), _directory(spark, root), start, end)


def top_companies_true_uniques_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Top named companies by distinct visitors over the range, no shortlist."""
    return popularity.top_companies_true_uniques(_rollups(spark, root, around=(start, end)), _directory(spark, root), start, end)


def monthly_top_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """Top ten named companies of every month."""
    return popularity.top_per_period(_rollups(spark, root).monthly, _directory(spark, root))


def daily_top_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """Top ten named companies of every day."""
    return popularity.top_per_period(_rollups(spark, root).daily, _directory(spark, root))


def company_peak_hour_report(spark: SparkSession, root: str) -> DataFrame:
    """Each watched company's busiest hour."""
    return popularity.company_peak_hour(_rollups(spark, root).hourly)


def company_audience_overlap_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Visitors shared by each pair of the range's top companies."""
    rollups = _rollups(spark, root, around=(start, end))
    top = popularity.top_companies(rollups, _directory(spark, root), start, end)
    return popularity.audience_overlap(rollups, top, start, end)


def watchlist_range_summary_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Every watched company side by side: requests, summed score and distinct visitors in a range."""
    inputs = _inputs(spark, root, (start, end))
    rollups = _rollups(spark, root, around=(start, end))
    rng = TimeRange.of(start, end)
    hour = bucket_labels(F.col("ts"))["hour"]
    counts = (
        inputs.watched.where(rng.contains(hour))
        .groupBy(F.col("company").alias("cik"))
        .agg(F.count(F.lit(1)).alias("requests"))
    )
    totals = popularity.range_totals(rollups, start, end).withColumnRenamed("sum_unique_requests", "score")
    uniques = popularity.range_uniques(rollups, start, end)
    out = (
        inputs.watchlist.join(_directory(spark, root), "cik", "left")
        .join(counts, "cik", "left")
        .join(totals, "cik", "left")
        .join(uniques, "cik", "left")
    )
    return out.select(
        "cik", "ticker", "name", "company_name",
        F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("score", F.lit(0)).cast("long").alias("score"),
        F.coalesce("unique_requests", F.lit(0)).cast("long").alias("unique_requests"),
    )


# Exact audits ------------------------------------------------------------------------


def exact_hourly_uniques_report(spark: SparkSession, root: str) -> DataFrame:
    """Exact distinct visitors and requests per watched company and hour."""
    watched = _inputs(spark, root).watched.withColumn("date_time", bucket_labels(F.col("ts"))["hour"])
    return exact_uniques(watched.withColumnRenamed("company", "cik"), ["date_time", "cik"])


def exact_range_uniques_report(spark: SparkSession, root: str, start: str = DEMO_START, end: str = DEMO_END) -> DataFrame:
    """Exact distinct visitors and requests per watched company over a range."""
    rng = TimeRange.of(start, end)
    watched = _inputs(spark, root, (start, end)).watched.where(rng.contains(bucket_labels(F.col("ts"))["hour"]))
    return exact_uniques(watched.withColumnRenamed("company", "cik"), ["cik"])


def unnamed_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """Watched companies with traffic but no directory name."""
    return audits.unnamed_companies(_inputs(spark, root).watched, _directory(spark, root))


def attribution_mismatch_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests whose filer differs from the log's cik field."""
    return audits.attribution_mismatch(_inputs(spark, root).requests)


def late_request_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Valid lines dated before or after their file's date."""
    return audits.late_request_audit(_inputs(spark, root).requests)


def duplicate_line_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per file, exact repeats of data lines."""
    return audits.duplicate_line_audit(scan_access_logs(ArchiveTables(spark, root).access_log))


def ingest_file_summary_report(spark: SparkSession, root: str) -> DataFrame:
    """Per log file (every file), the load report."""
    t = ArchiveTables(spark, root)
    return audits.ingest_file_summary(t.access_log, load_watchlist(t.watchlist_lines))


def sketch_accuracy_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per grain, how far the rollup estimates stray from exact counts."""
    watched = _inputs(spark, root).watched
    estimates = _rollups(spark, root).stacked()
    exact = audits.exact_bucket_uniques(assign_buckets(watched))
    return audits.sketch_accuracy_audit(estimates, exact)


def top_documents_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The documents with the most distinct visitors, with their companies' names."""
    docs = document_uniques(_inputs(spark, root).requests)
    top = popularity.rank_top(docs, "unique_requests", k, tie="accession")
    named = top.join(_directory(spark, root).withColumnRenamed("cik", "company"), "company", "left")
    return named.select("rank", "accession", "company", "company_name", "requests", "unique_requests")


# Web form ----------------------------------------------------------------------------


def parse_ui_requests_report(spark: SparkSession, root: str) -> DataFrame:
    """Bounds, validity and grain of every web-form request."""
    return web.parse_ui_requests(ArchiveTables(spark, root).ui_requests)


def web_checked_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """Ticked companies of every web-form request."""
    return web.checked_companies(ArchiveTables(spark, root).ui_requests)


def web_top_companies_report(spark: SparkSession, root: str) -> DataFrame:
    """The ranking answer of every valid web-form request."""
    t = ArchiveTables(spark, root)
    return web.web_top_companies(_rollups(spark, root), t.ui_requests, _directory(spark, root))


def web_trend_series_report(spark: SparkSession, root: str) -> DataFrame:
    """The trend-chart answer of every valid web-form request."""
    t = ArchiveTables(spark, root)
    return web.web_trend_series(_rollups(spark, root), t.ui_requests)


# Jobs -------------------------------------------------------------------------------------


def rollup_build_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the batch job into a fresh folder and return the stored rollup rows."""
    out_root = out_root or fresh_dir(spark, "rollups")
    t = ArchiveTables(spark, root)
    run_rollup_job(t.access_log, t.watchlist_lines, out_root).collect()
    return _no_sketch(rollup_store.read_rollups(spark, out_root).stacked())


def directory_build_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Run the directory job into a fresh folder and return the stored directory."""
    out_root = out_root or fresh_dir(spark, "directory")
    return run_directory_job(ArchiveTables(spark, root).lookup_lines, out_root)


def rollup_store_roundtrip_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Stored rollups read back, each coarser row next to the re-merge of its stored finer rows."""
    out_root = out_root or fresh_dir(spark, "roundtrip")
    t = ArchiveTables(spark, root)
    run_rollup_job(t.access_log, t.watchlist_lines, out_root).collect()
    stored = rollup_store.read_rollups(spark, out_root)
    re_daily = daily_uniques(stored.hourly, stored.align).select("date_time", "cik", F.col("unique_requests").alias("remerged"))
    re_monthly = monthly_uniques(stored.daily).select("date_time", "cik", F.col("unique_requests").alias("remerged"))
    hourly = stored.hourly.select(F.lit("hourly").alias("grain"), "date_time", "cik", "unique_requests", F.lit(None).cast("long").alias("remerged"))
    daily = stored.daily.join(re_daily, ["date_time", "cik"], "left").select(F.lit("daily").alias("grain"), "date_time", "cik", "unique_requests", "remerged")
    monthly = stored.monthly.join(re_monthly, ["date_time", "cik"], "left").select(F.lit("monthly").alias("grain"), "date_time", "cik", "unique_requests", "remerged")
    return hourly.unionByName(daily).unionByName(monthly)


def daily_ingest_upsert_report(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    """Ingest the log one daily file at a time into a fresh store and return the stored rollup rows."""
    from footfall.plans import ingest

    out_root = out_root or fresh_dir(spark, "ingest")
    t = ArchiveTables(spark, root)
    raw_log = spark.read.parquet(t.path("access_log"))
    ingest.ingest_daily_files(spark, raw_log, load_watchlist(t.watchlist_lines), out_root)
    return _no_sketch(rollup_store.read_rollups(spark, out_root).stacked())


def _valid_lines_with_flags(spark: SparkSession, root: str) -> DataFrame:
    """Valid data lines with their company, time and crawler flag."""
    from footfall.functions.times import parse_log_time
    from footfall.operators.requests import bad_reason

    lines = scan_access_logs(ArchiveTables(spark, root).access_log)
    return lines.where(bad_reason(lines).isNull()).select(
        "ip", "accession", "crawler",
        parse_log_time(F.col("date"), F.col("time")).alias("ts"),
        F.substring_index("accession", "-", 1).alias("company"),
    )


def top_visitors_report(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """The visitor ids with the most valid requests and their share of all traffic."""
    return audits.top_visitors(_valid_lines_with_flags(spark, root), k)


def crawler_share_report(spark: SparkSession, root: str) -> DataFrame:
    """Daily requests and distinct visitors of watched companies, with and without crawler traffic."""
    t = ArchiveTables(spark, root)
    watched = filter_watchlist(_valid_lines_with_flags(spark, root), load_watchlist(t.watchlist_lines))
    return audits.crawler_share(watched)


def company_bytes_report(spark: SparkSession, root: str) -> DataFrame:
    """Bytes served and requests per watched company and day."""
    from footfall.operators.rollups import company_bytes

    return company_bytes(_inputs(spark, root).watched)


# Readership ---------------------------------------------------------------------------


def reading_sessions_report(spark: SparkSession, root: str) -> DataFrame:
    """How deeply and how repeatedly visitors read each watched company's documents."""
    requests = readership.without_crawlers(_valid_lines_with_flags(spark, root))
    return readership.reading_sessions(requests, load_watchlist(ArchiveTables(spark, root).watchlist_lines))


def search_peers_report(spark: SparkSession, root: str) -> DataFrame:
    """Each watched company's closest peers by visitors who read both on one day."""
    requests = readership.without_crawlers(_valid_lines_with_flags(spark, root))
    watched = filter_watchlist(requests, load_watchlist(ArchiveTables(spark, root).watchlist_lines))
    return readership.search_peers(watched, _directory(spark, root))


def interest_surges_report(spark: SparkSession, root: str) -> DataFrame:
    """For every day, the named watched companies that drew unusually many visitors."""
    inputs = _inputs(spark, root)
    return readership.interest_surges(inputs.requests, inputs.watched, _directory(spark, root))

"""The batch jobs: log rollups and the company directory.

``run_rollup_job`` is the whole batch: daily log files and the watchlist in;
the quarantine, the hourly byte series and the hourly, daily and monthly
sketch rollups out, published together (``footfall.plans.ingest.build_store``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from footfall.functions import sketch
from footfall.functions.times import Alignment
from footfall.operators.buckets import filter_watchlist
from footfall.operators.requests import OnBad, normalize_requests
from footfall.operators.rollups import Rollups, daily_uniques, hourly_uniques, monthly_uniques, rollup_row_counts
from footfall.plans.ingest import build_store
from footfall.plans.workspace import shared_root
from footfall.sources import rollup_store, store
from footfall.sources.access_log import scan_access_logs
from footfall.sources.lookup import company_directory, scan_company_lookup
from footfall.sources.watchlist import load_watchlist


@dataclass(frozen=True)
class LogInputs:
    """Typed inputs shared by the log jobs."""

    lines: DataFrame
    requests: DataFrame
    watchlist: DataFrame

    @property
    def watched(self) -> DataFrame:
        return filter_watchlist(self.requests, self.watchlist)


def prepare(raw_log: DataFrame, watchlist_lines: DataFrame, on_bad: OnBad | str = OnBad.DROP) -> LogInputs:
    lines = scan_access_logs(raw_log)
    return LogInputs(lines, normalize_requests(lines, on_bad), load_watchlist(watchlist_lines))


def checkpointed_rollups(
    watched: DataFrame, lg_k: int = sketch.DEFAULT_LG_K, align: Alignment | str = Alignment.NEAREST
) -> Rollups:
    """Rollups whose hourly stage is computed once and checkpointed.

    The hourly rollup is the only stage that reads the requests; it is written
    to the session's shared checkpoint folder, and the daily and monthly
    rollups (and every branch of a query that uses several grains) start from
    it, so no branch goes back to the log and a lost executor costs no rescan.
    """
    shared_root(watched.sparkSession)
    align = Alignment(align)
    hourly = hourly_uniques(watched, lg_k, align).checkpoint(eager=True)
    daily = daily_uniques(hourly, align)
    return Rollups(hourly, daily, monthly_uniques(daily), align, lg_k)


def run_rollup_job(
    raw_log: DataFrame,
    watchlist_lines: DataFrame,
    out_root: str,
    lg_k: int = sketch.DEFAULT_LG_K,
    align: Alignment | str = Alignment.NEAREST,
    on_bad: OnBad | str = OnBad.DROP,
) -> DataFrame:
    """Run the batch and return the row counts of the byte series and the three rollups.

    With ``on_bad="fail"`` the first line without a valid time or accession
    stops the job before anything is published; with ``"drop"`` such lines are
    written to the quarantine table and skipped.
    """
    spark = raw_log.sparkSession
    build_store(spark, raw_log, load_watchlist(watchlist_lines), out_root, lg_k, align, on_bad)
    return rollup_row_counts(rollup_store.read_bytes(spark, out_root), rollup_store.read_rollups(spark, out_root))


def run_directory_job(lookup_lines: DataFrame, out_root: str) -> DataFrame:
    """Decode the lookup file, keep one name per key and replace the stored directory."""
    store.write_table(company_directory(scan_company_lookup(lookup_lines)), out_root, "company_directory")
    return store.read_table(lookup_lines.sparkSession, out_root, "company_directory").select("cik", "company_name")

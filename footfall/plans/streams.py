"""Streaming jobs: run the streaming rollups over landed log files and read back what they publish.

Each job takes a folder of landed daily log files (Parquet, the 15 string
fields plus ``file_name``), reads them as a stream oldest first, and keeps its
tables and checkpoints under ``out_root``. With the default trigger the
queries process everything available and stop; rerunning with the same
``out_root`` resumes from the checkpoints and reads only files added since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.sources import rollup_store
from footfall.sources.lookup import company_directory, scan_company_lookup
from footfall.sources.watchlist import load_watchlist
from footfall.streaming.rollups import (
    StreamPaths,
    current_bytes,
    current_leaderboard,
    read_log_stream,
    start_hourly_bytes,
    start_leaderboard,
    start_rollups,
)


def _wait(queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def run_hourly_bytes_stream(spark: SparkSession, source: str, out_root: str, files_per_batch: int = 30, trigger: dict | None = None) -> DataFrame:
    """Hourly byte totals kept by a stateful stream; returns the published totals."""
    paths = StreamPaths(out_root)
    _wait([start_hourly_bytes(read_log_stream(spark, source, files_per_batch), paths, trigger)])
    return current_bytes(spark, paths)


def run_rollup_streams(
    spark: SparkSession, source: str, watchlist_lines: DataFrame, out_root: str, files_per_batch: int = 30, trigger: dict | None = None
) -> DataFrame:
    """Hourly, daily and monthly rollups kept in a rollup store; returns its rows."""
    paths = StreamPaths(out_root)
    _wait([start_rollups(read_log_stream(spark, source, files_per_batch), load_watchlist(watchlist_lines), paths, trigger)])
    return rollup_store.read_rollups(spark, paths.store).stacked()


def run_trailing_day_leaderboard(
    spark: SparkSession,
    source: str,
    watchlist_lines: DataFrame,
    lookup_lines: DataFrame,
    out_root: str,
    files_per_batch: int = 30,
    trigger: dict | None = None,
) -> DataFrame:
    """Live top ten of the latest 24 hourly buckets; returns the leaderboard after the last batch."""
    paths = StreamPaths(out_root)
    lines = read_log_stream(spark, source, files_per_batch)
    directory = company_directory(scan_company_lookup(lookup_lines))
    _wait([start_leaderboard(lines, load_watchlist(watchlist_lines), directory, paths, trigger=trigger)])
    return current_leaderboard(spark, paths)

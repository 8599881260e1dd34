"""Rollups, byte totals and a leaderboard kept current while log lines arrive.

The stream of lines goes into the same rollup store that batch jobs write: each
micro-batch is merged and published as one version, which also records the
micro-batch, so a repeated one adds nothing. No line is too late: there is no
watermark, and a bucket of any age can still be merged.

``start_hourly_bytes`` keeps byte totals alone, in Spark's own streaming state, and
publishes changed hours to a changelog (``footfall.streaming.changelog``).
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.times import Alignment, bucket_labels
from footfall.operators.popularity import DEFAULT_K, top_companies
from footfall.operators.requests import normalize_requests
from footfall.plans.ingest import stream_into_store
from footfall.sources import rollup_store
from footfall.sources.access_log import LOG_FIELDS, scan_access_logs
from footfall.streaming import changelog

LOG_TABLE_SCHEMA = T.StructType([T.StructField(n, T.StringType()) for n in (*LOG_FIELDS, "file_name")])


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int = 30) -> DataFrame:
    """Stream of log lines from landed Parquet files (15 string fields and ``file_name``), oldest files first."""
    return (
        spark.readStream.schema(LOG_TABLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("basePath", path)
        .parquet(path)
    )


def valid_requests(lines: DataFrame) -> DataFrame:
    """Data lines of the 2010-2019 files, validated; invalid lines are skipped."""
    return normalize_requests(scan_access_logs(lines))


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its published tables and its checkpoints."""

    root: str

    @property
    def store(self) -> str:
        return os.path.join(self.root, "store")

    def table(self, name: str) -> str:
        return os.path.join(self.root, "tables", name)

    def checkpoint(self, name: str) -> str:
        return os.path.join(self.root, "checkpoints", name)


def _start(df: DataFrame, name: str, paths: StreamPaths, sink, trigger: dict, mode: str = "update") -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .queryName(f"{name}_{abs(hash(paths.root)) % 10**8}")
        .option("checkpointLocation", paths.checkpoint(name))
        .foreachBatch(sink)
        .trigger(**trigger)
        .start()
    )


def hourly_bytes_stream(requests: DataFrame, align: Alignment | str = Alignment.NEAREST) -> DataFrame:
    hour = bucket_labels(F.col("ts"), align)["hour"]
    return (
        requests.select(hour.alias("date_time"), "size")
        .groupBy("date_time")
        .agg(F.sum("size").alias("size"))
    )


def start_hourly_bytes(lines: DataFrame, paths: StreamPaths, trigger: dict | None = None) -> StreamingQuery:
    table = paths.table("bytes_hourly")
    return _start(
        hourly_bytes_stream(valid_requests(lines)), "bytes_hourly", paths,
        lambda df, batch_id: changelog.write_batch(df, table, batch_id), trigger or {"availableNow": True},
    )


def current_bytes(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.latest(spark, paths.table("bytes_hourly"), ["date_time"])


def start_rollups(
    lines: DataFrame, watchlist: DataFrame, paths: StreamPaths, trigger: dict | None = None, then: Callable[[SparkSession, int], None] | None = None
) -> StreamingQuery:
    """Add arriving lines to the rollup store; ``then`` runs after each micro-batch is published."""
    add = stream_into_store(lines.sparkSession, watchlist, paths.store)

    def sink(batch: DataFrame, batch_id: int) -> None:
        add(batch, batch_id)
        if then:
            then(batch.sparkSession, batch_id)

    return _start(lines, "rollups", paths, sink, trigger or {"availableNow": True}, "append")


def trailing_day_top(spark: SparkSession, store_root: str, directory: DataFrame, k: int = DEFAULT_K) -> DataFrame | None:
    """The top ``k`` named companies of the store's latest 24 hourly buckets; None for a store without requests.

    Reads the newest month of byte sums and two days of hourly rows, however long the history is.
    """
    version = rollup_store.current(spark, store_root)
    newest = sorted(rollup_store.slices_of(version, rollup_store.BYTES))[-1:]
    if not newest:
        return None
    latest = rollup_store.read_slices(spark, store_root, version, newest).agg(F.max("date_time")).first()[0]
    start = latest - timedelta(hours=23)
    return top_companies(rollup_store.read_rollups(spark, store_root, start, latest, version), directory, start, latest, k)


def start_leaderboard(
    lines: DataFrame, watchlist: DataFrame, directory: DataFrame, paths: StreamPaths, k: int = DEFAULT_K, trigger: dict | None = None
) -> StreamingQuery:
    """Keep the rollup store and the top ``k`` named companies of its latest day current."""

    def rank(spark: SparkSession, batch_id: int) -> None:
        top = trailing_day_top(spark, paths.store, directory, k)
        if top is not None:
            changelog.write_batch(top, paths.table("leaderboard"), batch_id)

    return start_rollups(lines, watchlist, paths, trigger, rank)


def current_leaderboard(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return changelog.latest_batch(spark, paths.table("leaderboard"))

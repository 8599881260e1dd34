"""Time buckets and the watchlist filter."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.joins import bounded_broadcast
from footfall.functions.times import Alignment, bucket_labels, floor_to_width, round_to_width

QUARTER_SECONDS = 900


def assign_buckets(requests: DataFrame, align: Alignment | str = Alignment.NEAREST) -> DataFrame:
    """Add ``quarter``, ``hour``, ``day`` and ``month`` labels to each request.

    Days come from hour labels and months from day labels, so with the
    default alignment 2017-06-30 11:30:00 has hour 12:00, day 2017-07-01 and
    month 2017-07-01.
    """
    labels = bucket_labels(F.col("ts"), align)
    quarter = (
        round_to_width(F.col("ts"), QUARTER_SECONDS)
        if Alignment(align) is Alignment.NEAREST
        else floor_to_width(F.col("ts"), QUARTER_SECONDS)
    )
    return requests.withColumn("quarter", quarter).withColumns(labels)


def watched_keys(watchlist: DataFrame) -> DataFrame:
    """Distinct watched keys, marked for broadcast when their count is bounded."""
    return bounded_broadcast(watchlist.select("cik").distinct())


def filter_watchlist(requests: DataFrame, watchlist: DataFrame, entity: str = "company") -> DataFrame:
    """Requests whose company is a watched key, compared as exact text; repeats kept.

    A left-semi join against the (small, size-checked) key set, so the log
    side is never shuffled for it.
    """
    keys = watched_keys(watchlist)
    return requests.join(keys, requests[entity] == keys["cik"], "left_semi")

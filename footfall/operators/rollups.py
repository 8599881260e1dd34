"""Distinct-visitor rollups and byte series.

The hourly rollup keeps, per hour label and company, a mergeable sketch of
the visitor ids and its rounded estimate. Daily rows merge the hourly sketches
of their day and monthly rows merge the daily sketches of their month, so a
visitor seen in several hours of a day counts once in that day. All three are
partial + final hash aggregations: each task folds its rows into one sketch per
key before the shuffle, which also absorbs hot companies and crawler ids.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions import sketch
from footfall.functions.times import Alignment, bucket_labels, day_from_hour, month_from_day, plus_days, week_from_day

GRAINS = ("hourly", "daily", "monthly")
ROLLUP_COLUMNS = ("date_time", "cik", "hll", "unique_requests")


@dataclass(frozen=True)
class Rollups:
    """The three rollups of one sketch precision and alignment."""

    hourly: DataFrame
    daily: DataFrame
    monthly: DataFrame
    align: Alignment = Alignment.NEAREST
    lg_k: int = sketch.DEFAULT_LG_K

    def grain(self, name: str) -> DataFrame:
        if name not in GRAINS:
            raise ValueError(f"unknown grain {name!r}")
        return getattr(self, name)

    def stacked(self) -> DataFrame:
        """All rows with a ``grain`` column, sketches dropped."""
        parts = [
            self.grain(g).select(F.lit(g).alias("grain"), "date_time", "cik", "unique_requests") for g in GRAINS
        ]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def hourly_bytes(requests: DataFrame, align: Alignment | str = Alignment.NEAREST) -> DataFrame:
    """Bytes served per hour label over all requests, repeats counted each time."""
    hour = bucket_labels(F.col("ts"), align)["hour"]
    return requests.groupBy(hour.alias("date_time")).agg(F.sum("size").alias("size"))


def hourly_uniques(
    watched: DataFrame,
    lg_k: int = sketch.DEFAULT_LG_K,
    align: Alignment | str = Alignment.NEAREST,
    visitor: str = "ip",
    entity: str = "company",
) -> DataFrame:
    """Sketch of distinct visitors per hour label and company, with its estimate."""
    hour = bucket_labels(F.col("ts"), align)["hour"]
    return _with_estimate(
        watched.groupBy(hour.alias("date_time"), F.col(entity).alias("cik")).agg(
            sketch.sketch_agg(visitor, lg_k).alias("hll")
        )
    )


def merge_to(rows: DataFrame, label) -> DataFrame:
    """Merge the sketches of ``rows`` into coarser buckets given by ``label``."""
    return _with_estimate(
        rows.groupBy(label.alias("date_time"), "cik").agg(sketch.union_agg("hll").alias("hll"))
    )


def daily_uniques(hourly: DataFrame, align: Alignment | str = Alignment.NEAREST) -> DataFrame:
    """Daily rows merged from hourly sketches; the day comes from the hour label."""
    return merge_to(hourly, day_from_hour(F.col("date_time"), align))


def monthly_uniques(daily: DataFrame) -> DataFrame:
    """Monthly rows merged from daily sketches; the month comes from the day label."""
    return merge_to(daily, month_from_day(F.col("date_time")))


def weekly_uniques(daily: DataFrame) -> DataFrame:
    """Weekly rows (Monday labels) merged from daily sketches, with the previous week's estimate.

    ``previous`` comes from an equi-join on the week seven days earlier, so no
    window has to hold a company's whole history.
    """
    weekly = merge_to(daily, week_from_day(F.col("date_time"))).select(
        F.col("date_time").alias("week"), "cik", "unique_requests"
    )
    prior = weekly.select(
        plus_days(F.col("week"), 7).alias("week"),
        "cik",
        F.col("unique_requests").alias("previous"),
    )
    return weekly.join(prior, ["week", "cik"], "left").select("week", "cik", "unique_requests", "previous")


def build_rollups(
    watched: DataFrame,
    lg_k: int = sketch.DEFAULT_LG_K,
    align: Alignment | str = Alignment.NEAREST,
    visitor: str = "ip",
    entity: str = "company",
) -> Rollups:
    """Hourly, daily and monthly rollups of watched requests, chained."""
    hourly = hourly_uniques(watched, lg_k, align, visitor, entity)
    daily = daily_uniques(hourly, align)
    monthly = monthly_uniques(daily)
    return Rollups(hourly, daily, monthly, Alignment(align), lg_k)


def traffic_profile(
    requests: DataFrame, lg_k: int = sketch.DEFAULT_LG_K, align: Alignment | str = Alignment.NEAREST
) -> DataFrame:
    """Site-wide bytes and distinct-visitor sketch per hour over all requests."""
    hour = bucket_labels(F.col("ts"), align)["hour"]
    agg = requests.groupBy(hour.alias("date_time")).agg(
        F.sum("size").alias("size"), sketch.sketch_agg("ip", lg_k).alias("hll")
    )
    return agg.withColumn("unique_requests", sketch.estimate("hll"))


def document_uniques(requests: DataFrame, lg_k: int = sketch.DEFAULT_LG_K) -> DataFrame:
    """Per document: its company, exact request count and estimated distinct visitors."""
    return requests.groupBy("accession", "company").agg(
        F.count(F.lit(1)).alias("requests"),
        sketch.estimate(sketch.sketch_agg("ip", lg_k)).alias("unique_requests"),
    )


def exact_uniques(watched: DataFrame, keys: list, visitor: str = "ip") -> DataFrame:
    """Exact distinct visitors and request counts per key columns.

    ``count(distinct)`` is planned as a dedup on (keys, visitor) followed by a
    count, so a hot key is spread over the visitor hash in the first shuffle.
    """
    return watched.groupBy(*keys).agg(
        F.count_distinct(visitor).alias("unique_requests"), F.count(F.lit(1)).alias("requests")
    )


def rollup_row_counts(bytes_hourly: DataFrame, rollups: Rollups) -> DataFrame:
    """The load audit: row counts of the byte series and of each rollup."""
    parts = [bytes_hourly.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("bytes_hourly").alias("table_name"), "row_count")]
    for g in GRAINS:
        parts.append(
            rollups.grain(g).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(f"uniques_{g}").alias("table_name"), "row_count")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _with_estimate(df: DataFrame) -> DataFrame:
    return df.withColumn("unique_requests", sketch.estimate("hll"))


def company_bytes(watched: DataFrame, align: Alignment | str = Alignment.NEAREST) -> DataFrame:
    """Bytes served and requests per watched company and day label (days from hour labels)."""
    day = bucket_labels(F.col("ts"), align)["day"]
    return watched.groupBy(day.alias("date_time"), F.col("company").alias("cik")).agg(
        F.count(F.lit(1)).alias("requests"), F.sum("size").alias("size")
    )

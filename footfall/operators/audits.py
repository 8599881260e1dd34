"""Load and data-quality audits of the log, the side files and the sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions import sketch
from footfall.functions.times import bucket_labels

from footfall.functions.keys import log_company_key
from footfall.operators.buckets import watched_keys
from footfall.operators.requests import bad_reason, company_of
from footfall.functions.numbers import lenient_double
from footfall.sources.access_log import LOG_FIELDS, in_range_file, is_header_line


def attribution_mismatch(requests: DataFrame) -> DataFrame:
    """Requests whose accession prefix names another company than the log's cik field."""
    flagged = requests.withColumn("log_company", log_company_key(F.col("log_cik"))).where(
        F.col("log_company").isNotNull() & (F.col("company") != F.col("log_company"))
    )
    return flagged.groupBy("company", "log_company").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("accession").alias("documents")
    )


def file_date(file_name: Column | None = None) -> Column:
    """The date a daily file is named for: the eight digits after ``log``."""
    file_name = F.col("file_name") if file_name is None else file_name
    return F.try_to_date(F.regexp_extract(file_name, r"^log(\d{8})", 1), "yyyyMMdd")


def late_request_audit(requests: DataFrame) -> DataFrame:
    """Per file, valid requests dated before (late) or after (early) the file's own date."""
    fd = file_date()
    d = F.col("ts").cast("date")
    tagged = requests.select("file_name", "ts", (d < fd).alias("late"), (d > fd).alias("early")).where(
        F.col("late") | F.col("early")
    )
    return (
        tagged.groupBy("file_name")
        .agg(
            F.count_if("late").alias("late_lines"),
            F.count_if("early").alias("early_lines"),
            F.min("ts").alias("earliest_ts"),
        )
    )


def line_digest() -> Column:
    """SHA-256 of a line's fields, each with its length before it, so that only equal lines agree."""
    fields = [F.coalesce(F.concat(F.octet_length(f).cast("string"), F.lit(":"), F.col(f)), F.lit("-")) for f in LOG_FIELDS]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def duplicate_line_audit(lines: DataFrame) -> DataFrame:
    """Per file, data lines that exactly repeat another line of the same file.

    Lines are grouped on a digest of all fields (nulls group together), so each
    distinct line becomes one short row with its copy count before the per-file totals.
    """
    copies = lines.groupBy("file_name", line_digest().alias("_line")).agg(F.count(F.lit(1)).alias("_n"))
    per_file = copies.groupBy("file_name").agg(
        F.sum("_n").alias("lines"),
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("_n") > 1).alias("repeated_groups"),
    )
    return per_file.where(F.col("repeated_groups") > 0).select(
        "file_name", "lines", (F.col("lines") - F.col("_distinct")).alias("repeated"), "repeated_groups"
    )


def ingest_file_summary(raw: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per log file, every file included: lines, headers, valid/invalid, watched lines and bytes."""
    header = is_header_line()
    valid = ~header & bad_reason(raw).isNull()
    rows = raw.select(
        "file_name",
        in_range_file().alias("in_range"),
        header.alias("is_header"),
        valid.alias("is_valid"),
        F.when(valid, company_of(F.col("accession"))).alias("company"),
        F.when(valid, lenient_double(F.col("size"))).alias("size"),
    )
    keys = watched_keys(watchlist).withColumn("_watched", F.lit(True))
    flagged = rows.join(keys, rows["company"] == keys["cik"], "left")
    return flagged.groupBy("file_name", "in_range").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if("is_header").alias("header_lines"),
        F.count_if("is_valid").alias("valid_lines"),
        F.count_if(~F.col("is_header") & ~F.col("is_valid")).alias("invalid_lines"),
        F.count_if(F.coalesce(F.col("_watched"), F.lit(False))).alias("watched_lines"),
        F.coalesce(F.sum("size"), F.lit(0.0)).alias("bytes"),
    )


def unnamed_companies(watched: DataFrame, directory: DataFrame) -> DataFrame:
    """Watched companies with traffic but no directory name, with exact counts."""
    counted = watched.groupBy(F.col("company").alias("cik")).agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("ip").alias("unique_requests")
    )
    return counted.join(directory.select("cik"), "cik", "left_anti")


def exact_bucket_uniques(bucketed: DataFrame) -> DataFrame:
    """Exact distinct visitors of every ``(grain, date_time, cik)`` bucket of bucketed watched requests."""
    stacked = bucketed.select(
        "company",
        "ip",
        F.explode(
            F.array(
                F.struct(F.lit("hourly").alias("grain"), F.col("hour").alias("date_time")),
                F.struct(F.lit("daily").alias("grain"), F.col("day").alias("date_time")),
                F.struct(F.lit("monthly").alias("grain"), F.col("month").alias("date_time")),
            )
        ).alias("b"),
    )
    return stacked.groupBy(F.col("b.grain").alias("grain"), F.col("b.date_time").alias("date_time"), F.col("company").alias("cik")).agg(
        F.count_distinct("ip").alias("exact")
    )


def sketch_accuracy_audit(estimates: DataFrame, exact: DataFrame) -> DataFrame:
    """Per grain: buckets, buckets estimated exactly, and max / mean relative error."""
    joined = estimates.join(exact, ["grain", "date_time", "cik"])
    rel = F.abs(F.col("unique_requests") - F.col("exact")) / F.col("exact")
    return joined.groupBy("grain").agg(
        F.count(F.lit(1)).alias("buckets"),
        F.count_if(F.col("unique_requests") == F.col("exact")).alias("exact_rows"),
        F.max(rel).alias("max_rel_error"),
        F.avg(rel).alias("mean_rel_error"),
    )


def is_crawler(flag: Column) -> Column:
    """The log's crawler flag, written as a float (``1.0``)."""
    return F.coalesce(flag.try_cast("double") == 1.0, F.lit(False))


def top_visitors(valid_lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` visitor ids with the most valid requests, with their share of all requests.

    A handful of crawler addresses can carry a large part of the traffic, and
    they count as visitors in every distinct-visitor figure; this report shows
    who they are. Per-visitor counts are a partial + final aggregation; the
    total comes from a one-row aggregate, so no row is gathered in one place.
    """
    per_ip = valid_lines.groupBy("ip").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(is_crawler(F.col("crawler"))).alias("crawler_requests"),
        F.count_distinct(F.substring_index("accession", "-", 1)).alias("companies"),
    )
    total = valid_lines.select(F.count(F.lit(1))).scalar()
    ordered = [F.col("requests").desc(), F.col("ip").asc()]
    top = per_ip.orderBy(*ordered).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ordered)).cast("int"))
    return ranked.select(
        "rank", "ip", "requests", F.round(F.col("requests") / total, 6).alias("share"), "crawler_requests", "companies"
    )


def crawler_share(watched_lines: DataFrame, lg_k: int = 12) -> DataFrame:
    """Per watched company and day label: requests and distinct visitors, with and without crawler-flagged requests."""
    crawler = is_crawler(F.col("crawler"))
    day = bucket_labels(F.col("ts"))["day"]
    return watched_lines.groupBy(day.alias("date_time"), F.col("company").alias("cik")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(crawler).alias("crawler_requests"),
        sketch.estimate(sketch.sketch_agg("ip", lg_k)).alias("unique_requests"),
        sketch.estimate(sketch.sketch_agg(F.when(~crawler, F.col("ip")), lg_k)).alias("human_unique_requests"),
    )

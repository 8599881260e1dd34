"""Daily request logs.

A log is one CSV file per day, ``logYYYYMMDD.csv``, one line per request, with
the fixed 15-field layout below. Fields are read as strings exactly as a CSV
reader without quoting returns them; typing happens in
``footfall.operators.requests``. About one file in three starts with a header
line, which is recognised by value (its ``ip`` field is the text ``ip``), not
by position, so headerless files lose no row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The fixed field layout of a log line, in file order.
LOG_FIELDS = (
    "ip", "date", "time", "zone", "cik", "accession", "extention", "code", "size",
    "idx", "norefer", "noagent", "find", "crawler", "browser",
)

LOG_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in LOG_FIELDS])

# Daily files of 2010 through 2019, the range the jobs read.
IN_RANGE_FILE = r"^log201\d{5}\.csv\z"
# Glob form of the same range, for file listing.
IN_RANGE_GLOB = "log201[0-9][0-9][0-9][0-9][0-9].csv"


def read_log_files(spark: SparkSession, path: str) -> DataFrame:
    """Read raw log CSV files (a file, folder or glob) as 15 string fields plus ``file_name``.

    Quoting is off, as in the files, and short lines fill the missing fields
    with null. ``file_name`` is the base name of the file each line came from.
    """
    return (
        spark.read.schema(LOG_SCHEMA)
        .option("header", "false")
        .option("quote", "\u0000")
        .option("mode", "PERMISSIVE")
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_name"))
    )


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a log already landed as a table of the 15 string fields and ``file_name``."""
    return spark.read.parquet(path)


def lines_around(lines: DataFrame, start, end) -> DataFrame:
    """Lines whose date can fall into an hour or day bucket from ``start`` to ``end``.

    A bucket holds requests up to half a day and half an hour from its label.
    The date is compared as raw text, which the file scan can prune by.
    """
    reach = dt.timedelta(hours=12, minutes=30)
    first, last = (dt.datetime.fromisoformat(str(t)) + d for t, d in ((start, -reach), (end, reach)))
    return lines.where(F.col("date").between(f"{first:%Y-%m-%d}", f"{last:%Y-%m-%d}"))


def is_header_line(ip: Column | None = None) -> Column:
    """A header line holds its column names; its ``ip`` is the text ``ip``."""
    ip = F.col("ip") if ip is None else ip
    return F.coalesce(ip == "ip", F.lit(False))


def in_range_file(file_name: Column | None = None) -> Column:
    """True for the daily files of 2010 through 2019."""
    file_name = F.col("file_name") if file_name is None else file_name
    return F.coalesce(file_name.rlike(IN_RANGE_FILE), F.lit(False))


def scan_access_logs(raw: DataFrame) -> DataFrame:
    """Data lines of the 2010-2019 files, all 16 fields unchanged.

    Header lines and lines of files outside the range are left out; repeated
    lines stay, because each is a request. Nothing is trimmed or validated.
    """
    missing = [c for c in (*LOG_FIELDS, "file_name") if c not in raw.columns]
    if missing:
        raise ValueError(f"log input lacks fields {missing}")
    return raw.where(in_range_file() & ~is_header_line()).select(*LOG_FIELDS, "file_name")

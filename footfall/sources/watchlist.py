"""Watched-companies list.

The watchlist is a CSV file with the header
``CIK,Ticker,Name,Exchange,SIC,Business,Incorporated,IRS``. Keys are unpadded
and may carry spaces; names with commas are double-quoted. When a company is
listed twice the later line wins. Only the keys decide which requests are
rolled up; name and ticker are for display.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.keys import is_digits, pad_key, strip_ws
from footfall.sources.lines import read_text_lines

WATCHLIST_FIELDS = ("CIK", "Ticker", "Name", "Exchange", "SIC", "Business", "Incorporated", "IRS")
_ROW_SCHEMA = ", ".join(f"f{i} STRING" for i in range(len(WATCHLIST_FIELDS)))


def read_watchlist_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a watchlist CSV file."""
    return read_text_lines(spark, path)


def parse_watchlist_lines(lines: DataFrame) -> DataFrame:
    """Data lines of the watchlist as ``line_no, cik, ticker, name``.

    The header (line 1) and blank lines are skipped, and so are lines whose
    stripped key is empty or not all digits. Keys are padded to 10 digits, so
    `` 42`` and ``0000000042`` are one company.
    """
    fields = F.from_csv(
        F.col("line"),
        _ROW_SCHEMA,
        {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "true", "ignoreTrailingWhiteSpace": "true"},
    )
    parsed = lines.where((F.col("line_no") > 1) & (strip_ws(F.col("line")) != "")).select(
        "line_no", fields.alias("f")
    )
    key = strip_ws(F.col("f.f0"))
    return parsed.select(
        "line_no",
        F.when(is_digits(key), pad_key(key)).alias("cik"),
        F.coalesce(strip_ws(F.col("f.f1")), F.lit("")).alias("ticker"),
        F.coalesce(strip_ws(F.col("f.f2")), F.lit("")).alias("name"),
    ).where(F.col("cik").isNotNull())


def load_watchlist(lines: DataFrame) -> DataFrame:
    """One row per padded key with the name and ticker of its last line."""
    latest = F.max_by(F.struct("name", "ticker"), "line_no")
    return (
        parse_watchlist_lines(lines)
        .groupBy("cik")
        .agg(latest.alias("w"))
        .select("cik", F.col("w.name").alias("name"), F.col("w.ticker").alias("ticker"))
    )


def watchlist_duplicates(lines: DataFrame) -> DataFrame:
    """Keys listed on two or more lines, with the line whose name and ticker win."""
    parsed = parse_watchlist_lines(lines)
    latest = F.max_by(F.struct("name", "ticker"), "line_no")
    return (
        parsed.groupBy("cik")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sort_array(F.collect_list("line_no")).alias("line_nos"),
            F.max("line_no").alias("winning_line_no"),
            latest.alias("w"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "cik", "n_lines", "line_nos", "winning_line_no",
            F.col("w.ticker").alias("ticker"), F.col("w.name").alias("name"),
        )
    )

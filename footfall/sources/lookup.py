"""Company-name lookup file.

Lines are ISO-8859-1 text of the form ``NAME:CIK:``. Names may themselves hold
colons (``KOR:VAN CORP:0000000003:``), so the key is the last colon-separated
run of digits at the end of the line. A company can appear on several lines
(former names); the first line for a key is the one that counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.keys import pad_key, strip_ws
from footfall.sources.lines import read_binary_lines

# A well-formed line ends in a key: a colon, optional spaces, digits, optional
# spaces, an optional colon and optional trailing spaces. Everything before
# that final key is the name.
LOOKUP_LINE = r"(?s)^(.*):\s*(\d+)\s*:?\s*$"


def read_lookup_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line BINARY)`` of a lookup file."""
    return read_binary_lines(spark, path)


def scan_company_lookup(lines: DataFrame) -> DataFrame:
    """Well-formed lookup lines as ``line_no, company_name, cik``.

    Lines are decoded one character per byte (ISO-8859-1), names are stripped
    of surrounding white space with case and accents kept, keys are padded to
    10 digits. Lines without a key, or with an empty name, are left out.
    """
    text = F.decode(F.col("line"), "ISO-8859-1")
    decoded = lines.select("line_no", text.alias("text")).where(F.col("text").rlike(LOOKUP_LINE))
    named = decoded.select(
        "line_no",
        strip_ws(F.regexp_extract("text", LOOKUP_LINE, 1)).alias("company_name"),
        pad_key(F.regexp_extract("text", LOOKUP_LINE, 2)).alias("cik"),
    )
    return named.where(F.col("company_name") != "")


def company_directory(lookup: DataFrame) -> DataFrame:
    """One display name per key: the name on the first line carrying it."""
    return lookup.groupBy("cik").agg(F.min_by("company_name", "line_no").alias("company_name"))


def company_name_history(lookup: DataFrame) -> DataFrame:
    """Keys on two or more well-formed lines, all their names in line order and the one that counts."""
    ordered = F.sort_array(F.collect_list(F.struct("line_no", "company_name")))
    return (
        lookup.groupBy("cik")
        .agg(F.count(F.lit(1)).alias("n_lines"), ordered.alias("_lines"))
        .where(F.col("n_lines") >= 2)
        .select(
            "cik",
            "n_lines",
            F.col("_lines")[0]["company_name"].alias("chosen"),
            F.transform("_lines", lambda x: x["company_name"]).alias("names"),
        )
    )

"""Request validation and typing.

A data line is a valid request when ``date + ' ' + time`` is exactly
``YYYY-MM-DD HH:MM:SS`` naming a real calendar time and ``accession`` is
neither null nor empty. Valid lines become typed requests; the others go to
the quarantine with a reason. Every data line is in exactly one of the two.

The company of a request is the text of its accession before the first ``-``
(the filer), not the log's ``cik`` field, which for documents filed through an
agent names a different company. ``attribute_by_log_cik`` offers the other
attribution.
"""

from __future__ import annotations

from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.keys import log_company_key
from footfall.functions.numbers import lenient_double
from footfall.functions.times import parse_log_time

REQUIRED_FIELDS = ("ip", "date", "time", "zone", "cik", "accession", "size")
REQUEST_COLUMNS = ("ip", "ts", "company", "accession", "log_cik", "size", "file_name")


class OnBad(str, Enum):
    """What a job does with a line that fails validation."""

    DROP = "drop"
    FAIL = "fail"


def require_fields(df: DataFrame, fields=REQUIRED_FIELDS) -> DataFrame:
    """Raise when a field the requests need is missing from the input schema."""
    missing = [f for f in fields if f not in df.columns]
    if missing:
        raise ValueError(f"required log fields missing from the input: {missing}")
    return df


def has_accession(accession: Column | None = None) -> Column:
    accession = F.col("accession") if accession is None else accession
    return F.coalesce(accession != "", F.lit(False))


def bad_reason(lines: DataFrame) -> Column:
    """``bad_time``, ``no_accession`` or null for a valid line."""
    ts = parse_log_time(F.col("date"), F.col("time"))
    return F.when(ts.isNull(), F.lit("bad_time")).when(~has_accession(), F.lit("no_accession"))


def company_of(accession: Column) -> Column:
    """Accession text before its first ``-``; all of it when there is none."""
    return F.substring_index(accession, "-", 1)


def normalize_requests(lines: DataFrame, on_bad: OnBad | str = OnBad.DROP) -> DataFrame:
    """Typed requests ``ip, ts, company, accession, log_cik, size, file_name``.

    ``size`` is the size field as a double, 0 when null, empty or not a
    number. With ``on_bad="fail"`` the first invalid line stops the job with an
    error naming its reason; with ``"drop"`` invalid lines are left out (see
    ``quarantine_bad_requests``).
    """
    require_fields(lines)
    file_name = F.col("file_name") if "file_name" in lines.columns else F.lit(None).cast("string")
    typed = lines.select(
        "ip",
        parse_log_time(F.col("date"), F.col("time")).alias("ts"),
        "accession",
        F.col("cik").alias("log_cik"),
        lenient_double(F.col("size")).alias("size"),
        file_name.alias("file_name"),
    )
    valid = F.col("ts").isNotNull() & has_accession()
    if OnBad(on_bad) is OnBad.FAIL:
        guard = F.when(
            valid,
            F.lit(True),
        ).otherwise(
            F.raise_error(
                F.concat(
                    F.lit("invalid log line in "),
                    F.coalesce(F.col("file_name"), F.lit("?")),
                    F.lit(": "),
                    F.when(F.col("ts").isNull(), F.lit("bad_time")).otherwise(F.lit("no_accession")),
                )
            )
        )
        typed = typed.where(guard)
    else:
        typed = typed.where(valid)
    return typed.select(
        "ip", "ts", company_of(F.col("accession")).alias("company"), "accession", "log_cik", "size", "file_name"
    )


def quarantine_bad_requests(lines: DataFrame) -> DataFrame:
    """Data lines that fail validation, with their raw fields and a reason."""
    require_fields(lines)
    return lines.select("ip", "date", "time", "accession", "file_name", bad_reason(lines).alias("reason")).where(
        F.col("reason").isNotNull()
    )


def attribute_by_log_cik(requests: DataFrame) -> DataFrame:
    """Requests re-attributed to the company named by the log's cik field.

    The field loses one trailing ``.0`` and is padded to 10 digits; requests
    whose field is null, empty or not all digits are left out.
    """
    return requests.withColumn("company", log_company_key(F.col("log_cik"))).where(F.col("company").isNotNull())

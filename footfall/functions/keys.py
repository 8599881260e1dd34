"""Company-key expressions.

Company keys (CIKs) are strings of digits whose canonical form is left-padded
with zeros to 10 characters. They are never treated as numbers, so leading
zeros survive every join.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 10


def strip_ws(col: Column) -> Column:
    """Remove surrounding white space, tabs and carriage returns included."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def is_digits(col: Column) -> Column:
    """True when the text is one or more ASCII digits and nothing else."""
    return F.coalesce(col.rlike(r"^[0-9]+\z"), F.lit(False))


def pad_key(col: Column, width: int = KEY_WIDTH) -> Column:
    """Left-pad with zeros to ``width``; longer text is kept whole, never cut."""
    return F.lpad(col, F.greatest(F.length(col), F.lit(width)), "0")


def log_company_key(raw_cik: Column) -> Column:
    """Company key from the log's float-formatted cik field.

    One trailing ``.0`` is removed and the rest padded: ``1234567.0`` becomes
    ``0001234567``. Null when the field is null, empty or not all digits.
    """
    trimmed = F.regexp_replace(raw_cik, r"\.0$", "")
    return F.when(is_digits(trimmed), pad_key(trimmed))

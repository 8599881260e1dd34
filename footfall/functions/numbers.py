"""Lenient number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text accepted as a floating-point number: decimal or exponent notation, or
# the words nan, inf and infinity in any case, with optional surrounding
# white space and sign.
FLOAT_TEXT = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)\s*$"


def lenient_double(col: Column) -> Column:
    """The text as a double, or 0.0 when it is null, empty or not a number.

    Non-finite values (``nan``, ``inf``) pass through as themselves, as a
    plain float parser would return them.
    """
    parsed = F.when(col.rlike(FLOAT_TEXT), F.trim(col).try_cast("double"))
    return F.coalesce(parsed, F.lit(0.0))

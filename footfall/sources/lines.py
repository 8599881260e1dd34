"""Numbered text lines.

The watchlist and the name lookup are small side files whose line order
matters (the last watchlist line wins, the first lookup line wins). They are
handled as tables of ``(line_no, line)``. ``number_lines`` assigns 1-based
line numbers to a text read without funnelling it through one task: each
partition numbers its own rows and a per-partition offset, computed from one
count per partition, is added.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_ROW_BITS = 33


def number_lines(df: DataFrame) -> DataFrame:
    """Add ``line_no`` (1-based, in read order) to a frame read from one text file."""
    tagged = df.withColumn("_id", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_id", _ROW_BITS)).withColumn(
        "_row", F.col("_id").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_part", "_offset")
    numbered = tagged.join(F.broadcast(offsets), "_part")
    return numbered.withColumn("line_no", (F.col("_offset") + F.col("_row") + 1).cast("long")).drop(
        "_id", "_part", "_row", "_offset"
    )


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line)`` of a UTF-8 text file."""
    return number_lines(spark.read.text(path).withColumnRenamed("value", "line")).select("line_no", "line")


def read_binary_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, line BINARY)`` of an ISO-8859-1 text file.

    The text reader ignores an encoding option, so the file is read through the
    CSV reader as a single field (no separator, no quoting) in ISO-8859-1 and
    re-encoded to the original bytes; the caller decodes.
    """
    text = (
        spark.read.schema("line STRING")
        .option("encoding", "ISO-8859-1")
        .option("sep", "\u0000")
        .option("quote", "\u0000")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    as_bytes = text.select(F.encode(F.coalesce("line", F.lit("")), "ISO-8859-1").alias("line"))
    return number_lines(as_bytes).select("line_no", "line")

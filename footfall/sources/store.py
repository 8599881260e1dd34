"""Plain stored tables, and rollups published to a database.

Spark writes ``_SUCCESS`` only when a job commits, and readers refuse a table
without it, so a stopped write is never read and the rerun replaces it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from footfall.operators.rollups import GRAINS, Rollups


def table_path(root: str, name: str) -> str:
    return os.path.join(root, name)


def _committed(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def write_table(df: DataFrame, root: str, name: str) -> None:
    """Replace a table whole."""
    df.write.mode("overwrite").parquet(table_path(root, name))


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    path = table_path(root, name)
    if not _committed(spark, path):
        raise FileNotFoundError(f"table {name!r} under {root!r} is missing or was not committed")
    return spark.read.parquet(path)


def write_rollups_jdbc(rollups: Rollups, url: str, properties: dict, prefix: str = "unique_requests_") -> None:
    """Replace one database table per grain with ``date_time, cik, hll, unique_requests``.

    ``cik`` is declared as text so leading zeros survive and equality filters
    work; ``hll`` is stored as binary beside the estimate.
    """
    for g in GRAINS:
        (
            rollups.grain(g)
            .select("date_time", "cik", "hll", "unique_requests")
            .write.mode("overwrite")
            .option("createTableColumnTypes", "cik VARCHAR(20)")
            .jdbc(url, f"{prefix}{g}", properties=properties)
        )


def read_rollups_jdbc(spark: SparkSession, url: str, properties: dict, grain: str, prefix: str = "unique_requests_") -> DataFrame:
    """One rollup table read back over JDBC; filters on it are pushed to the database."""
    return (
        spark.read.option("preferTimestampNTZ", "true")
        .jdbc(url, f"{prefix}{grain}", properties=properties)
        .select("date_time", "cik", "hll", "unique_requests")
    )

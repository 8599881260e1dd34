"""An idempotent sink for streaming aggregations in update mode.

Each micro-batch of updated rows is written to its own ``batch_id=N`` folder,
replacing that folder if the batch is replayed after a failure, so a replay
never doubles a row. In update mode every emitted row carries the full current
value of its key, so the table's current state is, per key, the row of the
highest batch. Reading that state is one aggregation on the key.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BATCH = "batch_id"


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"{BATCH}={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write (or rewrite, on replay) one micro-batch of updated rows."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def has_batches(spark: SparkSession, root: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(path)) and any(
        s.getPath().getName().startswith(f"{BATCH}=") for s in fs.listStatus(path)
    )


def read_all(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    """All batches; with a ``schema``, also while another query is still writing the first one."""
    reader = spark.read.option("basePath", root)
    return (reader.schema(schema) if schema else reader).parquet(root)


def latest(spark: SparkSession, root: str, keys: list, before_batch: int | None = None, schema: str | None = None) -> DataFrame:
    """Current state: per key, the values of the row written by the highest batch."""
    rows = read_all(spark, root, schema)
    if before_batch is not None:
        rows = rows.where(F.col(BATCH) < before_batch)
    values = [c for c in rows.columns if c not in keys and c != BATCH]
    newest = F.max_by(F.struct(*values), BATCH)
    return rows.groupBy(*keys).agg(newest.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by the highest batch (for tables replaced whole each batch)."""
    rows = read_all(spark, root)
    top = rows.agg(F.max(BATCH).alias("_top"))
    return rows.join(top, rows[BATCH] == top["_top"]).drop("_top", BATCH)

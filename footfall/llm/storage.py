"""Written intermediate tables, so that long jobs survive lost executors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from footfall.plans.workspace import fresh_dir


def temporary(df: DataFrame, purpose: str) -> tuple[DataFrame, Callable[[], None]]:
    """Like ``written``, with a function that deletes the table's new folder once no step needs it."""
    path = fresh_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    context = df.sparkSession.sparkContext
    context._jvm.System.gc()

    def drop() -> None:
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)

    return df.sparkSession.read.schema(df.schema).parquet(path), drop


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared checkpoint folder and read it back.

    The table cuts the lineage like a checkpoint, but stays columnar, so later
    steps read only the columns they need. Spark deletes shuffle files once its
    driver has collected the plans that made them; asking for that here keeps a
    long job from filling the disks with the files of steps long done.
    """
    return temporary(df, purpose)[0]

"""What the vector searches share: usable vectors, and searches of blocks by groups of queries."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Queries that one task answers from one block at once.
GROUP = 2048


def usable_vectors(table: DataFrame, id_col: str, vector_col: str, component: Callable[[Column], Column] = lambda x: x) -> DataFrame:
    """``(id, v)``: rows with an id and a vector of finite components, as little-endian doubles.

    Vectors that are null, empty, or hold null or non-finite components are left
    out. ``component`` changes each component, taken as a double, first.
    """
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.filter(F.col("id").isNotNull() & (F.size("v") > 0) & finite)
    return rows.select("id", F.transform("v", component).cast("array<double>").alias("v"))


def matrix(column) -> np.ndarray:
    """Rows of a pandas column of equally long vectors."""
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 1))


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``k`` highest scores and their ids; the smaller id comes first among equals."""
    order = np.lexsort((ids, -scores), axis=-1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def ranked(found: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``found(query_id, vec_id, score)`` for each query, ranked from 1."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def search_blocks(blocks: DataFrame, sent: DataFrame, search: Callable, k: int) -> DataFrame:
    """Search blocks for the queries sent to them; ``(query_id, vec_id, score)``.

    ``blocks`` has ``block`` and the columns of its vectors, ``sent`` has
    ``block``, ``team`` and the columns of its queries. A task gets one block
    and one team of about ``GROUP`` queries, so its memory has a bound.
    """
    met = sent.select(F.col("block").alias("met_block"), F.col("team").alias("met_team")).distinct()
    left = blocks.join(met, F.col("block") == F.col("met_block")).groupBy("met_block", "met_team")
    return left.cogroup(sent.groupBy("block", "team")).applyInPandas(search, "query_id long, vec_id long, score double")

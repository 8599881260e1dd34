"""Whitening of vectors: centred, turned to their principal axes and scaled to unit variance.

The covariance comes from a product of distributed block matrices, and so do the
whitened rows; only the covariance matrix itself, as wide as a vector, comes to
the driver. Sums over whole-number vectors are exact, and each component is
centred before anything is multiplied, so large offsets cost no precision.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.functions.joins import bounded_broadcast
from footfall.llm.storage import written

# Numbers of a block of rows: 8 MB.
BLOCK_NUMBERS = 1_000_000
# Blocks of rows that one task multiplies with their transposes.
TASK_BLOCKS = 8
# Axes with a smaller share of the largest variance count as flat: rounding is all they hold.
FLAT = 1e-13


@dataclass(frozen=True)
class Whitening:
    """What whitening takes from the fitted vectors: ``n`` of them, with a sum for each dimension."""

    n: int
    sums: list
    axes: np.ndarray  # one column an axis, by falling variance
    variances: np.ndarray
    total_variance: float
    identity_error: float  # largest entry by which the whitened vectors' covariance misses the identity

    def centred(self, vector: Column) -> Column:
        """``n`` times the vector's distance from the mean; exact for whole numbers."""
        return F.zip_with(vector, F.lit(self.sums), lambda x, s: self.n * x - s)


def _numbered(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows``, written, with an ``index`` from 0 without gaps."""
    placed = written(rows.withColumn("place", F.monotonically_increasing_id()), purpose)
    part = F.shiftright("place", 33)
    # One row per task that wrote the table.
    parts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = bounded_broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    index = F.col("before") + F.col("place") - F.shiftleft("part", 33)
    return placed.withColumn("part", part).join(starts, "part").withColumn("index", index).drop("part", "place", "before")


def _blocks(rows: DataFrame, vector: Column, width: int) -> BlockMatrix:
    """The vectors of ``rows(index, ...)`` as blocks of whole rows."""
    table = rows.select("index", array_to_vector(vector).alias("vector"))
    return IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(table, "vector")).toBlockMatrix(max(1, BLOCK_NUMBERS // width), width)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """The product of the transposed matrix with itself.

    Python's ``multiply`` sums over all rows in one task. The method behind it takes
    the number of parts to split them into.
    """
    turned = matrix.transpose()._java_matrix_wrapper
    product = turned.call("multiply", matrix._java_matrix_wrapper._java_model, ceil(matrix.numRowBlocks / TASK_BLOCKS))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def _projected(matrix: BlockMatrix, axes: np.ndarray) -> BlockMatrix:
    width, k = axes.shape
    block = ((0, 0), DenseMatrix(width, k, axes.ravel(order="F")))
    local = matrix.blocks.context.parallelize([block], 1)
    return matrix.multiply(BlockMatrix(local, width, k, width, k))


def fit_whitening(vectors: DataFrame, vector_col: str, n_axes: int) -> Whitening | None:
    """Learn up to ``n_axes`` axes from the distinct vectors of a column of equally long number arrays.

    Axes along which the vectors don't vary can't be scaled to unit variance and are
    left out. Without any vector there is nothing to learn: the result is None.
    Vectors of different lengths raise an error.
    """
    rows = _numbered(vectors.select(F.col(vector_col).alias("x")).distinct(), "distinct-vectors")
    sums = rows.select(F.posexplode("x").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("sum"), F.count("*").alias("n")).orderBy("at").collect()
    if not sums:
        return None
    n, width = sums[0]["n"], len(sums)
    if any(s["n"] != n for s in sums):
        raise ValueError("the vectors have different lengths")
    found = Whitening(n, [s["sum"] for s in sums], np.zeros((width, 0)), np.zeros(0), 0.0, 0.0)
    matrix = _blocks(rows, F.transform(found.centred(F.col("x")), lambda x: x / n), width)
    covariance = _scatter(matrix) / n
    variances, axes = np.linalg.eigh(covariance)
    variances, axes = variances[::-1][:n_axes], axes[:, ::-1][:, :n_axes]
    kept = variances > FLAT * max(variances[0], 0)
    variances, axes = variances[kept], axes[:, kept]
    error = 0.0
    if len(variances):
        error = np.abs(_scatter(_projected(matrix, axes / variances**0.5)) / n - np.eye(len(variances))).max()
    return Whitening(n, found.sums, axes, variances, float(np.trace(covariance)), float(error))


def whitened(vectors: DataFrame, vector_col: str, space: Whitening) -> DataFrame:
    """``vectors`` with a column ``whitened``: each row's place on the axes of ``space``.

    Equal rows each have their own result. ``whitened`` replaces a column of that
    name; the name ``index`` is taken, too.
    """
    rows = _numbered(vectors.drop("whitened", "index"), "vectors")
    if not len(space.variances) or rows.isEmpty():
        return rows.drop("index").withColumn("whitened", F.array().cast("array<double>"))
    matrix = _blocks(rows, F.transform(space.centred(F.col(vector_col)), lambda x: x / space.n), len(space.sums))
    placed = _projected(matrix, space.axes / space.variances**0.5).toIndexedRowMatrix().rows.map(lambda r: (r.index, r.vector.toArray().tolist()))
    return rows.join(placed.toDF("index long, whitened array<double>"), "index").drop("index")

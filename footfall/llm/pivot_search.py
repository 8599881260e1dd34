"""Exact search for the largest inner products through a pivot-distance index.

One more component gives all vectors the same length; then the largest inner
product is the smallest distance. Vectors are kept in the order of their
nearest pivot and their distance from it, in blocks. A query first searches the
annulus it would lie in, which gives a radius that holds ``k`` vectors. The
triangle inequality then rules out every annulus that lies farther off; within
the blocks left, the radius shrinks while annuli are searched.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.joins import bounded_broadcast
from footfall.llm.storage import written
from footfall.llm.vectors import GROUP, best, matrix, ranked, search_blocks, usable_vectors

PIVOTS, PIVOT_SAMPLE = 16, 1024
BLOCK, ANNULUS = 4096, 256
SLACK = 1e-6  # rounding of distances; more work, never a lost neighbour


def _pivots(vectors: DataFrame, longest: float) -> np.ndarray:
    """Vectors far from one another, out of a bounded sample. They change the work, not the result."""
    sample = matrix(vectors.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).toPandas()["v"])
    sample = np.hstack([sample, np.sqrt(np.maximum(0, longest - (sample**2).sum(1)))[:, None]])
    chosen = [0]
    far = np.full(len(sample), np.inf)
    while len(chosen) < min(PIVOTS, len(sample)):
        far = np.minimum(far, ((sample - sample[chosen[-1]]) ** 2).sum(1))
        chosen.append(int(far.argmax()))
    return sample[chosen]


def _distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0, (points**2).sum(1)[:, None] + (pivots**2).sum(1) - 2 * points @ pivots.T))


def largest_products(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", component=lambda x: x) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row the ``k`` rows with the largest inner product.

    A row is no candidate for its own id. Ties go to the smaller id; with fewer
    candidates all are returned. Vectors need one common length and integer
    ids; see ``usable_vectors`` for those left out. ``component`` changes the
    components before the search; with whole numbers the scores are exact.
    Repeated rows are candidates of their own. An empty table gives no rows.
    """
    chosen = table.select(id_col, vector_col, is_query.alias("asks"))
    vectors = written(usable_vectors(chosen, id_col, vector_col, component), "vectors")
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    count, longest = vectors.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    pivots = _pivots(vectors, longest) if count else np.zeros((1, 1))

    def keyed(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                points = matrix(part["v"])
                points = np.hstack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(1)))[:, None]])
                far = _distances(points, pivots)
                yield part.assign(pivot=far.argmin(1), far=far.min(1))

    def asked(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            if len(part):
                points = matrix(part["v"])
                yield part.assign(away=list(_distances(np.hstack([points, np.zeros((len(points), 1))]), pivots)))

    index = vectors.mapInPandas(keyed, "id long, v array<double>, pivot int, far double")
    index = index.repartitionByRange(max(1, -(-count // BLOCK)), "pivot", "far", "id").withColumn("block", F.spark_partition_id())
    index = written(index, "pivot-index")
    annuli = bounded_broadcast(written(index.groupBy("block", "pivot").agg(F.min("far").alias("low"), F.max("far").alias("high")), "annuli"))

    asking = vectors.join(chosen.filter("asks").select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    asking = written(asking.mapInPandas(asked, "id long, v array<double>, away array<double>"), "queries")
    teams = max(1, -(-asking.count() // GROUP))
    asking = asking.withColumn("team", F.pmod(F.xxhash64("id"), F.lit(teams)).cast("int"))
    gaps = asking.select("id", F.posexplode("away").alias("pivot", "from_pivot")).join(annuli, "pivot")
    gap = F.greatest(F.lit(0.0), F.col("low") - F.col("from_pivot"), F.col("from_pivot") - F.col("high"))
    home = gaps.groupBy("id").agg(F.min_by("block", F.struct(gap, "block")).alias("block"))

    def search(part: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(asks):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values(["pivot", "far"])
        points, ids, queries, own = matrix(part["v"]), part["id"].to_numpy(), matrix(asks["v"]), asks["id"].to_numpy()
        pivot, far, away = part["pivot"].to_numpy(), part["far"].to_numpy(), matrix(asks["away"])
        length = (queries**2).sum(1) + longest
        scores, names = np.full((len(own), k), -np.inf), np.full((len(own), k), np.iinfo(np.int64).max)
        least = asks["least"].to_numpy().copy()
        cuts = np.unique(np.concatenate([np.arange(0, len(ids), ANNULUS), np.flatnonzero(np.diff(pivot)) + 1, [len(ids)]]))
        for a, b in zip(cuts[:-1], cuts[1:]):
            between = np.maximum(far[a] - away[:, pivot[a]], away[:, pivot[a]] - far[b - 1])
            radius = np.sqrt(np.maximum(0, length - 2 * np.where(np.isfinite(least), least, 0)))
            near = np.flatnonzero(~np.isfinite(least) | (between <= radius * (1 + SLACK) + SLACK))
            found = queries[near] @ points[a:b].T
            found[own[near][:, None] == ids[a:b]] = -np.inf
            better = found.max(1) >= least[near]
            near, found = near[better], found[better]
            if len(near):
                both = np.hstack([scores[near], found]), np.hstack([names[near], np.broadcast_to(ids[a:b], found.shape)])
                scores[near], names[near] = best(*both, k)
                least[near] = np.maximum(least[near], scores[near][:, -1])
        hit = np.isfinite(scores) & (scores >= least[:, None])
        return pd.DataFrame({"query_id": np.repeat(own, hit.sum(1)), "vec_id": names[hit], "score": scores[hit]})

    blocks = index.select("block", "id", "v", "pivot", "far")
    first = search_blocks(blocks, asking.join(home, "id").withColumn("least", F.lit(float("-inf"))), search, k)
    first = written(first, "nearest")
    kth = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least")).filter(F.col("n") >= k)
    asking = asking.join(kth.select(F.col("query_id").alias("id"), "least"), "id", "left").withColumn("least", F.coalesce("least", F.lit(float("-inf"))))
    own_squares = squares + F.lit(longest)
    radius = F.when(F.col("least") == float("-inf"), float("inf")).otherwise(F.sqrt(F.greatest(F.lit(0.0), own_squares - 2 * F.col("least"))))
    open_ = (
        asking.select("id", radius.alias("radius"), F.posexplode("away").alias("pivot", "from_pivot"))
        .join(annuli, "pivot").filter(gap <= F.col("radius") * (1 + SLACK) + SLACK).select("id", "block").distinct()
        .join(home, ["id", "block"], "left_anti")
    )
    rest = search_blocks(blocks, asking.join(open_, "id"), search, k)
    return ranked(first.union(rest), k)

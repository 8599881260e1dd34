"""Approximate nearest neighbours by counting hash collisions.

A hash function is one random projection. Each block of vectors keeps, for each
projection, its vectors in sorted order. A query opens a window around its own
projection in every sorted array; the vectors inside collide with it. Windows
widen step by step, which stands in for hashing anew with wider buckets, until
enough vectors collide under many projections. Those are compared exactly.

Directions at right angles to one another tell more than independent ones, so
fewer are needed. The work grows with queries times vectors: every query looks
into every block, since near vectors may lie in any.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.storage import written
from footfall.llm.vectors import GROUP, best, matrix, ranked, search_blocks, usable_vectors

PROJECTIONS = 64
# Share of projections that must collide, and least share of a block that is compared exactly.
COLLIDING, VERIFIED = 0.5, 0.3
WIDER = 1.04
BLOCK = 8192
# Vectors of a block that suggest how wide the first window is.
SAMPLE = 256


def directions(width: int, seed: int) -> np.ndarray:
    """Random directions as columns, at right angles as far as ``width`` dimensions allow."""
    random = np.random.default_rng(seed)
    turns = [np.linalg.qr(random.standard_normal((width, min(width, PROJECTIONS))))[0] for _ in range(-(-PROJECTIONS // width))]
    return np.hstack(turns)[:, :PROJECTIONS] * width**0.5


def near_neighbours(table: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding", seed: int = 11) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query row about the ``k`` rows with the largest inner product.

    Scores are exact inner products in double precision; which rows are found is
    approximate. A row is no candidate for its own id; ties go to the smaller id.
    Every block returns at least ``k`` vectors if it has them, so small tables
    are searched in full. Vectors need one common length and integer ids; zero
    vectors and those that ``usable_vectors`` leaves out take no part. An empty
    table gives no rows.
    """
    chosen = table.select(id_col, vector_col, is_query.alias("asks"))
    squares = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    vectors = written(usable_vectors(chosen, id_col, vector_col).filter(squares > 0), "vectors")
    count, longest = vectors.agg(F.count("*"), F.coalesce(F.max(squares), F.lit(0.0))).first()
    # Equal vectors are spread over blocks by a hash of the id, so blocks stay even.
    blocks = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(max(1, -(-count // BLOCK)))).cast("int"))
    asking = vectors.join(chosen.filter("asks").select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi").dropDuplicates(["id"])
    asking = written(asking, "queries")
    asking = asking.withColumn("team", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(max(1, -(-asking.count() // GROUP)))).cast("int"))
    sent = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(1, -(-count // BLOCK)) - 1))))

    def search(part: pd.DataFrame, asks: pd.DataFrame) -> pd.DataFrame:
        if not len(part) or not len(asks):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        part = part.sort_values("id")
        points, ids, queries, own = matrix(part["v"]), part["id"].to_numpy(), matrix(asks["v"]), asks["id"].to_numpy()
        n = len(ids)
        turned = directions(points.shape[1] + 1, seed)
        # One more component gives all vectors the same length: the largest product is then the nearest vector.
        hashed = (np.hstack([points, np.sqrt(np.maximum(0, longest - (points**2).sum(1)))[:, None]]) @ turned).T
        centres = (queries @ turned[:-1]).T
        order = np.argsort(hashed, axis=1)
        lines = np.take_along_axis(hashed, order, 1)
        places = np.empty(order.shape, dtype=np.min_scalar_type(n))
        np.put_along_axis(places, order, np.arange(n, dtype=places.dtype)[None], 1)
        # A query's own rows don't count, however many there are.
        others = n - np.searchsorted(ids, own, "right") + np.searchsorted(ids, own)
        enough, needed = np.minimum(others, k + int(VERIFIED * n)), COLLIDING * PROJECTIONS

        # Half of all projections of a distance are shorter than 0.67 times that distance.
        apart = (queries**2).sum(1)[:, None] + longest - 2 * queries @ points[:: -(-n // SAMPLE)].T
        usual = np.quantile(apart, min(1, (k + int(VERIFIED * n)) / n), axis=1)
        half = np.maximum(0.67 * np.sqrt(np.maximum(0, usual)), 0.05 * longest**0.5)
        out, open_ = [], np.arange(len(own))
        after, collides = np.empty_like(places), np.empty(places.shape, dtype=bool)
        while len(open_):
            low = np.stack([np.searchsorted(line, c) for line, c in zip(lines, centres[:, open_] - half[open_])], 1).astype(places.dtype)
            high = np.stack([np.searchsorted(line, c, "right") for line, c in zip(lines, centres[:, open_] + half[open_])], 1).astype(places.dtype)
            narrow = []
            for q, a, b in zip(open_, low, high):
                # Unsigned: a place before the window wraps around to a large number.
                np.less(np.subtract(places, a[:, None], out=after), (b - a)[:, None], out=collides)
                hits = np.flatnonzero(collides.view(np.uint8).sum(0, dtype=np.uint8) >= needed)
                hits = hits[ids[hits] != own[q]]
                if len(hits) < enough[q]:
                    narrow.append(q)
                    continue
                scores = points[hits] @ queries[q]
                if len(hits) > k:
                    top = scores >= np.partition(scores, -k)[-k]
                    hits, scores = hits[top], scores[top]
                scores, names = best(scores[None], ids[hits][None], k)
                out.append((np.full(names.shape[1], own[q]), names[0], scores[0]))
            open_ = np.array(narrow, dtype=np.int64)
            half[open_] *= WIDER
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return ranked(search_blocks(blocks, sent, search, k), k)

"""Move a sharded corpus to new shard sizes while moving as few bytes as possible.

Rows are counted in blocks, a fixed number for each old shard. A minimum-cost
flow from old shards to new capacities says how many bytes each old shard hands
to each new one; staying is free. Blocks are then dealt out to match the flow,
and only shards that lose or gain a block are written again.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from footfall.plans.workspace import fresh_dir

BLOCKS = 1024


def least_moves(supply: Sequence[int], capacity: Sequence[int]) -> list[list[int]]:
    """Bytes to send from each old shard to each new one: a minimum-cost flow, where moving a byte costs 1.

    Sends flow along cheapest paths, which may take back earlier flow, until
    nothing is left to send or no capacity is left.
    """
    n, m = len(supply), len(capacity)
    sent = [[0] * m for _ in range(n)]
    supply, room = list(supply), list(capacity)
    cost = lambda i, j: 0 if i == j else 1
    while any(supply) and any(room):
        # Bellman-Ford over old shards (0..n-1) and new ones (n..n+m-1).
        far = [0 if s else 1 << 30 for s in supply] + [1 << 30] * m
        come = [-1] * (n + m)
        changed = True
        while changed:
            changed = False
            for i in range(n):
                for j in range(m):
                    if far[i] + cost(i, j) < far[n + j]:
                        far[n + j], come[n + j], changed = far[i] + cost(i, j), i, True
                    if sent[i][j] and far[n + j] - cost(i, j) < far[i]:
                        far[i], come[i], changed = far[n + j] - cost(i, j), n + j, True
        at = n + min((j for j in range(m) if room[j]), key=lambda j: (far[n + j], j))
        path, flow = [], room[at - n]
        while come[at] >= 0:
            path.append((come[at], at))
            flow = min(flow, sent[at][come[at] - n]) if at < n else flow
            at = come[at]
        flow = min(flow, supply[at])
        supply[at] -= flow
        room[path[0][1] - n] -= flow
        for a, b in path:
            if a < n:
                sent[a][b - n] += flow
            else:
                sent[b][a - n] -= flow
    return sent


def deal_blocks(blocks: dict[tuple[int, int], int], old: int, new: int) -> dict[tuple[int, int], int]:
    """The new shard of each ``(old shard, block)``, given the blocks' bytes; new shards get equal sizes."""
    total, supply = sum(blocks.values()), [0] * old
    for (i, _), size in blocks.items():
        supply[i] += size
    capacity = [total * (j + 1) // new - total * j // new for j in range(new)]
    left = least_moves(supply, capacity)
    home, load, held = {}, [0] * new, defaultdict(list)
    for (i, b), size in sorted(blocks.items(), key=lambda x: (-x[1], x[0])):
        j = max(range(new), key=lambda j: (left[i][j], j == i, -j))
        if left[i][j] < size // 2:  # no quota of this old shard fits: fill where most room is
            j = max(range(new), key=lambda j: (capacity[j] - load[j], j == i, -j))
        left[i][j] -= size
        home[i, b] = j
        load[j] += size
        held[j].append((size, i, b))
    # Whole blocks miss the quotas a little: hand single blocks from the fullest to the emptiest shard.
    for _ in range(64 * new):
        high, low = max(range(new), key=load.__getitem__), min(range(new), key=load.__getitem__)
        gap = load[high] - load[low]
        fit = min((x for x in held[high] if 0 < x[0] < gap), key=lambda x: (abs(2 * x[0] - gap), x), default=None)
        if not fit:
            break
        held[high].remove(fit)
        held[low].append(fit)
        home[fit[1:]] = low
        load[high] -= fit[0]
        load[low] += fit[0]
    return home


def reshard(docs: DataFrame, old_shard: Column, old: int, new: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All rows of ``docs`` with ``size``, ``old_shard``, ``shard`` and ``slot``, near equal in bytes.

    ``old_shard`` gives each row's present shard, 0 to ``old`` - 1; null counts
    as 0. A row's size is the UTF-8 bytes of its text plus 1, so null and empty
    texts count too. Slots number the rows of a shard from 0 without gaps.
    Columns of ``docs`` with these names are replaced. Shards that lost or
    gained a block are written as Parquet under the shared checkpoint folder and
    read back; the others keep their rows as they are. An empty table stays empty.
    """
    spark = docs.sparkSession
    own = [c for c in docs.columns if c not in ("size", "old_shard", "shard", "slot")]
    rows = docs.select(
        F.struct(*own).alias("kept"),
        (F.coalesce(F.octet_length(text_col), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(old_shard, F.lit(0)).cast("int").alias("old_shard"),
        F.pmod(F.xxhash64(id_col), F.lit(BLOCKS)).cast("int").alias("block"),
        F.col(id_col).alias("id"),
    )
    # At most old * BLOCKS rows, whatever the size of the corpus.
    counted = {(r[0], r[1]): (r[2], r[3]) for r in rows.groupBy("old_shard", "block").agg(F.sum("size"), F.count("*")).collect()}
    home = deal_blocks({k: v[0] for k, v in counted.items()}, old, new)
    filled, plan = [0] * new, []
    for (i, b), j in sorted(home.items()):
        plan.append((i, b, j, filled[j]))
        filled[j] += counted[i, b][1]
    touched = sorted({x for (i, _), j in home.items() if i != j for x in (i, j)})
    plan = spark.createDataFrame(plan, "old_shard int, block int, shard int, first_slot long")
    order = Window.partitionBy("old_shard", "block").orderBy("id", "size")
    placed = rows.withColumn("row", F.row_number().over(order)).join(F.broadcast(plan), ["old_shard", "block"])
    placed = placed.select("kept.*", "size", "old_shard", "shard", (F.col("first_slot") + F.col("row") - 1).alias("slot"))
    if not touched:
        return placed
    path = fresh_dir(spark, "shards")
    placed.filter(F.col("shard").isin(touched)).write.partitionBy("shard").parquet(path)
    rewritten = spark.read.schema(placed.schema).parquet(path).select(*placed.columns)
    if len(touched) >= new:
        return rewritten
    return rewritten.union(placed.filter(~F.col("shard").isin(touched)))

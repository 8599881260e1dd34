"""Mix the sources of a corpus to target weights, measured in words.

Every source gets a word budget from its weight. Its documents are put in a
random but repeatable order, and the budget is cut from that order at the exact
word; a budget beyond the source's own size starts over from the front.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

WORD = r"[^\x20\x09-\x0D]+"
# Rows of a source that one task puts in order.
ORDERED_ROWS = 5_000
KEY_RANGE = 2**52


def word_budgets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float) -> list[float]:
    """Split ``total`` by weight; nobody gets over ``most`` times its size, and the excess is split again."""
    budgets = [0.0] * len(sizes)
    open_, left = {i for i, s in enumerate(sizes) if s > 0}, total
    while open_:
        share = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if share * weights[i] > most * sizes[i]}
        if not full:
            for i in open_:
                budgets[i] = share * weights[i]
            break
        for i in full:
            budgets[i] = most * sizes[i]
            left -= budgets[i]
        open_ -= full
    return budgets


def mix_sources(
    docs: DataFrame,
    weight_of: Callable[[list[str | None]], Sequence[float]],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """The columns ``keep`` (all by default), with ``size``, ``source_size``, ``target`` and ``taken``.

    ``weight_of`` gets the sources in code-point order, null last, and returns
    their weights. ``share`` times the words of the whole corpus are taken, at
    most ``most`` times each document. A document without words takes nothing.
    A null source is a source like any other. Equal rows are told apart by
    nothing, so any of them may be the one that is cut. Columns of ``docs`` that
    have the name of an added column are replaced. An empty table stays empty.

    Only the list of sources comes to the driver: a mixture is written by hand,
    one weight for each.
    """
    keep = [c for c in (keep or docs.columns) if c not in ("size", "source_size", "target", "taken")]
    size = F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select(F.struct(*keep).alias("kept"), F.col(source_col).cast("string").alias("source"), size.alias("size"), F.col(id_col).alias("id"))
    found = rows.groupBy("source").agg(F.sum("size"), F.count("*")).collect()
    found.sort(key=lambda r: (r[0] is None, r[0] or ""))
    sizes = [r[1] for r in found]
    budgets = word_budgets(sizes, weight_of([r[0] for r in found]), share * sum(sizes), most)
    plan = docs.sparkSession.createDataFrame(
        [(r[0] is None, r[0] or "", s, b, round(b), -(-r[2] // ORDERED_ROWS)) for r, s, b in zip(found, sizes, budgets)],
        "no_source boolean, name string, source_size long, target double, budget long, parts long",
    )
    rows = rows.join(F.broadcast(plan), (F.col("source").isNull() == F.col("no_source")) & (F.coalesce("source", F.lit("")) == F.col("name")))

    # Hash-random keys fall evenly into ranges, so even a huge source is ordered by many tasks.
    rows = rows.withColumn("key", F.pmod(F.xxhash64(F.lit(seed), "id", "size"), F.lit(KEY_RANGE)))
    rows = rows.withColumn("part", F.floor(F.col("key") / F.lit(float(KEY_RANGE)) * F.col("parts")))
    before = Window.partitionBy("no_source", "name").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        rows.groupBy("no_source", "name", "part").agg(F.sum("size").alias("words"))
        .select("no_source", "name", "part", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("words_before"))
    )
    within = Window.partitionBy("no_source", "name", "part").orderBy("key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("begin", F.coalesce(F.sum("size").over(within), F.lit(0))).join(parts, ["no_source", "name", "part"])
    epochs = F.expr("if(source_size > 0, budget div source_size, 0)")
    rest = F.col("budget") - epochs * F.col("source_size") - F.col("words_before") - F.col("begin")
    taken = F.col("size") * epochs + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return rows.select("kept.*", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(mixed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The mixture as documents: one row for each time a document is taken, always with its whole text.

    The document where a source's budget ends is kept or left out, whichever
    brings the source nearer to its budget, so a source misses it by half a
    document at most.
    """
    times = F.expr("if(size > 0, cast((2 * taken + size) div (2 * size) as int), 0)")
    return mixed.withColumn("time_", F.explode(F.array_repeat(F.lit(True), times))).select(*columns)

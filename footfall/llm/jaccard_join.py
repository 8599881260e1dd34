"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
``width``-word shingles reaches ``percent``/100. The join works in steps:

1. A counting table of fixed size ranks shingles from rare to frequent. Every
   document keeps the rarest part of its set, its prefix: two linked documents
   share at least one shingle of their prefixes. The ranking only saves work;
   any ranking gives the same links.
2. Documents with the same prefix and set size form one group, which is joined
   as one row.
3. Each group is compared with one group that shares its prefix shingles (the
   pivot), and each member with its own group's first member. This joins large
   families of copies without forming their pairs.
4. Shingles that still connect different components give the remaining pairs.
   The place of a shingle in a set's ranking bounds how large a partner can be,
   so a copy with many words of its own leaves a family before pairs are formed.
   Pairs that pass the size and position filters are verified on their texts.

Shingles are 64-bit fingerprints; sets are compared pair by pair, so a false
link would need many colliding fingerprints within two documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from footfall.functions.joins import bounded_broadcast
from footfall.llm.components import connected_components
from footfall.llm.fingerprints import shingle_fingerprints, text_runs, word_fingerprints
from footfall.llm.storage import temporary, written

SLOT_BITS = 18


def _shingles(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    for _, run in text_runs(batch.column("text").cast(pa.binary()).to_pylist()):
        yield from shingle_fingerprints(*word_fingerprints(run), width)


def shingle_levels(texts: DataFrame, width: int) -> np.ndarray:
    """How frequent shingles are, by the top bits of their fingerprint: 0 for the bulk, more for outliers.

    Counts all shingles of all texts in a table of 2**18 slots, whatever the
    size of the corpus; only this table comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots = np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, run in text_runs(batch.column("text").cast(pa.binary()).to_pylist()):
                found = np.concatenate(list(shingle_fingerprints(*word_fingerprints(run), width)))
                slots += np.bincount((found >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(slots))
        used = np.flatnonzero(slots)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(slots[used])], ["slot", "n"])

    rows = texts.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(1 << SLOT_BITS)
    counts[rows["slot"].to_numpy(np.int64)] = rows["n"].to_numpy(np.float64)
    usual = max(1.0, counts.mean())
    # Measured against the spread of usual slots, so common shingles stand out in a large corpus too.
    above = (counts - usual) / (4 * usual**0.5)
    return np.where(above > 1, 1 + np.clip(8 * np.log2(np.maximum(above, 1)), 0, 254), 0).astype(np.uint8)


def _signatures(levels: np.ndarray, width: int, percent: int) -> Callable:
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sets, groups, prefixes, parities = [], [], [], [], []
            for found in _shingles(batch, width):
                found = np.unique(found)
                n = len(found)
                rank = (levels[(found >> np.uint64(64 - SLOT_BITS)).astype(np.int64)].astype(np.uint64) << np.uint64(56)) | (found >> np.uint64(8))
                prefix = found[np.argsort(rank, kind="stable")[: n - -(-percent * n // 100) + 1]]
                sizes.append(n)
                sets.append(blake2b(found.tobytes(), digest_size=16).digest())
                groups.append(blake2b(prefix.tobytes(), digest_size=16).digest())
                prefixes.append(prefix.view(np.int64))
                parities.append(parity_bits(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(sets, pa.binary()), pa.array(groups, pa.binary()), _lists(prefixes), _lists(parities)],
                ["id", "size", "set_key", "group_key", "prefix", "parity"],
            )

    return sign


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays) if arrays else np.zeros(0, np.int64)))


def parity_bits(found: np.ndarray) -> np.ndarray:
    """Whether an odd number of shingles falls on each bit of a bitmap with at least two bits a shingle."""
    size = max(64, 1 << (2 * len(found) - 1).bit_length()) if len(found) else 64
    odd = np.bincount((found & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _similar(width: int, percent: int) -> Callable:
    """Keep the pairs whose texts have similar enough sets."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, right = None, np.zeros(0, np.uint64)
        for batch in batches:
            kept = []
            for i in range(len(batch)):
                x, y = (batch.column(c)[i].as_py() for c in ("x", "y"))
                if y != last:  # a pivot's pairs follow one another
                    last, right = y, _set(y, width)
                left = _set(x, width)
                both = len(left) + len(right) - len(np.union1d(left, right))
                if 100 * both >= percent * (len(left) + len(right) - both):
                    kept.append(i)
            yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))

    return similar


def _set(text: bytes | None, width: int) -> np.ndarray:
    return np.unique(next(shingle_fingerprints(*word_fingerprints([text or b""]), width)))


def possible_links(pairs: DataFrame, signed: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose parity bitmaps don't rule out enough similarity."""
    side = lambda x, size, bits: signed.select(F.col("id").alias(x), F.col("size").alias(size), F.col("parity").alias(bits))
    # A bitmap folds to half its length by the exclusive or of its halves.
    half = lambda x: (F.size(x) / 2).cast("int")
    folded = lambda x: F.zip_with(F.slice(x, F.lit(1), half(x)), F.slice(x, half(x) + 1, half(x)), lambda a, b: a.bitwiseXOR(b))
    fitted = lambda x, y: F.when(F.size(x) > F.size(y), folded(x)).otherwise(F.col(x))
    differ = F.aggregate(F.zip_with(fitted("x", "y"), fitted("y", "x"), lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, m: n + m)
    both = pairs.join(side("a", "m", "x"), "a").join(side("b", "n", "y"), "b")
    # Linked sets have similar sizes, so their bitmaps differ in length by one fold at most.
    near = 100 * F.least("m", "n") >= percent * F.greatest("m", "n")
    return both.filter(near).filter((100 + percent) * differ <= (100 - percent) * (F.col("m") + F.col("n"))).select("a", "b").distinct()


def verified_links(pairs: DataFrame, signed: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose documents' full shingle sets are similar enough, as a written table."""
    pairs, drop_pairs = temporary(possible_links(pairs, signed, percent), "possible-links")
    named, drop_named = temporary(pairs.select("a").union(pairs.select("b")).distinct().toDF("id"), "named")
    texts = texts.join(bounded_broadcast(named), "id", "left_semi")
    text = lambda x, name: texts.select(F.col("id").alias(x), F.col("text").cast("binary").alias(name))
    both = pairs.join(text("a", "x"), "a").join(text("b", "y"), "b")
    links = written(both.mapInArrow(_similar(width, percent), pairs.schema), "links")
    drop_pairs()
    drop_named()
    return links


def open_entries(entries: DataFrame, percent: int) -> DataFrame:
    """Those of ``entries(shingle, component, size, place, ...)`` that can still link two components.

    Shingles are ranked alike in all sets. If the first shingle that two sets
    share has ``place`` others before it in one of them, those are not shared,
    which bounds the other set's size. Entries that no set of their shingle fits
    go, twice, as each leaves fewer sets to fit.
    """
    reach = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent - F.col("size") + 1e-6)
    for _ in range(2):
        fits = entries.groupBy("shingle").agg(
            F.min("component").alias("x_"), F.max("component").alias("y_"), F.min("size").alias("least_"), F.max(reach).alias("most_")
        ).filter("x_ <> y_").drop("x_", "y_")
        entries = written(entries.join(fits, "shingle").filter((reach >= F.col("least_")) & (F.col("size") <= F.col("most_"))).drop("least_", "most_"), "open-entries")
    return entries


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 75) -> DataFrame:
    """One row per row of ``docs``: ``(id_col, n_shingles, component_id)``.

    The component is the smallest id reachable over links, the own id included.
    Texts without words, null ones too, have no shingles and link with nothing.
    Rows without an id take no part and come back without a component. An id on
    several rows stands for all their texts. Other columns are not read, so
    their names cannot clash. An empty table gives an empty result. ``percent``
    is 50 or more.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    levels = shingle_levels(texts, width)
    long, binary = T.LongType(), T.BinaryType()
    schema = T.StructType(
        [T.StructField("id", texts.schema["id"].dataType), T.StructField("size", long), T.StructField("set_key", binary), T.StructField("group_key", binary), T.StructField("prefix", T.ArrayType(long, False)), T.StructField("parity", T.ArrayType(long, False))]
    )
    signed, drop_signed = temporary(texts.mapInArrow(_signatures(levels, width, percent), schema), "signatures")
    able = signed.filter("size > 0 and id is not null")

    # One row per distinct set, under the smallest id that has it, and per group of equal prefixes.
    sets = written(able.groupBy("size", "group_key", "set_key").agg(F.min("id").alias("rep")), "distinct-sets")
    groups = written(sets.groupBy("size", "group_key").agg(F.min("rep").alias("gid"), F.count("*").alias("members")), "groups")
    members = sets.join(groups.drop("members"), ["size", "group_key"]).select("gid", "size", "rep")
    heads = bounded_broadcast(groups.groupBy("gid").agg(F.sum("members").alias("members")))
    prefixes = able.select(F.col("id").alias("gid"), "prefix").join(heads, "gid")

    # Prefix shingles that more than one distinct set has.
    entries = prefixes.select("gid", "members", F.posexplode("prefix").alias("place", "shingle"))
    shared, drop_shared = temporary(entries.groupBy("shingle").agg(F.sum("members").alias("n")).filter("n > 1").select("shingle"), "shared-shingles")
    entries, drop_entries = temporary(entries.drop("members").join(shared, "shingle"), "shared-prefixes")
    drop_shared()

    # The pivot that shares most of a group's prefix, if it shares enough to be worth a look.
    pivots = entries.groupBy("shingle").agg(F.min("gid").alias("pivot"))
    to_pivot = (
        entries.join(pivots, "shingle").filter("pivot <> gid").groupBy("gid", "pivot").agg(F.count("*").alias("n"))
        .groupBy("gid").agg(F.max(F.struct("n", "pivot")).alias("best"))
        .join(groups.select("gid", "size"), "gid").filter(200 * F.col("best.n") >= (100 - percent) * F.col("size"))
        .select(F.col("gid").alias("a"), F.col("best.pivot").alias("b"))
    )
    to_first = members.filter("rep <> gid").select(F.col("rep").alias("a"), F.col("gid").alias("b"))
    pairs = written(to_pivot.union(to_first).distinct(), "pairs")
    links = verified_links(pairs, able, texts, width, percent)
    found = connected_components(links)

    # What is left: shingles that still connect members of different components.
    placed = members.join(found, members.rep == found.node, "left").select("gid", "size", "rep", F.coalesce("component", "rep").alias("component"))
    spread = open_entries(entries.join(placed, "gid"), percent)
    drop_entries()
    parts = spread.select("shingle", "component").distinct()
    side = lambda p: spread.select("shingle", *(F.col(c).alias(f"{p}_{c}") for c in ("component", "rep", "size", "place")))
    apart = parts.withColumnRenamed("component", "a_component").join(parts.withColumnRenamed("component", "b_component"), "shingle").filter("a_component < b_component")
    need = F.ceil(percent * (F.col("a_size") + F.col("b_size")) / (100 + percent) - 1e-6)
    # A linked pair's first common shingle has enough places behind it in both sets.
    behind = F.least(F.col("a_size") - F.col("a_place"), F.col("b_size") - F.col("b_place"))
    rest = (
        apart.join(side("a"), ["shingle", "a_component"]).join(side("b"), ["shingle", "b_component"])
        .filter(behind >= need)
        .groupBy(F.col("a_rep").alias("a"), F.col("b_rep").alias("b"), "a_size", "b_size")
        .agg(F.count("*").alias("n"), F.min(behind).alias("behind"))
        .filter(F.col("n") + F.col("behind") - 1 >= need)
        .select("a", "b")
    )
    rest = written(rest.join(pairs, ["a", "b"], "left_anti"), "pairs")
    if not rest.isEmpty():
        links = links.union(verified_links(rest, able, texts, width, percent))
        found = connected_components(links)
    every = written(signed.select("id", "size", "set_key"), "documents")
    drop_signed()

    of_set = sets.join(found, sets.rep == found.node, "left").select("size", "set_key", F.coalesce("component", "rep").alias("component"))
    every = every.join(of_set, ["size", "set_key"], "left")
    return every.select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.when(F.col("id").isNotNull(), F.coalesce("component", "id")).alias("component_id")
    )

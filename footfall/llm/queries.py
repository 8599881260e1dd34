"""Named jobs over a folder of landed tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.alignment import aligned_documents, rated_links
from footfall.llm.collision_search import near_neighbours
from footfall.llm.jaccard_join import near_duplicate_components
from footfall.llm.mixing import mix_sources
from footfall.llm.pivot_search import largest_products
from footfall.llm.quality_model import fit_quality, score_quality
from footfall.llm.resharding import reshard
from footfall.llm.secrets import KINDS, find_secrets, span_list
from footfall.llm.storage import written
from footfall.llm.token_table import read_documents, read_segments, write_tokens
from footfall.llm.url_filter import judge_urls
from footfall.llm.vectors import usable_vectors
from footfall.llm.whitening import fit_whitening, whitened
from footfall.plans.workspace import fresh_dir

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
SHARDS = 16


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's url, allowed or blocked by rule or by its site's path template."""
    return judge_urls(table(spark, tables_dir, "pages"), URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id among its near duplicates."""
    return near_duplicate_components(table(spark, tables_dir, "documents"))


def resharded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents moved from one shard per source bucket to shards of near equal bytes."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    by_source = F.pmod(F.xxhash64("source"), F.lit(SHARDS))
    placed = reshard(docs, by_source, SHARDS, SHARDS)
    return placed.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's credentials: counts of the fixed kinds, a digest of their spans, and all spans."""
    found = find_secrets(table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("entropy"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(span_list(base), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"), count("entropy"))


def repeating_weights(sources: list[str | None]) -> list[float]:
    """Weights 5, 2, 1, repeating over the ordered sources."""
    return [(5.0, 2.0, 1.0)[i % 3] for i in range(len(sources))]


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mixture of one and a half corpora takes of every document."""
    docs = table(spark, tables_dir, "documents")
    return mix_sources(docs, repeating_weights, keep=["doc_id", "source"])


def is_held_out() -> Column:
    """Documents whose labels no model may learn: a third, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's probability of being good text, from labels of two thirds of the documents."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    net = fit_quality(docs, table(spark, tables_dir, "labels").filter(~is_held_out()))
    return score_quality(docs, net).select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, the 20 others with the largest inner product of components in 64ths."""
    found = largest_products(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0, component=lambda x: F.floor(64 * x))
    return found.withColumn("score", F.col("score").cast("long"))


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every twentieth vector, 20 others with about the largest inner product."""
    return near_neighbours(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def vocabulary_file(name: str = "piece_bpe_32k.model") -> str:
    """Where the tokenizer's model lies: in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def stored_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in the stored token ids of the corpus, with a checksum of its ids as read back."""
    folder = fresh_dir(spark, "tokens")
    with open(vocabulary_file("byte_bpe_50k.json"), "rb") as file:
        write_tokens(table(spark, tables_dir, "documents"), file.read(), folder)
    found = read_documents(read_segments(spark, folder))
    return found.select("doc_id", "start", (F.octet_length("tokens") / 4).cast("long").alias("n_tokens"), F.crc32("tokens").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two tokenizers' tokens correspond in every document, and how usual its links are in the corpus."""
    files = []
    for name in ("byte_bpe_50k.json", "piece_bpe_32k.model"):
        with open(vocabulary_file(name), "rb") as file:
            files.append(file.read())
    found = aligned_documents(table(spark, tables_dir, "documents").select("doc_id", "text"), *files)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    found = written(found.withColumn("groups_sha256", digest).drop("groups"), "aligned")
    rated = found.select("row", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256").join(rated_links(found), "row", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return rated.select("doc_id", "n_a", "n_b", "n_groups", "n_links", count("n_best"), count("count_sum"), "groups_sha256")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's place on the 16 main axes of all, in 64ths, one row for each axis."""
    usable = usable_vectors(table(spark, tables_dir, "embeddings"), "vec_id", "embedding", lambda x: F.floor(64 * x) + 1_000_000)
    rows = usable.select(F.col("id").alias("vec_id"), F.col("v").cast("array<long>").alias("x"))
    space = fit_whitening(rows, "x", 16)
    if space is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    deviation = F.aggregate(space.centred(F.col("x")), F.lit(0).cast("long"), lambda total, d: total + d * d)
    placed = whitened(rows, "x", space).select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("axis", "whitened"))
    return placed.select(
        "vec_id", (F.col("axis") + 1).alias("component"), F.lit(space.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(F.lit((space.variances / space.total_variance).tolist()), "axis").alias("explained"), F.lit(space.identity_error).alias("identity_error"),
    )

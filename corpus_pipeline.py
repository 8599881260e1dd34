"""Prepare a document corpus for training, in stages that are written one after another.

Junk goes, one document of each near-duplicate group stays, credentials are
masked, the sources are mixed to target weights, and the result is encoded into
subword pieces. Every stage takes ``(spark, docs, tables_dir)`` and works on all
rows of ``docs``, the stage before it; ``tables_dir`` holds the labels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.llm.jaccard_join import near_duplicate_components
from footfall.llm.mixing import mix_sources, mixed_documents
from footfall.llm.quality_model import fit_quality, score_quality
from footfall.llm.queries import repeating_weights, table, vocabulary_file
from footfall.llm.secrets import find_secrets, masked_text
from footfall.llm.segmentation import Vocabulary, sample_segmentations
from footfall.llm.storage import written

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that the quality classifier finds likelier to be junk than good."""
    net = fit_quality(docs, table(spark, tables_dir, "labels"))
    return score_quality(docs.select(*COLUMNS), net).filter("score >= 0.5").select(*COLUMNS)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id."""
    repeats = near_duplicate_components(docs).filter("component_id <> doc_id").select("doc_id")
    return docs.join(written(repeats, "repeats"), "doc_id", "left_anti").select(*COLUMNS)


def masked_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mask."""
    masked = find_secrets(docs).withColumn("text", masked_text(F.col("text"), F.col("secrets")))
    return masked.withColumn("n_chars", F.char_length("text").cast("long")).select(*COLUMNS)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents from each source by weight; a document taken twice has two rows."""
    return mixed_documents(mix_sources(docs, repeating_weights), COLUMNS)


def encoded_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode every text into piece ids, in two sampled segmentations."""
    cut = sample_segmentations(docs.select("doc_id", "source", "text"), Vocabulary.load(vocabulary_file()))
    return cut.select("doc_id", "source", "segmentations")


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", masked_documents),
    ("mixture", mixed_sources),
    ("pieces", encoded_documents),
]


# Whole texts are long rows: Spark's usual 10,000 at once fill much memory, in its own process and in Python's.
ROWS_AT_ONCE = 1_000


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage reads what the one before it wrote."""
    docs = table(spark, tables_dir, "documents")
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(setting)
    spark.conf.set(setting, str(ROWS_AT_ONCE))
    try:
        for name, stage in STAGES:
            docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    finally:
        spark.conf.set(setting, usual)
    return docs

"""Token ids of a corpus, stored in document order for training jobs.

The stored table is Parquet with one row per segment of about a million tokens.
Its ``codes`` are directly addressable (``direct_codes``): a reader that wants
the tokens of one document, or any single token, finds its segment by the small
columns and looks the ids up in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from footfall.functions.joins import bounded_broadcast
from footfall.llm.direct_codes import DirectCodes, encode
from footfall.llm.fingerprints import text_runs
from footfall.llm.pieces import RUN_BYTES, piece_encoder

SEGMENT_TOKENS = 1 << 20


def _segments(vocabulary: bytes, end_id: int, schema: pa.Schema):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, first = piece_encoder(vocabulary), TaskContext.get().partitionId(), 0
        ids, tokens, size = [], [], 0

        def segment() -> pa.RecordBatch:
            numbers = np.concatenate(tokens)
            ends = np.cumsum([len(t) for t in tokens])
            row = [[part], [first], [len(numbers)], [ids], [ends], [encode(numbers)]]
            return pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip(row, schema)], schema=schema)

        for batch in batches:
            names = batch.column("id").to_pylist()
            for begin, run in text_runs(batch.column("text").cast(pa.binary()).to_pylist(), RUN_BYTES):
                found, bounds = encoder.encode(run)
                found = np.insert(found, bounds[1:], end_id)
                bounds += np.arange(len(bounds))
                for name, a, b in zip(names[begin:], bounds[:-1], bounds[1:]):
                    ids.append(name)
                    tokens.append(found[a:b])
                    size += b - a
                    if size >= SEGMENT_TOKENS:
                        yield segment()
                        first += size
                        ids, tokens, size = [], [], 0
        if ids:
            yield segment()

    return write


def write_tokens(docs: DataFrame, vocabulary: bytes, folder: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every text and store the ids under ``folder``, in ascending order of ``id_col``.

    ``vocabulary`` is the content of a tokenizer file of the tokenizers library.
    ``end_id`` follows each document. Null and empty texts have just that. Null ids
    come first; rows with equal ids are ordered by a hash of their texts. Texts are
    never cut and a document lies in one segment, however long. Other columns are
    not read. An empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("tie"))
    rows = rows.repartitionByRange("id", "tie").sortWithinPartitions("id", "tie").select("id", "text")
    id_type = rows.schema["id"].dataType
    fields = [("part", T.IntegerType()), ("first", T.LongType()), ("n_tokens", T.LongType()), ("ids", T.ArrayType(id_type)), ("ends", T.ArrayType(T.LongType())), ("codes", T.BinaryType())]
    schema = T.StructType([T.StructField(*f) for f in fields])
    arrow_id = rows.limit(0).toArrow().schema.field("id").type
    types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(arrow_id), pa.list_(pa.int64()), pa.binary()]
    arrow = pa.schema([(name, kind) for (name, _), kind in zip(fields, types)])
    rows.mapInArrow(_segments(vocabulary, end_id, arrow), schema).write.parquet(folder)


def read_segments(spark: SparkSession, folder: str) -> DataFrame:
    """The stored segments, with ``start``: how many tokens of the corpus come before each."""
    stored = spark.read.parquet(folder)
    # One row per task that wrote the table.
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = bounded_broadcast(parts.select("part", F.coalesce(before, F.lit(0)).alias("before")))
    return stored.join(starts, "part").withColumn("start", F.col("before") + F.col("first")).drop("before")


def read_documents(segments: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(id_col, start, tokens)`` per stored document; tokens are little-endian unsigned 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                codes = DirectCodes(batch.column("codes")[i].as_py())
                ends = batch.column("ends")[i].values.to_numpy()
                begins = np.concatenate([[0], ends[:-1]])
                numbers = codes.take(np.arange(len(codes))).astype("<u4").tobytes()
                tokens = [numbers[4 * a:4 * b] for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [batch.column("ids")[i].values, pa.array(begins + batch.column("start")[i].as_py()), pa.array(tokens, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "start", "tokens"])

    id_type = segments.schema["ids"].dataType.elementType
    schema = T.StructType([T.StructField(id_col, id_type), T.StructField("start", T.LongType()), T.StructField("tokens", T.BinaryType())])
    return segments.select("start", "ids", "ends", "codes").mapInArrow(read, schema)


def tokens_at(segments: DataFrame, places: list[int]) -> DataFrame:
    """``(place, token)`` for some places in the corpus, counted from 0; reads only the segments that hold them."""
    inside = lambda p: (p >= F.col("start")) & (p < F.col("start") + F.col("n_tokens"))

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                wanted = np.array(batch.column("wanted")[i].as_py())
                found = DirectCodes(batch.column("codes")[i].as_py()).take(wanted - batch.column("start")[i].as_py())
                yield pa.RecordBatch.from_arrays([pa.array(wanted), pa.array(found.astype(np.int64))], ["place", "token"])

    wanted = F.filter(F.lit(places).cast("array<long>"), inside)
    held = segments.select("start", "codes", wanted.alias("wanted")).filter(F.size("wanted") > 0)
    return held.mapInArrow(look, "place long, token long")

"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes. As matrices of tokens and bytes, their product
A * B' holds how many bytes each pair of tokens shares. Neighbouring tokens of A
that share bytes with one token of B belong to one group; where no token reaches
across, both tokenizers end a token and a new group begins. As matrices of tokens
and groups, the product then links all tokens of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.functions.joins import bounded_broadcast
from footfall.llm.pieces import PieceTable, cut, runs
from footfall.llm.sparse import Rows

SPACE = "▁"


@dataclass(frozen=True)
class Groups:
    """The groups of some tokens: each token's group, and all linked pairs as positions in A and B."""

    of_a: np.ndarray
    of_b: np.ndarray
    a: np.ndarray
    b: np.ndarray


def token_groups(a_lengths: np.ndarray, b_lengths: np.ndarray) -> Groups:
    """Group and link the tokens of two tokenizers that cut the same bytes into tokens of these lengths."""
    n_bytes = int(a_lengths.sum())
    at = np.arange(n_bytes)
    overlaps = Rows.incidence(a_lengths, at, n_bytes).times(Rows.incidence(b_lengths, at, n_bytes).transposed())
    first, last = overlaps.columns[overlaps.starts[:-1]], overlaps.columns[overlaps.starts[1:] - 1]
    of_a = np.cumsum(np.concatenate([[0], first[1:] != last[:-1]])[: len(first)]).astype(np.int64)
    of_b = np.zeros(len(b_lengths), np.int64)
    of_b[overlaps.columns] = of_a[overlaps.row_numbers()]
    n_groups = int(of_a[-1]) + 1 if len(of_a) else 0
    one = lambda groups: Rows.incidence(np.ones(len(groups), np.int64), groups, n_groups)
    links = one(of_a).times(one(of_b).transposed())
    return Groups(of_a, of_b, links.row_numbers(), links.columns)


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every token of a byte-level vocabulary, which writes each byte as one printable character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    found = [b""] * tokenizer.get_vocab_size()
    for token, number in tokenizer.get_vocab().items():
        found[number] = bytes(byte_of[c] for c in token) if set(token) <= byte_of.keys() else token.encode()
    return found


def piece_tokens(model: SentencePieceProcessor) -> list[bytes]:
    """The bytes of every piece of a sentence-piece vocabulary."""
    name = model.id_to_piece
    return [bytes([int(name(i)[3:5], 16)]) if model.is_byte(i) else name(i).replace(SPACE, " ").encode() for i in range(model.get_piece_size())]


def _piece_aligner(a_file: bytes, b_file: bytes) -> PieceTable:
    """For each piece: its groups as text, its links as id pairs, and how many tokens A and B have; None if their bytes differ."""
    a_model, b_model = Tokenizer.from_buffer(a_file), SentencePieceProcessor(model_proto=b_file)
    a_model.encode_special_tokens = True
    a_bytes, b_bytes = byte_level_tokens(a_model), piece_tokens(b_model)
    a_sizes, b_sizes = np.array([*map(len, a_bytes)]), np.array([*map(len, b_bytes)])
    written = [f"{i}{sign}" for i in range(max(len(a_bytes), len(b_bytes))) for sign in ",|;"]

    def align(pieces: list[str]) -> list:
        a_ids = [e.ids for e in a_model.encode_batch_fast(pieces, add_special_tokens=False)]
        # The model puts a space before each text, but not before an empty one.
        b_ids = [ids or [b_model.piece_to_id(SPACE)] for ids in b_model.encode([p[1:] for p in pieces], num_threads=1)]
        of_a, of_b, join = a_bytes.__getitem__, b_bytes.__getitem__, b"".join
        right = [join(map(of_a, a)) == join(map(of_b, b)) == p.encode() for p, a, b in zip(pieces, a_ids, b_ids)]
        a_of, b_of = ([ids for ids, ok in zip(every, right) if ok] for every in (a_ids, b_ids))
        a, b = (np.array([i for ids in every for i in ids], np.int64) for every in (a_of, b_of))
        groups = token_groups(a_sizes[a], b_sizes[b])

        # All tokens in writing order, each with the sign that follows it.
        group = np.concatenate([groups.of_a, groups.of_b])
        side = np.repeat([0, 1], [len(a), len(b)])
        order = np.argsort(2 * group + side, kind="stable")
        ends = np.diff(2 * group[order] + side[order], append=-1) != 0
        sign = np.where(ends, 1 + side[order], 0)
        text = [*map(written.__getitem__, (3 * np.concatenate([a, b])[order] + sign).tolist())]

        links = (a[groups.a] << 32) | b[groups.b]
        a_ends, b_ends = np.cumsum([*map(len, a_of)], dtype=np.int64), np.cumsum([*map(len, b_of)], dtype=np.int64)
        link_ends = np.searchsorted(groups.a, a_ends)
        found, at = [], (0, 0, 0)
        for to in zip(a_ends.tolist(), b_ends.tolist(), link_ends.tolist()):
            found.append(("".join(text[at[0] + at[1]:to[0] + to[1]]), links[at[2]:to[2]].tobytes(), to[0] - at[0], to[1] - at[1]))
            at = to
        entries = iter(found)
        return [next(entries) if ok else None for ok in right]

    return PieceTable(align)


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, arrays)]).astype(np.int32), np.concatenate(arrays).astype(np.int32))


def aligned_documents(docs: DataFrame, a_file: bytes, b_file: bytes, text_col: str = "text") -> DataFrame:
    """Align the tokens of every text: ``row, n_a, n_b, n_groups, n_links, groups`` and the linked ids ``a, b, times``.

    ``a_file`` is a byte-level tokenizer of the tokenizers library, ``b_file`` a
    sentence-piece model. Both encode the text behind one space, without special
    tokens. ``groups`` lists the ids as ``a1,a2|b1;a3|b2``. Each distinct linked
    pair of ids is in ``a`` and ``b`` once, with its number of links in ``times``.
    Null and empty texts, and those whose bytes one of the tokenizers changes,
    have no tokens: zeros, empty text and lists. ``row`` numbers the rows of
    ``docs`` with gaps; write the result before using it twice. The columns of
    ``docs`` come first, but for the text and for clashing names.
    """
    added = "row long, n_a long, n_b long, n_groups long, n_links long, groups string, a array<int>, b array<int>, times array<int>"
    names = [field.split()[0] for field in added.split(", ")]
    kept = [c for c in docs.columns if c not in (text_col, *names)]
    rows = docs.select(*kept, F.col(text_col).alias("_text"), F.monotonically_increasing_id().alias("row"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _piece_aligner(a_file, b_file)
        nothing = np.zeros(0, np.int64)
        for batch in batches:
            at = 0
            for run in runs(batch.column("_text").to_pylist()):
                cuts = [cut(" " + text) if text else [] for text in run]
                table.learn(cuts)
                numbers, groups, pairs, times = [], [], [], []
                for pieces in cuts:
                    found = [*map(table.__getitem__, pieces)]
                    if not found or None in found:
                        numbers.append((0, 0, 0, 0))
                        groups.append("")
                        pairs.append(nothing)
                        times.append(nothing)
                        continue
                    texts, links, n_a, n_b = zip(*found)
                    groups.append("".join(texts)[:-1])
                    links = np.frombuffer(b"".join(links), np.int64)
                    numbers.append((sum(n_a), sum(n_b), groups[-1].count("|"), len(links)))
                    pair, n = np.unique(links, return_counts=True)
                    pairs.append(pair)
                    times.append(n)
                part = batch.slice(at, len(run))
                at += len(run)
                counts = [pa.array(c, pa.int64()) for c in zip(*numbers)]
                ids = [_lists([p >> 32 for p in pairs]), _lists([p & 0xFFFFFFFF for p in pairs]), _lists(times)]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), part.column("row"), *counts, pa.array(groups, pa.string()), *ids], [*kept, *names])

    schema = rows.select(*kept).schema
    for field in docs.sparkSession.createDataFrame([], added).schema:
        schema = schema.add(field)
    return rows.mapInArrow(align, schema)


def rated_links(aligned: DataFrame) -> DataFrame:
    """``(row, n_best, count_sum)``: how well each document's links agree with the whole corpus.

    A pair of ids counts the documents that link it. ``count_sum`` adds up the
    counts of a document's links. ``n_best`` is how many of them have the highest
    count of their A id, ties included. Documents without links have no row.
    """
    links = aligned.select("row", F.inline(F.arrays_zip("a", "b", "times")))
    counts = links.groupBy("a", "b").agg(F.count("*").alias("n"))
    # One A id has at most as many pairs as B's vocabulary has entries.
    highest = F.max("n").over(Window.partitionBy("a"))
    counts = counts.select("a", "b", "n", (F.col("n") == highest).alias("best"))
    rated = links.join(bounded_broadcast(counts), ["a", "b"])
    return rated.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum"))

"""Stored tokens, token alignment and whitening against plain loops, on small invented rows."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from footfall.llm import direct_codes
from footfall.llm.alignment import aligned_documents, byte_level_tokens, piece_tokens, rated_links
from footfall.llm.pieces import PieceEncoder, cut
from footfall.llm.sparse import Rows
from footfall.llm.storage import written
from footfall.llm.token_table import read_documents, read_segments, tokens_at, write_tokens
from footfall.llm.whitening import fit_whitening, whitened
from footfall.plans.workspace import fresh_dir

TEXTS = [
    None, "", " ", "a", "  two  spaces ", "It's 1234567 o'clock.\n\n  Next\tline \n", "é ▁ 🎉\r\n x", "<|endoftext|> a  <|endoftext|></s>",
    "naïve façade, naïve façade", "\x00\x1f \x1c b", "x" * 5000, " ".join(f"word{i % 700}" for i in range(40_000)),
]
SCHEMA = "doc_id long, text string, tokens string, row string"  # the last two clash with added columns


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 100, text, "x", "y") for i, text in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[5:6], SCHEMA)


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=300), st.randoms())
def test_direct_codes_give_any_number_back(numbers, draw):
    codes = direct_codes.DirectCodes(direct_codes.encode(np.array(numbers, np.uint32)))
    places = [draw.randrange(len(numbers)) for _ in numbers]
    assert codes.take(np.array(places, int)).tolist() == [numbers[p] for p in places]
    assert len(codes) == len(numbers)


@settings(deadline=None)
@given(st.text(alphabet="ab.' \n\t é1▁", max_size=40))
def test_pieces_are_encoded_like_whole_texts(text):
    tokenizer, model = _models()
    assert [i for p in cut(text) for i in tokenizer.encode(p).ids] == tokenizer.encode(text).ids
    behind = [model.encode(p[1:]) or [model.piece_to_id("▁")] for p in cut(" " + text)]
    assert not text or "▁" in text or [i for ids in behind for i in ids] == model.encode(text)


def _models(found=[]):
    if not found:
        folder = os.environ["TOKENIZER_DIR"]
        found += [Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))]
    return found


@settings(deadline=None)
@given(st.lists(st.text(alphabet="ab.' \n\t\x1c\x85\u2003\u3000é’1▁🎉", max_size=30), max_size=8))
def test_runs_of_texts_are_encoded_like_each_text(texts):
    ids, bounds = _encoder().encode([text.encode() for text in texts])
    assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])] == [_models()[0].encode(text).ids for text in texts]


def test_repeated_pieces_reach_the_tokenizer_once_and_joined(monkeypatch):
    encoder, given_texts = _encoder(), []
    encoded = encoder._encoded
    monkeypatch.setattr(encoder, "_encoded", lambda texts: given_texts.extend(texts) or encoded(texts))
    texts = [" ".join(f"word{i % 500}" for i in range(5000)).encode()] * 3
    encoder.encode(texts)
    assert 0 < len(given_texts) < 20 and sum(map(len, given_texts)) < 5000
    given_texts.clear()
    encoder.encode(texts)
    assert not given_texts


def _encoder(found=[]):
    if not found:
        found.append(PieceEncoder(_models()[0].to_str().encode()))
    return found[0]


def test_stored_tokens_come_back_in_document_order(spark, docs, files):
    folder = fresh_dir(spark, "tokens")
    write_tokens(docs, files[0], folder, end_id=7)
    segments = read_segments(spark, folder)
    got = sorted((r.start, r.doc_id, np.frombuffer(r.tokens, "<u4").tolist()) for r in read_documents(segments).collect())
    encode = Tokenizer.from_buffer(files[0]).encode
    want = sorted((r.doc_id, [*encode(r.text or "", add_special_tokens=False).ids, 7]) for r in docs.collect())
    assert [(i, ids) for _, i, ids in got] == want
    assert [start for start, _, _ in got] == np.cumsum([0, *(len(ids) for _, ids in want)])[:-1].tolist()
    stream = [i for _, ids in want for i in ids]
    places = [0, 11, len(stream) - 1]
    assert {(r.place, r.token) for r in tokens_at(segments, places).collect()} == {(p, stream[p]) for p in places}


def test_no_documents_give_no_tokens(spark, docs, files):
    folder = fresh_dir(spark, "tokens")
    write_tokens(docs.limit(0), files[0], folder)
    assert read_documents(read_segments(spark, folder)).count() == 0
    assert rated_links(written(aligned_documents(docs.limit(0), *files), "aligned")).count() == 0


@given(st.integers(0, 2**30))
def test_sparse_product_equals_dense_product(seed):
    draw = np.random.default_rng(seed)
    a, b = draw.integers(0, 3, (4, 5)), draw.integers(0, 3, (6, 5))
    rows = lambda m: Rows(np.concatenate([[0], np.cumsum((m > 0).sum(1))]), np.nonzero(m)[1], m[m > 0], m.shape[1])
    product, dense = rows(a).times(rows(b).transposed()), np.zeros((4, 6), int)
    dense[product.row_numbers(), product.columns] = product.data
    assert (dense == a @ b.T).all()


def test_alignment_equals_a_plain_loop(docs, files):
    tokenizer, model = Tokenizer.from_buffer(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    names = byte_level_tokens(tokenizer), piece_tokens(model)
    want = {}
    for text in TEXTS:
        ids = (tokenizer.encode(" " + text, add_special_tokens=False).ids, model.encode(text)) if text else ([], [])
        if any(b"".join(map(n.__getitem__, i)) != (" " + text).encode() for n, i in zip(names, ids) if i):
            ids = [], []
        ends = [np.cumsum([len(n[i]) for i in x]).tolist() for n, x in zip(names, ids)]
        groups, a, b = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            to = ends[0].index(end, a) + 1, ends[1].index(end, b) + 1
            groups.append((ids[0][a:to[0]], ids[1][b:to[1]]))
            a, b = to
        want[text] = groups
    links = {text: Counter((a, b) for x, y in groups for a in x for b in y) for text, groups in want.items()}
    repeated = [*TEXTS, TEXTS[5]]
    counts = Counter(pair for text in repeated for pair in links[text])
    highest = Counter()
    for (a, _), n in counts.items():
        highest[a] = max(highest[a], n)

    got = written(aligned_documents(docs.withColumn("copy", F.col("text")), *files), "aligned")
    rated = {r.row: (r.n_best, r.count_sum) for r in rated_links(got).collect()}
    rows = got.collect()
    assert len(rows) == len(repeated)
    for r in rows:
        groups, linked = want[r["copy"]], links[r["copy"]]
        assert r.groups == ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert (r.n_a, r.n_b, r.n_groups) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups))
        assert dict(zip(zip(r.a, r.b), r.times)) == linked and r.n_links == linked.total()
        if linked:
            best = sum(n for pair, n in linked.items() if counts[pair] == highest[pair[0]])
            assert rated[r.row] == (best, sum(n * counts[pair] for pair, n in linked.items()))


def test_whitened_vectors_equal_local_algebra(spark):
    draw = random.Random(3)
    flat = [[10**6 + draw.randint(-60, 60), 10**6 + draw.randint(-9, 9), 5, 10**6 + draw.randint(-30, 30)] for _ in range(300)]
    rows = [(i, v, "y") for i, v in enumerate([*flat, *[flat[0]] * 150])]
    vectors = spark.createDataFrame(rows, "vec_id long, x array<long>, whitened string")
    space = fit_whitening(vectors, "x", 16)
    distinct = np.unique(np.array(flat), axis=0)
    values, axes = np.linalg.eigh(np.cov(distinct.T, bias=True))
    assert space.n == len(distinct) and len(space.variances) == 3  # one dimension never varies
    assert np.allclose(space.variances, values[:0:-1]) and space.identity_error < 1e-9
    got = whitened(vectors, "x", space).collect()
    assert len(got) == 450
    for r in got:
        want = (np.array(r.x) - distinct.mean(0)) @ axes[:, :0:-1] / values[:0:-1] ** 0.5
        assert np.allclose(np.abs(r.whitened), np.abs(want))


def test_whitening_without_anything_to_learn(spark):
    one = spark.createDataFrame([(1, [3, 4]), (2, [3, 4])], "vec_id long, x array<long>")
    assert fit_whitening(one.limit(0), "x", 16) is None
    assert [r.whitened for r in whitened(one, "x", fit_whitening(one, "x", 16)).collect()] == [[], []]
    with pytest.raises(ValueError):
        fit_whitening(spark.createDataFrame([([1],), ([1, 2],)], "x array<long>"), "x", 16)

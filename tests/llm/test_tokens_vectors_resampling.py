"""Byte-level BPE, embedding whitening and importance resampling against plain versions."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from estrela.llm import byte_bpe, importance, whitening

# Made-up texts for the tests, odd ones included.
TEXTS = [None, "", " ", "a\tb  c's!", "x<|endoftext|> y", "Été, ÿß. Σς İ!", "ab" * 5000, "日本語 \U0001f600 x", "\x00 \n\n =====", "the cat sat " * 900]


@pytest.fixture(scope="module")
def library():
    import tiktoken

    bpe = byte_bpe.ByteBpe(os.path.join(os.environ["TOKENIZER_DIR"], byte_bpe.VOCABULARY))
    return bpe, tiktoken.Encoding("own", pat_str=byte_bpe.PRE_TOKENS, mergeable_ranks=bpe.ranks, special_tokens={})


def test_ids_equal_the_library_and_decode_to_the_text(spark, library):
    _, encoding = library
    rows = [(i, t, b"clash") for i, t in enumerate(TEXTS)] + [(None, "no id", b""), (3, TEXTS[3], b"")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids binary").repartition(3)
    got = byte_bpe.decode_ids(byte_bpe.encode_texts(docs)).collect()
    assert len(got) == len(rows)
    for row in got:
        text = "no id" if row["doc_id"] is None else TEXTS[row["doc_id"]] or ""
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == encoding.encode_ordinary(text)
        assert row["decoded"] == text.encode()
    assert byte_bpe.decode_ids(byte_bpe.encode_texts(docs.where("false"))).count() == 0


def test_random_texts_equal_the_library(library):
    bpe, encoding = library
    chance = random.Random(7)
    letters = ["a", "e", "th", " ", "\n", "é", "ß", "19", "'s", "the", "日", "!", "=", "\t", "́", "\U0001d4b3"]
    texts = ["".join(chance.choices(letters, k=chance.randrange(60))) for _ in range(3000)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in bpe.encode(texts)] == encoding.encode_ordinary_batch(texts)


def test_perfect_hash_numbers_every_key_once():
    words = [b"%d" % i for i in range(5000)]
    found = byte_bpe.PerfectHash(byte_bpe.byte_hashes(words)).look_up(byte_bpe.byte_hashes(words))
    assert sorted(found.tolist()) == list(range(5000))


def whitened_rows(spark, vectors):
    frame = spark.createDataFrame([(i, v, 5) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, n int")
    return whitening.whiten(frame.repartition(3)).collect()


def test_whitening_equals_eigenvectors_of_the_covariance(spark):
    chance = np.random.default_rng(5)
    vectors = (chance.normal(size=(400, 12)) @ (chance.normal(size=(12, 12)) * np.logspace(0, -1.5, 12))).astype(np.float32).tolist()
    odd = [None, [], [1.0, 2.0], [None, *vectors[0][1:]], [math.nan, *vectors[0][1:]], [math.inf, *vectors[0][1:]]]
    rows = whitened_rows(spark, vectors + odd)
    x = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 1024).astype(int) + 100_000
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(rows) == 400 * 8
    got = np.zeros((400, 8))
    for r in rows:
        got[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert (r["n"], r["deviation"]) == (400, int(((400 * x[r["vec_id"]] - x.sum(axis=0)) ** 2).sum()))
        assert math.isclose(r["explained"], values[-r["component"]] / values.sum(), rel_tol=1e-9)
        assert r["identity_error"] < 1e-9
    expected = (x - x.mean(axis=0)) @ axes[:, ::-1][:, :8] / np.sqrt(values[::-1][:8])
    assert np.allclose(got, expected * np.sign((got * expected).sum(axis=0)), atol=1e-7)


def test_whitening_of_vectors_that_hardly_vary(spark):
    # Two directions vary, a third repeats the first, the last is constant.
    chance = np.random.default_rng(6)
    plane = [[a, b, a, 0.5] for a, b in chance.normal(size=(50, 2)).round(2).tolist()]
    rows = whitened_rows(spark, plane)
    assert all((r["whitened"] is None) == (r["component"] > 2) and r["identity_error"] < 1e-9 for r in rows)
    alone = whitened_rows(spark, [[1.0, 2.0]])
    assert [(r["whitened"], r["deviation"], r["explained"]) for r in alone] == [(None, 0, 0.0)] * 2
    assert whitened_rows(spark, [None]) == []


def test_large_deviations_stay_exact():
    model = whitening.Whitening(10**7, np.full(3, 10**12))
    x = np.array([[100_000, 100_001, 99_000], [100_000, 100_000, 700_000]])
    assert model.deviations(x) == [None, None]
    model = whitening.Whitening(10**5, np.full(3, 10**10))
    assert model.deviations(x[:1]) == [10**10 + 10**16]


def plain_draw(docs, target, n, buckets, least, percent, seed):
    words = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    bucket = lambda run: crc32(" ".join(run).encode()) % buckets
    runs = lambda text: [bucket(w[i : i + k]) for w in [words(text)] for k in range(1, n + 1) for i in range(len(w) - k + 1)]
    corpus, wanted = Counter(b for _, t in docs for b in runs(t)), Counter(b for t in target for b in runs(t))
    all_corpus, all_wanted = corpus.total(), wanted.total()
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * (all_corpus + buckets) / ((corpus[b] + 1) * (all_wanted + buckets))))
    rows = []
    for i, text in docs:
        h = int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, runs(text)))
        rows.append([i, len(runs(text)), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    able = sorted((r for r, (_, t) in zip(rows, docs) if len(words(t)) >= least), key=lambda r: (-r[3], r[0]))
    for place, row in enumerate(able[: percent * len(able) // 100]):
        row[4] = place + 1
    return sorted(map(tuple, rows))


@pytest.mark.parametrize("longest", [1, 3])
def test_resampling_equals_a_plain_draw(spark, longest):
    chance = random.Random(3)
    vocabulary = ["Road", "road", "km", "é", "É", "日本", "x1", "--", "a_b", "\t", "of", "the"]
    texts = [None, "", "- -", *(" ".join(chance.choices(vocabulary, k=chance.randrange(30))) for _ in range(200))]
    docs, target = list(enumerate(texts)), ["The road of km", None, "x1 road"]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(4)
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    got = importance.resample(frame, wanted, longest=longest, buckets=50, least_words=5, percent=30, seed=9)
    assert sorted(tuple(r) for r in got.collect()) == plain_draw(docs, target, longest, 50, 5, 30, 9)


def test_resampling_of_odd_tables(spark):
    rows = [(None, "a b c"), (1, "a b c"), (1, "a b c"), (2, None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = importance.resample(frame, frame.where("false"), least_words=1, percent=100).collect()
    assert sorted(r["rank"] or 0 for r in got) == [0, 1, 2, 3]
    assert importance.resample(frame.where("false"), frame).count() == 0

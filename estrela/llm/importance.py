"""Importance resampling: draw documents whose words resemble those of a target collection.

Every run of words is hashed into a bucket.  A bucket that the target fills
more than the corpus does speaks for a document, another against it.  A
document's weight is the sum of its runs' logarithmic ratios; random noise of
Gumbel's distribution turns taking the highest scores into a draw without
replacement, in proportion to the weights' exponentials.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.llm.batches import documents, slices, stored
from estrela.operators.keys import assign_surrogate_key

SHORTEST, LONGEST = 1, 1
BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 10
SEED = 2024

#: Of UTF-8 bytes: A-Z become small, ASCII other than letters and digits becomes a space.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


class Features:
    """Buckets of all runs of ``shortest`` to ``longest`` words of a text."""

    def __init__(self, shortest: int, longest: int, buckets: int):
        import regex

        if not 1 <= shortest <= longest or buckets > 1 << 32:
            raise ValueError("runs have at least one word, and at most 2**32 buckets")
        self.buckets, self.spaces = buckets, regex.compile(rb"  +")
        # A match starts and ends at a word's edge; overlapping matches begin at every word.
        self.runs = [regex.compile(rb"(?<![^ ])[^ ]++(?: [^ ]++){%d}" % (n - 1)) for n in range(shortest, longest + 1)]

    def of(self, text: str | None) -> tuple[int, np.ndarray]:
        """Number of words, and the bucket of every run."""
        plain = self.spaces.sub(b" ", (text or "").encode().translate(PLAIN)).strip(b" ")
        hashes = (crc32(match[0]) for run in self.runs for match in run.finditer(plain, overlapped=True))
        return plain.count(b" ") + bool(plain), np.fromiter(hashes, np.uint32) % np.uint32(self.buckets)


def hashed_features(texts: DataFrame, shortest: int, longest: int, buckets: int) -> DataFrame:
    """(doc_id, n_words, features): each row's buckets, packed as little-endian unsigned 32-bit integers."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shortest, longest, buckets)
        for part in slices(batches):
            n_words, found = zip(*map(features.of, part["text"].to_pylist()))
            packed = pa.array([f.astype("<u4").tobytes() for f in found], pa.binary())
            yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "n_words": pa.array(n_words, pa.int64()), "features": packed})

    return texts.select("doc_id", F.col("text").cast("string")).mapInArrow(hashed, "doc_id long, n_words long, features binary")


def bucket_counts(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for part in slices(batches):
            total += np.bincount(np.frombuffer(b"".join(part["features"].to_pylist()), "<u4"), minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(full), "n": pa.array(total[full])})

    out = np.zeros(buckets, dtype=np.int64)
    # One row per bucket at most, whatever the number of texts.
    for bucket, n in hashed.select("features").mapInArrow(counted, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in the corpus, rounded down."""
    n, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    ratios = ((t + 1) * (all_corpus + n) / ((s + 1) * (all_target + n)) for s, t in zip(corpus.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(ratio)) for ratio in ratios], dtype=np.int64)


def gumbel_noise(seed: int) -> Column:
    """Thousandths of a Gumbel variable that depends on nothing but ``seed`` and ``doc_id``."""
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(name.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(F.log(-F.log(share)) * -1000.0)


def resample(
    docs: DataFrame,
    target: DataFrame,
    *,
    shortest: int = SHORTEST,
    longest: int = LONGEST,
    buckets: int = BUCKETS,
    least_words: int = LEAST_WORDS,
    percent: int = PERCENT,
    seed: int = SEED,
) -> DataFrame:
    """Weight and score of every document, and the rank of those drawn.

    ``docs`` has ``doc_id`` and ``text``, ``target`` has ``text``.  Of the
    documents with at least ``least_words`` words, ``percent`` % are drawn,
    rounded down; equal scores go to the smaller ``doc_id``.  Null texts have
    no words and weight 0.  Rows that repeat a ``doc_id`` have its noise in
    common and are drawn one by one; a null ``doc_id`` comes first among
    equals.  Without a target text, or with none at all, weights still follow
    from the smoothed shares.
    """
    hashed = stored(hashed_features(docs.select(F.col("doc_id").cast("long"), "text"), shortest, longest, buckets), "word-runs")
    wanted = hashed_features(target.select(F.lit(0).cast("long").alias("doc_id"), "text"), shortest, longest, buckets)
    gains = bucket_gains(bucket_counts(hashed, buckets), bucket_counts(wanted, buckets))

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            found = [np.frombuffer(f, "<u4") for f in part["features"].to_pylist()]
            columns = {"n_features": [len(f) for f in found], "weight": [int(gains[f].sum()) for f in found]}
            yield pa.RecordBatch.from_pydict(
                {"doc_id": part["doc_id"], "n_words": part["n_words"]} | {k: pa.array(v, pa.int64()) for k, v in columns.items()}
            )

    weights = hashed.mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long")
    scored = weights.withColumn("score", F.col("weight") + gumbel_noise(seed)).withColumn("eligible", F.col("n_words") >= least_words)
    order = [F.col("eligible").desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_first()]
    placed = assign_surrogate_key(scored, order, "place", key_type="long")
    drawn = placed.agg(F.count_if("eligible")).first()[0] * percent // 100
    rank = F.when(F.col("eligible") & (F.col("place") <= drawn), F.col("place"))
    return placed.select("doc_id", "n_features", "weight", "score", rank.alias("rank"))


def resampled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents drawn for their likeness to the benchmark's texts."""
    return resample(documents(spark, source_dir), spark.read.parquet(f"{source_dir.rstrip('/')}/benchmark.parquet"))

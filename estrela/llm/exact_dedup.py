"""Exact deduplication through an extendible-hash index kept on shared storage.

Every text gets an index entry under a 64-bit hash.  A directory of buckets
starts with one bucket; while a bucket holds more keys than its capacity,
the directory doubles and the bucket splits on the next bit of the hash.
Entries are written in bucket order, so that each task owns a range of
buckets.  Keys that occur once are settled from the index alone.  Where a key
chains several entries, their texts are compared byte by byte.  Everything is
DataFrame work; a text with very many copies shrinks to one row per task
before its copies meet.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.llm.batches import documents, stored

BUCKET_KEYS = 100_000
HASH_BITS = 64


def normalized(text: str | Column) -> Column:
    """The text with every run of ASCII white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(F.col(text) if isinstance(text, str) else text, F.lit("")), r"[ \x09-\x0D]+", " ")


def _prefix(key: Column | str, bits: int) -> Column:
    """The first ``bits`` bits of a 64-bit hash, behind a leading 1 so that prefixes of all lengths differ."""
    return F.lit(1).cast("long") if not bits else F.shiftrightunsigned(key, HASH_BITS - bits).bitwiseOR(F.lit(1 << bits))


def hash_directory(entries: DataFrame, bucket_keys: int = BUCKET_KEYS) -> tuple[DataFrame, int]:
    """The directory over ``entries.key``: (cell, bucket) and the global depth in bits.

    The depth is the number of doublings after which buckets of evenly
    hashed keys fit, plus two for uneven ones.  Each cell of that depth points
    at the shallowest bucket above it that holds at most ``bucket_keys`` keys.
    """
    depth = max(0, math.ceil(math.log2(max(1, entries.count()) / bucket_keys))) + 2
    cells = entries.groupBy(_prefix("key", depth).alias("cell")).agg(F.count("*").alias("keys"))
    bucket = F.col("cell")
    for bits in range(depth - 1, -1, -1):
        above = F.shiftright("cell", depth - bits)
        held = F.sum("keys").over(Window.partitionBy(above))
        bucket = F.when(held <= bucket_keys, above).otherwise(bucket)
    return cells.select("cell", bucket.alias("bucket")), depth


def exact_duplicates(docs: DataFrame, *, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: which row with the same text stays, how many there are, and the text's SHA-256.

    Texts are equal when they match after runs of ASCII white space became
    one space; a null text equals an empty one.  The smallest ``doc_id`` of
    equal texts stays.  Rows that repeat a ``doc_id`` count as members of
    their group, and all rows with its smallest id are kept.  A null
    ``doc_id`` stays only where no other row has that text.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalized("text").alias("body"))
    entries = stored(texts.select("doc_id", F.xxhash64("body").alias("key"), F.sha2("body", 256).alias("text_sha256")), "hash-entries")
    directory, depth = hash_directory(entries, bucket_keys)
    keys = entries.groupBy("key").agg(F.count("*").alias("entries"), F.min("doc_id").alias("only_id"))
    # Each owner task gets a range of buckets; the directory is small beside the keys it describes.
    index = stored(
        keys.withColumn("cell", _prefix("key", depth)).join(directory, "cell").drop("cell").repartitionByRange("bucket", "key"),
        "hash-index",
    )

    alone = entries.join(index.where("entries = 1").select("key"), "key").select(
        "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    chained = stored(
        texts.withColumn("key", F.xxhash64("body")).join(index.where("entries > 1").select("key", "bucket"), "key"), "hash-chains"
    )
    groups = chained.groupBy("bucket", "key", "body").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    same = groups.select(F.col("key").alias("group_key"), F.col("body").alias("group_body"), "keep_id", "group_size")
    members = chained.join(same, (F.col("key") == F.col("group_key")) & (F.col("body") == F.col("group_body"))).select(
        "doc_id", "keep_id", "group_size", F.sha2("body", 256).alias("text_sha256")
    )
    return alone.unionByName(members).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def document_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Copies among all documents."""
    return exact_duplicates(documents(spark, source_dir))

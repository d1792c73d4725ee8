"""From crawled documents to packed training sequences, one stored stage after another.

Every stage gets what its predecessor kept, and its decisions take effect:
rejected documents, copies, near copies and documents with benchmark passages
leave before the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.llm import decontamination, exact_dedup, near_dedup, packing, quality
from estrela.llm.batches import documents, free_name, stored


def without(docs: DataFrame, gone: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is in ``gone``; a null one counts as equal to null."""
    name = free_name(docs, "gone_id")
    gone = gone.select(F.col("doc_id").alias(name))
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone[name]), "left_anti")


def drop_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject.

    A null text is judged as an empty one.  Rows that repeat are judged and
    kept each.  Further columns stay as they are.
    """
    labels = spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet")
    used = ["doc_id", "text", "source", "lang"]
    # Further columns travel as one, so that none of their names can clash with the classifier's.
    further = F.struct(F.lit(0).alias("_"), *[c for c in docs.columns if c not in used])
    scored = stored(quality.classify(docs.select(*used, further.alias("further")), quality.train(docs, labels)), "scores")
    return quality.judge(scored).where(~F.col("rejected")).select(*[c if c in used else f"further.{c}" for c in docs.columns])


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts; of rows that repeat id and text, one."""
    kept = exact_dedup.exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("kept_id"), "text_sha256").distinct()
    digest, repeat = free_name(docs, "digest_of_text"), free_name(docs, "number_of_repeat")
    texts = docs.withColumn(digest, F.sha2(exact_dedup.normalized("text"), 256))
    same = texts["doc_id"].eqNullSafe(kept["kept_id"]) & (texts[digest] == kept["text_sha256"])
    number = F.row_number().over(Window.partitionBy(digest, "doc_id").orderBy(digest))
    return texts.join(kept, same, "left_semi").withColumn(repeat, number).where(F.col(repeat) == 1).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: texts that share at least 80 % of their five-word shingles.

    Bands of five bins miss a pair at that limit about three times in a million.
    """
    found = near_dedup.near_duplicates(docs, similarity_percent=80, shingle_words=5, rows=5)
    return without(docs, found.where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage; null and empty texts have none and stay."""
    items = spark.read.parquet(f"{sf_dir.rstrip('/')}/benchmark.parquet")
    return without(docs, decontamination.contamination(docs, items).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of the remaining documents; a null or empty text gives its end token alone."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read back before the next begins."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

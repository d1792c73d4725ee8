"""Publications of both feeds as streams that keep stored tables current, batch by batch."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.plans.feeds import conform_feed
from estrela.plans.publications import apply_publications, publication_tables, stored_fact
from estrela.sources.batches import MERGE_EVERY, BatchedTables


def _arriving(spark: SparkSession, folder: str, feed: str, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(spark.read.parquet(folder).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return conform_feed(reader.parquet(folder)).withColumn("__feed", F.lit(feed))


def run_publication_stream(
    tables: BatchedTables, occurrences_folder: str, details_folder: str | None = None, *, max_files_per_trigger: int | None = None
) -> None:
    """Apply every file that has arrived since the last run to ``tables``, then stop.

    Both feeds are one stream, so there is one writer and one record of
    progress.  Spark's checkpoint gives a batch the same files and number
    after a restart, and the tables skip a number they have.
    """
    stream = occurrences = _arriving(tables.spark, occurrences_folder, "occurrences", max_files_per_trigger)
    details = None
    if details_folder:
        details = _arriving(tables.spark, details_folder, "details", max_files_per_trigger)
        stream = occurrences.unionByName(details, allowMissingColumns=True)

    def sink(batch: DataFrame, number: int) -> None:
        parts = [feed and batch.where(F.col("__feed") == name).select(*feed.columns) for name, feed in (("occurrences", occurrences), ("details", details))]
        apply_publications(replace(tables, spark=batch.sparkSession), str(number), *parts)

    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", f"{tables.base}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_fact(
    spark: SparkSession,
    occurrences_folder: str,
    details_folder: str,
    root: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """The accident fact kept current from both publication streams; dimension keys are extended, never given again."""
    tables = publication_tables(spark, "fact", f"{occurrences_folder}|{details_folder}", root, merge_every=merge_every)
    run_publication_stream(tables, occurrences_folder, details_folder, max_files_per_trigger=max_files_per_trigger)
    return stored_fact(tables)


def stream_current_occurrences(
    spark: SparkSession,
    source_folder: str,
    root: str | None = None,
    *,
    max_files_per_trigger: int | None = None,
    merge_every: int = MERGE_EVERY,
) -> DataFrame:
    """Every accident's current row, all feed columns as text, with ``versions``, merged batch by batch by id."""
    tables = publication_tables(spark, "occurrences", source_folder, root, tables=["ocorrencias"], merge_every=merge_every)
    run_publication_stream(tables, source_folder, max_files_per_trigger=max_files_per_trigger)
    rows = tables.read("ocorrencias")
    return rows.withColumn("versions", F.size("publicacoes").cast("bigint")).drop("publicacoes")

"""Archives ingested as they land: each file once, bronze tables appended per batch.

The landing folder is read with Spark's file stream source (``binaryFile``
in production), which records in its checkpoint which files each batch
took, so every file is processed once across restarts.  Each micro-batch
decodes its archives with the batch decoder of ``estrela.sources.archives``
and writes one folder per batch id for occurrences, details and rejected
files; a batch replayed after a stop overwrites its own folders, so no row
is added twice and none is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from estrela.plans.ingest import BRONZE_TABLES, FEEDS, feed_archives
from estrela.sources.archives import decode_members, rejected_files
from estrela.streaming.occurrences import StreamFolders, stream_folders


# The fixed schema of Spark's binaryFile source, which a stream must state up front.
BINARY_FILE_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), True),
    ]
)


def ingest_batch(batch: DataFrame, batch_id: int, folders: StreamFolders) -> None:
    """Decode one micro-batch of landed files into the bronze folders of that batch."""
    files = batch.select("path", "content").persist()
    try:
        for feed, columns in FEEDS.items():
            rows = decode_members(feed_archives(files, feed), columns)
            rows.write.mode("overwrite").parquet(f"{folders.output(BRONZE_TABLES[feed])}/batch_id={batch_id}")
        rejected = rejected_files(files.where(F.col("path").contains("/ocorrencias/") | F.col("path").contains("/pessoas/")))
        rejected.write.mode("overwrite").parquet(f"{folders.output('rejeitados')}/batch_id={batch_id}")
    finally:
        files.unpersist()


def run_archive_stream(files: DataFrame, folders: StreamFolders) -> None:
    """Run the ingest over every file available now (resuming from the checkpoint) and stop."""
    query = (
        files.writeStream.foreachBatch(lambda batch, batch_id: ingest_batch(batch, batch_id, folders))
        .option("checkpointLocation", folders.checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def landing_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Files arriving under ``landing_dir``, oldest first, as (path, modificationTime, length, content)."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def stream_archives(
    spark: SparkSession,
    landing_dir: str,
    root: str | None = None,
    *,
    file_format: str = "binaryFile",
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Ingest the files of ``landing_dir`` as they arrive; return the bronze details appended so far.

    ``file_format="binaryFile"`` reads raw archives; ``"parquet"`` reads
    landed listings with ``path`` and ``content`` columns.
    """
    folders = stream_folders(spark, "ingest_archives", landing_dir, root)
    if file_format == "binaryFile":
        files = landing_stream(spark, landing_dir, max_files_per_trigger)
    else:
        reader = spark.readStream.format(file_format).schema(spark.read.format(file_format).load(landing_dir).schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        files = reader.load(landing_dir)
    run_archive_stream(files, folders)
    return bronze_folder(spark, folders, "pessoas")


def bronze_folder(spark: SparkSession, folders: StreamFolders, feed: str) -> DataFrame:
    """The bronze rows a stream has appended for ``feed`` (``ocorrencias`` or ``pessoas``)."""
    return spark.read.parquet(folders.output(BRONZE_TABLES[feed])).drop("batch_id")

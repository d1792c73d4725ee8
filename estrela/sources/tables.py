"""Parquet tables in and out: landed feeds, layer tables and catalog tables.

A stored table is a folder of versions.  Beside it, ``<path>.versions`` lists
them in order, one small row per build; the last one is what ``open_table``
reads.  A rebuild thus replaces the table for everyone who opens it from then
on, while readers of the earlier version keep their files.
"""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from estrela.session import run_token

VERSION_COLUMNS = "number long, run string, source string, columns string"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A landed table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def write_parquet(
    df: DataFrame,
    path: str,
    *,
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> None:
    """Replace the folder at ``path`` with ``df`` as Parquet.

    ``compression`` names the codec (``gzip`` for the smallest files);
    by default the session's Parquet codec is used.  With ``partition_by``
    the table is written one folder per value and all earlier partitions
    are replaced.
    """
    writer = df.write.mode("overwrite")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def table_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """The recorded versions of the table at ``path``; None if it was never stored."""
    try:
        return spark.read.schema(VERSION_COLUMNS).parquet(f"{path.rstrip('/')}.versions")
    except AnalysisException:
        return None


def record_version(spark: SparkSession, path: str, run: str, *, source: str | None = None, columns: str | None = None) -> None:
    """Make ``run`` the current version of the table at ``path``, one number above all earlier ones."""
    known = table_versions(spark, path)
    number = F.lit(1) if known is None else F.coalesce(F.max("number"), F.lit(0)) + 1
    rows = (known or spark.range(1)).agg(
        number.cast("long").alias("number"),
        *[F.lit(value).cast("string").alias(name) for name, value in (("run", run), ("source", source), ("columns", columns))],
    )
    rows.write.mode("append").parquet(f"{path.rstrip('/')}.versions")


def current_version(spark: SparkSession, path: str) -> Row | None:
    """The last recorded version of the table at ``path``, if any."""
    known = table_versions(spark, path)
    return None if known is None else known.orderBy(F.desc("number"), F.desc("run")).first()


def materialize(
    df: DataFrame,
    path: str,
    *,
    compression: str | None = None,
    partition_by: list[str] | None = None,
    run: str | None = None,
) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``path`` and return that version read back.

    Every call writes its own ``run=<token>`` folder, so a frame returned by
    an earlier or a concurrent build keeps its files.  Older versions stay
    until a retention policy removes them.  The read-back frame has a short
    lineage: later steps and retries start from storage.
    """
    spark, run = df.sparkSession, run or run_token()
    version = f"{path.rstrip('/')}/run={run}"
    write_parquet(df, version, compression=compression, partition_by=partition_by)
    record_version(spark, path, run, columns=df.schema.json())
    # The schema is the one just written; naming it also reads back a table without rows.
    return spark.read.schema(df.schema).parquet(version)


def open_table(spark: SparkSession, path: str, run: str | None = None) -> DataFrame:
    """The table at ``path`` as last stored, or as ``run`` stored it."""
    if run is None:
        version = current_version(spark, path)
    else:
        known = table_versions(spark, path)
        version = None if known is None else known.where(F.col("run") == run).first()
    if version is None:
        raise ValueError(f"no table is stored at {path}" + (f" by {run}" if run else ""))
    schema = StructType.fromJson(json.loads(version["columns"]))
    return spark.read.schema(schema).parquet(f"{path.rstrip('/')}/run={version['run']}")


def files_stamp(spark: SparkSession, *paths: str) -> str:
    """Names, sizes and times of all files under ``paths`` as one short text, equal as long as none changes."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
    each = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    count, total = files.agg(F.count(F.lit(1)), F.sum(each)).first()
    return f"{count}:{total}"


def publish_table(
    df: DataFrame,
    name: str,
    path: str,
    *,
    schema: str | None = None,
    table_format: str = "parquet",
    compression: str | None = None,
    partition_by: list[str] | None = None,
) -> str:
    """Create or replace catalog table ``name`` over ``df`` written to ``path``, rows and schema both.

    The files are complete before the catalog is touched, so a failed write
    leaves the earlier table as it was.  ``path`` must be a folder of its
    own per publication.  Returns the qualified table name.
    ``table_format`` passes through to the writer (``parquet`` by default;
    ``delta`` where that format is installed).
    """
    spark = df.sparkSession
    qualified = f"{schema}.{name}" if schema else name
    writer = df.write.format(table_format)
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    if schema:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
    # Dropping an external table leaves the files of the earlier version alone.
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=path, source=table_format)
    if partition_by and table_format != "delta":
        spark.catalog.recoverPartitions(qualified)
    return qualified

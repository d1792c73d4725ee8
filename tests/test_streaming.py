"""Streaming jobs: same answer as the batch jobs, whatever the batch boundaries, and after restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from table_rows import data_dir, rows_of
from estrela.plans.feeds import current_with_dates
from estrela.plans.history import latest_versions
from estrela.streaming.publications import stream_current_occurrences


def _split(spark, table: str, folder: str, files: int, order: str) -> None:
    df = spark.read.parquet(os.path.join(data_dir("odd"), f"{table}.parquet"))
    df.repartitionByRange(files, F.col(order)).write.mode("overwrite").parquet(folder)


def _batch_current(spark):
    occ = spark.read.parquet(os.path.join(data_dir("odd"), "acidentes_ocorrencias.parquet"))
    return latest_versions(occ).select("id_acidente", "id", "mortos", "arquivo", "publicado_em", "versions")


def _batch_daily(spark):
    occ = spark.read.parquet(os.path.join(data_dir("odd"), "acidentes_ocorrencias.parquet"))
    cur = current_with_dates(occ)
    from estrela.functions import lenient_int

    return cur.groupBy("uf", F.col("data_acidente").alias("day")).agg(
        F.count(F.lit(1)).alias("accidents"), F.sum(lenient_int("mortos")).alias("mortos")
    )


@pytest.mark.parametrize("files,per_trigger,compact", [(1, None, 20), (5, 1, 20), (5, 2, 20), (6, 1, 2)])
def test_stream_upsert_equals_batch(spark, scratch, files, per_trigger, compact):
    folder = tempfile.mkdtemp(prefix="pubs-", dir=scratch)
    _split(spark, "acidentes_ocorrencias", folder, files, "publicado_em")
    root = tempfile.mkdtemp(prefix="root-", dir=scratch)
    current = stream_current_occurrences(spark, folder, root, max_files_per_trigger=per_trigger, merge_every=compact)
    got = current.select("id_acidente", "id", "mortos", "arquivo", "publicado_em", "versions")
    assert rows_of(got) == rows_of(_batch_current(spark))

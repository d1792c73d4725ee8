"""Stored tables: versions, reopening without the feeds, and jobs that build only after a change."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F
from table_rows import assert_same_rows, data_dir, duck
from estrela.plans.feeds import MEASURES
from estrela.plans.mart import MART_COLUMNS, accident_mart, build_accident_mart
from estrela.plans.mart_sql import ACCIDENT_MART_SQL
from estrela.plans.warehouse import FACT, open_warehouse, silver_path, stored_warehouse
from estrela.sources.tables import materialize, open_table, table_versions


def test_a_second_build_replaces_the_first_for_new_readers(spark, tmp_path):
    path = str(tmp_path / "table")
    with pytest.raises(ValueError):
        open_table(spark, path)
    first = materialize(spark.range(3), path)
    assert open_table(spark, path).count() == 3
    materialize(spark.range(5).withColumn("more", F.lit("x")), path)
    assert open_table(spark, path).columns == ["id", "more"] and open_table(spark, path).count() == 5
    assert first.count() == 3
    runs = [r["run"] for r in table_versions(spark, path).orderBy("number").collect()]
    assert open_table(spark, path, runs[0]).count() == 3
    materialize(spark.range(0), path)
    assert open_table(spark, path).columns == ["id"] and open_table(spark, path).count() == 0


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """A copy of both feeds that a test may change."""
    folder = tmp_path_factory.mktemp("landed")
    for name in ("acidentes_ocorrencias", "acidentes_pessoas"):
        shutil.copyfile(f"{data_dir('odd')}/{name}.parquet", folder / f"{name}.parquet")
    return folder


def builds(spark, root):
    return table_versions(spark, silver_path(spark, "warehouse", root)).count()


def test_mart_opens_without_the_feeds(spark, landed, tmp_path):
    root = str(tmp_path)
    stored_warehouse(spark, str(landed), root)
    for name in ("acidentes_ocorrencias", "acidentes_pessoas"):
        os.rename(landed / f"{name}.parquet", landed / f"{name}.away")
    try:
        tables = open_warehouse(spark, root)
        mart = accident_mart(tables)
        assert mart.columns == MART_COLUMNS
        totals = [F.count("*"), *[F.sum(m) for m in MEASURES]]
        assert mart.agg(*totals).first() == tables[FACT].agg(*totals).first()
    finally:
        for name in ("acidentes_ocorrencias", "acidentes_pessoas"):
            os.rename(landed / f"{name}.away", landed / f"{name}.parquet")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_equals_its_statement(spark, folder):
    assert_same_rows(build_accident_mart(spark, data_dir(folder)), duck(data_dir(folder)), ACCIDENT_MART_SQL)

"""The fact kept current from publications: any order of batches, repeats and restarts give the full build's rows."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from table_rows import data_dir, rows_of

from estrela.plans.feeds import LOCATION_COLUMNS, WEATHER_COLUMNS, read_details, read_occurrences
from estrela.plans.publications import (
    apply_publications,
    incremental_fact_refresh,
    publication_tables,
    stored_calendar,
    stored_fact,
)
from estrela.plans.warehouse import FACT_COLUMNS, build_warehouse
from estrela.sources.batches import BatchedTables
from estrela.streaming.publications import stream_fact

KEYS = {"dim_localizacao": "id_localizacao", "dim_clima": "id_clima", "dim_calendario": "id_calendario"}


@pytest.fixture(scope="module")
def feeds(spark):
    return read_occurrences(spark, data_dir("odd")).cache(), read_details(spark, data_dir("odd")).cache()


@pytest.fixture(scope="module")
def full(spark, feeds, tmp_path_factory):
    return build_warehouse(spark, *feeds, str(tmp_path_factory.mktemp("full")))


def with_attributes(fact, dims):
    """Fact rows with each surrogate key replaced by what it stands for."""
    for name, key in KEYS.items():
        attributes = F.struct(*[c for c in dims[name].columns if c != key])
        fact = fact.join(dims[name].select(key, attributes.alias(f"{key}_means")), key, "left").drop(key)
    return rows_of(fact.select(*[f"{c}_means" if c in KEYS.values() else c for c in FACT_COLUMNS]))


def dimensions(tables):
    return {
        "dim_localizacao": tables.read("dim_localizacao").select("id_localizacao", *LOCATION_COLUMNS),
        "dim_clima": tables.read("dim_clima").select("id_clima", *WEATHER_COLUMNS),
        "dim_calendario": stored_calendar(tables),
    }


def assert_equals_full_build(tables, full):
    dims = dimensions(tables)
    for name, key in KEYS.items():
        assert rows_of(dims[name].drop(key)) == rows_of(full[name].drop(key))
        assert dims[name].select(key).distinct().count() == dims[name].count()
    assert with_attributes(stored_fact(tables), dims) == with_attributes(full["fact_acidentes"], full)


@pytest.mark.parametrize("latest_first", [False, True])
def test_any_order_and_repeats_equal_the_full_build(spark, feeds, full, tmp_path, latest_first):
    occurrences, details = feeds
    tables = publication_tables(spark, "t", "x", str(tmp_path), merge_every=2)
    part = F.ntile(3).over(Window.orderBy("publicado_em"))
    parts = [(f.withColumn("p", part).where(F.col("p") == i).drop("p")) for i, f in itertools.product((1, 2, 3), feeds)]
    order = [4, 1, 2, 3, 0, 5] if latest_first else range(6)
    for i in order:
        none = [f.where("false") for f in feeds]
        none[i % 2] = parts[i]
        apply_publications(tables, str(i), *none)
        if i == 2:
            before = {name: set(map(tuple, frame.drop("dia_semana").collect())) for name, frame in dimensions(tables).items()}
    for name, frame in dimensions(tables).items():
        assert before[name] <= set(map(tuple, frame.drop("dia_semana").collect()))
    apply_publications(tables, "5", occurrences.where("false"), details.where("false"))
    apply_publications(tables, "again", occurrences, details)
    assert_equals_full_build(tables, full)


def test_an_unfinished_batch_is_not_seen(spark, tmp_path):
    tables = BatchedTables(spark, str(tmp_path), {"t": lambda rows: rows})
    assert tables.read("t") is None
    tables.add("one", "t", spark.range(2))
    assert tables.read("t") is None and tables.read("t", "one").count() == 2
    tables.commit("one", "a")
    tables.add("two", "t", spark.range(5))
    assert tables.read("t").count() == 2 and tables.applied("a") and not tables.applied("b")


def test_streams_equal_the_full_build_and_resume(spark, feeds, full, tmp_path):
    folders = []
    for name, frame in zip(("o", "d"), feeds):
        folders.append(str(tmp_path / name))
        frame.repartition(3, "arquivo").write.parquet(folders[-1])
    stream_fact(spark, *folders, str(tmp_path), max_files_per_trigger=2)
    fact = stream_fact(spark, *folders, str(tmp_path), max_files_per_trigger=2)
    tables = publication_tables(spark, "fact", "|".join(folders), str(tmp_path))
    assert fact.count() == full["fact_acidentes"].count()
    assert_equals_full_build(tables, full)


def test_refresh_reads_only_later_publications(spark, full, tmp_path):
    import datetime as dt

    cut = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    early = incremental_fact_refresh(spark, data_dir("odd"), str(tmp_path), cut).count()
    assert 0 < early < full["fact_acidentes"].count()
    incremental_fact_refresh(spark, data_dir("odd"), str(tmp_path))
    tables = publication_tables(spark, "refresh", data_dir("odd"), str(tmp_path))
    assert_equals_full_build(tables, full)

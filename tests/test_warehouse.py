"""The warehouse builders on a miniature feed, plus their laws and plan shapes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela.operators.keys import assign_surrogate_key, lookup_key
from estrela.plans.feeds import DETAIL_COLUMNS, LOCATION_COLUMNS, OCCURRENCE_COLUMNS
from estrela.plans.mart import ATTRIBUTES, accident_mart
from estrela.plans.warehouse import (
    ACCIDENT_DETAILS,
    FACT,
    FACT_COLUMNS,
    LookupDimensions,
    accident_details,
    calendar_dates,
    dim_calendario,
    dim_clima,
    dim_envolvidos,
    dim_localizacao,
    dim_veiculos,
    fact_acidentes,
    representative_details,
    representatives,
    silver_path,
    write_fact_with_lookups,
)
from estrela.sources.tables import open_table

PUB = dt.datetime(2024, 7, 1, 3, 0)
LATER = dt.datetime(2024, 9, 1, 3, 0)


def _feed(spark, columns, rows):
    """All-text feed rows; unspecified columns hold one valid constant."""
    defaults = {
        "dia_semana": "sábado", "horario": "12:30:00", "uf": "MG", "br": "116", "km": "10",
        "municipio": "BELO HORIZONTE", "causa_principal": "Sim", "causa_acidente": "Velocidade",
        "ordem_tipo_acidente": "1", "tipo_acidente": "Colisão", "classificacao_acidente": "Com Vítimas Feridas",
        "fase_dia": "Pleno dia", "sentido_via": "Crescente", "condicao_metereologica": "Céu Claro",
        "tipo_pista": "Dupla", "tracado_via": "Reta", "uso_solo": "Sim", "tipo_veiculo": "Automóvel",
        "marca": "A", "ano_fabricacao_veiculo": "2015", "tipo_envolvido": "Condutor", "estado_fisico": "Ileso",
        "idade": "30", "sexo": "Masculino", "latitude": "-19,9", "longitude": "-43,9", "regional": "SR-MG",
        "delegacia": "DLG01-MG", "uop": "UOP01", "pessoas": "1", "mortos": "0", "feridos_leves": "1",
        "feridos_graves": "0", "ilesos": "0", "ignorados": "0", "feridos": "1", "veiculos": "1",
        "data_inversa": "2024-06-01", "pesid": "1", "id_veiculo": "1",
    }
    full = []
    for r in rows:
        values = {**defaults, **r}
        full.append(tuple([values.get(c) for c in columns] + [values.get("arquivo", "f.csv"), values.get("publicado_em", PUB)]))
    schema = ", ".join(f"{c} string" for c in columns) + ", arquivo string, publicado_em timestamp"
    return spark.createDataFrame(full, schema)


@pytest.fixture(scope="module")
def mini(spark):
    # Made-up rows covering the dedup, casting, NULL-lookup and orphan cases.
    details = _feed(
        spark,
        DETAIL_COLUMNS,
        [
            {"id": "1", "pesid": "11", "id_veiculo": "7", "marca": "B", "data_inversa": "2024-06-01", "dia_semana": "sábado", "km": "10"},
            {"id": "1", "pesid": "12", "id_veiculo": "007", "marca": "A", "data_inversa": "2024-06-01", "dia_semana": "sábado", "km": "10,0"},
            {"id": "2", "pesid": "21", "id_veiculo": "NA", "marca": "NA", "data_inversa": "2024-06-02", "dia_semana": "domingo", "km": "NA"},
            {"id": "1e+05", "pesid": "NA", "id_veiculo": "9", "marca": "C", "data_inversa": "2024-06-02", "dia_semana": "Domingo", "km": "9,5"},
            {"id": "5", "pesid": "51", "id_veiculo": "8", "marca": "D", "data_inversa": "2024-06-08", "dia_semana": "sábado", "km": "9,5"},
        ],
    )
    occurrences = _feed(
        spark,
        OCCURRENCE_COLUMNS,
        [
            {"id": "1", "mortos": "0"},
            {"id": "1", "mortos": "0"},
            {"id": "1", "mortos": "1", "publicado_em": LATER, "arquivo": "g.csv"},
            {"id": "2"},
            {"id": "4"},
            {"id": "100000", "mortos": "2,0"},
        ],
    )
    return occurrences, details


def test_natural_key_dimensions(mini):
    _, details = mini
    veh = {r["id_veiculo"]: r["marca"] for r in dim_veiculos(details).collect()}
    assert veh == {7: "A", 8: "D", 9: "C"}
    assert sorted(r["id_envolvido"] for r in dim_envolvidos(details).collect()) == [11, 12, 21, 51]


def test_surrogate_key_dimensions(mini):
    _, details = mini
    loc = sorted((r["id_localizacao"], r["km"]) for r in dim_localizacao(details).collect())
    assert [(i, None if k is None else float(k)) for i, k in loc] == [(1, None), (2, 9.5), (3, 10.0)]
    cal = sorted((r["id_calendario"], str(r["data_acidente"]), r["dia_semana"]) for r in dim_calendario(details).collect())
    assert cal == [(1, "2024-06-01", "sábado"), (2, "2024-06-02", "Domingo"), (3, "2024-06-08", "sábado")]
    assert [r["id_clima"] for r in dim_clima(details).collect()] == [1]


def _fact(occurrences, details, null_safe=True):
    dims = LookupDimensions(dim_localizacao(details), dim_clima(details), dim_calendario(details))
    rows = fact_acidentes(occurrences, details, dims, null_safe=null_safe).collect()
    return {r["id_acidente"]: r for r in rows}


def test_fact_keys_and_measures(mini):
    occurrences, details = mini
    fact = _fact(occurrences, details)
    keys = {i: (r["id_localizacao"], r["id_veiculo"], r["id_clima"], r["id_envolvido"], r["id_calendario"]) for i, r in fact.items()}
    assert keys == {
        1: (3, 7, 1, 11, 1),
        2: (1, None, 1, 21, 2),
        4: (None, None, None, None, None),
        100000: (2, 9, 1, None, 2),
    }
    # The later publication of accident 1 wins; a decimal-comma count is not a lenient int.
    assert fact[1]["mortos"] == 1 and fact[100000]["mortos"] is None
    assert fact[1]["hora_acidente"] == "12:30:00"


def test_representative_is_the_first_by_person_then_vehicle(spark):
    # Made-up ids: missing ones come last, and the pair keeps its order at both ends of the 32-bit range.
    low, high = str(-(2**31)), str(2**31 - 1)
    pairs = {
        1: ([("NA", "1"), ("5", "NA"), ("5", high), ("6", low)], (5, 2**31 - 1)),
        2: ([("NA", "NA"), ("NA", low)], (None, -(2**31))),
        3: ([(high, high), (high, "NA")], (2**31 - 1, 2**31 - 1)),
        4: ([(low, "3"), (low, "-3"), ("-1", low)], (-(2**31), -3)),
        5: ([("NA", "NA")], (None, None)),
    }
    rows = [{"id": str(i), "pesid": p, "id_veiculo": v} for i, (given, _) in pairs.items() for p, v in given]
    rows.append({"id": "1", "pesid": "9", "id_veiculo": "9", "publicado_em": LATER})
    best = representative_details(_feed(spark, DETAIL_COLUMNS, rows)).collect()
    want = {i: first for i, (_, first) in pairs.items()} | {1: (9, 9)}
    assert {r["id_acidente"]: (r["id_envolvido"], r["id_veiculo"]) for r in best} == want


def test_representative_never_sorts_the_whole_feed(mini):
    _, details = mini
    plan = representative_details(details)._jdf.queryExecution().executedPlan().toString()
    before_first_shuffle = plan.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in before_first_shuffle and "Sort" not in before_first_shuffle


def test_calendar_compares_few_texts(mini):
    _, details = mini
    plan = calendar_dates(details)._jdf.queryExecution().executedPlan().toString().rsplit("Exchange", 1)[1]
    assert "HashAggregate" in plan and "Sort" not in plan


def test_merged_details_hold_every_lookup_attribute(mini):
    _, details = mini
    merged = accident_details(details)
    for build in (dim_localizacao, dim_clima, dim_calendario):
        assert sorted(map(repr, build(merged).collect())) == sorted(map(repr, build(details).collect()))


def test_locations_are_parsed_once_per_build(spark, mini, tmp_path):
    _, details = mini
    accident_details(details).write.parquet(str(tmp_path / "merged"))
    merged = spark.read.parquet(str(tmp_path / "merged"))
    for build in (dim_localizacao, representatives):
        assert "replace(" not in build(merged)._jdf.queryExecution().optimizedPlan().toString()


def test_build_reads_the_merged_details(spark, mini, tmp_path):
    occurrences, details = mini
    tables = write_fact_with_lookups(spark, occurrences, details, str(tmp_path))
    stored = open_table(spark, silver_path(spark, ACCIDENT_DETAILS, str(tmp_path)))
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, accident_details(details).collect()))
    assert {r["id_acidente"]: tuple(r) for r in tables[FACT].collect()} == {k: tuple(v) for k, v in _fact(occurrences, details).items()}


def test_wide_lookup_works_out_each_digest_once(mini):
    _, details = mini
    rows = details.select(*LOCATION_COLUMNS)
    dim = rows.distinct().withColumn("k", F.lit(1))
    plan = lookup_key(rows, dim, LOCATION_COLUMNS, "k")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sha2(") == 2  # one for the rows, one for the dimension


def test_strict_lookup_only_adds_nulls(mini):
    occurrences, details = mini
    safe, strict = _fact(occurrences, details), _fact(occurrences, details, null_safe=False)
    assert strict[2]["id_localizacao"] is None and safe[2]["id_localizacao"] == 1
    for i, row in strict.items():
        for key in ("id_localizacao", "id_clima", "id_calendario"):
            assert row[key] is None or row[key] == safe[i][key]


@pytest.mark.parametrize("partitions", [1, 3, 16])
def test_distributed_numbering_equals_plain_window(spark, partitions):
    df = spark.range(0, 500).select(
        (F.col("id") % 37).cast("string").alias("a"),
        F.when(F.col("id") % 11 == 0, None).otherwise(F.col("id") % 5).alias("b"),
    ).distinct()
    order = ["a", "b"]
    plain = df.withColumn("k", F.row_number().over(Window.orderBy(*[F.col(c).asc_nulls_first() for c in order])))
    ours = assign_surrogate_key(df, order, "k", partitions=partitions)
    assert sorted(map(tuple, plain.select("k", "a", "b").collect())) == sorted(map(tuple, ours.select("k", "a", "b").collect()))
    ids = [r["k"] for r in ours.collect()]
    assert sorted(ids) == list(range(1, df.count() + 1))


def test_lookup_keeps_row_count(spark):
    rows = spark.createDataFrame([("x", None), ("y", "1"), ("z", "2"), (None, None)], "a string, b string")
    dim = spark.createDataFrame([(1, "x", None), (2, "y", "1"), (3, None, None)], "k int, a string, b string")
    safe = lookup_key(rows, dim, ["a", "b"], "k").collect()
    strict = lookup_key(rows, dim, ["a", "b"], "k", null_safe=False).collect()
    assert len(safe) == len(strict) == 4
    assert sorted((r["a"], r["k"]) for r in safe if r["a"]) == [("x", 1), ("y", 2), ("z", None)]
    assert {r["a"]: r["k"] for r in strict if r["a"]} == {"x": None, "y": 2, "z": None}


def test_fact_independent_of_partitioning(mini):
    occurrences, details = mini
    base = _fact(occurrences, details)
    shuffled = _fact(occurrences.repartition(5), details.repartition(7).orderBy(F.rand(3)))
    assert {k: tuple(v) for k, v in base.items()} == {k: tuple(v) for k, v in shuffled.items()}


def test_location_numbering_never_uses_one_partition(spark, mini):
    """Only the per-partition row counts (one row per partition) may meet in one task."""
    _, details = mini
    lines = dim_localizacao(details)._jdf.queryExecution().executedPlan().toString().splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    for i in singles:
        assert "keys=[__part" in lines[i + 1], lines[i + 1]


def test_fact_plan_runs_no_python(mini):
    occurrences, details = mini
    dims = LookupDimensions(dim_localizacao(details), dim_clima(details), dim_calendario(details))
    plan = fact_acidentes(occurrences, details, dims)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_fact_totals_equal_current_occurrences(spark):
    from table_rows import data_dir
    from estrela.functions import lenient_int
    from estrela.plans.feeds import current_occurrences, read_occurrences
    from estrela.plans.warehouse import build_fact_acidentes

    folder = data_dir("sf0.001")
    fact = build_fact_acidentes(spark, folder)
    cur = current_occurrences(read_occurrences(spark, folder))
    want = cur.agg(F.count(F.lit(1)), F.sum(lenient_int("mortos")), F.sum(lenient_int("feridos"))).first()
    got = fact.agg(F.count(F.lit(1)), F.sum("mortos"), F.sum("feridos")).first()
    assert tuple(got) == tuple(want)


def test_second_run_changes_nothing(spark):
    from table_rows import data_dir, rows_of
    from estrela.plans.warehouse import build_all

    folder = data_dir("odd")
    first = {name: rows_of(df) for name, df in build_all(spark, folder).items()}
    second = {name: rows_of(df) for name, df in build_all(spark, folder).items()}
    assert first == second


def test_star_aggregate_filters_on_dimension_attributes(spark):
    from table_rows import data_dir, rows_of
    from estrela.operators.star import star_aggregate
    from estrela.plans.star_reports import star_dimensions
    from estrela.plans.warehouse import FACT, build_all

    tables = build_all(spark, data_dir("sf0.001"))
    dims = star_dimensions(tables)
    everything = star_aggregate(tables[FACT], dims, by=["uf", "ano"], measures=["mortos"])
    only = star_aggregate(tables[FACT], dims, by=["uf", "ano"], measures=["mortos"], where=F.col("fase_dia") == "Plena Noite")
    # Brute force: join every fact row to its dimensions, filter, group.
    loc = tables["dim_localizacao"].select("id_localizacao", "uf")
    cal = tables["dim_calendario"].select("id_calendario", "ano")
    clima = tables["dim_clima"].select("id_clima", "fase_dia")
    joined = tables[FACT].join(loc, "id_localizacao", "left").join(cal, "id_calendario", "left").join(clima, "id_clima", "left")
    want = (
        joined.where(F.col("fase_dia") == "Plena Noite")
        .groupBy("uf", "ano")
        .agg(F.count(F.lit(1)).alias("accidents"), F.coalesce(F.sum("mortos"), F.lit(0)).cast("bigint").alias("mortos"))
    )
    assert only.count() > 0 and rows_of(only) == rows_of(want)
    assert sum(r["accidents"] for r in everything.collect()) == tables[FACT].count()


def test_lookup_broadcasts_only_within_the_size_threshold(spark):
    rows = spark.range(0, 50).select((F.col("id") % 7).cast("string").alias("a"))
    dim = spark.range(0, 7).select(F.col("id").cast("int").alias("k"), F.col("id").cast("string").alias("a"))
    setting = "spark.sql.autoBroadcastJoinThreshold"
    before, plans = spark.conf.get(setting), {}
    try:
        for threshold in ("10MB", "1"):
            spark.conf.set(setting, threshold)
            plans[threshold] = lookup_key(rows, dim, ["a"], "k")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(setting, before)
    assert "BroadcastHashJoin" in plans["10MB"]
    assert "BroadcastHashJoin" not in plans["1"] and "SortMergeJoin" in plans["1"]


@pytest.mark.parametrize("null_safe", [True, False])
def test_wide_lookup_shuffles_one_digest(spark, null_safe):
    names = ["a", "b", "c", "d", "e"]
    values = [("x", "", None, "1", "y"), ("x", None, "", "1", "y"), ("x1", "", "", "", "y"), ("x", "1", "", "", "y")]
    dim = spark.createDataFrame([(i, *v) for i, v in enumerate(values)], "k int, a string, b string, c string, d string, e string")
    rows = spark.createDataFrame([*values, ("x", "", "", "1", "y")], "a string, b string, c string, d string, e string")
    found = lookup_key(rows, dim, names, "k", null_safe=null_safe)
    want = {v: i if null_safe or None not in v else None for i, v in enumerate(values)} | {("x", "", "", "1", "y"): None}
    assert {tuple(r[c] for c in names): r.k for r in found.collect()} == want
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "__digest" in plan and "<=>" not in plan


def test_mart_joins_its_widest_attributes_last(spark):
    keys = {"dim_calendario": "id_calendario", "dim_localizacao": "id_localizacao", "dim_clima": "id_clima", "dim_envolvidos": "id_envolvido", "dim_veiculos": "id_veiculo"}
    tables = {name: spark.createDataFrame([], ", ".join(f"{c} string" for c in [key, *ATTRIBUTES[name]])) for name, key in keys.items()}
    tables[FACT] = spark.createDataFrame([], ", ".join(f"{c} string" for c in FACT_COLUMNS))
    plan = accident_mart(tables)._jdf.queryExecution().analyzed().toString()
    joins = [line for line in plan.splitlines() if "Join LeftOuter" in line]
    assert len(joins) == 5 and "id_localizacao" in joins[0]

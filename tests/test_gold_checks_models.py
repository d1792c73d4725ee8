"""Publishing, integrity checks on planted violations, sketches' error bounds and the learning jobs."""

from __future__ import annotations

import datetime as dt
import math
import os

from pyspark.sql import functions as F

from table_rows import data_dir
from estrela.operators.checks import check_cardinality, check_foreign_key, check_not_null, check_primary_key
from estrela.plans import approx, models
from estrela.plans.feeds import read_details
from estrela.sources.tables import publish_table


def test_publish_replaces_rows_and_schema(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    second = spark.createDataFrame([(3, 1.5)], "k int, w double")
    publish_table(first, "t_pub", os.path.join(scratch, "gold", "t_pub", "run=1"), schema="gold_test")
    publish_table(second, "t_pub", os.path.join(scratch, "gold", "t_pub", "run=2"), schema="gold_test")
    table = spark.table("gold_test.t_pub")
    assert table.columns == ["k", "w"] and [tuple(r) for r in table.collect()] == [(3, 1.5)]


def test_checks_find_planted_violations(spark):
    fact = spark.createDataFrame(
        [(1, 10, 100), (2, 10, None), (2, 11, 101), (None, 12, 102)], "id_acidente int, id_envolvido int, id_veiculo int"
    )
    dim = spark.createDataFrame([(10,), (11,)], "id_envolvido int")
    pk = {(r["key_value"], r["n"]) for r in check_primary_key(fact, "id_acidente", "fact").collect()}
    assert pk == {("2", 2), (None, 1)}
    orphans = [tuple(r) for r in check_foreign_key(fact, dim, "id_envolvido", "id_envolvido", "id_envolvido").collect()]
    assert orphans == [("id_envolvido", 12, 1)]
    card = [tuple(r) for r in check_cardinality(fact, "id_envolvido", "id_acidente").collect()]
    assert card == [("id_envolvido", 10, 2, 1, 2)]
    nulls = {r["column_name"]: (r["nulls"], r["row_count"]) for r in check_not_null(fact, ["id_acidente", "id_veiculo"], "fact").collect()}
    assert nulls == {"id_acidente": (1, 4), "id_veiculo": (1, 4)}


def test_distinct_sketch_error_bounds(spark):
    folder = data_dir("sf0.01")
    est = approx.approx_distinct_people_by_state(spark, folder)
    from estrela.functions import strict_date, trimmed_upper

    exact = (
        read_details(spark, folder)
        .select(trimmed_upper("uf").alias("uf"), F.year(strict_date("data_inversa")).alias("ano"), "pesid", "id")
        .where(F.col("ano").isNotNull() & (F.col("pesid") != "NA"))
        .groupBy("uf", "ano")
        .agg(F.count_distinct("pesid").alias("p"), F.count_distinct("id").alias("a"))
    )
    rows = est.join(exact, [est["uf"].eqNullSafe(exact["uf"]), est["ano"] == exact["ano"]]).collect()
    errors = [abs(r["people"] - r["p"]) / r["p"] for r in rows] + [abs(r["accidents"] - r["a"]) / r["a"] for r in rows]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_within_rank_error(spark):
    folder = data_dir("sf0.01")
    got = {r["uf"]: r for r in approx.approx_age_quantiles_by_state(spark, folder).collect()}
    from estrela.functions import lenient_int, trimmed_upper

    det = read_details(spark, folder).where(F.col("estado_fisico").isin("Óbito", "Lesões Graves") & (F.col("pesid") != "NA"))
    persons = det.groupBy("id", "pesid").agg(F.min("idade").alias("idade"), F.min("uf").alias("uf"))
    ages = persons.select(trimmed_upper("uf").alias("uf"), lenient_int("idade").alias("idade")).where(F.col("idade").between(0, 119))
    by_state: dict = {}
    for r in ages.collect():
        by_state.setdefault(r["uf"], []).append(r["idade"])
    for uf, values in by_state.items():
        values.sort()
        n = len(values)
        assert got[uf]["people"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            v = got[uf][col]
            lo = sum(x < v for x in values)
            hi = sum(x <= v for x in values)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact_and_complete(spark):
    folder = data_dir("sf0.01")
    hitters = {(r["uf"], r["municipio"]): r["est_rows"] for r in approx.approx_top_municipalities(spark, folder).collect()}
    from estrela.functions import trimmed, trimmed_upper

    det = read_details(spark, folder)
    total = det.count()
    exact = det.groupBy(trimmed_upper("uf").alias("uf"), trimmed("municipio").alias("m")).count().collect()
    for r in exact:
        if r["count"] >= 0.01 * total:
            assert hitters[(r["uf"], r["m"])] == r["count"]
        if r["count"] < 0.005 * total:
            assert (r["uf"], r["m"]) not in hitters


def test_sample_is_reproducible_and_proportional(spark):
    folder = data_dir("sf0.1")
    a = approx.stratified_audit_sample(spark, folder, seed=5)
    b = approx.stratified_audit_sample(spark, folder, seed=5)
    ids = sorted(r["id_acidente"] for r in a.collect())
    assert ids == sorted(r["id_acidente"] for r in b.repartition(7).collect())
    from estrela.plans.feeds import current_occurrences, read_occurrences
    from estrela.functions import trimmed_upper

    per_state = {
        r["uf"]: r["count"]
        for r in current_occurrences(read_occurrences(spark, folder)).groupBy(trimmed_upper("uf").alias("uf")).count().collect()
    }
    chosen = {r["uf"]: r["count"] for r in a.groupBy("uf").count().collect()}
    for uf, n in per_state.items():
        k = chosen.get(uf, 0)
        assert abs(k - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def test_fatality_model_beats_chance_on_held_out(spark):
    scores = models.fatality_risk_model(spark, data_dir("sf0.1"))
    assert scores.where("probability < 0 OR probability > 1").count() == 0
    assert models.held_out_auc(scores) > 0.55


def test_forecast_follows_a_linear_series(spark):
    # Made-up monthly series: exactly 100 + 2 per month, with no seasonality.
    start = dt.date(2020, 1, 1)
    months = [dt.date(start.year + (start.month - 1 + i) // 12, (start.month - 1 + i) % 12 + 1, 1) for i in range(36)]
    series = spark.createDataFrame([("MG", m, 100 + 2 * i) for i, m in enumerate(months)], "uf string, month date, accidents int")
    (row,) = models.forecast_next_month(series).collect()
    assert row["month"] == dt.date(2023, 1, 1)
    assert abs(row["forecast"] - (100 + 2 * 36)) < 1e-6


def test_hotspots_cover_every_located_accident(spark):
    folder = data_dir("sf0.01")
    clusters = models.hotspot_clusters(spark, folder, k=8)
    points = models.accident_coordinates(read_details(spark, folder)).count()
    assert clusters.agg(F.sum("accidents")).first()[0] == points
    assert clusters.count() == 8


def test_incremental_refresh_matches_full_build_up_to_key_numbers(spark):
    from estrela.plans.publications import incremental_fact_refresh
    from estrela.plans.warehouse import build_fact_acidentes

    folder = data_dir("odd")
    inc = {r["id_acidente"]: r for r in incremental_fact_refresh(spark, folder).collect()}
    full = {r["id_acidente"]: r for r in build_fact_acidentes(spark, folder).collect()}
    assert set(inc) == set(full)
    natural = ["id_veiculo", "id_envolvido", "data_acidente", "hora_acidente", "classificacao_acidente", "mortos", "feridos"]
    surrogate = ["id_localizacao", "id_clima", "id_calendario"]
    for i, row in full.items():
        assert all(inc[i][c] == row[c] for c in natural), i
        assert all((inc[i][c] is None) == (row[c] is None) for c in surrogate), i


def test_star_query_aggregates_the_fact_once(spark):
    from estrela.plans import star_reports
    from estrela.plans.warehouse import build_all

    tables = build_all(spark, data_dir("sf0.001"))
    plan = star_reports.state_year_weather(tables)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Aggregate [") == 1


def test_forecast_gives_every_state_the_same_next_month(spark):
    forecasts = models.accident_count_forecast(spark, data_dir("sf0.001")).collect()
    assert len({r["uf"] for r in forecasts}) == len(forecasts) > 1
    assert len({r["month"] for r in forecasts}) == 1


def test_declared_types_flag_long_text_and_out_of_range_decimals(spark):
    from decimal import Decimal

    from estrela.operators.checks import check_declared_types

    # Made-up rows: one too-long state code, one km with three decimals, one latitude of 100.
    df = spark.createDataFrame(
        [("MG", Decimal("12.50"), Decimal("-19.9")), ("MGX", Decimal("1.234"), Decimal("100")), (None, None, None)],
        "uf string, km decimal(18,8), latitude decimal(18,8)",
    )
    got = {
        r["column_name"]: r["violations"]
        for r in check_declared_types(df, "t", {"uf": 2}, {"km": (10, 2), "latitude": (10, 8)}).collect()
    }
    assert got == {"uf": 1, "km": 1, "latitude": 1}

"""Analyst reports over the current occurrences and the details feed.

Every report starts from ``current_occurrences`` (one row per accident,
latest publication) or from the details of each accident's latest
publication, and is a chain of built-in aggregations and windows.
Windows that follow an aggregation partition small, already-reduced
tables (per state, per highway, per month); none runs over raw rows in a
single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions import hour_of_day, lenient_int, locale_decimal, strict_date, trimmed, trimmed_upper, utc_date
from estrela.operators.dedup import first_per_key
from estrela.plans.feeds import (
    DEATH,
    current_occurrences,
    current_with_dates,
    latest_details,
    read_details,
    read_occurrences,
    with_accident_id,
)


def _mortos() -> F.Column:
    return lenient_int("mortos")


def deaths_by_state_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents, deaths, fatal accidents and deaths per 100 accidents per state and year."""
    cur = current_with_dates(read_occurrences(spark, source_dir)).withColumns(
        {"ano": F.year("data_acidente"), "m": _mortos()}
    )
    return (
        cur.groupBy("uf", "ano")
        .agg(
            F.count(F.lit(1)).alias("accidents"),
            F.sum("m").alias("mortos"),
            F.count_if(F.col("m") > 0).alias("fatal_accidents"),
        )
        .withColumn("deaths_per_100", F.lit(100.0) * F.col("mortos") / F.col("accidents"))
    )


def accidents_by_weekday_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and deaths by weekday (1 = Sunday) and hour of day, from the parsed date and time."""
    cur = current_with_dates(read_occurrences(spark, source_dir)).withColumns(
        {"weekday": F.dayofweek("data_acidente"), "hour": hour_of_day("horario")}
    )
    return (
        cur.where(F.col("hour").isNotNull())
        .groupBy("weekday", "hour")
        .agg(F.count(F.lit(1)).alias("accidents"), F.sum(_mortos()).alias("mortos"))
    )


def severity_by_weather_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of accidents by severity class within each (weather, day phase) pair."""
    cur = current_occurrences(read_occurrences(spark, source_dir))
    keys = ["condicao_metereologica", "fase_dia"]
    counts = cur.groupBy(*keys, "classificacao_acidente").agg(F.count(F.lit(1)).alias("accidents"))
    return counts.withColumn(
        "share", F.col("accidents") / F.sum("accidents").over(Window.partitionBy(*keys))
    )


def top_causes_by_deaths(spark: SparkSession, source_dir: str, top: int = 10) -> DataFrame:
    """The causes with most deaths per year, counting every listed cause of an accident.

    Deaths of an accident are its distinct persons in state 'Óbito'.
    """
    rows = latest_details(read_details(spark, source_dir)).withColumn(
        "ano", F.year(strict_date("data_inversa"))
    ).where(F.col("ano").isNotNull())
    dead_person = F.when((F.col("estado_fisico") == DEATH) & (F.col("pesid") != "NA"), F.col("pesid"))
    accidents = rows.groupBy("id_acidente", "ano").agg(
        F.size(F.collect_set(dead_person)).alias("deaths"),
        F.collect_set(F.struct("causa_acidente")).alias("causes"),  # in a struct, a NULL cause is kept
    )
    per_cause = (
        accidents.select("ano", "deaths", F.inline("causes"))
        .groupBy("ano", "causa_acidente")
        .agg(F.count(F.lit(1)).alias("accidents"), F.sum("deaths").alias("mortos"))
    )
    w = Window.partitionBy("ano").orderBy(
        F.col("mortos").desc(), F.col("accidents").desc(), F.col("causa_acidente").asc_nulls_first()
    )
    return (
        per_cause.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("ano", "rank", "causa_acidente", "accidents", F.col("mortos").cast("bigint"))
    )


def _segments(spark: SparkSession, source_dir: str) -> DataFrame:
    cur = current_occurrences(read_occurrences(spark, source_dir))
    return cur.select(
        trimmed_upper("uf").alias("uf"),
        "br",
        locale_decimal("km").alias("km"),
        _mortos().alias("m"),
        lenient_int("feridos_graves").alias("g"),
    ).where(F.col("uf").isNotNull() & F.col("br").isNotNull() & F.col("km").isNotNull())


def highway_km_segment_hotspots(spark: SparkSession, source_dir: str, top: int = 50) -> DataFrame:
    """The most dangerous ten-kilometre segments by deaths, then accidents (a top-k report)."""
    seg = _segments(spark, source_dir).withColumn(
        "segment_start", (F.floor(F.col("km") / 10) * 10).try_cast("int")
    )
    per = seg.groupBy("uf", "br", "segment_start").agg(
        F.count(F.lit(1)).alias("accidents"), F.sum("m").alias("mortos"), F.sum("g").alias("feridos_graves")
    )
    order = [
        F.col("mortos").desc_nulls_last(), F.col("accidents").desc(),
        F.col("uf").asc(), F.col("br").asc(), F.col("segment_start").asc_nulls_first(),
    ]
    best = per.orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order))).select(
        "rank", "uf", "br", "segment_start", "accidents", "mortos", "feridos_graves"
    )


def dangerous_stretches(spark: SparkSession, source_dir: str, min_accidents: int = 5) -> DataFrame:
    """Maximal runs of consecutive hot one-kilometre segments (at least ``min_accidents`` each) per highway."""
    seg = _segments(spark, source_dir).withColumn("segment", F.floor("km").try_cast("int"))
    hot = (
        seg.groupBy("uf", "br", "segment")
        .agg(F.count(F.lit(1)).alias("accidents"), F.sum("m").alias("mortos"))
        .where(F.col("accidents") >= min_accidents)
    )
    # Consecutive segments share segment - row number: the classic gaps-and-islands key.
    run = F.col("segment") - F.row_number().over(Window.partitionBy("uf", "br").orderBy("segment"))
    return (
        hot.withColumn("run", run)
        .groupBy("uf", "br", "run")
        .agg(
            F.min("segment").alias("km_from"),
            (F.max("segment") + 1).alias("km_to"),
            F.sum("accidents").alias("accidents"),
            F.sum("mortos").alias("mortos"),
        )
        .select("uf", "br", "km_from", "km_to", "accidents", "mortos")
    )


def monthly_trend_with_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents and deaths per month, gap-free, with month-on-month and year-on-year changes."""
    cur = current_with_dates(read_occurrences(spark, source_dir)).withColumn(
        "month", F.trunc("data_acidente", "month")
    )
    per = cur.groupBy("month").agg(F.count(F.lit(1)).alias("accidents"), F.sum(_mortos()).alias("mortos"))
    months = per.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    full = months.join(per, "month", "left").select(
        "month",
        F.coalesce("accidents", F.lit(0)).alias("accidents"),
        F.when(F.col("accidents").isNull(), F.lit(0)).otherwise(F.col("mortos")).alias("mortos"),
    )
    # The month series is gap-free, so lag 1 is the previous month and lag 12 the same month a year before.
    w = Window.orderBy("month")
    return full.select(
        "month",
        F.col("accidents").cast("bigint").alias("accidents"),
        F.col("mortos").cast("bigint").alias("mortos"),
        (F.col("accidents") - F.lag("accidents", 1).over(w)).cast("bigint").alias("prev_month_change"),
        (F.col("accidents") - F.lag("accidents", 12).over(w)).cast("bigint").alias("yoy_change"),
    )


def rolling_7day_accidents_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily accidents per state over every day of the state's span, with trailing seven-day total and mean."""
    cur = current_with_dates(read_occurrences(spark, source_dir))
    per_day = cur.groupBy("uf", F.col("data_acidente").alias("day")).agg(F.count(F.lit(1)).alias("accidents"))
    days = per_day.groupBy("uf").agg(F.min("day").alias("lo"), F.max("day").alias("hi")).select(
        F.col("uf").alias("s_uf"), F.explode(F.sequence("lo", "hi")).alias("s_day")
    )
    counts = per_day.select(F.col("uf").alias("c_uf"), F.col("day").alias("c_day"), F.col("accidents").alias("c_n"))
    full = days.join(
        counts, [F.col("s_uf").eqNullSafe(F.col("c_uf")), F.col("s_day") == F.col("c_day")], "left"
    ).select(
        F.col("s_uf").alias("uf"),
        F.col("s_day").alias("day"),
        F.coalesce(F.col("c_n"), F.lit(0)).cast("bigint").alias("accidents"),
    )
    w = Window.partitionBy("uf").orderBy("day").rowsBetween(-6, 0)
    total = F.sum("accidents").over(w).cast("bigint")
    return full.select("uf", "day", "accidents", total.alias("total_7d"), (total / F.lit(7.0)).alias("avg_7d"))


def year_over_year_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths per state and year, change against the previous year and the state's rank that year."""
    cur = current_with_dates(read_occurrences(spark, source_dir))
    per = cur.groupBy("uf", F.year("data_acidente").alias("ano")).agg(F.sum(_mortos()).alias("mortos"))
    by_state = Window.partitionBy("uf").orderBy("ano")
    prev_year = F.lag("ano").over(by_state)
    prev = F.when(prev_year == F.col("ano") - 1, F.lag("mortos").over(by_state))
    with_prev = per.withColumn("prev", prev)
    change = F.col("mortos") - F.col("prev")
    return with_prev.select(
        "uf",
        "ano",
        "mortos",
        change.alias("change"),
        F.when(F.col("prev") != 0, change / F.col("prev")).alias("pct_change"),
        F.dense_rank().over(Window.partitionBy("ano").orderBy(F.col("mortos").desc_nulls_last())).alias("rank"),
    )


def deaths_rollup_region_state_municipality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deaths and accidents rolled up municipality → state → police region → total."""
    cur = current_occurrences(read_occurrences(spark, source_dir)).select(
        "regional", trimmed_upper("uf").alias("uf"), "municipio", _mortos().alias("m")
    )
    rolled = cur.rollup("regional", "uf", "municipio").agg(
        F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("accidents"), F.sum("m").alias("mortos")
    )
    level = (
        F.when(F.col("gid") == 0, "municipio")
        .when(F.col("gid") == 1, "uf")
        .when(F.col("gid") == 3, "regional")
        .otherwise("total")
    )
    return rolled.select(level.alias("level"), "regional", "uf", "municipio", "accidents", "mortos")


def month_by_year_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accident counts as a year-by-month grid, one column per month, with the year's total."""
    cur = current_with_dates(read_occurrences(spark, source_dir))
    grid = (
        cur.select(F.year("data_acidente").alias("ano"), F.month("data_acidente").alias("mes"))
        .groupBy("ano")
        .pivot("mes", list(range(1, 13)))
        .agg(F.count(F.lit(1)))
    )
    months = [F.coalesce(F.col(str(m)), F.lit(0)).cast("bigint").alias(f"m{m:02d}") for m in range(1, 13)]
    out = grid.select("ano", *months)
    return out.withColumn("total", sum((F.col(f"m{m:02d}") for m in range(1, 13)), F.lit(0)).cast("bigint"))


def share_of_accidents_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each state's share of all accidents and of all deaths."""
    cur = current_occurrences(read_occurrences(spark, source_dir))
    per = cur.groupBy(trimmed_upper("uf").alias("uf")).agg(
        F.count(F.lit(1)).alias("accidents"), F.sum(_mortos()).alias("mortos")
    )
    everything = Window.partitionBy()
    all_deaths = F.sum("mortos").over(everything)
    return per.select(
        "uf",
        "accidents",
        "mortos",
        (F.col("accidents") / F.sum("accidents").over(everything)).alias("accident_share"),
        F.when(all_deaths != 0, F.col("mortos") / all_deaths).alias("death_share"),
    )


def municipality_rank_within_state(spark: SparkSession, source_dir: str, top: int = 5) -> DataFrame:
    """The municipalities with most accidents in each state (ties: more deaths, then name)."""
    cur = current_occurrences(read_occurrences(spark, source_dir)).select(
        trimmed_upper("uf").alias("uf"), trimmed("municipio").alias("municipio"), _mortos().alias("m")
    ).where(F.col("uf").isNotNull() & F.col("municipio").isNotNull())
    per = cur.groupBy("uf", "municipio").agg(F.count(F.lit(1)).alias("accidents"), F.sum("m").alias("mortos"))
    w = Window.partitionBy("uf").orderBy(
        F.col("accidents").desc(), F.col("mortos").desc_nulls_last(), F.col("municipio").asc()
    )
    return (
        per.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("uf", "rank", "municipio", "accidents", "mortos")
    )


def police_unit_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accidents per police unit, fatal ones, and the unit's share of its station's accidents."""
    cur = current_occurrences(read_occurrences(spark, source_dir))
    per = cur.groupBy("regional", "delegacia", "uop").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(_mortos() > 0).alias("fatal")
    )
    return per.withColumn(
        "station_share", F.col("accidents") / F.sum("accidents").over(Window.partitionBy("regional", "delegacia"))
    )


def road_layout_fatality_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fatal-accident rate per road layout feature; ``'Curva;Declive'`` counts for both features."""
    cur = current_occurrences(read_occurrences(spark, source_dir)).select(
        "id_acidente", "tracado_via", (_mortos() > 0).alias("fatal")
    )
    pieces = F.filter(F.transform(F.split("tracado_via", ";"), lambda p: F.trim(p)), lambda p: p != "")
    features = cur.select(
        "id_acidente",
        "fatal",
        F.explode(F.when(F.col("tracado_via").isNull(), F.array(F.lit(None).cast("string"))).otherwise(F.array_distinct(pieces))).alias("feature"),
    )
    return features.groupBy("feature").agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(F.col("fatal")).alias("fatal"),
    ).withColumn("fatal_rate", F.col("fatal") / F.col("accidents"))


def accident_type_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often accident kind A is followed by kind B within one accident, by recorded order."""
    rows = latest_details(read_details(spark, source_dir)).select(
        "id_acidente", lenient_int("ordem_tipo_acidente").alias("ordem"), "tipo_acidente"
    ).where(F.col("ordem").isNotNull())
    per_order = rows.groupBy("id_acidente", "ordem").agg(F.min("tipo_acidente").alias("kind"))
    ranked = per_order.withColumn("pos", F.row_number().over(Window.partitionBy("id_acidente").orderBy("ordem")))
    pairs = ranked.where(F.col("pos") <= 2).groupBy("id_acidente").agg(
        F.max(F.when(F.col("pos") == 1, F.col("kind"))).alias("first_type"),
        F.max(F.when(F.col("pos") == 2, F.col("kind"))).alias("second_type"),
    )
    return pairs.groupBy("first_type", "second_type").agg(F.count(F.lit(1)).alias("accidents"))


def _first_publication(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per accident: first publication time, the date of a row with it (greatest text), lag in days."""
    occ = with_accident_id(read_occurrences(spark, source_dir))
    first = first_per_key(
        occ, ["id_acidente"], [F.col("publicado_em").asc_nulls_last(), F.col("data_inversa").desc_nulls_last()]
    )
    return first.select(
        "id_acidente",
        strict_date("data_inversa").alias("data_acidente"),
        F.col("publicado_em").alias("first_pub"),
        trimmed_upper("uf").alias("uf"),
    ).where(F.col("data_acidente").isNotNull()).withColumn(
        "lag_days", F.datediff(utc_date("first_pub"), F.col("data_acidente"))
    )


def time_to_publication(spark: SparkSession, source_dir: str, late_days: int = 90) -> DataFrame:
    """Per accident year: median and 90th-percentile days to first publication, and the late share."""
    first = _first_publication(spark, source_dir)
    return first.groupBy(F.year("data_acidente").alias("ano")).agg(
        F.count(F.lit(1)).alias("accidents"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("median_lag"),
        F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY lag_days)").cast("int").alias("p90_lag"),
        (F.count_if(F.col("lag_days") > late_days) / F.count(F.lit(1))).alias("late_share"),
    )


def late_arriving_accidents(spark: SparkSession, source_dir: str, late_days: int = 90) -> DataFrame:
    """Accidents first published more than ``late_days`` days after they happened."""
    first = _first_publication(spark, source_dir)
    return first.where(F.col("lag_days") > late_days).select(
        "id_acidente", "data_acidente", "first_pub", "lag_days", "uf"
    )

"""Versions and increments: current rows, change logs and incremental builds.

The occurrences feed republishes accidents with revised counts.  These
jobs keep one current row per accident, list what changed between
publications, and extend the location dimension with new publications
without renumbering what earlier runs published.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions import (
    calendar_attributes,
    is_hhmmss,
    lenient_int,
    locale_decimal,
    strict_date,
    trimmed,
    trimmed_upper,
    utc_date,
    weekday_name,
)
from estrela.operators.dedup import first_per_key
from estrela.operators.sequence import with_previous
from estrela.plans.feeds import (
    LOCATION_COLUMNS,
    MEASURES,
    OCCURRENCE_COLUMNS,
    current_occurrences,
    parsed_location,
    read_details,
    read_occurrences,
    with_accident_id,
)
from estrela.plans.publications import new_keys
from estrela.plans.warehouse import dim_localizacao, silver_path
from estrela.session import checkpoint
from estrela.sources.tables import materialize

# Default cut between the "earlier run" and the "new publications" of the incremental jobs.
DEFAULT_CUTOFF = datetime(2024, 1, 1, tzinfo=timezone.utc)


def _cutoff_column(cutoff: datetime) -> Column:
    """The cutoff instant as a timestamp literal, independent of the session time zone."""
    return F.timestamp_seconds(F.lit(int(cutoff.timestamp())))


def latest_versions(occurrences: DataFrame) -> DataFrame:
    """Current row per accident (all feed columns as text) plus ``id_acidente`` and ``versions``.

    ``versions`` counts the distinct publication times seen for the id.
    The result does not depend on row order: the winner is the greatest
    ``publicado_em``, then ``arquivo``, then raw id text.
    """
    keyed = with_accident_id(occurrences)
    versions = keyed.groupBy("id_acidente").agg(F.count_distinct("publicado_em").alias("versions"))
    return current_occurrences(occurrences).join(versions, "id_acidente")


def latest_occurrence_version(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Upsert every publication into the current-occurrences table (newest wins) and return it."""
    table = materialize(latest_versions(read_occurrences(spark, source_dir)), silver_path(spark, "ocorrencias_atuais", root))
    return table.select("id_acidente", "id", "data_inversa", "mortos", "classificacao_acidente", "arquivo", "publicado_em", "versions")


def occurrence_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Column-level change log between consecutive distinct publications of each accident.

    Consecutive rows come from ``with_previous``, which sorts globally and
    so splits an accident with very many publications across tasks.  Only
    accidents with more than one row, a small part, take part in the sort.
    """
    occ = with_accident_id(read_occurrences(spark, source_dir))
    repeated = occ.groupBy("id_acidente").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("id_acidente")
    occ = occ.join(repeated, "id_acidente", "left_semi")
    compared = [c for c in OCCURRENCE_COLUMNS if c in occ.columns]
    distinct = occ.select("id_acidente", *compared, "arquivo", "publicado_em").distinct()
    order = [F.col("publicado_em").asc_nulls_first(), F.col("arquivo").asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in compared]]
    paired = with_previous(distinct, "id_acidente", order, compared, prefix="__prev_")
    changes = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"__prev_{c}").alias("old_value"),
                F.col(c).alias("new_value"),
                (~F.col(c).eqNullSafe(F.col(f"__prev_{c}"))).alias("changed"),
            )
            for c in compared
        ]
    )
    return (
        paired.where(F.col("has_previous"))
        .select("id_acidente", "publicado_em", F.explode(changes).alias("ch"))
        .where(F.col("ch.changed"))
        .select("id_acidente", "ch.column_name", "publicado_em", "ch.old_value", "ch.new_value")
    )


def clean_occurrences(occurrences: DataFrame) -> DataFrame:
    """Typed current occurrences: parsed date, checked time, trimmed codes, decimals and measures."""
    cur = current_occurrences(occurrences)
    return cur.select(
        "id_acidente",
        strict_date("data_inversa").alias("data_acidente"),
        F.when(is_hhmmss("horario"), F.col("horario")).alias("hora_acidente"),
        trimmed_upper("uf").alias("uf"),
        trimmed("br").alias("br"),
        trimmed("municipio").alias("municipio"),
        locale_decimal("km").alias("km"),
        locale_decimal("latitude").alias("latitude"),
        locale_decimal("longitude").alias("longitude"),
        *[lenient_int(m).alias(m) for m in MEASURES],
        "classificacao_acidente",
        "condicao_metereologica",
        "fase_dia",
        "publicado_em",
    )


def clean_current_occurrences(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Write the typed, cleaned current-occurrences table for analysts and return it."""
    return materialize(clean_occurrences(read_occurrences(spark, source_dir)), silver_path(spark, "ocorrencias_limpas", root))


def complete_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day from the first to the last accident date, with calendar attributes and accident counts."""
    occ = read_occurrences(spark, source_dir)
    dated = occ.select(strict_date("data_inversa").alias("d")).where(F.col("d").isNotNull())
    days = dated.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("data_acidente")
    )
    per_day = (
        current_occurrences(occ)
        .select(strict_date("data_inversa").alias("c_day"))
        .where(F.col("c_day").isNotNull())
        .groupBy("c_day")
        .agg(F.count(F.lit(1)).alias("accidents"))
    )
    d = F.col("data_acidente")
    joined = days.join(per_day, days["data_acidente"] == per_day["c_day"], "left")
    return joined.select(
        "data_acidente",
        weekday_name(d).alias("dia_semana"),
        *[col.alias(name) for name, col in calendar_attributes(d).items()],
        F.coalesce("accidents", F.lit(0)).cast("bigint").alias("accidents"),
    )


def extend_locations(details: DataFrame, cutoff: datetime) -> DataFrame:
    """Location dimension numbered on rows before ``cutoff``, extended with later-only locations.

    Earlier locations keep ids 1..M; locations first seen at or after the
    cutoff get M+1.. in attribute order.  Adds ``first_seen``.
    """
    before = checkpoint(dim_localizacao(details.where(F.col("publicado_em") < _cutoff_column(cutoff))))
    after = new_keys(before, details.select(*parsed_location()).distinct(), "id_localizacao", LOCATION_COLUMNS)
    return before.withColumn("first_seen", F.lit("before")).unionByName(after.withColumn("first_seen", F.lit("after")))


def dim_localizacao_incremental(
    spark: SparkSession, source_dir: str, root: str | None = None, cutoff: datetime = DEFAULT_CUTOFF
) -> DataFrame:
    """Extend the location dimension with later publications without renumbering existing locations."""
    return materialize(extend_locations(read_details(spark, source_dir), cutoff), silver_path(spark, "dim_localizacao", root))


def location_growth_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per publication month, road locations first seen that month and the running total.

    Shows how fast the location dimension grows with each month's
    publications, to plan its incremental extension.
    """
    details = read_details(spark, source_dir)
    first_seen = (
        details.select(*parsed_location(), "publicado_em")
        .groupBy(*LOCATION_COLUMNS)
        .agg(F.min("publicado_em").alias("first_pub"))
        .where(F.col("first_pub").isNotNull())
    )
    per_month = first_seen.groupBy(F.trunc(utc_date("first_pub"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_locations")
    )
    # One row per month: a short series, so the running sum needs no partitioning.
    running = F.sum("new_locations").over(Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0))
    return per_month.select("month", "new_locations", running.cast("bigint").alias("total_locations"))


def figures_by_known_month(occurrences: DataFrame) -> DataFrame:
    """Accidents and deaths per accident month as they were known at the end of each publication month.

    A revision takes an accident's old values out of their month and adds the
    new ones to theirs.  Running sums of these changes give the figures, so
    no accident is repeated for the months in which it didn't change.
    """
    month = lambda day: F.trunc(day, "month")
    rows = with_accident_id(occurrences).select(
        "id_acidente",
        *["publicado_em", "arquivo", "id"],
        month(utc_date("publicado_em")).alias("known_month"),
        month(strict_date("data_inversa")).alias("accident_month"),
        F.coalesce(lenient_int("mortos"), F.lit(0)).cast("long").alias("mortos"),
    )
    latest = [F.col(c).desc_nulls_last() for c in ("publicado_em", "arquivo", "id")]
    states = first_per_key(rows, ["id_acidente", "known_month"], latest)
    # One row per publication month of an accident, so no window holds more.
    before = F.lag(F.struct("accident_month", "mortos")).over(Window.partitionBy("id_acidente").orderBy("known_month"))
    added = F.struct("accident_month", F.lit(1).alias("accidents"), "mortos")
    taken = F.struct("before.accident_month", F.lit(-1).alias("accidents"), (-F.col("before.mortos")).alias("mortos"))
    changes = states.withColumn("before", before).select("known_month", F.explode(F.array(added, taken)).alias("change"))
    sums = [F.sum(f"change.{c}").alias(c) for c in ("accidents", "mortos")]
    monthly = checkpoint(
        changes.where("change.accident_month is not null").groupBy(F.col("change.accident_month").alias("accident_month"), "known_month").agg(*sums)
    )
    # From here on one row per pair of months.
    last = occurrences.agg(month(utc_date(F.max("publicado_em"))).alias("last"))
    first = monthly.groupBy("accident_month").agg(F.min("known_month").alias("first"))
    months = F.sequence("first", F.lit(last.first()["last"]).cast("date"), F.expr("interval 1 month"))
    grid = first.select("accident_month", F.explode(months).alias("known_month")).join(monthly, ["accident_month", "known_month"], "left")
    by_month = Window.partitionBy("accident_month").orderBy("known_month")
    running = by_month.rowsBetween(Window.unboundedPreceding, 0)
    known = grid.select(
        "accident_month", "known_month", *[F.coalesce(F.sum(c).over(running), F.lit(0)).alias(c) for c in ("accidents", "mortos")]
    )
    final = F.last("accidents").over(by_month.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return known.withColumn("accidents_share", F.col("accidents") / F.nullif(final, F.lit(0)))


def figures_as_known_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """How provisional fresh figures are: each accident month as known after each publication month."""
    return figures_by_known_month(read_occurrences(spark, source_dir))

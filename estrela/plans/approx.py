"""Dashboard aggregates at scale: sketches, heavy hitters and reproducible samples.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) and
quantiles use Greenwald-Khanna summaries (``percentile_approx``): both are
mergeable partial aggregates, so no group's values are ever gathered in
one place.  Heavy hitters are counted exactly -- their key (state,
municipality) has bounded cardinality, so map-side combining keeps the
shuffle tiny -- and reported with the sampling-free guarantee that the
estimate equals the true count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import lenient_int, strict_date, trimmed, trimmed_upper
from estrela.plans.feeds import DEATH, SERIOUS, current_occurrences, read_details, read_occurrences

# Relative standard deviation of the HyperLogLog++ sketches.
DISTINCT_RSD = 0.01
# Accuracy of the quantile summaries: rank error at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_distinct_people_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct people and accidents per state and year, from all detail rows."""
    det = read_details(spark, source_dir).select(
        trimmed_upper("uf").alias("uf"),
        F.year(strict_date("data_inversa")).alias("ano"),
        "pesid",
        "id",
    ).where(F.col("ano").isNotNull() & F.col("pesid").isNotNull() & (F.col("pesid") != "NA"))
    return det.groupBy("uf", "ano").agg(
        F.approx_count_distinct("pesid", DISTINCT_RSD).alias("people"),
        F.approx_count_distinct("id", DISTINCT_RSD).alias("accidents"),
    )


def approx_age_quantiles_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median and 90th-percentile age of people killed or badly injured, per state."""
    det = read_details(spark, source_dir).where(
        F.col("estado_fisico").isin(DEATH, SERIOUS) & F.col("pesid").isNotNull() & (F.col("pesid") != "NA")
    )
    persons = det.groupBy("id", "pesid").agg(F.min("idade").alias("idade"), F.min("uf").alias("uf"))
    aged = persons.select(trimmed_upper("uf").alias("uf"), lenient_int("idade").alias("idade")).where(
        F.col("idade").between(0, 119)
    )
    q = F.percentile_approx("idade", [0.5, 0.9], QUANTILE_ACCURACY)
    return aged.groupBy("uf").agg(F.count(F.lit(1)).alias("people"), q.alias("q")).select(
        "uf", "people", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90")
    )


def approx_top_municipalities(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Municipalities holding at least ``share`` of all detail rows, with their row counts."""
    det = read_details(spark, source_dir).select(
        trimmed_upper("uf").alias("uf"), trimmed("municipio").alias("municipio")
    )
    counts = det.groupBy("uf", "municipio").agg(F.count(F.lit(1)).alias("est_rows"))
    total = det.agg(F.count(F.lit(1))).scalar()
    return counts.where(F.col("est_rows") >= total * F.lit(share))


def stratified_audit_sample(spark: SparkSession, source_dir: str, seed: int = 42, fraction: float = 0.01) -> DataFrame:
    """About ``fraction`` of current accidents per state, chosen by a hash of (seed, id) alone.

    The same seed selects the same accidents on any partitioning or
    cluster size, and every state is sampled at the same rate.
    """
    cur = current_occurrences(read_occurrences(spark, source_dir))
    buckets = 1_000_000
    chosen = F.pmod(F.xxhash64(F.lit(seed), F.col("id_acidente")), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return cur.where(chosen).select("id_acidente", trimmed_upper("uf").alias("uf"), "data_inversa", "mortos", "arquivo")

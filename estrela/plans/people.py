"""Reports on the people and vehicles of the details feed.

All start from the details of each accident's latest publication.  A
person is a distinct (accident, ``pesid``) with ``pesid`` other than
``'NA'``; a vehicle is a distinct (accident, ``id_veiculo``) with an id
other than ``'NA'``.  When a person's or vehicle's rows disagree on a text
attribute, the smallest text wins, so every count is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import lenient_int, strict_date, trimmed_upper
from estrela.plans.feeds import DEATH, SERIOUS, latest_details, read_details
from estrela.session import checkpoint


def _valid_person() -> F.Column:
    return F.col("pesid").isNotNull() & (F.col("pesid") != "NA")


def _valid_vehicle() -> F.Column:
    return F.col("id_veiculo").isNotNull() & (F.col("id_veiculo") != "NA")


def details_once(spark: SparkSession, source_dir: str) -> DataFrame:
    """The person and vehicle columns of the latest details, kept for reports that use them several times."""
    columns = ["id_acidente", "pesid", "id_veiculo", "estado_fisico", "tipo_envolvido", "sexo", "idade", "uf", "fase_dia"]
    vehicle = ["tipo_veiculo", "ano_fabricacao_veiculo", "data_inversa"]
    return checkpoint(latest_details(read_details(spark, source_dir)).select(*columns, *vehicle))


def person_table(rows: DataFrame) -> DataFrame:
    """One row per person with its smallest state, role, sex, age text, state code and day phase."""
    return rows.where(_valid_person()).groupBy("id_acidente", "pesid").agg(
        F.min("estado_fisico").alias("estado_fisico"),
        F.min("tipo_envolvido").alias("tipo_envolvido"),
        F.min("sexo").alias("sexo"),
        F.min("idade").alias("idade"),
        F.min("uf").alias("uf"),
        F.min("fase_dia").alias("fase_dia"),
    )


def vehicle_table(rows: DataFrame) -> DataFrame:
    """One row per vehicle with its smallest kind, smallest manufacture-year text and accident year."""
    return rows.where(_valid_vehicle()).groupBy("id_acidente", "id_veiculo").agg(
        F.min("tipo_veiculo").alias("tipo_veiculo"),
        F.min("ano_fabricacao_veiculo").alias("ano_fabricacao_veiculo"),
        F.min(strict_date("data_inversa")).alias("data_acidente"),
    )


def occupants(rows: DataFrame, persons: DataFrame) -> DataFrame:
    """(accident, vehicle, person, state) for every person listed in a vehicle."""
    links = rows.where(_valid_person() & _valid_vehicle()).select("id_acidente", "id_veiculo", "pesid").distinct()
    return links.join(persons.select("id_acidente", "pesid", "estado_fisico"), ["id_acidente", "pesid"])


def vehicle_type_involvement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vehicle kind: vehicles, accidents, occupants, and occupants killed or badly injured."""
    rows = details_once(spark, source_dir)
    vehicles = vehicle_table(rows)
    persons = person_table(rows)
    per_kind = vehicles.groupBy("tipo_veiculo").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_distinct("id_acidente").alias("accidents")
    )
    riders = (
        occupants(rows, persons)
        .join(vehicles.select("id_acidente", "id_veiculo", "tipo_veiculo"), ["id_acidente", "id_veiculo"])
        .select("tipo_veiculo", "id_acidente", "pesid", "estado_fisico")
        .distinct()
    )
    per_kind_riders = riders.groupBy(F.col("tipo_veiculo").alias("r_tipo")).agg(
        F.count(F.lit(1)).alias("occupants"),
        F.count_if(F.col("estado_fisico") == DEATH).alias("obitos"),
        F.count_if(F.col("estado_fisico") == SERIOUS).alias("graves"),
    )
    joined = per_kind.join(per_kind_riders, per_kind["tipo_veiculo"].eqNullSafe(F.col("r_tipo")), "left")
    return joined.select(
        "tipo_veiculo",
        "vehicles",
        "accidents",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("occupants", "obitos", "graves")],
    )


def victims_by_age_band_sex(spark: SparkSession, source_dir: str) -> DataFrame:
    """People per ten-year age band, sex and physical outcome (ages outside 0..119 have no band)."""
    persons = person_table(latest_details(read_details(spark, source_dir)))
    idade = lenient_int("idade")
    band = F.when(idade.between(0, 119), (F.floor(idade / 10) * 10).cast("int"))
    return persons.groupBy(band.alias("age_band"), "sexo", "estado_fisico").agg(F.count(F.lit(1)).alias("persons"))


def pedestrian_casualties_by_phase(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pedestrians involved, killed and badly injured per state and day phase, with the death rate."""
    persons = person_table(latest_details(read_details(spark, source_dir))).where(
        F.col("tipo_envolvido") == "Pedestre"
    )
    return (
        persons.groupBy(trimmed_upper("uf").alias("uf"), "fase_dia")
        .agg(
            F.count(F.lit(1)).alias("pedestrians"),
            F.count_if(F.col("estado_fisico") == DEATH).alias("obitos"),
            F.count_if(F.col("estado_fisico") == SERIOUS).alias("graves"),
        )
        .withColumn("death_rate", F.col("obitos") / F.col("pedestrians"))
    )


def vehicle_age_at_accident(spark: SparkSession, source_dir: str, max_age: int = 60) -> DataFrame:
    """Vehicles per kind and five-year age band at the accident, with the share having a death aboard."""
    rows = details_once(spark, source_dir)
    vehicles = vehicle_table(rows)
    persons = person_table(rows)
    fatal = (
        occupants(rows, persons)
        .where(F.col("estado_fisico") == DEATH)
        .select("id_acidente", "id_veiculo")
        .distinct()
        .withColumn("fatal", F.lit(True))
    )
    built = lenient_int("ano_fabricacao_veiculo").cast("bigint")
    age = F.year("data_acidente").cast("bigint") - built
    band = F.when((built >= 1900) & age.between(0, max_age), (F.floor(age / 5) * 5).cast("int"))
    aged = vehicles.join(fatal, ["id_acidente", "id_veiculo"], "left").select(
        "tipo_veiculo", band.alias("age_band"), F.coalesce("fatal", F.lit(False)).alias("fatal")
    )
    return aged.groupBy("tipo_veiculo", "age_band").agg(
        F.count(F.lit(1)).alias("vehicles"), F.count_if("fatal").alias("fatal_vehicles")
    ).withColumn("fatal_share", F.col("fatal_vehicles") / F.col("vehicles"))

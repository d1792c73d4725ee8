"""Reports over the built star schema.

Each job opens the stored silver tables, which are built first if the landed
feeds have changed.  ``estrela.operators.star`` joins the fact only to the
dimensions a report names and aggregates it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators.star import Dimension, star_aggregate
from estrela.plans.warehouse import FACT, stored_warehouse


def star_dimensions(tables: dict[str, DataFrame]) -> dict[str, Dimension]:
    """The dimensions of the accident star, keyed by table name."""
    return {
        name: Dimension(tables[name], key)
        for name, key in [
            ("dim_localizacao", "id_localizacao"),
            ("dim_clima", "id_clima"),
            ("dim_calendario", "id_calendario"),
            ("dim_veiculos", "id_veiculo"),
            ("dim_envolvidos", "id_envolvido"),
        ]
        if name in tables
    }


def state_year_weather(tables: dict[str, DataFrame]) -> DataFrame:
    """Accidents, deaths and injuries per (uf, ano, condicao_metereologica).

    Facts with NULL keys keep NULL attributes and form their own groups, so
    the accidents column sums to the fact's row count.
    """
    return star_aggregate(
        tables[FACT],
        star_dimensions(tables),
        by=["uf", "ano", "condicao_metereologica"],
        measures=["mortos", "feridos", "feridos_graves"],
    )


def flagship_state_year_weather(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Accidents, deaths and injuries by state, year and weather."""
    return state_year_weather(stored_warehouse(spark, source_dir, root))


def star_query(
    spark: SparkSession,
    source_dir: str,
    by: Sequence[str] = ("uf", "ano", "sexo"),
    measures: Sequence[str] = ("mortos", "feridos_graves"),
    where: Column | None = None,
    root: str | None = None,
) -> DataFrame:
    """Aggregate chosen measures by chosen attributes.

    The default asks for deaths and serious injuries by state, year and
    the representative person's sex; ``where`` filters on attributes.
    """
    tables = stored_warehouse(spark, source_dir, root)
    return star_aggregate(tables[FACT], star_dimensions(tables), by=list(by), measures=list(measures), where=where)


def fact_deaths_by_representative_sex(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Deaths grouped by the sex of each fact's representative person.

    All deaths of an accident count under one person's sex, so this
    describes the star schema's representative, not the victims.
    """
    tables = stored_warehouse(spark, source_dir, root)
    return star_aggregate(tables[FACT], star_dimensions(tables), by=["sexo"], measures=["mortos"])


def preview_first_rows(spark: SparkSession, source_dir: str, root: str | None = None, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest accident ids, ascending: a checkable preview."""
    fact = stored_warehouse(spark, source_dir, root)[FACT]
    return (
        fact.orderBy(F.col("id_acidente").asc())
        .limit(n)
        .select("id_acidente", "id_localizacao", "id_veiculo", "id_clima", "id_envolvido", "id_calendario", "data_acidente", "mortos")
    )


def deaths_by_vehicle_kind_star(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Accidents, deaths and serious injuries per kind of each fact's representative vehicle.

    Set beside the per-vehicle counts of the details feed, it shows how far
    the one-vehicle-per-fact star schema shifts totals between kinds.
    """
    tables = stored_warehouse(spark, source_dir, root)
    return star_aggregate(tables[FACT], star_dimensions(tables), by=["tipo_veiculo"], measures=["mortos", "feridos_graves"])


def accidents_by_week_of_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Accidents and deaths per month and week of the month (weeks turn on Saturday), through the calendar."""
    tables = stored_warehouse(spark, source_dir, root)
    return star_aggregate(tables[FACT], star_dimensions(tables), by=["mes", "semana_do_mes"], measures=["mortos"])


# Foreign keys of the fact, in declaration order.
FACT_KEYS = ["id_localizacao", "id_veiculo", "id_clima", "id_envolvido", "id_calendario"]


def fact_key_coverage(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Per accident year, fact rows and the share of them carrying each dimension key.

    A warehouse-health view: falling coverage points at accidents without
    details, missing attributes or unparsable ids in a year's extracts.
    """
    fact = stored_warehouse(spark, source_dir, root)[FACT]
    return fact.groupBy(F.year("data_acidente").alias("ano")).agg(
        F.count(F.lit(1)).alias("rows"),
        *[(F.count(k) / F.count(F.lit(1))).alias(f"{k}_share") for k in FACT_KEYS],
    )

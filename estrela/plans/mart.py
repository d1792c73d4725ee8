"""A flat accident table for dashboards, made from the stored star schema alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estrela.operators.star import attach_dimension
from estrela.plans.feeds import LOCATION_COLUMNS, MEASURES, WEATHER_COLUMNS
from estrela.plans.star_reports import star_dimensions
from estrela.plans.warehouse import FACT, stored_warehouse
from estrela.session import layer_path
from estrela.sources.tables import materialize

MART = "mart_acidentes"

# Attributes taken from each dimension, in the mart's column order.
ATTRIBUTES = {
    "dim_calendario": ["dia_semana", "ano", "trimestre", "mes", "dia", "semana_do_mes", "semana_do_ano", "nome_do_mes"],
    "dim_localizacao": LOCATION_COLUMNS,
    "dim_clima": WEATHER_COLUMNS,
    "dim_envolvidos": ["tipo_envolvido", "estado_fisico", "idade", "sexo"],
    "dim_veiculos": ["tipo_veiculo", "marca", "ano_fabricacao_veiculo"],
}
ACCIDENT_COLUMNS = ["id_acidente", "data_acidente", "hora_acidente", "causa_acidente", "tipo_acidente", "classificacao_acidente"]
MART_COLUMNS = [*ACCIDENT_COLUMNS, *[c for columns in ATTRIBUTES.values() for c in columns], *MEASURES]


def accident_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per fact row with the attributes that its five keys point to.

    A NULL key, or one without a dimension row, leaves that dimension's
    columns NULL.  Person and vehicle describe the accident's one
    representative; the measures count the whole accident.
    """
    dimensions, rows = star_dimensions(tables), tables[FACT]
    # The widest attributes come last, so that no later join shuffles them again.
    for name, columns in sorted(ATTRIBUTES.items(), key=lambda item: len(item[1])):
        rows = attach_dimension(rows, dimensions[name], columns)
    return rows.select(*MART_COLUMNS)


def build_accident_mart(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the accident table for dashboards and return it."""
    return materialize(accident_mart(stored_warehouse(spark, source_dir, root)), layer_path(spark, "gold", MART, root))

"""The warehouse's declared model and the checks that hold the built tables to it.

The model declares each table's primary key, its required columns, text
lengths and decimal ranges, and five fact-to-dimension relationships, of
which person and vehicle are zero-or-one per fact.  Each job opens the
six stored silver tables and runs one family of checks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.operators.checks import (
    check_cardinality,
    check_declared_types,
    check_foreign_key,
    check_not_null,
    check_primary_key,
)
from estrela.plans.warehouse import FACT, FACT_COLUMNS, PRIMARY_KEYS, TABLES, stored_warehouse

# Required (NOT NULL) columns per table.
REQUIRED = {
    "dim_veiculos": ["id_veiculo"],
    "dim_envolvidos": ["id_envolvido"],
    "dim_localizacao": ["id_localizacao", "municipio", "uf"],
    "dim_clima": ["id_clima"],
    "dim_calendario": ["id_calendario", "data_acidente"],
    FACT: [c for c in FACT_COLUMNS if c not in ("causa_acidente", "tipo_acidente")],
}

# Declared text lengths, in characters.
TEXT_LIMITS = {
    "causa_acidente": 250, "tipo_acidente": 250, "classificacao_acidente": 250,
    "tipo_envolvido": 100, "estado_fisico": 100, "tipo_veiculo": 100, "marca": 100,
    "dia_semana": 100, "fase_dia": 100, "condicao_metereologica": 100, "municipio": 100,
    "sexo": 50, "br": 50, "tipo_pista": 50, "tracado_via": 50, "uso_solo": 50,
    "sentido_via": 50, "regional": 50, "delegacia": 50, "uop": 50,
    "uf": 2,
}

# Declared decimal (precision, scale).
DECIMAL_LIMITS = {"km": (10, 2), "latitude": (10, 8), "longitude": (10, 8)}

# Fact foreign key -> (dimension, dimension key).
RELATIONSHIPS = {
    "id_localizacao": ("dim_localizacao", "id_localizacao"),
    "id_veiculo": ("dim_veiculos", "id_veiculo"),
    "id_clima": ("dim_clima", "id_clima"),
    "id_envolvido": ("dim_envolvidos", "id_envolvido"),
    "id_calendario": ("dim_calendario", "id_calendario"),
}

# Keys the model allows in at most one fact row.
AT_MOST_ONE_FACT = ["id_envolvido", "id_veiculo"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_primary_key(tables[t], PRIMARY_KEYS[t], t) for t in TABLES])


def not_null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([check_not_null(tables[t], REQUIRED[t], t) for t in TABLES])


def declared_type_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = []
    for t in TABLES:
        texts = {c: n for c, n in TEXT_LIMITS.items() if c in tables[t].columns}
        decimals = {c: ps for c, ps in DECIMAL_LIMITS.items() if c in tables[t].columns}
        if texts or decimals:
            frames.append(check_declared_types(tables[t], t, texts, decimals))
    return _union(frames)


def foreign_key_orphans(tables: dict[str, DataFrame]) -> DataFrame:
    return _union(
        [
            check_foreign_key(tables[FACT], tables[dim], fk, dim_key, fk)
            for fk, (dim, dim_key) in RELATIONSHIPS.items()
        ]
    )


def cardinality_violations(tables: dict[str, DataFrame]) -> DataFrame:
    frames = [check_cardinality(tables[FACT], key, "id_acidente") for key in AT_MOST_ONE_FACT]
    return _union(frames).withColumnsRenamed({"first_row": "first_accident", "last_row": "last_accident"})


def check_primary_keys(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Repeated or NULL primary keys in the six built tables (empty when built correctly)."""
    return primary_key_violations(stored_warehouse(spark, source_dir, root))


def check_not_null_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """NULL counts of every required column of the six built tables."""
    return not_null_counts(stored_warehouse(spark, source_dir, root))


def check_declared_types_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Values of the built tables beyond the declared text lengths and decimal ranges."""
    return declared_type_violations(stored_warehouse(spark, source_dir, root))


def check_foreign_keys(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Fact keys that point to no dimension row, per relationship."""
    return foreign_key_orphans(stored_warehouse(spark, source_dir, root))


def check_cardinality_job(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Persons and vehicles that more than one fact row points to."""
    return cardinality_violations(stored_warehouse(spark, source_dir, root))



def model_check_summary(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """All five checks over one build: per check and table, the number of violations found.

    Primary keys count repeated or NULL keys; required columns count NULL
    values; declared types count values beyond their limits; foreign keys
    count orphan fact rows; cardinality counts persons and vehicles used
    by more than one fact.  A clean warehouse reports zeros throughout.
    """
    tables = stored_warehouse(spark, source_dir, root)
    parts = [
        check_summary(primary_key_violations(tables), "primary_key", F.col("table_name"), F.col("n")),
        check_summary(not_null_counts(tables), "not_null", F.col("table_name"), F.col("nulls")),
        check_summary(declared_type_violations(tables), "declared_type", F.col("table_name"), F.col("violations")),
        check_summary(foreign_key_orphans(tables), "foreign_key", F.lit(FACT), F.col("n")),
        check_summary(cardinality_violations(tables), "cardinality", F.lit(FACT), F.col("n")),
    ]
    expected = spark.createDataFrame(
        [(c, t) for c, ts in CHECKED_TABLES.items() for t in ts], "check_name string, table_name string"
    )
    found = _union(parts)
    return expected.join(found, ["check_name", "table_name"], "left").select(
        "check_name", "table_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations")
    )


# The tables each check covers, so clean checks still report a zero row.
CHECKED_TABLES = {
    "primary_key": TABLES,
    "not_null": TABLES,
    "declared_type": TABLES,
    "foreign_key": [FACT],
    "cardinality": [FACT],
}


def check_summary(violations: DataFrame, check_name: str, table: F.Column, amount: F.Column) -> DataFrame:
    """Total ``amount`` per table of one check's violation rows."""
    return violations.groupBy(table.alias("table_name")).agg(F.sum(amount).alias("violations")).select(
        F.lit(check_name).alias("check_name"), "table_name", "violations"
    )

"""Municipalities: one row each, whatever spellings the locations use."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import trimmed_upper
from estrela.operators.keys import assign_surrogate_key, lookup_key
from estrela.plans.warehouse import silver_path, stored_warehouse
from estrela.sources.tables import materialize

# Two characters that are the UTF-8 bytes of one accented letter, each read as a character of its own.
WRONGLY_DECODED = "[ÂÃ][\u0080-¿]"


def repaired_letters(text: str | Column) -> Column:
    """Undo wrongly decoded letters once: ``SÃ\u0083O`` becomes ``SÃO``, and stays that."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, f"(?<={WRONGLY_DECODED})|(?={WRONGLY_DECODED})")
    decoded = F.transform(parts, lambda p: F.when(p.rlike(f"^{WRONGLY_DECODED}$"), F.decode(F.encode(p, "ISO-8859-1"), "UTF-8")).otherwise(p))
    return F.array_join(decoded, "")


def municipalities(locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The municipality dimension, and which municipality each location belongs to.

    Names are compared after repairing letters, trimming spaces and
    upper-casing.  ``grafias`` counts the spellings, ``localizacoes`` the
    locations merged into a row.
    """
    names = {"uf": trimmed_upper("uf"), "municipio": trimmed_upper(repaired_letters("municipio"))}
    cleaned = locations.select("id_localizacao", F.struct("uf", "municipio").alias("written"), *[c.alias(n) for n, c in names.items()])
    distinct = cleaned.groupBy(*names).agg(
        F.count_distinct("written").alias("grafias"), F.count(F.lit(1)).alias("localizacoes")
    )
    numbered = assign_surrogate_key(distinct, list(names), "id_municipio")
    belongs = lookup_key(cleaned, numbered, list(names), "id_municipio").select("id_localizacao", "id_municipio")
    return numbered, belongs


def build_dim_municipios(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Store the municipality dimension and its mapping from ``dim_localizacao``; return the dimension."""
    numbered, belongs = municipalities(stored_warehouse(spark, source_dir, root)["dim_localizacao"])
    materialize(belongs, silver_path(spark, "localizacao_municipio", root))
    return materialize(numbered, silver_path(spark, "dim_municipios", root))

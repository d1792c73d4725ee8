"""Integrity checks that turn a declared model into queries over the data.

Each check returns the violations as a DataFrame (empty when the data
conforms) and never collects rows to the driver, so it runs at any scale.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(table: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that appear more than once, or are NULL: (table_name, key_value text, n)."""
    counts = table.groupBy(F.col(key).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    return counts.where((F.col("n") > 1) | F.col("k").isNull()).select(
        F.lit(table_name).alias("table_name"), F.col("k").cast("string").alias("key_value"), "n"
    )


def check_not_null(table: DataFrame, columns: Sequence[str], table_name: str) -> DataFrame:
    """NULL counts of required columns, zeros included: (table_name, column_name, nulls, row_count).

    One aggregate pass over the table, then the single result row is
    unpivoted to one row per column.
    """
    counts = table.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in columns],
    )
    long = counts.unpivot("__rows", list(columns), "column_name", "nulls")
    return long.select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("nulls").cast("bigint"),
        F.col("__rows").cast("bigint").alias("row_count"),
    )


def check_declared_types(
    table: DataFrame,
    table_name: str,
    text_limits: Mapping[str, int] | None = None,
    decimal_limits: Mapping[str, tuple[int, int]] | None = None,
) -> DataFrame:
    """Values breaking declared text lengths (characters) or DECIMAL(p, s) ranges, zeros included.

    A decimal breaks DECIMAL(p, s) when its absolute value is at least
    10^(p-s) or it has more than ``s`` decimals.  Returns
    (table_name, column_name, violations).
    """
    text_limits = {c: n for c, n in (text_limits or {}).items() if c in table.columns}
    decimal_limits = {c: ps for c, ps in (decimal_limits or {}).items() if c in table.columns}
    tests = {c: F.char_length(F.col(c)) > n for c, n in text_limits.items()}
    for c, (p, s) in decimal_limits.items():
        v = F.col(c)
        tests[c] = (F.abs(v) >= F.lit(10 ** (p - s))) | (v != F.round(v, s))
    if not tests:
        return table.sparkSession.createDataFrame([], "table_name string, column_name string, violations bigint")
    counts = table.agg(*[F.count_if(t).alias(c) for c, t in tests.items()])
    return counts.unpivot([], list(tests), "column_name", "violations").select(
        F.lit(table_name).alias("table_name"), "column_name", F.col("violations").cast("bigint")
    )


def check_foreign_key(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, relationship: str
) -> DataFrame:
    """Non-NULL fact keys with no dimension row: (relationship, key_value, n fact rows)."""
    orphans = fact.where(F.col(fact_key).isNotNull()).join(
        dim.select(F.col(dim_key).alias(fact_key)), fact_key, "left_anti"
    )
    return orphans.groupBy(F.col(fact_key).alias("key_value")).agg(F.count(F.lit(1)).alias("n")).select(
        F.lit(relationship).alias("relationship"), "key_value", "n"
    )


def check_cardinality(fact: DataFrame, key: str, row_id: str, max_rows: int = 1) -> DataFrame:
    """Non-NULL key values used by more than ``max_rows`` fact rows.

    Returns (key_name, key_value, n, first_<row>, last_<row>) with the
    smallest and largest ``row_id`` using the value.
    """
    used = fact.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key_value")).agg(
        F.count(F.lit(1)).alias("n"), F.min(row_id).alias("first_row"), F.max(row_id).alias("last_row")
    )
    return used.where(F.col("n") > max_rows).select(F.lit(key).alias("key_name"), "key_value", "n", "first_row", "last_row")

"""Star queries: additive fact measures by dimension attributes.

The dimensions a question names are joined to the fact rows, of which only
the needed columns are read, and one partial + final hash aggregate by the
attributes follows.  Location, vehicle and person keys are almost unique per
accident, so grouping by keys before the joins would not shrink the fact.
"""

from __future__ import annotations

import re

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Dimension:
    """A dimension table and the fact column that points to its key."""

    table: DataFrame
    key: str


def attach_dimension(rows: DataFrame, dim: Dimension, attributes: Sequence[str]) -> DataFrame:
    """Left-join ``attributes`` of ``dim`` to ``rows`` on the dimension key.

    Rows with a NULL or unknown key keep NULL attributes.  Spark decides by
    the dimension's stored size whether to broadcast it.
    """
    side = dim.table.select(F.col(dim.key).alias("__key"), *attributes)
    return rows.join(side, rows[dim.key] == side["__key"], "left").drop("__key")


def star_aggregate(
    fact: DataFrame,
    dimensions: Mapping[str, Dimension],
    by: Sequence[str],
    measures: Sequence[str],
    *,
    where: Column | None = None,
    count_name: str = "accidents",
) -> DataFrame:
    """Group fact rows by dimension attributes ``by``; count rows and sum ``measures``.

    ``dimensions`` maps a name to a dimension; only those whose attributes
    appear in ``by`` or in ``where`` are joined.  ``by`` may also name fact
    columns.  ``where`` filters on attributes after the join (it must not
    use measures).  Each sum is a bigint, 0 when every value is NULL; NULL
    attribute values form groups of their own.
    """
    needed = set(by)
    if where is not None:
        needed |= _referenced_names(fact, dimensions, where)
    joined_dims = {
        name: dim for name, dim in dimensions.items() if needed & (set(dim.table.columns) - {dim.key})
    }
    keys = [dim.key for dim in joined_dims.values()]
    fact_by = [c for c in by if c in fact.columns and c not in keys]
    fact_filter_cols = [c for c in needed if c in fact.columns and c not in keys and c not in fact_by]

    rows = fact.select(*keys, *fact_by, *fact_filter_cols, *[F.col(m).alias(f"__sum_{m}") for m in measures])
    for dim in joined_dims.values():
        attributes = [c for c in dim.table.columns if c in needed and c != dim.key and c not in rows.columns]
        rows = attach_dimension(rows, dim, attributes)
    if where is not None:
        rows = rows.where(where)
    return rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias(count_name),
        *[F.coalesce(F.sum(f"__sum_{m}"), F.lit(0)).cast("bigint").alias(m) for m in measures],
    )


def _referenced_names(fact: DataFrame, dimensions: Mapping[str, Dimension], where: Column) -> set[str]:
    """Column names of the fact or dimensions that appear in ``where``'s text."""
    words = set(re.findall(r"[A-Za-z_][A-Za-z0-9_]*", str(where)))
    names = set(fact.columns)
    for dim in dimensions.values():
        names |= set(dim.table.columns)
    return names & words

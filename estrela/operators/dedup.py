"""Keyed deduplication: one row per key, chosen by an explicit order.

Both operators are ranking windows filtered to the top rank.  Spark plans
them with a partial ``WindowGroupLimit`` before the shuffle, so each map
task sends at most the top rows of every key: a key holding a third of all
rows costs no more shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = Column | str


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def asc_last(*cols: ColumnLike) -> list[Column]:
    """Ascending, NULLs last: the tie-break order of the warehouse builders."""
    return [c.asc_nulls_last() for c in _cols(cols)]


def first_per_key(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of every key by ``order``; other rows are dropped.

    ``order`` must be a total order within a key for the result to be
    deterministic; every builder ends it with enough columns to be so.
    """
    rank_col = "__first_rank"
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def top_rank_rows(df: DataFrame, keys: Sequence[ColumnLike], order: Sequence[Column]) -> DataFrame:
    """Keep every row that ties for the first place of its key by ``order``.

    Used to keep all detail rows of an accident's latest publication.
    """
    rank_col = "__top_rank"
    w = Window.partitionBy(*_cols(keys)).orderBy(*order)
    return df.withColumn(rank_col, F.rank().over(w)).where(F.col(rank_col) == 1).drop(rank_col)


def rows_at_key_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Keep every row whose ``column`` equals the largest value of its key (all rows when it is NULL throughout).

    The per-key maximum is a partial + final aggregate (one small row per
    key and map task), joined back with a left semi join on the keys alone
    -- the aggregate is already partitioned by them -- while the value test
    stays a join condition.  A key holding a large share of the rows is
    split across tasks by adaptive skew-join handling instead of landing in
    one window partition.  Rows with a NULL key are dropped.
    """
    best = df.groupBy(*keys).agg(F.max(column).alias("__key_max"))
    at_max = (df[column] == best["__key_max"]) | (df[column].isNull() & best["__key_max"].isNull())
    cond = [df[k] == best[k] for k in keys] + [at_max]
    return df.join(best, cond, "left_semi")

"""Surrogate keys and key lookups.

``assign_surrogate_key`` numbers rows 1..N in a global order without
moving all rows into one task: the rows are range-partitioned and sorted,
each row records its partition and position, the result is checkpointed
(range boundaries are sampled and must be evaluated once), and a tiny
table of per-partition offsets -- one row per partition -- is broadcast
back.  ``lookup_key`` fetches a dimension key by (null-safe) equality.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.session import checkpoint

# monotonically_increasing_id keeps the partition index above bit 33.
_POSITION_BITS = 33
# Lookups by more attributes than this go by a digest of them.
WIDE = 4


def _order_columns(order: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]


def assign_surrogate_key(
    df: DataFrame,
    order: Sequence[Column | str],
    key_name: str,
    *,
    partitions: int | None = None,
    key_type: str = "int",
) -> DataFrame:
    """Add ``key_name`` numbering the rows 1..N by ``order`` (strings: ascending, NULLs first).

    Gives the same ids as ``row_number().over(Window.orderBy(order))``,
    which would run in a single task.  ``df`` must have no two rows equal in
    ``order``, as with a distinct attribute tuple.
    """
    cols = _order_columns(order)
    ordered = df.repartitionByRange(partitions, *cols) if partitions else df
    ordered = ordered.sortWithinPartitions(*cols) if partitions else df.orderBy(*cols)
    tagged = checkpoint(ordered.withColumn("__pos", F.monotonically_increasing_id()))

    part = F.shiftright(F.col("__pos"), _POSITION_BITS)
    with_part = tagged.withColumn("__part", part)
    # One row per partition: bounded by the partition count, not the data.
    counts = with_part.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "__part",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("__offset"),
    )
    in_part = F.col("__pos") - F.shiftleft(F.col("__part"), _POSITION_BITS)
    numbered = with_part.join(F.broadcast(offsets), "__part").withColumn(
        key_name, (F.col("__offset") + in_part + F.lit(1)).cast(key_type)
    )
    return numbered.select(key_name, *[c for c in df.columns])


def matches(left: DataFrame, right: DataFrame, on: Sequence[str]) -> Column:
    """Whether a row of ``left`` equals one of ``right`` in the ``on`` columns, NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in on])


def row_digest(df: DataFrame) -> Column:
    """SHA-256 of all columns of a row: equal for rows that are equal in every column, NULLs included.

    All values' lengths come first, so no two different rows give the same text.
    """
    texts = [F.unix_micros(c).cast("string") if kind == "timestamp" else F.col(c).cast("string") for c, kind in df.dtypes]
    lengths = F.array(*[F.octet_length(t) for t in texts]).cast("string")
    # Never NULL, and known to be: a join by it then has no filter that works out the digest a second time.
    return F.coalesce(F.unhex(F.sha2(F.concat_ws("", lengths, *texts), 256)), F.lit(b""))


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    key: str,
    *,
    null_safe: bool = True,
) -> DataFrame:
    """Left-join ``rows`` to ``dim`` on the ``on`` columns and add ``dim[key]``.

    Every row of ``rows`` is kept exactly once when ``dim`` is unique on
    ``on``.  With ``null_safe`` NULL matches NULL, so a row with a missing
    attribute still finds the dimension row that holds it; without it any
    NULL attribute gives a NULL key.  Spark broadcasts ``dim`` when its
    stored size is within ``spark.sql.autoBroadcastJoinThreshold``.  Many
    attributes meet by one digest, so that a large ``dim`` and its rows are
    shuffled and sorted by that instead of by all their texts.
    """
    if len(on) > WIDE and rows.select(*on).dtypes == dim.select(*on).dtypes:
        wanted = row_digest(rows.select(*on))
        if not null_safe:
            wanted = F.when(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in on]), wanted)
        known = dim.select(F.col(key).alias(f"__dim_{key}"), row_digest(dim.select(*on)).alias("__dim_digest"))
        joined = rows.withColumn("__digest", wanted).join(known, F.col("__digest") == F.col("__dim_digest"), "left")
        return joined.withColumnRenamed(f"__dim_{key}", key).drop("__digest", "__dim_digest")
    renamed = dim.select(F.col(key).alias(f"__dim_{key}"), *[F.col(c).alias(f"__dim_{c}") for c in on])
    terms = [
        rows[c].eqNullSafe(renamed[f"__dim_{c}"]) if null_safe else rows[c] == renamed[f"__dim_{c}"]
        for c in on
    ]
    joined = rows.join(renamed, reduce(lambda a, b: a & b, terms), "left")
    return joined.withColumnRenamed(f"__dim_{key}", key).drop(*[f"__dim_{c}" for c in on])

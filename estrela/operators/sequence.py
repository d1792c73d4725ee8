"""Previous-row values within a key, without gathering a key's rows in one task.

A ``lag`` window partitioned by the key puts every row of a key in one
task, so a key holding a large share of the rows becomes one long task.
``with_previous`` instead sorts globally by (key, order) with range
partitioning -- a hot key spreads over several partitions -- takes the
lag within (partition, key), and repairs the first row of each such
group from the last row of the preceding non-empty partition: a table of
one row per partition, broadcast.  The sorted, position-tagged rows are
checkpointed because range boundaries are sampled and must be evaluated
once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estrela.session import checkpoint

_POSITION_BITS = 33


def with_previous(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's values of ``columns`` within each ``key``, in ``order``.

    Each column ``c`` gets a companion ``prefix + c``; ``has_previous`` is
    false on a key's first row, whose previous values are NULL.  ``order``
    must be a total order within a key.
    """
    tagged = checkpoint(
        df.orderBy(F.col(key).asc_nulls_first(), *order).withColumn("__pos", F.monotonically_increasing_id())
    ).withColumn("__part", F.shiftright("__pos", _POSITION_BITS))

    w = Window.partitionBy("__part", key).orderBy("__pos")
    local = tagged.select(
        *df.columns,
        "__part",
        (F.row_number().over(w) == 1).alias("__first_here"),
        *[F.lag(c).over(w).alias(f"__lag_{c}") for c in columns],
    )

    # The last row of every non-empty partition (one row per partition), then
    # for each partition the tail of the partition before it.
    last_pos = tagged.groupBy(F.col("__part").alias("__p")).agg(F.max("__pos").alias("__last_pos"))
    tails = tagged.join(last_pos, tagged["__pos"] == last_pos["__last_pos"]).select(
        "__part", F.col(key).alias("__tail_key"), *[F.col(c).alias(f"__tail_{c}") for c in columns]
    )
    by_part = Window.orderBy("__part")
    before = tails.select(
        F.col("__part").alias("__b_part"),
        F.lag(F.lit(True)).over(by_part).alias("__has_tail"),
        F.lag("__tail_key").over(by_part).alias("__prev_key"),
        *[F.lag(f"__tail_{c}").over(by_part).alias(f"__prev_{c}") for c in columns],
    )
    joined = local.join(
        F.broadcast(before),
        local["__first_here"]
        & (local["__part"] == F.col("__b_part"))
        & F.col("__has_tail")
        & local[key].eqNullSafe(F.col("__prev_key")),
        "left",
    )
    continued = F.coalesce(F.col("__has_tail"), F.lit(False))
    return joined.select(
        *df.columns,
        (continued | ~F.col("__first_here")).alias("has_previous"),
        *[F.when(continued, F.col(f"__prev_{c}")).otherwise(F.col(f"__lag_{c}")).alias(f"{prefix}{c}") for c in columns],
    )

"""Previous-row values with a hot key split across partitions equal a plain lag window."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estrela.operators.sequence import with_previous


@pytest.mark.parametrize("partitions", [1, 5, 13])
def test_with_previous_equals_lag(spark, partitions):
    # Key 0 holds most rows, so it spans several range partitions.
    # NULL keys form a group of their own, sorted first.
    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 10 < 6, F.lit(0)).when(F.col("id") % 10 == 6, F.lit(None)).otherwise(F.col("id") % 23).alias("k"),
        F.col("id").alias("t"),
        (F.col("id") * 7 % 101).cast("string").alias("v"),
    )
    before = {c: spark.conf.get(c) for c in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ours = with_previous(df, "k", [F.col("t").asc()], ["v", "t"]).collect()
    finally:
        for c, v in before.items():
            spark.conf.set(c, v)
    w = Window.partitionBy("k").orderBy("t")
    plain = df.select("k", "t", "v", F.lag("v").over(w).alias("prev_v"), F.lag("t").over(w).alias("prev_t")).collect()
    want = {(r["k"], r["t"]): (r["prev_v"], r["prev_t"], r["prev_t"] is not None) for r in plain}
    got = {(r["k"], r["t"]): (r["prev_v"], r["prev_t"], r["has_previous"]) for r in ours}
    assert got == want


def test_rows_at_key_max_keeps_ties_and_all_null_groups(spark):
    from estrela.operators.dedup import rows_at_key_max

    # Made-up rows: key 1 ties at its maximum, key 2 has only NULL values, key 3 mixes NULL and a value.
    df = spark.createDataFrame(
        [(1, 5, "a"), (1, 5, "b"), (1, 3, "c"), (2, None, "d"), (2, None, "e"), (3, None, "f"), (3, 4, "g")],
        "k int, v int, tag string",
    )
    kept = sorted(r["tag"] for r in rows_at_key_max(df, ["k"], "v").collect())
    assert kept == ["a", "b", "d", "e", "g"]


def test_first_per_key_with_a_hot_key_matches_brute_force(spark):
    from estrela.operators.dedup import first_per_key

    # Key 0 holds about a third of the rows, spread over many input partitions.
    df = spark.range(0, 6000, numPartitions=12).select(
        F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id") % 50).alias("k"),
        ((F.col("id") * 7919) % 1000).alias("score"),
        F.col("id").alias("tag"),
    )
    got = {r["k"]: r["tag"] for r in first_per_key(df, ["k"], [F.col("score").desc(), F.col("tag").asc()]).collect()}
    best: dict = {}
    for r in df.collect():
        cand = (-r["score"], r["tag"])
        if r["k"] not in best or cand < best[r["k"]]:
            best[r["k"]] = cand
    assert got == {k: v[1] for k, v in best.items()}

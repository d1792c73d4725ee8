"""How soon accidents recur at a place: the latest earlier accident near each one.

"The latest earlier accident within a kilometre" is a maximum over a range of
positions.  Each highway's positions are numbered in order and grouped into a
tree: pairs, pairs of pairs, and so on.  A range of positions consists of few
such groups, so an accident asks only these for their latest time before its
own, instead of meeting all its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estrela.functions import locale_decimal, strict_date, trimmed, trimmed_upper
from estrela.plans.feeds import current_occurrences, read_occurrences
from estrela.session import checkpoint

#: Positions are counted in these parts of a kilometre, all that a parsed kilometre can hold.
PARTS = 100_000_000
HIGHWAY = ["uf", "br"]


def placed_accidents(occurrences: DataFrame) -> DataFrame:
    """(id_acidente, uf, br, place, at) of current accidents with readable time and place; ``at`` in seconds."""
    time = F.regexp_extract("horario", r"^(?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d)?$", 0)
    hour, minute, second = (F.coalesce(F.substring(time, at, 2).try_cast("int"), F.lit(0)) for at in (1, 4, 7))
    seconds = F.datediff(strict_date("data_inversa"), F.lit("1970-01-01")).cast("long") * 86400 + hour * 3600 + minute * 60 + second
    rows = current_occurrences(occurrences).select(
        "id_acidente",
        trimmed_upper("uf").alias("uf"),
        trimmed("br").alias("br"),
        (locale_decimal("km") * PARTS).cast("long").alias("place"),
        F.when(time != "", seconds).alias("at"),
    )
    return rows.where("uf <> '' and br <> '' and place is not null and at is not null")


def groups_of_range(first: Column, last: Column, levels: int) -> Column:
    """The (level, number) of the fewest groups that hold exactly the positions ``first`` to ``last``.

    Group ``n`` of level ``k`` holds the 2**k positions from n * 2**k on.
    """

    def at_level(k: Column) -> Column:
        size = F.pow(F.lit(2), k).cast("long")
        left, right = F.ceil(first / size), F.floor((last + 1) / size)
        odd_left, odd_right = left % 2 == 1, right % 2 == 1
        # A group that isn't the left half of a larger one in the range stands for itself, and likewise on the right.
        return F.array_compact(
            F.array(
                F.when(odd_left & (left < right), F.struct(k.alias("level"), left.alias("number"))),
                F.when(odd_right & (left + odd_left.cast("long") < right), F.struct(k.alias("level"), (right - 1).alias("number"))),
            )
        )

    return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), at_level))


def latest_before(asked: DataFrame, known: DataFrame, keys: list[str], span: int) -> DataFrame:
    """Add ``latest`` to ``asked`` (keys, at): the greatest ``at`` of ``known`` with equal keys that is smaller.

    Times are cut into spans, so a key with very many rows is spread over
    tasks; the latest time of earlier spans comes from one row per span.
    """
    rows = asked.withColumn("known_at", F.lit(None).cast("long")).unionByName(known.withColumn("known_at", F.col("at")), allowMissingColumns=True)
    rows = rows.withColumn("span", F.floor(F.col("at") / span))
    within = Window.partitionBy(*keys, "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, "span").agg(F.max("known_at").alias("span_latest"))
    earlier = Window.partitionBy(*keys).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("before", F.max("span_latest").over(earlier)).drop("span_latest")
    found = rows.withColumn("within", F.max("known_at").over(within)).where("known_at is null").join(spans, [*keys, "span"])
    return found.select(*asked.columns, F.coalesce("within", "before").alias("latest"))


def previous_nearby(accidents: DataFrame, reach: int = PARTS) -> DataFrame:
    """For each of ``placed_accidents`` the latest strictly earlier one on its highway at most ``reach`` away.

    Ties go to the nearer accident, then to the smaller id.
    """
    by_place = Window.partitionBy(*HIGHWAY).orderBy("place")
    places = accidents.select(*HIGHWAY, "place").distinct()
    places = checkpoint(
        places.select(
            *HIGHWAY,
            "place",
            (F.row_number().over(by_place) - 1).cast("long").alias("position"),
            F.count(F.lit(1)).over(by_place.rangeBetween(-reach, -1)).alias("below"),
            F.count(F.lit(1)).over(by_place.rangeBetween(1, reach)).alias("above"),
        )
    )
    widest = places.agg(F.coalesce(F.max(F.col("below") + F.col("above") + 1), F.lit(1))).first()[0]
    levels = widest.bit_length()

    moments = checkpoint(accidents.select(*HIGHWAY, "place", "at").distinct().join(places, [*HIGHWAY, "place"]))
    ranges = groups_of_range(F.col("position") - F.col("below"), F.col("position") + F.col("above"), levels)
    asked = moments.select(*HIGHWAY, "place", "at", F.explode(ranges).alias("group")).select(*HIGHWAY, "place", "at", "group.*")
    holding = F.transform(
        F.sequence(F.lit(0), F.lit(levels)),
        lambda k: F.struct(k.alias("level"), F.floor(F.col("position") / F.pow(F.lit(2), k)).alias("number")),
    )
    known = moments.select(*HIGHWAY, "at", F.explode(holding).alias("group")).select(*HIGHWAY, "at", "group.*").distinct()
    latest = latest_before(asked, known, [*HIGHWAY, "level", "number"], span=30 * 86400)
    latest = latest.groupBy(*HIGHWAY, "place", "at").agg(F.max("latest").alias("latest")).where("latest is not null")

    first = accidents.groupBy(*HIGHWAY, F.col("at").alias("latest"), F.col("place").alias("other_place")).agg(F.min("id_acidente").alias("other_id"))
    away = F.abs(F.col("place") - F.col("other_place"))
    nearest = (
        latest.join(first, [*HIGHWAY, "latest"])
        .where(away <= reach)
        .groupBy(*HIGHWAY, "place", "at", "latest")
        .agg(F.min(F.struct(away.alias("away"), "other_id")).alias("other"))
    )
    return accidents.join(nearest, [*HIGHWAY, "place", "at"], "left").select(
        "id_acidente",
        F.col("other.other_id").alias("previous_id"),
        ((F.col("at") - F.col("latest")) / 3600).alias("hours_between"),
        (F.col("other.away").cast("decimal(18,0)") / PARTS).cast("decimal(18,8)").alias("km_between"),
    )


def previous_accident_nearby(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every accident the last earlier one within a kilometre on the same highway of its state."""
    return previous_nearby(checkpoint(placed_accidents(read_occurrences(spark, source_dir))))

"""The accident fact kept current from new publications, with keys that last.

Each batch of publications, of either feed, updates stored tables:

* ``ocorrencias``: each accident's winning occurrence row and the publication
  times seen;
* ``representantes``: each accident's representative detail row with its
  dimension keys;
* ``dim_localizacao``, ``dim_clima``, ``dim_calendario``: surrogate keys, given
  out once per location, weather pair and date, in the order batches bring
  them.

Winners are the best rows under a fixed order, so any order of batches, and
any repeat, leads to the same tables; only the key numbers depend on it.
"""

from __future__ import annotations

import hashlib
from datetime import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import calendar_attributes
from estrela.operators.dedup import first_per_key
from estrela.operators.keys import assign_surrogate_key, lookup_key, matches
from estrela.plans.feeds import (
    LOCATION_COLUMNS,
    OCCURRENCE_COLUMNS,
    WEATHER_COLUMNS,
    read_details,
    read_occurrences,
    with_accident_id,
)
from estrela.plans.warehouse import detail_candidates, fact_rows, parsed_details, representative_order
from estrela.session import run_token, warehouse_root
from estrela.sources.batches import MERGE_EVERY, BatchedTables

# Attributes that identify a row of each surrogate-key dimension.
KEYED = {
    "dim_localizacao": ("id_localizacao", LOCATION_COLUMNS),
    "dim_clima": ("id_clima", WEATHER_COLUMNS),
    "dim_calendario": ("id_calendario", ["data_acidente"]),
}
VERSION_ORDER = ["publicado_em", "arquivo", "id"]
CARRIED = [c for c in OCCURRENCE_COLUMNS if c != "id"]


def occurrence_candidates(occurrences: DataFrame) -> DataFrame:
    """Publications as rows of the ``ocorrencias`` table, before merging."""
    rows = with_accident_id(occurrences)
    return rows.select("id_acidente", *VERSION_ORDER, *CARRIED, F.array("publicado_em").alias("publicacoes"))


def merge_occurrences(rows: DataFrame) -> DataFrame:
    """Per accident the row published last (ties: greatest file name, then id text) and all its publication times."""
    merged = rows.groupBy("id_acidente").agg(
        F.max(F.struct(*VERSION_ORDER, *CARRIED)).alias("best"),
        F.array_distinct(F.flatten(F.collect_set("publicacoes"))).alias("publicacoes"),
    )
    return merged.select("id_acidente", "best.*", "publicacoes")


def merge_representatives(rows: DataFrame) -> DataFrame:
    """Per accident the representative among the details of its latest publication."""
    return first_per_key(rows, ["id_acidente"], representative_order())


def merge_calendar(rows: DataFrame) -> DataFrame:
    """Per date its key and the smallest weekday text seen so far."""
    return rows.groupBy("id_calendario", "data_acidente").agg(F.min("dia_semana").alias("dia_semana"))


MERGES = {
    "ocorrencias": merge_occurrences,
    "representantes": merge_representatives,
    "dim_localizacao": lambda rows: rows,
    "dim_clima": lambda rows: rows,
    "dim_calendario": merge_calendar,
}


def publication_tables(
    spark: SparkSession, job: str, source: str, root: str | None = None, *, tables: list[str] = list(MERGES), merge_every: int = MERGE_EVERY
) -> BatchedTables:
    """The stored tables of ``job`` over ``source``; another source never continues them."""
    tag = hashlib.sha1(source.encode()).hexdigest()[:10]
    base = f"{(root or warehouse_root(spark)).rstrip('/')}/publications/{job}-{tag}"
    return BatchedTables(spark, base, {name: MERGES[name] for name in tables}, merge_every)


def new_keys(known: DataFrame | None, seen: DataFrame, key: str, attributes: list[str]) -> DataFrame:
    """The distinct rows of ``seen`` that ``known`` lacks, numbered after its greatest key."""
    last = 0
    if known is not None:
        seen = seen.join(known, matches(seen, known, attributes), "left_anti")
        last = known.agg(F.max(key)).first()[0] or 0
    return assign_surrogate_key(seen, attributes, key).withColumn(key, (F.col(key) + last).cast("int"))


def apply_publications(tables: BatchedTables, batch: str, occurrences: DataFrame, details: DataFrame | None = None) -> None:
    """Bring the stored tables up to date with one batch of publications; a batch applied before changes nothing."""
    if tables.applied(batch):
        return
    run = run_token()
    tables.add(run, "ocorrencias", merge_occurrences(occurrence_candidates(occurrences)))
    if details is not None:
        # Several steps below read these rows, so they are parsed once.
        parsed = parsed_details(details).persist(StorageLevel.DISK_ONLY)
        best = merge_representatives(detail_candidates(parsed))
        dates = parsed.where("data_acidente is not null")
        seen = {
            "dim_localizacao": parsed.select(*LOCATION_COLUMNS).distinct(),
            "dim_clima": parsed.select(*WEATHER_COLUMNS).distinct(),
            "dim_calendario": dates.groupBy("data_acidente").agg(F.min("dia_semana").alias("dia_semana")),
        }
        for name, (key, attributes) in KEYED.items():
            known = tables.read(name)
            added = new_keys(known, seen[name], key, attributes)
            if name == "dim_calendario" and known is not None:
                # Known dates may come with a smaller spelling of their weekday.
                again = seen[name].join(known.select(key, *attributes), attributes)
                added = added.unionByName(again.select(*added.columns))
            tables.add(run, name, added)
            best = lookup_key(best, tables.read(name, run), attributes, key)
        tables.add(run, "representantes", best)
        parsed.unpersist()
    tables.commit(run, batch)


def stored_fact(tables: BatchedTables) -> DataFrame:
    """The accident fact as of the last batch."""
    return fact_rows(tables.read("ocorrencias"), tables.read("representantes"))


def stored_calendar(tables: BatchedTables) -> DataFrame:
    """The calendar dimension as of the last batch, with its derived attributes."""
    rows = tables.read("dim_calendario").select("id_calendario", "data_acidente", "dia_semana")
    return rows.withColumns(calendar_attributes(F.col("data_acidente")))


def incremental_fact_refresh(spark: SparkSession, source_dir: str, root: str | None = None, cutoff: datetime | None = None) -> DataFrame:
    """Refresh the stored fact with the publications that came after the last run, and return it.

    A run reads only those, besides the stored tables.  With ``cutoff`` it
    leaves publications from that time on to a later run.  Publications of
    one moment must have landed together.
    """
    tables = publication_tables(spark, "refresh", source_dir, root)
    # Batches are named after their newest publication.
    last = tables.last_batch()
    fresh = F.lit(True) if last is None else F.col("publicado_em") > F.timestamp_micros(F.lit(int(last)))
    if cutoff is not None:
        fresh = fresh & (F.col("publicado_em") < F.timestamp_seconds(F.lit(int(cutoff.timestamp()))))
    occurrences, details = read_occurrences(spark, source_dir).where(fresh), read_details(spark, source_dir).where(fresh)
    newest = occurrences.select("publicado_em").unionByName(details.select("publicado_em")).agg(F.max(F.unix_micros("publicado_em"))).first()[0]
    if newest is not None:
        apply_publications(tables, str(newest), occurrences, details)
    return stored_fact(tables)

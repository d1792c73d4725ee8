"""The accident star schema: five dimensions and one fact.

Builders are pure DataFrame functions (feeds in, table out).  The jobs at
the bottom read the landed feeds from a folder, build, and replace the
silver tables under the warehouse root, returning each table read back
from storage.  Later jobs open the stored tables: ``stored_warehouse``
builds them only if the feeds have changed since.

Build order and plan shape
--------------------------
* Natural-key dimensions (vehicle, person): one ranking window per key,
  pre-limited before the shuffle (see ``estrela.operators.dedup``).
* Surrogate-key dimensions (location, weather, calendar): ``distinct`` (a
  partial + final hash aggregate) and a distributed 1..N numbering.
* The details' repeats per person, cause and kind are merged by a hash
  aggregate (``accident_details``), so that no sort holds every wide row.
  What is left is stored once per build: the surrogate-key dimensions and the
  fact all come from it instead of parsing the whole feed again.
* Fact: the merged details are collapsed to one representative row per accident
  *before* any lookup, so the three key lookups run at accident grain, not
  detail grain; then the representative is attached to the current
  occurrences by a left join on ``id_acidente``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import calendar_attributes, lenient_int, strict_date
from estrela.operators.dedup import asc_last, first_per_key
from estrela.operators.keys import assign_surrogate_key, lookup_key
from estrela.plans.feeds import (
    DECIMAL_LOCATION_COLUMNS,
    DETAILS,
    LOCATION_COLUMNS,
    MEASURES,
    OCCURRENCES,
    WEATHER_COLUMNS,
    current_occurrences,
    parsed_location,
    read_details,
    read_occurrences,
    with_accident_id,
)
from estrela.session import layer_path, run_token
from estrela.sources.tables import current_version, files_stamp, materialize, open_table, record_version

DIMENSIONS = ["dim_veiculos", "dim_envolvidos", "dim_localizacao", "dim_clima", "dim_calendario"]
# Those that the fact looks its keys up in by attributes.
LOOKUPS = ["dim_localizacao", "dim_clima", "dim_calendario"]
FACT = "fact_acidentes"
TABLES = [*DIMENSIONS, FACT]
# The merged details that a build's lookup dimensions and fact are made from.
ACCIDENT_DETAILS = "detalhes_acidentes"
# Where complete builds of the six tables are recorded.
BUILDS = "warehouse"

# Declared primary key of each table.
PRIMARY_KEYS = {
    "dim_veiculos": "id_veiculo",
    "dim_envolvidos": "id_envolvido",
    "dim_localizacao": "id_localizacao",
    "dim_clima": "id_clima",
    "dim_calendario": "id_calendario",
    "fact_acidentes": "id_acidente",
}

FACT_COLUMNS = [
    "id_acidente", "id_localizacao", "id_veiculo", "id_clima", "id_envolvido", "id_calendario",
    "data_acidente", "hora_acidente", "causa_acidente", "tipo_acidente", "classificacao_acidente",
    *MEASURES,
]


# --------------------------------------------------------------------------
# Dimensions
# --------------------------------------------------------------------------


def dim_veiculos(details: DataFrame) -> DataFrame:
    """One row per lenient-int vehicle id; the latest publication's attributes win.

    Ties by kind, make and parsed year of manufacture, ascending, NULLs
    last.  Kind and make are copied as text; ``'7'`` and ``'007'`` are one
    vehicle; ``'NA'`` ids are dropped.
    """
    rows = details.select(
        lenient_int("id_veiculo").alias("id_veiculo"),
        "tipo_veiculo",
        "marca",
        lenient_int("ano_fabricacao_veiculo").alias("ano_fabricacao_veiculo"),
        "publicado_em",
    ).where(F.col("id_veiculo").isNotNull())
    first = first_per_key(
        rows,
        ["id_veiculo"],
        [F.col("publicado_em").desc_nulls_last(), *asc_last("tipo_veiculo", "marca", "ano_fabricacao_veiculo")],
    )
    return first.select("id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo")


def person_states(details: DataFrame) -> DataFrame:
    """The parsed person attributes of every detail row with a readable person id, and when it was published."""
    return details.select(
        lenient_int("pesid").alias("id_envolvido"),
        "tipo_envolvido",
        "estado_fisico",
        lenient_int("idade").alias("idade"),
        "sexo",
        "publicado_em",
    ).where(F.col("id_envolvido").isNotNull())


def dim_envolvidos(details: DataFrame) -> DataFrame:
    """One row per lenient-int person id; the latest publication wins (so a revision to a death wins).

    Ties by role, state, parsed age and sex.  Age has no range check.
    """
    first = first_per_key(
        person_states(details),
        ["id_envolvido"],
        [F.col("publicado_em").desc_nulls_last(), *asc_last("tipo_envolvido", "estado_fisico", "idade", "sexo")],
    )
    return first.select("id_envolvido", "tipo_envolvido", "estado_fisico", "idade", "sexo")


def dim_localizacao(details: DataFrame) -> DataFrame:
    """Distinct 13-attribute locations after decimal parsing, numbered 1..N in attribute order.

    ``'10'`` and ``'10,0'`` are one location.  Rows with NULLs stay.
    """
    distinct = details.select(*known_location(details)).distinct()
    return assign_surrogate_key(distinct, LOCATION_COLUMNS, "id_localizacao")


def known_location(details: DataFrame) -> list[Column]:
    """The 13 location attributes, parsed unless ``details`` holds them parsed, as ``accident_details`` does."""
    is_text = dict(details.dtypes)[DECIMAL_LOCATION_COLUMNS[0]] == "string"
    return parsed_location() if is_text else [F.col(c) for c in LOCATION_COLUMNS]


def dim_clima(details: DataFrame) -> DataFrame:
    """Observed (day phase, weather) pairs, text exact, numbered 1..N; NULL pairs stay."""
    distinct = details.select(*WEATHER_COLUMNS).distinct()
    return assign_surrogate_key(distinct, WEATHER_COLUMNS, "id_clima")


def calendar_dates(details: DataFrame) -> DataFrame:
    """Each parsable accident date with the smallest non-NULL spelling of its weekday.

    Few texts differ, so they are made distinct before any is parsed or compared.
    """
    texts = details.select("data_inversa", "dia_semana").distinct()
    dated = texts.select(strict_date("data_inversa").alias("data_acidente"), "dia_semana").where(
        F.col("data_acidente").isNotNull()
    )
    return first_per_key(dated, ["data_acidente"], asc_last("dia_semana"))


def dim_calendario(details: DataFrame) -> DataFrame:
    """One row per parsable accident date, numbered 1..N by date, with calendar attributes.

    The weekday text is the smallest non-NULL spelling seen for the date.
    """
    numbered = assign_surrogate_key(calendar_dates(details), ["data_acidente"], "id_calendario")
    return numbered.select("id_calendario", "data_acidente", "dia_semana").withColumns(
        calendar_attributes(F.col("data_acidente"))
    )


# --------------------------------------------------------------------------
# Bridge and fact
# --------------------------------------------------------------------------


@dataclass(frozen=True)
class LookupDimensions:
    """The surrogate-key dimensions a fact build looks keys up in."""

    localizacao: DataFrame
    clima: DataFrame
    calendario: DataFrame


def representative_order() -> list[Column]:
    """The order in which an accident's representative detail row comes first."""
    ties = ["id_envolvido", "id_veiculo", "data_acidente", *WEATHER_COLUMNS, *LOCATION_COLUMNS]
    return [F.col("publicado_em").desc_nulls_last(), *asc_last(*ties)]


def parsed_details(details: DataFrame) -> DataFrame:
    """Every detail row with parsed ids, date and location, its weather and its weekday text."""
    return details.select(
        lenient_int("id").alias("id_acidente"),
        "publicado_em",
        lenient_int("pesid").alias("id_envolvido"),
        lenient_int("id_veiculo").alias("id_veiculo"),
        *parsed_circumstances(details),
        "dia_semana",
    )


def parsed_circumstances(details: DataFrame) -> list[Column]:
    """When, in what weather and where: the attributes of a detail row that keys are looked up by."""
    return [strict_date("data_inversa").alias("data_acidente"), *WEATHER_COLUMNS, *known_location(details)]


def detail_candidates(parsed: DataFrame) -> DataFrame:
    """The rows of ``parsed_details`` with a readable accident id, of which each accident gets one."""
    return parsed.where(F.col("id_acidente").isNotNull()).drop("dia_semana")


def accident_details(details: DataFrame) -> DataFrame:
    """The details feed without its repeats per person, cause and accident kind.

    One row per differing accident id, publication, date, weekday, weather
    and location, as text, with its first person id, then vehicle id
    (NULLs last), so each accident's representative is among them, and every
    date, weather and location of the feed.  Locations are parsed once the
    repeats are gone, for all tables that are built from these rows.  Both ids
    travel in one integer, and whether they are NULL in the group's key: a
    hash aggregate finds the first pair without sorting the rows.
    """
    person, vehicle = lenient_int("pesid"), lenient_int("id_veiculo")
    said = ["id", "publicado_em", "data_inversa", "dia_semana", *WEATHER_COLUMNS, *LOCATION_COLUMNS]
    rows = details.select(*said, person.alias("person"), vehicle.alias("vehicle"))
    known = [F.col(c).isNotNull().alias(f"has_{c}") for c in ("person", "vehicle")]
    low = F.coalesce("vehicle", F.lit(0)).cast("long") + F.lit(2**31)
    pair = F.shiftleft(F.coalesce("person", F.lit(0)).cast("long"), 32).bitwiseOR(low)
    first = rows.groupBy(*said, *known).agg(F.min(pair).alias("pair"))
    return first.select(
        *[c for c in said if c not in LOCATION_COLUMNS],
        *parsed_location(),
        F.when(F.col("has_person"), F.shiftright("pair", 32).cast("int")).alias("id_envolvido"),
        F.when(F.col("has_vehicle"), (F.col("pair").bitwiseAND(F.lit(2**32 - 1)) - F.lit(2**31)).cast("int")).alias("id_veiculo"),
    )


def representative_details(details: DataFrame) -> DataFrame:
    """One detail row per accident, with parsed ids, date, weather and location."""
    return representatives(accident_details(details))


def representatives(merged: DataFrame) -> DataFrame:
    """The representative row of each accident among its ``accident_details``.

    Among the rows of the accident's latest publication, the first by
    person id, vehicle id, date, day phase, weather and the 13 location
    columns, ascending, NULLs last.  All five keys come from this one row.
    """
    rows = merged.select(
        lenient_int("id").alias("id_acidente"), "publicado_em", "id_envolvido", "id_veiculo", *parsed_circumstances(merged)
    )
    known = rows.where(F.col("id_acidente").isNotNull())
    return first_per_key(known, ["id_acidente"], representative_order()).drop("publicado_em")


def accident_bridge(details: DataFrame, dims: LookupDimensions, *, null_safe: bool = True) -> DataFrame:
    """Representative row per accident with its five dimension keys."""
    return with_dimension_keys(representative_details(details), dims, null_safe=null_safe)


def with_dimension_keys(rep: DataFrame, dims: LookupDimensions, *, null_safe: bool = True) -> DataFrame:
    """The person and vehicle ids of ``representatives`` rows, and the three keys looked up for them."""
    rep = lookup_key(rep, dims.calendario, ["data_acidente"], "id_calendario", null_safe=null_safe)
    rep = lookup_key(rep, dims.clima, WEATHER_COLUMNS, "id_clima", null_safe=null_safe)
    rep = lookup_key(rep, dims.localizacao, LOCATION_COLUMNS, "id_localizacao", null_safe=null_safe)
    return rep.select("id_acidente", "id_envolvido", "id_veiculo", "id_calendario", "id_clima", "id_localizacao")


def fact_rows(current: DataFrame, bridge: DataFrame) -> DataFrame:
    """Facts of ``current`` occurrence rows, whose five keys come from ``bridge``."""
    facts = current.select(
        "id_acidente",
        strict_date("data_inversa").alias("data_acidente"),
        F.col("horario").alias("hora_acidente"),
        "causa_acidente",
        "tipo_acidente",
        "classificacao_acidente",
        *[lenient_int(m).alias(m) for m in MEASURES],
    )
    keys = bridge.select("id_acidente", "id_envolvido", "id_veiculo", "id_calendario", "id_clima", "id_localizacao")
    return facts.join(keys, "id_acidente", "left").select(*FACT_COLUMNS)


def fact_acidentes(
    occurrences: DataFrame, details: DataFrame, dims: LookupDimensions, *, null_safe: bool = True
) -> DataFrame:
    """One row per current occurrence with five keys and eight measures.

    Occurrences without details keep NULL keys; details without an
    occurrence are not in the fact.  Measures are lenient ints; the date
    parses as ``yyyy-MM-dd`` (else NULL); the time of day is copied.
    """
    return fact_rows(current_occurrences(occurrences), accident_bridge(details, dims, null_safe=null_safe))


# --------------------------------------------------------------------------
# Jobs: read feeds, build, replace silver tables
# --------------------------------------------------------------------------

BUILDERS = {
    "dim_veiculos": dim_veiculos,
    "dim_envolvidos": dim_envolvidos,
    "dim_localizacao": dim_localizacao,
    "dim_clima": dim_clima,
    "dim_calendario": dim_calendario,
}


def silver_path(spark: SparkSession, name: str, root: str | None = None) -> str:
    return layer_path(spark, "silver", name, root)


def write_dimension(spark: SparkSession, details: DataFrame, name: str, root: str | None = None) -> DataFrame:
    """Build dimension ``name`` from ``details``, store it as a new silver version and read that back."""
    return materialize(BUILDERS[name](details), silver_path(spark, name, root))


def write_accident_details(
    spark: SparkSession, details: DataFrame, root: str | None = None, *, run: str | None = None
) -> DataFrame:
    """Store the feed's ``accident_details``, from which lookup dimensions and fact are built."""
    return materialize(accident_details(details), silver_path(spark, ACCIDENT_DETAILS, root), run=run)


def write_lookups(spark: SparkSession, merged: DataFrame, root: str | None = None) -> dict[str, DataFrame]:
    """Build and store the three dimensions that the fact looks its keys up in."""
    return {name: write_dimension(spark, merged, name, root) for name in LOOKUPS}


def lookup_dimensions(tables: dict[str, DataFrame]) -> LookupDimensions:
    return LookupDimensions(*[tables[name] for name in LOOKUPS])


def write_fact_with_lookups(
    spark: SparkSession,
    occurrences: DataFrame,
    details: DataFrame,
    root: str | None = None,
    *,
    null_safe: bool = True,
    name: str = FACT,
) -> dict[str, DataFrame]:
    """Build the three lookup dimensions, then the fact; return these four tables as stored."""
    merged = write_accident_details(spark, details, root)
    tables = write_lookups(spark, merged, root)
    bridge = with_dimension_keys(representatives(merged), lookup_dimensions(tables), null_safe=null_safe)
    fact = fact_rows(current_occurrences(occurrences), bridge)
    return tables | {FACT: materialize(fact, silver_path(spark, name, root))}


def build_warehouse(
    spark: SparkSession, occurrences: DataFrame, details: DataFrame, root: str | None = None, *, source: str | None = None
) -> dict[str, DataFrame]:
    """Build all six tables in dependency order (dimensions, then the fact) and read them back.

    The build is recorded once all six are complete, with ``source``, which
    tells what it was made from: ``open_warehouse`` never mixes two builds.
    """
    run = run_token()
    merged = write_accident_details(spark, details, root, run=run)
    tables = {}
    for name in DIMENSIONS:
        rows = merged if name in LOOKUPS else details
        tables[name] = materialize(BUILDERS[name](rows), silver_path(spark, name, root), run=run)
    bridge = with_dimension_keys(representatives(merged), lookup_dimensions(tables))
    fact = fact_rows(current_occurrences(occurrences), bridge)
    tables[FACT] = materialize(fact, silver_path(spark, FACT, root), run=run)
    record_version(spark, silver_path(spark, BUILDS, root), run, source=source)
    return tables


def feeds_stamp(spark: SparkSession, source_dir: str) -> str:
    """A text that stays the same until a file of the two landed feeds changes."""
    return files_stamp(spark, *[f"{source_dir.rstrip('/')}/{feed}.parquet" for feed in (OCCURRENCES, DETAILS)])


def open_warehouse(spark: SparkSession, root: str | None = None, run: str | None = None) -> dict[str, DataFrame]:
    """The six tables of the last complete build, or of build ``run``, from storage alone."""
    if run is None:
        build = current_version(spark, silver_path(spark, BUILDS, root))
        if build is None:
            raise ValueError("no warehouse has been built under this root")
        run = build["run"]
    return {name: open_table(spark, silver_path(spark, name, root), run) for name in TABLES}


def build_all(spark: SparkSession, source_dir: str, root: str | None = None) -> dict[str, DataFrame]:
    """All six silver tables from the landed feeds."""
    stamp = feeds_stamp(spark, source_dir)
    return build_warehouse(spark, read_occurrences(spark, source_dir), read_details(spark, source_dir), root, source=stamp)


def stored_warehouse(spark: SparkSession, source_dir: str, root: str | None = None) -> dict[str, DataFrame]:
    """The six tables for the landed feeds: opened if the last build was made from the same files, else built."""
    build = current_version(spark, silver_path(spark, BUILDS, root))
    if build is not None and build["source"] == feeds_stamp(spark, source_dir):
        return open_warehouse(spark, root, build["run"])
    return build_all(spark, source_dir, root)


def build_dim_veiculos(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Vehicle dimension from the landed details feed, written to silver."""
    return write_dimension(spark, read_details(spark, source_dir), "dim_veiculos", root)


def build_dim_envolvidos(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Person dimension from the landed details feed, written to silver."""
    return write_dimension(spark, read_details(spark, source_dir), "dim_envolvidos", root)


def build_dim_localizacao(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Location dimension from the landed details feed, written to silver."""
    return write_dimension(spark, read_details(spark, source_dir), "dim_localizacao", root)


def build_dim_clima(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Weather dimension from the landed details feed, written to silver."""
    return write_dimension(spark, read_details(spark, source_dir), "dim_clima", root)


def build_dim_calendario(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Calendar dimension from the landed details feed, written to silver."""
    return write_dimension(spark, read_details(spark, source_dir), "dim_calendario", root)


def build_fact_acidentes(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Accident fact from both landed feeds, with its lookup dimensions built in the same run."""
    return write_fact_with_lookups(spark, read_occurrences(spark, source_dir), read_details(spark, source_dir), root)[FACT]


def build_accident_bridge(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Representative detail row per accident with its keys, looked up in freshly built dimensions."""
    merged = write_accident_details(spark, read_details(spark, source_dir), root)
    return with_dimension_keys(representatives(merged), lookup_dimensions(write_lookups(spark, merged, root)))


def fact_acidentes_strict_lookup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """The fact with plain-equality lookups: any NULL lookup attribute gives a NULL key.

    Written beside the regular fact as ``fact_acidentes_strict``, for
    comparing the two lookup rules.
    """
    fact = write_fact_with_lookups(
        spark,
        read_occurrences(spark, source_dir),
        read_details(spark, source_dir),
        root,
        null_safe=False,
        name="fact_acidentes_strict",
    )[FACT]
    return fact.select("id_acidente", "id_localizacao", "id_clima", "id_calendario", "id_veiculo", "id_envolvido", "mortos")

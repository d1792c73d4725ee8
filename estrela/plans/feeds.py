"""The two landed accident feeds and the rows every report starts from.

Column names are the data's own vocabulary (Portuguese).  Feeds are read
as text; parsing happens in the builders through ``estrela.functions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estrela.functions import lenient_int, locale_decimal, strict_date, trimmed_upper
from estrela.operators.dedup import first_per_key, top_rank_rows
from estrela.sources.tables import read_table

OCCURRENCES = "acidentes_ocorrencias"
DETAILS = "acidentes_pessoas"
ARCHIVES = "arquivos_zip"

# Columns of the occurrences feed, in file order (one row per accident).
OCCURRENCE_COLUMNS = [
    "id", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_acidente", "tipo_acidente", "classificacao_acidente", "fase_dia", "sentido_via",
    "condicao_metereologica", "tipo_pista", "tracado_via", "uso_solo", "pessoas", "mortos",
    "feridos_leves", "feridos_graves", "ilesos", "ignorados", "feridos", "veiculos",
    "latitude", "longitude", "regional", "delegacia", "uop",
]

# Columns of the details feed, in file order (one row per person, cause and kind).
DETAIL_COLUMNS = [
    "id", "pesid", "data_inversa", "dia_semana", "horario", "uf", "br", "km", "municipio",
    "causa_principal", "causa_acidente", "ordem_tipo_acidente", "tipo_acidente",
    "classificacao_acidente", "fase_dia", "sentido_via", "condicao_metereologica", "tipo_pista",
    "tracado_via", "uso_solo", "id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo",
    "tipo_envolvido", "estado_fisico", "idade", "sexo", "ilesos", "feridos_leves",
    "feridos_graves", "mortos", "latitude", "longitude", "regional", "delegacia", "uop",
]

# Columns added by the landing process to both feeds.
LANDING_COLUMNS = ["arquivo", "publicado_em"]

# The eight additive casualty measures of the fact, in output order.
MEASURES = ["pessoas", "veiculos", "ilesos", "feridos", "feridos_leves", "feridos_graves", "mortos", "ignorados"]

# The 13 attributes of a road location, in dimension order.
LOCATION_COLUMNS = [
    "municipio", "uf", "br", "tipo_pista", "km", "tracado_via", "uso_solo", "sentido_via",
    "regional", "delegacia", "uop", "latitude", "longitude",
]
DECIMAL_LOCATION_COLUMNS = ["km", "latitude", "longitude"]

WEATHER_COLUMNS = ["fase_dia", "condicao_metereologica"]

# Physical-state texts of the details feed.
DEATH = "Óbito"
SERIOUS = "Lesões Graves"
LIGHT = "Lesões Leves"
UNHURT = "Ileso"


def read_occurrences(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_feed(read_table(spark, source_dir, OCCURRENCES))


def read_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return conform_feed(read_table(spark, source_dir, DETAILS))


def conform_feed(df: DataFrame) -> DataFrame:
    """Add the landing columns as NULL when a feed lacks them.

    A feed without publication times counts every row as one publication;
    ties then fall to the builders' ordering rules.
    """
    missing = {}
    if "arquivo" not in df.columns:
        missing["arquivo"] = F.lit(None).cast("string")
    if "publicado_em" not in df.columns:
        missing["publicado_em"] = F.lit(None).cast("timestamp")
    return df.withColumns(missing) if missing else df


def parsed_location(prefix: str = "") -> list[Column]:
    """The 13 location attributes with km, latitude and longitude parsed."""
    return [
        (locale_decimal(F.col(prefix + c)) if c in DECIMAL_LOCATION_COLUMNS else F.col(prefix + c)).alias(c)
        for c in LOCATION_COLUMNS
    ]


def with_accident_id(df: DataFrame) -> DataFrame:
    """Add ``id_acidente`` (lenient int of ``id``) and drop rows where it is NULL."""
    return df.withColumn("id_acidente", lenient_int("id")).where(F.col("id_acidente").isNotNull())


def current_occurrences(occurrences: DataFrame) -> DataFrame:
    """One row per accident: its latest publication.

    Per lenient-int id the row with the greatest ``publicado_em`` wins, ties
    by greatest ``arquivo``, then greatest raw id text.  Reloaded copies
    and earlier revisions are dropped; rows with an unreadable id too.
    """
    return first_per_key(
        with_accident_id(occurrences),
        ["id_acidente"],
        [F.col("publicado_em").desc_nulls_last(), F.col("arquivo").desc_nulls_last(), F.col("id").desc_nulls_last()],
    )


def latest_details(details: DataFrame) -> DataFrame:
    """Detail rows of each accident's latest publication (lenient-int ids, NULL ids dropped)."""
    return top_rank_rows(with_accident_id(details), ["id_acidente"], [F.col("publicado_em").desc_nulls_last()])


def current_with_dates(occurrences: DataFrame) -> DataFrame:
    """Current occurrences with ``data_acidente`` parsed, dropping unparsable dates, and ``uf`` cleaned."""
    cur = current_occurrences(occurrences)
    return (
        cur.withColumns({"data_acidente": strict_date("data_inversa"), "uf": trimmed_upper("uf")})
        .where(F.col("data_acidente").isNotNull())
    )


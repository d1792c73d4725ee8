"""The version and increment jobs of ``estrela.plans.history`` and the gold row counts, in plain SQL (DuckDB)."""

from __future__ import annotations

from estrela.plans.feeds import OCCURRENCE_COLUMNS
from estrela.plans.reports_sql import CURRENT_OCCURRENCES_SQL, UF
from estrela.plans.warehouse_sql import (
    DIM_CALENDARIO_SQL,
    DIM_CLIMA_SQL,
    DIM_ENVOLVIDOS_SQL,
    DIM_LOCALIZACAO_SQL,
    DIM_VEICULOS_SQL,
    FACT_ACIDENTES_SQL,
    LOCATION,
    MEASURES,
)
from estrela.plans.warehouse_sql import lenient_int_sql as LI
from estrela.plans.warehouse_sql import locale_decimal_sql as LD
from estrela.plans.warehouse_sql import strict_date_sql as SD

LATEST_OCCURRENCE_VERSION_SQL = f"""
SELECT c.id_acidente, c.id, c.data_inversa, c.mortos, c.classificacao_acidente, c.arquivo, c.publicado_em, v.versions
FROM {CURRENT_OCCURRENCES_SQL} c
JOIN (SELECT {LI('id')} AS id_acidente, count(DISTINCT publicado_em) AS versions FROM acidentes_ocorrencias GROUP BY 1) v
  ON c.id_acidente = v.id_acidente
"""

_ORDER = ", ".join(["publicado_em ASC NULLS FIRST", "arquivo ASC NULLS FIRST", *[f"{c} ASC NULLS FIRST" for c in OCCURRENCE_COLUMNS]])

OCCURRENCE_REVISION_CHANGES_SQL = f"""
WITH d AS (SELECT DISTINCT {LI('id')} AS id_acidente, {", ".join(OCCURRENCE_COLUMNS)}, arquivo, publicado_em
           FROM acidentes_ocorrencias),
s AS (SELECT *, row_number() OVER (PARTITION BY id_acidente ORDER BY {_ORDER}) AS seq FROM d WHERE id_acidente IS NOT NULL),
p AS (SELECT a.id_acidente, a.publicado_em, {", ".join(f"a.{c} AS n_{c}, b.{c} AS o_{c}" for c in OCCURRENCE_COLUMNS)}
      FROM s a JOIN s b ON a.id_acidente = b.id_acidente AND b.seq = a.seq - 1)
{" UNION ALL ".join(f"SELECT id_acidente, '{c}' AS column_name, publicado_em, o_{c} AS old_value, n_{c} AS new_value FROM p WHERE n_{c} IS DISTINCT FROM o_{c}" for c in OCCURRENCE_COLUMNS)}
"""

CLEAN_CURRENT_OCCURRENCES_SQL = f"""
SELECT id_acidente, {SD('data_inversa')} AS data_acidente,
       CASE WHEN regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]') THEN horario END AS hora_acidente,
       {UF} AS uf, NULLIF(trim(br), '') AS br, NULLIF(trim(municipio), '') AS municipio,
       {LD('km')} AS km, {LD('latitude')} AS latitude, {LD('longitude')} AS longitude,
       {", ".join(f"{LI(m)} AS {m}" for m in MEASURES)},
       classificacao_acidente, condicao_metereologica, fase_dia, publicado_em
FROM {CURRENT_OCCURRENCES_SQL}
"""

COMPLETE_CALENDAR_SQL = f"""
WITH s AS (SELECT CAST(unnest(generate_series(min(d), max(d), INTERVAL 1 DAY)) AS DATE) AS data_acidente
           FROM (SELECT {SD('data_inversa')} AS d FROM acidentes_ocorrencias) WHERE d IS NOT NULL),
c AS (SELECT {SD('data_inversa')} AS d, count(*) AS n FROM {CURRENT_OCCURRENCES_SQL} GROUP BY 1)
SELECT data_acidente,
       (['domingo','segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado'])[dayofweek(data_acidente) + 1] AS dia_semana,
       CAST(year(data_acidente) AS INTEGER) AS ano, CAST(quarter(data_acidente) AS INTEGER) AS trimestre,
       CAST(month(data_acidente) AS INTEGER) AS mes, CAST(day(data_acidente) AS INTEGER) AS dia,
       CAST(floor((day(data_acidente) + dayofweek(date_trunc('month', data_acidente))) / 7) + 1 AS INTEGER) AS semana_do_mes,
       CAST(weekofyear(data_acidente) AS INTEGER) AS semana_do_ano,
       (['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'])[month(data_acidente)] AS nome_do_mes,
       CAST(coalesce(c.n, 0) AS BIGINT) AS accidents
FROM s LEFT JOIN c ON s.data_acidente = c.d
"""

_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in LOCATION)
_PARSED = ", ".join(f"{LD(c)} AS {c}" if c in ("km", "latitude", "longitude") else c for c in LOCATION)

DIM_LOCALIZACAO_INCREMENTAL_SQL = f"""
WITH b AS (SELECT DISTINCT {_PARSED} FROM acidentes_pessoas WHERE publicado_em < TIMESTAMPTZ '2024-01-01 00:00:00+00'),
a AS (SELECT DISTINCT {_PARSED} FROM acidentes_pessoas),
n AS (SELECT * FROM a EXCEPT SELECT * FROM b),
nb AS (SELECT CAST(row_number() OVER (ORDER BY {_NULLS_FIRST}) AS INTEGER) AS id_localizacao, *, 'before' AS first_seen FROM b),
nn AS (SELECT CAST(row_number() OVER (ORDER BY {_NULLS_FIRST}) + (SELECT count(*) FROM b) AS INTEGER) AS id_localizacao, *, 'after' AS first_seen FROM n)
SELECT * FROM nb
UNION ALL
SELECT * FROM nn
"""

_TABLE_SQL = {
    "dim_veiculos": DIM_VEICULOS_SQL,
    "dim_envolvidos": DIM_ENVOLVIDOS_SQL,
    "dim_localizacao": DIM_LOCALIZACAO_SQL,
    "dim_clima": DIM_CLIMA_SQL,
    "dim_calendario": DIM_CALENDARIO_SQL,
    "fact_acidentes": FACT_ACIDENTES_SQL,
}

PUBLISHED_ROW_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS row_count FROM ({sql})" for name, sql in _TABLE_SQL.items()
)

FACT_ROWS_BY_YEAR_SQL = f"""
SELECT CAST(year(data_acidente) AS INTEGER) AS ano, count(*) AS row_count, CAST(sum(mortos) AS BIGINT) AS mortos
FROM ({FACT_ACIDENTES_SQL}) GROUP BY 1
"""

STREAM_UPSERT_LATEST_OCCURRENCE_SQL = f"""
SELECT id_acidente, id, mortos, classificacao_acidente, arquivo, publicado_em, versions
FROM ({LATEST_OCCURRENCE_VERSION_SQL})
"""

STREAM_DAILY_COUNTS_BY_STATE_SQL = f"""
SELECT {UF} AS uf, {SD('data_inversa')} AS day, count(*) AS accidents, CAST(sum({LI('mortos')}) AS BIGINT) AS mortos
FROM {CURRENT_OCCURRENCES_SQL}
WHERE {SD('data_inversa')} IS NOT NULL
GROUP BY 1, 2
"""

LOCATION_GROWTH_BY_MONTH_SQL = f"""
WITH f AS (SELECT {_PARSED}, min(publicado_em) AS first_pub FROM acidentes_pessoas GROUP BY ALL),
m AS (SELECT CAST(date_trunc('month', CAST(timezone('UTC', first_pub) AS DATE)) AS DATE) AS month, count(*) AS new_locations
      FROM f WHERE first_pub IS NOT NULL GROUP BY 1)
SELECT month, new_locations, CAST(sum(new_locations) OVER (ORDER BY month) AS BIGINT) AS total_locations FROM m
"""

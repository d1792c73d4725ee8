"""The reports of ``estrela.plans.reports`` stated in plain SQL (DuckDB dialect).

Written independently of the DataFrame code, over views named after the
landed tables, so tests can compare both.  DuckDB numbers Sunday 0, so
weekdays add 1; percentiles use ``cume_dist`` to state "the smallest value
with at least p of the rows at or below it".
"""

from __future__ import annotations

from estrela.plans.warehouse_sql import lenient_int_sql as LI
from estrela.plans.warehouse_sql import locale_decimal_sql as LD
from estrela.plans.warehouse_sql import strict_date_sql as SD

# Current occurrences: latest publication per lenient-int id.
CURRENT_OCCURRENCES_SQL = f"""
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY id_acidente
       ORDER BY publicado_em DESC NULLS LAST, arquivo DESC NULLS LAST, id DESC NULLS LAST) AS rn
   FROM (SELECT *, {LI('id')} AS id_acidente FROM acidentes_ocorrencias)
   WHERE id_acidente IS NOT NULL)
 WHERE rn = 1)
"""

UF = "NULLIF(upper(trim(uf)), '')"

# Current occurrences with a parsable date and a cleaned state code.
_DATED = f"""
(SELECT * REPLACE ({UF} AS uf), {SD('data_inversa')} AS data_acidente, {LI('mortos')} AS m
 FROM {CURRENT_OCCURRENCES_SQL}
 WHERE {SD('data_inversa')} IS NOT NULL)
"""

# Detail rows of each accident's latest publication.
LATEST_DETAILS_SQL = f"""
(SELECT * EXCLUDE (rk) FROM (
   SELECT *, rank() OVER (PARTITION BY id_acidente ORDER BY publicado_em DESC NULLS LAST) AS rk
   FROM (SELECT *, {LI('id')} AS id_acidente FROM acidentes_pessoas)
   WHERE id_acidente IS NOT NULL)
 WHERE rk = 1)
"""

DEATHS_BY_STATE_YEAR_SQL = f"""
SELECT uf, CAST(year(data_acidente) AS INTEGER) AS ano, count(*) AS accidents,
       CAST(sum(m) AS BIGINT) AS mortos, count(*) FILTER (WHERE m > 0) AS fatal_accidents,
       100.0 * sum(m) / count(*) AS deaths_per_100
FROM {_DATED} GROUP BY 1, 2
"""

ACCIDENTS_BY_WEEKDAY_HOUR_SQL = f"""
SELECT CAST(dayofweek(data_acidente) + 1 AS INTEGER) AS weekday,
       CAST(substr(horario, 1, 2) AS INTEGER) AS hour,
       count(*) AS accidents, CAST(sum(m) AS BIGINT) AS mortos
FROM {_DATED}
WHERE regexp_matches(horario, '^([01][0-9]|2[0-3]):')
GROUP BY 1, 2
"""

SEVERITY_BY_WEATHER_PHASE_SQL = f"""
SELECT condicao_metereologica, fase_dia, classificacao_acidente, count(*) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY condicao_metereologica, fase_dia) AS share
FROM {CURRENT_OCCURRENCES_SQL} GROUP BY 1, 2, 3
"""

TOP_CAUSES_BY_DEATHS_SQL = f"""
WITH r AS (
  SELECT *, year({SD('data_inversa')}) AS ano FROM {LATEST_DETAILS_SQL} WHERE {SD('data_inversa')} IS NOT NULL
), d AS (
  SELECT id_acidente, ano, count(DISTINCT pesid) AS deaths FROM r
  WHERE estado_fisico = 'Óbito' AND pesid <> 'NA' GROUP BY 1, 2
), c AS (
  SELECT DISTINCT id_acidente, ano, causa_acidente FROM r
), g AS (
  SELECT c.ano, c.causa_acidente, count(*) AS accidents, coalesce(sum(d.deaths), 0) AS mortos
  FROM c LEFT JOIN d ON c.id_acidente = d.id_acidente AND c.ano = d.ano GROUP BY 1, 2
)
SELECT CAST(ano AS INTEGER) AS ano, CAST(rk AS INTEGER) AS rank, causa_acidente, accidents, CAST(mortos AS BIGINT) AS mortos
FROM (SELECT *, row_number() OVER (PARTITION BY ano ORDER BY mortos DESC, accidents DESC, causa_acidente ASC NULLS FIRST) AS rk FROM g)
WHERE rk <= 10
"""

_SEGMENTS = f"""
(SELECT {UF} AS uf, br, {LD('km')} AS km, {LI('mortos')} AS m, {LI('feridos_graves')} AS g
 FROM {CURRENT_OCCURRENCES_SQL})
"""

HIGHWAY_KM_SEGMENT_HOTSPOTS_SQL = f"""
WITH s AS (SELECT * FROM {_SEGMENTS} WHERE uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL),
g AS (SELECT uf, br, CAST(floor(km / 10) * 10 AS INTEGER) AS segment_start, count(*) AS accidents,
             CAST(sum(m) AS BIGINT) AS mortos, CAST(sum(g) AS BIGINT) AS feridos_graves
      FROM s GROUP BY 1, 2, 3)
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY mortos DESC NULLS LAST, accidents DESC, uf, br, segment_start) AS INTEGER) AS rank,
         uf, br, segment_start, accidents, mortos, feridos_graves FROM g)
WHERE rank <= 50
"""

DANGEROUS_STRETCHES_SQL = f"""
WITH s AS (SELECT * FROM {_SEGMENTS} WHERE uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL),
h AS (SELECT uf, br, CAST(floor(km) AS INTEGER) AS seg, count(*) AS accidents, sum(m) AS mortos
      FROM s GROUP BY 1, 2, 3 HAVING count(*) >= 5),
r AS (SELECT *, seg - row_number() OVER (PARTITION BY uf, br ORDER BY seg) AS run FROM h)
SELECT uf, br, CAST(min(seg) AS INTEGER) AS km_from, CAST(max(seg) + 1 AS INTEGER) AS km_to,
       CAST(sum(accidents) AS BIGINT) AS accidents, CAST(sum(mortos) AS BIGINT) AS mortos
FROM r GROUP BY uf, br, run
"""

MONTHLY_TREND_WITH_CHANGE_SQL = f"""
WITH p AS (SELECT date_trunc('month', data_acidente) AS month, count(*) AS accidents, sum(m) AS mortos
           FROM {_DATED} GROUP BY 1),
s AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM p),
f AS (SELECT s.month, coalesce(p.accidents, 0) AS accidents,
             CASE WHEN p.accidents IS NULL THEN 0 ELSE p.mortos END AS mortos
      FROM s LEFT JOIN p ON s.month = p.month)
SELECT month, CAST(accidents AS BIGINT) AS accidents, CAST(mortos AS BIGINT) AS mortos,
       CAST(accidents - lag(accidents) OVER (ORDER BY month) AS BIGINT) AS prev_month_change,
       CAST(accidents - (SELECT f2.accidents FROM f f2 WHERE f2.month = f.month - INTERVAL 12 MONTH) AS BIGINT) AS yoy_change
FROM f
"""

ROLLING_7DAY_ACCIDENTS_BY_STATE_SQL = f"""
WITH p AS (SELECT uf, data_acidente AS day, count(*) AS accidents FROM {_DATED} GROUP BY 1, 2),
s AS (SELECT uf, CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM p GROUP BY uf),
f AS (SELECT s.uf, s.day, coalesce(p.accidents, 0) AS accidents
      FROM s LEFT JOIN p ON s.uf IS NOT DISTINCT FROM p.uf AND s.day = p.day)
SELECT uf, day, CAST(accidents AS BIGINT) AS accidents,
       CAST((SELECT sum(f2.accidents) FROM f f2 WHERE f2.uf IS NOT DISTINCT FROM f.uf AND f2.day BETWEEN f.day - 6 AND f.day) AS BIGINT) AS total_7d,
       (SELECT sum(f2.accidents) FROM f f2 WHERE f2.uf IS NOT DISTINCT FROM f.uf AND f2.day BETWEEN f.day - 6 AND f.day) / 7.0 AS avg_7d
FROM f
"""

YEAR_OVER_YEAR_BY_STATE_SQL = f"""
WITH p AS (SELECT uf, CAST(year(data_acidente) AS INTEGER) AS ano, CAST(sum(m) AS BIGINT) AS mortos FROM {_DATED} GROUP BY 1, 2)
SELECT a.uf, a.ano, a.mortos, a.mortos - b.mortos AS change,
       CASE WHEN b.mortos <> 0 THEN (a.mortos - b.mortos) / b.mortos END AS pct_change,
       CAST(dense_rank() OVER (PARTITION BY a.ano ORDER BY a.mortos DESC NULLS LAST) AS INTEGER) AS rank
FROM p a LEFT JOIN p b ON a.uf IS NOT DISTINCT FROM b.uf AND b.ano = a.ano - 1
"""

DEATHS_ROLLUP_REGION_STATE_MUNICIPALITY_SQL = f"""
SELECT CASE grouping(regional, uf, municipio) WHEN 0 THEN 'municipio' WHEN 1 THEN 'uf' WHEN 3 THEN 'regional' ELSE 'total' END AS level,
       regional, uf, municipio, count(*) AS accidents, CAST(sum(m) AS BIGINT) AS mortos
FROM (SELECT regional, {UF} AS uf, municipio, {LI('mortos')} AS m FROM {CURRENT_OCCURRENCES_SQL})
GROUP BY ROLLUP (regional, uf, municipio)
"""

MONTH_BY_YEAR_PIVOT_SQL = f"""
SELECT CAST(year(data_acidente) AS INTEGER) AS ano,
       {", ".join(f"count(*) FILTER (WHERE month(data_acidente) = {m}) AS m{m:02d}" for m in range(1, 13))},
       count(*) AS total
FROM {_DATED} GROUP BY 1
"""

SHARE_OF_ACCIDENTS_BY_STATE_SQL = f"""
WITH p AS (SELECT {UF} AS uf, count(*) AS accidents, CAST(sum({LI('mortos')}) AS BIGINT) AS mortos
           FROM {CURRENT_OCCURRENCES_SQL} GROUP BY 1)
SELECT uf, accidents, mortos, accidents / sum(accidents) OVER () AS accident_share,
       CASE WHEN sum(mortos) OVER () <> 0 THEN mortos / sum(mortos) OVER () END AS death_share
FROM p
"""

MUNICIPALITY_RANK_WITHIN_STATE_SQL = f"""
WITH p AS (SELECT {UF} AS uf, NULLIF(trim(municipio), '') AS municipio, count(*) AS accidents,
                  CAST(sum({LI('mortos')}) AS BIGINT) AS mortos
           FROM {CURRENT_OCCURRENCES_SQL} GROUP BY 1, 2)
SELECT uf, CAST(rk AS INTEGER) AS rank, municipio, accidents, mortos FROM (
  SELECT *, row_number() OVER (PARTITION BY uf ORDER BY accidents DESC, mortos DESC NULLS LAST, municipio) AS rk
  FROM p WHERE uf IS NOT NULL AND municipio IS NOT NULL)
WHERE rk <= 5
"""

POLICE_UNIT_WORKLOAD_SQL = f"""
SELECT regional, delegacia, uop, count(*) AS accidents, count(*) FILTER (WHERE {LI('mortos')} > 0) AS fatal,
       count(*) / sum(count(*)) OVER (PARTITION BY regional, delegacia) AS station_share
FROM {CURRENT_OCCURRENCES_SQL} GROUP BY 1, 2, 3
"""

ROAD_LAYOUT_FATALITY_RATE_SQL = f"""
WITH c AS (SELECT id_acidente, tracado_via, {LI('mortos')} > 0 AS fatal FROM {CURRENT_OCCURRENCES_SQL}),
f AS (SELECT DISTINCT id_acidente, fatal, trim(unnest(string_split(tracado_via, ';'))) AS feature
      FROM c WHERE tracado_via IS NOT NULL
      UNION ALL
      SELECT id_acidente, fatal, NULL FROM c WHERE tracado_via IS NULL)
SELECT feature, count(*) AS accidents, count(*) FILTER (WHERE fatal) AS fatal,
       count(*) FILTER (WHERE fatal) / count(*) AS fatal_rate
FROM f WHERE feature IS NULL OR feature <> '' GROUP BY 1
"""

ACCIDENT_TYPE_SEQUENCES_SQL = f"""
WITH o AS (SELECT id_acidente, {LI('ordem_tipo_acidente')} AS ordem, min(tipo_acidente) AS kind
           FROM {LATEST_DETAILS_SQL} WHERE {LI('ordem_tipo_acidente')} IS NOT NULL GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY id_acidente ORDER BY ordem) AS pos FROM o),
p AS (SELECT id_acidente, max(kind) FILTER (WHERE pos = 1) AS first_type, max(kind) FILTER (WHERE pos = 2) AS second_type
      FROM r GROUP BY 1)
SELECT first_type, second_type, count(*) AS accidents FROM p GROUP BY 1, 2
"""

_FIRST_PUBLICATION = f"""
(SELECT id_acidente, {SD('data_inversa')} AS data_acidente, publicado_em AS first_pub, {UF} AS uf,
        CAST(CAST(timezone('UTC', publicado_em) AS DATE) - {SD('data_inversa')} AS INTEGER) AS lag_days
 FROM (SELECT *, row_number() OVER (PARTITION BY id_acidente ORDER BY publicado_em ASC NULLS LAST, data_inversa DESC NULLS LAST) AS rn
       FROM (SELECT *, {LI('id')} AS id_acidente FROM acidentes_ocorrencias) WHERE id_acidente IS NOT NULL)
 WHERE rn = 1 AND {SD('data_inversa')} IS NOT NULL)
"""

TIME_TO_PUBLICATION_SQL = f"""
WITH f AS (SELECT *, CAST(year(data_acidente) AS INTEGER) AS ano,
                  cume_dist() OVER (PARTITION BY year(data_acidente) ORDER BY lag_days) AS cd
           FROM {_FIRST_PUBLICATION})
SELECT ano, count(*) AS accidents,
       CAST(min(lag_days) FILTER (WHERE cd >= 0.5) AS INTEGER) AS median_lag,
       CAST(min(lag_days) FILTER (WHERE cd >= 0.9) AS INTEGER) AS p90_lag,
       count(*) FILTER (WHERE lag_days > 90) / count(*) AS late_share
FROM f GROUP BY 1
"""

LATE_ARRIVING_ACCIDENTS_SQL = f"""
SELECT id_acidente, data_acidente, first_pub, lag_days, uf FROM {_FIRST_PUBLICATION} WHERE lag_days > 90
"""

"""The data-quality jobs of ``estrela.plans.quality`` stated in plain SQL (DuckDB dialect)."""

from __future__ import annotations

from estrela.plans.feeds import DETAIL_COLUMNS, LANDING_COLUMNS, OCCURRENCE_COLUMNS
from estrela.plans.reports_sql import CURRENT_OCCURRENCES_SQL, LATEST_DETAILS_SQL, UF
from estrela.plans.warehouse_sql import lenient_int_sql as LI
from estrela.plans.warehouse_sql import locale_decimal_sql as LD
from estrela.plans.warehouse_sql import strict_date_sql as SD

MEASURES = ["pessoas", "veiculos", "ilesos", "feridos", "feridos_leves", "feridos_graves", "mortos", "ignorados"]


def _digits(c: str) -> str:
    return f"coalesce(regexp_full_match({c}, '[0-9]+'), false)"


_DATE_OK = "coalesce(regexp_full_match(data_inversa, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND data_inversa NOT LIKE '0000%' AND TRY_CAST(data_inversa AS DATE) IS NOT NULL, false)"
_TIME_OK = "coalesce(regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]'), false)"

QUARANTINE_INVALID_OCCURRENCES_SQL = f"""
SELECT id, arquivo, publicado_em, reasons FROM (
  SELECT id, arquivo, publicado_em,
         list_filter([CASE WHEN NOT {_digits('id')} THEN 'id_bad' END,
                      CASE WHEN NOT {_DATE_OK} THEN 'date_bad' END,
                      CASE WHEN NOT {_TIME_OK} THEN 'time_bad' END,
                      CASE WHEN NOT ({" AND ".join(_digits(m) for m in MEASURES)}) THEN 'measure_bad' END],
                     lambda x: x IS NOT NULL) AS reasons
  FROM acidentes_ocorrencias)
WHERE len(reasons) > 0
"""

PARSE_DATES_STRICT_SQL = f"""
SELECT id, arquivo, data_inversa, horario, {_DATE_OK} AS data_ok, {_TIME_OK} AS horario_ok,
       CASE WHEN {_DATE_OK} THEN TRY_CAST(data_inversa AS DATE) END AS parsed_date
FROM acidentes_ocorrencias
WHERE NOT ({_DATE_OK} AND {_TIME_OK})
"""

_OCC_MEASURES = f"""
(SELECT id_acidente, classificacao_acidente, {", ".join(f"CAST({LI(m)} AS BIGINT) AS {m}" for m in MEASURES)}
 FROM {CURRENT_OCCURRENCES_SQL})
"""

MEASURE_CONSISTENCY_CHECK_SQL = f"""
WITH c AS (SELECT *,
    ilesos + feridos + mortos + ignorados AS people,
    feridos_leves + feridos_graves AS injured,
    CASE WHEN mortos > 0 THEN 'Com Vítimas Fatais' WHEN mortos IS NULL THEN NULL
         WHEN feridos > 0 THEN 'Com Vítimas Feridas' WHEN feridos IS NULL THEN NULL
         ELSE 'Sem Vítimas' END AS expected
  FROM {_OCC_MEASURES})
SELECT id_acidente, 'people' AS rule, CAST(pessoas AS VARCHAR) AS left_side, CAST(people AS VARCHAR) AS right_side
FROM c WHERE NOT coalesce(pessoas = people, false)
UNION ALL
SELECT id_acidente, 'injured', CAST(feridos AS VARCHAR), CAST(injured AS VARCHAR)
FROM c WHERE NOT coalesce(feridos = injured, false)
UNION ALL
SELECT id_acidente, 'class', classificacao_acidente, expected
FROM c WHERE NOT coalesce(classificacao_acidente = expected, false)
"""

COORDINATES_OUTSIDE_COUNTRY_SQL = f"""
SELECT * FROM (
  SELECT latitude AS latitude_raw, longitude AS longitude_raw, {LD('latitude')} AS latitude, {LD('longitude')} AS longitude,
         count(*) AS rows
  FROM acidentes_pessoas WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY 1, 2)
WHERE NOT coalesce(latitude BETWEEN -34 AND 6 AND longitude BETWEEN -74 AND -33, false)
"""

CASUALTY_RECONCILIATION_SQL = f"""
WITH o AS (SELECT id_acidente, CAST(mortos AS INTEGER) AS occ_mortos, CAST(feridos_leves AS INTEGER) AS occ_leves,
                  CAST(feridos_graves AS INTEGER) AS occ_graves, CAST(ilesos AS INTEGER) AS occ_ilesos FROM {_OCC_MEASURES}),
r AS (SELECT * FROM {LATEST_DETAILS_SQL}),
p AS (SELECT id_acidente, pesid, min(estado_fisico) AS estado FROM r WHERE pesid <> 'NA' GROUP BY 1, 2),
d AS (SELECT ids.id_acidente,
             count(p.pesid) FILTER (WHERE p.estado = 'Óbito') AS det_obitos,
             count(p.pesid) FILTER (WHERE p.estado = 'Lesões Leves') AS det_leves,
             count(p.pesid) FILTER (WHERE p.estado = 'Lesões Graves') AS det_graves,
             count(p.pesid) FILTER (WHERE p.estado = 'Ileso') AS det_ilesos
      FROM (SELECT DISTINCT id_acidente FROM r) ids LEFT JOIN p ON ids.id_acidente = p.id_acidente
      GROUP BY 1)
SELECT o.id_acidente, occ_mortos, det_obitos, occ_leves, det_leves, occ_graves, det_graves, occ_ilesos, det_ilesos
FROM o JOIN d ON o.id_acidente = d.id_acidente
WHERE occ_mortos IS DISTINCT FROM det_obitos OR occ_leves IS DISTINCT FROM det_leves
   OR occ_graves IS DISTINCT FROM det_graves OR occ_ilesos IS DISTINCT FROM det_ilesos
"""

PARSE_LOCALE_DECIMALS_SQL = f"""
SELECT column_name, raw, {LD('raw')} AS value FROM (
  SELECT DISTINCT column_name, raw FROM (
    {" UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS raw FROM {t}" for t in ("acidentes_ocorrencias", "acidentes_pessoas") for c in ("km", "latitude", "longitude"))})
  WHERE raw IS NOT NULL)
"""

PARSE_LENIENT_IDS_SQL = f"""
WITH t AS (
  SELECT DISTINCT column_name, raw FROM (
    SELECT 'ocorrencias.id' AS column_name, id AS raw FROM acidentes_ocorrencias
    UNION ALL SELECT 'pessoas.id', id FROM acidentes_pessoas
    UNION ALL SELECT 'pesid', pesid FROM acidentes_pessoas
    UNION ALL SELECT 'id_veiculo', id_veiculo FROM acidentes_pessoas)
  WHERE raw IS NOT NULL),
v AS (SELECT column_name, raw, {LI('raw')} AS value FROM t)
SELECT column_name, raw, value,
       CASE WHEN value IS NOT NULL THEN count(*) OVER (PARTITION BY column_name, value) END AS shared
FROM v
"""

ORPHAN_DETAILS_SQL = f"""
WITH d AS (SELECT *, {LI('id')} AS id_acidente FROM acidentes_pessoas),
o AS (SELECT DISTINCT {LI('id')} AS id_acidente FROM acidentes_ocorrencias)
SELECT id_acidente, count(*) AS detail_rows, count(DISTINCT pesid) FILTER (WHERE pesid <> 'NA') AS persons,
       min(data_inversa) AS first_date
FROM d WHERE id_acidente IS NOT NULL AND id_acidente NOT IN (SELECT id_acidente FROM o WHERE id_acidente IS NOT NULL)
GROUP BY 1
"""

OCCURRENCES_WITHOUT_DETAILS_SQL = f"""
WITH d AS (SELECT DISTINCT {LI('id')} AS id_acidente FROM acidentes_pessoas),
o AS (SELECT *, {LI('id')} AS id_acidente FROM acidentes_ocorrencias),
l AS (SELECT * FROM o WHERE id_acidente IS NOT NULL AND id_acidente NOT IN (SELECT id_acidente FROM d WHERE id_acidente IS NOT NULL)),
c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id_acidente ORDER BY publicado_em DESC NULLS LAST, arquivo DESC NULLS LAST, id DESC NULLS LAST) AS rn FROM l) WHERE rn = 1),
p AS (SELECT id_acidente, count(DISTINCT publicado_em) AS publications FROM l GROUP BY 1)
SELECT c.id_acidente, c.uf, {LI('c.mortos')} AS mortos, p.publications FROM c JOIN p ON c.id_acidente = p.id_acidente
"""

WEEKDAY_TEXT_CONFLICTS_SQL = f"""
WITH r AS (
  SELECT {SD('data_inversa')} AS data_acidente, dia_semana FROM acidentes_pessoas
  UNION ALL SELECT {SD('data_inversa')}, dia_semana FROM acidentes_ocorrencias),
p AS (SELECT data_acidente, dia_semana, count(*) AS rows FROM r WHERE data_acidente IS NOT NULL GROUP BY 1, 2),
e AS (SELECT *, count(dia_semana) OVER (PARTITION BY data_acidente) AS spellings,
             (['domingo','segunda-feira','terça-feira','quarta-feira','quinta-feira','sexta-feira','sábado'])[dayofweek(data_acidente) + 1] AS expected
      FROM p)
SELECT data_acidente, dia_semana, rows, coalesce(lower(dia_semana) = expected, false) AS matches_lower
FROM e WHERE spellings > 1 OR dia_semana IS DISTINCT FROM expected
"""

SUSPECTED_DUPLICATE_ACCIDENTS_SQL = f"""
SELECT data_inversa, horario, uf, br, km, list_sort(list(id_acidente)) AS ids, count(*) AS n FROM (
  SELECT id_acidente, data_inversa, horario, {UF} AS uf, br, {LD('km')} AS km FROM {CURRENT_OCCURRENCES_SQL})
WHERE data_inversa IS NOT NULL AND horario IS NOT NULL AND uf IS NOT NULL AND br IS NOT NULL AND km IS NOT NULL
GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2
"""

_COLUMNS = {
    "acidentes_ocorrencias": [*OCCURRENCE_COLUMNS, *LANDING_COLUMNS],
    "acidentes_pessoas": [*DETAIL_COLUMNS, *LANDING_COLUMNS],
}

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"""
SELECT '{t}' AS table_name, arquivo, CAST(sum(n - 1) AS BIGINT) AS repeated_rows, count(*) AS distinct_repeated
FROM (SELECT arquivo, count(*) AS n FROM {t} GROUP BY {", ".join(cols)} HAVING count(*) > 1) GROUP BY 1, 2
"""
    for t, cols in _COLUMNS.items()
)


def _profile_one(table: str, c: str) -> str:
    text = c != "publicado_em"
    v = f"CAST({c} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls,
       count(*) FILTER (WHERE {v} = 'NA') AS na_texts, count(*) FILTER (WHERE {v} <> trim({v})) AS padded,
       count(DISTINCT {v}) AS distinct_values, {f"CAST(max(length({v})) AS INTEGER)" if text else "CAST(NULL AS INTEGER)"} AS max_chars
FROM {table}"""


RAW_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_one(t, c) for t, cols in _COLUMNS.items() for c in cols)

VEHICLE_MAKE_SPELLINGS_SQL = """
SELECT normalized, list_sort(list(marca)) AS spellings, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT upper(regexp_replace(trim(marca), ' +', ' ', 'g')) AS normalized, marca, count(*) AS n
  FROM acidentes_pessoas WHERE marca IS NOT NULL AND marca <> 'NA' GROUP BY 1, 2)
GROUP BY 1 HAVING count(*) >= 2
"""

LOCATION_COORDINATE_CONFLICTS_SQL = f"""
SELECT municipio, uf, br, km, count(*) AS coordinate_pairs, CAST(sum(n) AS BIGINT) AS rows FROM (
  SELECT municipio, uf, br, {LD('km')} AS km, latitude, longitude, count(*) AS n
  FROM acidentes_pessoas GROUP BY ALL)
GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

"""Person, municipality and recurrence tables stated in plain SQL (DuckDB dialect)."""

from __future__ import annotations

from estrela.plans.warehouse_sql import (
    DIM_CALENDARIO_SQL,
    DIM_CLIMA_SQL,
    DIM_LOCALIZACAO_SQL,
    LOCATION,
    _parsed_location,
    lenient_int_sql,
    locale_decimal_sql,
    strict_date_sql,
)

_STATE = "tipo_envolvido, estado_fisico, idade, sexo"
_STATE_LAST = ", ".join(f"{c} ASC NULLS LAST" for c in _STATE.split(", "))
_CHANGED = " OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER p" for c in _STATE.split(", "))

DIM_ENVOLVIDOS_HISTORY_SQL = f"""
WITH rows AS (
  SELECT {lenient_int_sql('pesid')} AS id_envolvido, publicado_em, tipo_envolvido, estado_fisico, {lenient_int_sql('idade')} AS idade, sexo
  FROM acidentes_pessoas),
states AS (
  SELECT * FROM rows WHERE id_envolvido IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_envolvido, publicado_em ORDER BY {_STATE_LAST}) = 1),
changed AS (
  SELECT * FROM states WINDOW p AS (PARTITION BY id_envolvido ORDER BY publicado_em)
  QUALIFY row_number() OVER p = 1 OR {_CHANGED})
SELECT id_envolvido, CAST(row_number() OVER p AS INTEGER) AS versao, {_STATE}, publicado_em AS valid_from, lead(publicado_em) OVER p AS valid_to
FROM changed WINDOW p AS (PARTITION BY id_envolvido ORDER BY publicado_em)
"""

_OUTCOMES = ["ilesos", "feridos_leves", "feridos_graves", "mortos"]
_LOOKED_UP = ["id_veiculo", "id_localizacao", "id_clima", "id_calendario"]

FACT_ENVOLVIDOS_SQL = f"""
WITH loc AS ({DIM_LOCALIZACAO_SQL}), clima AS ({DIM_CLIMA_SQL}), cal AS ({DIM_CALENDARIO_SQL}),
parsed AS (
  SELECT {lenient_int_sql('id')} AS id_acidente, {lenient_int_sql('pesid')} AS id_envolvido, {lenient_int_sql('id_veiculo')} AS id_veiculo,
    {strict_date_sql('data_inversa')} AS dia, fase_dia, condicao_metereologica, {_parsed_location()}, publicado_em,
    {", ".join(f"{lenient_int_sql(c)} AS {c}" for c in _OUTCOMES)}
  FROM acidentes_pessoas),
latest AS (
  SELECT * FROM parsed WHERE id_acidente IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY id_acidente ORDER BY publicado_em DESC NULLS LAST) = 1),
keyed AS (
  SELECT id_acidente, id_envolvido, {", ".join(_LOOKED_UP)}, {", ".join(_OUTCOMES)}
  FROM latest l
  LEFT JOIN loc ON {" AND ".join(f"l.{c} IS NOT DISTINCT FROM loc.{c}" for c in LOCATION)}
  LEFT JOIN clima ON l.fase_dia IS NOT DISTINCT FROM clima.fase_dia
    AND l.condicao_metereologica IS NOT DISTINCT FROM clima.condicao_metereologica
  LEFT JOIN cal ON l.dia = cal.data_acidente
  WHERE id_envolvido IS NOT NULL)
SELECT * FROM keyed
QUALIFY row_number() OVER (PARTITION BY id_acidente, id_envolvido
  ORDER BY {", ".join(f"{c} ASC NULLS LAST" for c in [*_LOOKED_UP, *_OUTCOMES])}) = 1
"""

_CURRENT = f"""
SELECT *, {lenient_int_sql('id')} AS id_acidente FROM acidentes_ocorrencias WHERE {lenient_int_sql('id')} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {lenient_int_sql('id')}
  ORDER BY publicado_em DESC NULLS LAST, arquivo DESC NULLS LAST, id DESC NULLS LAST) = 1
"""

PREVIOUS_ACCIDENT_NEARBY_SQL = f"""
WITH placed AS (
  SELECT id_acidente, upper(trim(uf)) AS uf, trim(br) AS br, {locale_decimal_sql('km')} AS km,
    {strict_date_sql('data_inversa')} + CAST(CASE WHEN regexp_full_match(horario, '([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?')
      THEN horario || CASE WHEN length(horario) = 5 THEN ':00' ELSE '' END END AS TIME) AS moment
  FROM ({_CURRENT})),
usable AS (SELECT * FROM placed WHERE uf <> '' AND br <> '' AND km IS NOT NULL AND moment IS NOT NULL)
SELECT a.id_acidente, b.id_acidente AS previous_id, epoch(a.moment - b.moment) / 3600.0 AS hours_between,
  CAST(abs(a.km - b.km) AS DECIMAL(18, 8)) AS km_between
FROM usable a LEFT JOIN usable b ON a.uf = b.uf AND a.br = b.br AND b.moment < a.moment AND abs(a.km - b.km) <= 1
QUALIFY row_number() OVER (PARTITION BY a.id_acidente ORDER BY b.moment DESC NULLS LAST, abs(a.km - b.km), b.id_acidente) = 1
"""

FIGURES_AS_KNOWN_BY_MONTH_SQL = f"""
WITH rows AS (
  SELECT {lenient_int_sql('id')} AS id_acidente, CAST(date_trunc('month', publicado_em AT TIME ZONE 'UTC') AS DATE) AS published, publicado_em, arquivo, id,
    CAST(date_trunc('month', {strict_date_sql('data_inversa')}) AS DATE) AS accident_month, coalesce({lenient_int_sql('mortos')}, 0) AS mortos
  FROM acidentes_ocorrencias),
months AS (SELECT CAST(unnest(generate_series(min(published), max(published), INTERVAL 1 MONTH)) AS DATE) AS known_month FROM rows),
known AS (
  SELECT * FROM months JOIN rows ON published <= known_month WHERE id_acidente IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY known_month, id_acidente ORDER BY publicado_em DESC, arquivo DESC, id DESC) = 1),
counted AS (
  SELECT accident_month, known_month, count(*) AS accidents, sum(mortos) AS mortos FROM known WHERE accident_month IS NOT NULL GROUP BY 1, 2),
grid AS (
  SELECT accident_month, months.known_month FROM months
  JOIN (SELECT accident_month, min(known_month) AS first FROM counted GROUP BY 1) f ON months.known_month >= f.first)
SELECT accident_month, known_month, coalesce(accidents, 0) AS accidents, CAST(coalesce(mortos, 0) AS BIGINT) AS mortos,
  coalesce(accidents, 0) / nullif(last_value(coalesce(accidents, 0)) OVER (PARTITION BY accident_month ORDER BY known_month
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS accidents_share
FROM grid LEFT JOIN counted USING (accident_month, known_month)
"""

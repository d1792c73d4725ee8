"""The warehouse tables stated in plain SQL (DuckDB dialect).

These statements say what the builders in ``estrela.plans.warehouse``
return, written independently of the DataFrame code so that tests can
compare the two over the same tables.  Each runs over views named after
the landed tables.  DuckDB sorts ascending NULLs last and numbers Sunday
0, so every order spells out its NULL placement and weekdays add 1.
"""

from __future__ import annotations


def lenient_int_sql(c: str) -> str:
    """Trim, read as a number, truncate toward zero, else NULL."""
    return f"TRY_CAST(trunc(TRY_CAST(trim({c}) AS DOUBLE)) AS INTEGER)"


def locale_decimal_sql(c: str) -> str:
    """Delete '.', turn ',' into '.', read as decimal(18,8); malformed text is NULL."""
    t = f"translate({c}, ',.', '.')"
    return f"(CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN TRY_CAST({t} AS DECIMAL(18,8)) END)"


def strict_date_sql(c: str) -> str:
    """Exactly yyyy-MM-dd naming a real date, else NULL."""
    return f"(CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {c} NOT LIKE '0000%' THEN TRY_CAST({c} AS DATE) END)"


LOCATION = [
    "municipio", "uf", "br", "tipo_pista", "km", "tracado_via", "uso_solo", "sentido_via",
    "regional", "delegacia", "uop", "latitude", "longitude",
]
MEASURES = ["pessoas", "veiculos", "ilesos", "feridos", "feridos_leves", "feridos_graves", "mortos", "ignorados"]


def _parsed_location(prefix: str = "") -> str:
    return ", ".join(
        f"{locale_decimal_sql(prefix + c)} AS {c}" if c in ("km", "latitude", "longitude") else f"{prefix}{c}"
        for c in LOCATION
    )


_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in LOCATION)
_NULLS_LAST = ", ".join(f"{c} ASC NULLS LAST" for c in LOCATION)

DIM_VEICULOS_SQL = f"""
SELECT id_veiculo, tipo_veiculo, marca, ano_fabricacao_veiculo FROM (
  SELECT *, row_number() OVER (PARTITION BY id_veiculo ORDER BY publicado_em DESC NULLS LAST,
      tipo_veiculo ASC NULLS LAST, marca ASC NULLS LAST, ano_fabricacao_veiculo ASC NULLS LAST) AS rn
  FROM (SELECT {lenient_int_sql('id_veiculo')} AS id_veiculo, tipo_veiculo, marca,
               {lenient_int_sql('ano_fabricacao_veiculo')} AS ano_fabricacao_veiculo, publicado_em
        FROM acidentes_pessoas)
  WHERE id_veiculo IS NOT NULL)
WHERE rn = 1
"""

DIM_ENVOLVIDOS_SQL = f"""
SELECT id_envolvido, tipo_envolvido, estado_fisico, idade, sexo FROM (
  SELECT *, row_number() OVER (PARTITION BY id_envolvido ORDER BY publicado_em DESC NULLS LAST,
      tipo_envolvido ASC NULLS LAST, estado_fisico ASC NULLS LAST, idade ASC NULLS LAST, sexo ASC NULLS LAST) AS rn
  FROM (SELECT {lenient_int_sql('pesid')} AS id_envolvido, tipo_envolvido, estado_fisico,
               {lenient_int_sql('idade')} AS idade, sexo, publicado_em
        FROM acidentes_pessoas)
  WHERE id_envolvido IS NOT NULL)
WHERE rn = 1
"""

DIM_LOCALIZACAO_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_NULLS_FIRST}) AS INTEGER) AS id_localizacao, *
FROM (SELECT DISTINCT {_parsed_location()} FROM acidentes_pessoas)
"""

DIM_CLIMA_SQL = """
SELECT CAST(row_number() OVER (ORDER BY fase_dia ASC NULLS FIRST, condicao_metereologica ASC NULLS FIRST) AS INTEGER) AS id_clima,
       fase_dia, condicao_metereologica
FROM (SELECT DISTINCT fase_dia, condicao_metereologica FROM acidentes_pessoas)
"""

DIM_CALENDARIO_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY data_acidente) AS INTEGER) AS id_calendario,
       data_acidente, dia_semana,
       CAST(year(data_acidente) AS INTEGER) AS ano,
       CAST(quarter(data_acidente) AS INTEGER) AS trimestre,
       CAST(month(data_acidente) AS INTEGER) AS mes,
       CAST(day(data_acidente) AS INTEGER) AS dia,
       CAST(floor((day(data_acidente) + dayofweek(date_trunc('month', data_acidente)) + 1 - 1) / 7) + 1 AS INTEGER) AS semana_do_mes,
       CAST(weekofyear(data_acidente) AS INTEGER) AS semana_do_ano,
       (['Janeiro','Fevereiro','Março','Abril','Maio','Junho','Julho','Agosto','Setembro','Outubro','Novembro','Dezembro'])[month(data_acidente)] AS nome_do_mes
FROM (SELECT {strict_date_sql('data_inversa')} AS data_acidente, min(dia_semana) AS dia_semana
      FROM acidentes_pessoas
      WHERE {strict_date_sql('data_inversa')} IS NOT NULL
      GROUP BY 1)
"""

_LOC_JOIN = " AND ".join(f"rep.{c} IS NOT DISTINCT FROM loc.{c}" for c in LOCATION)
_LOC_JOIN_STRICT = " AND ".join(f"rep.{c} = loc.{c}" for c in LOCATION)


def _bridge_ctes(null_safe: bool) -> str:
    """CTEs ``det``, ``cur``, ``rep``, ``loc``, ``clima``, ``cal`` and ``bridge``."""
    loc_join = _LOC_JOIN if null_safe else _LOC_JOIN_STRICT
    eq = "IS NOT DISTINCT FROM" if null_safe else "="
    return f"""
WITH det AS (
  SELECT {lenient_int_sql('id')} AS id_acidente, publicado_em,
         {lenient_int_sql('pesid')} AS id_envolvido, {lenient_int_sql('id_veiculo')} AS id_veiculo,
         {strict_date_sql('data_inversa')} AS data_acidente, fase_dia, condicao_metereologica,
         {_parsed_location()}
  FROM acidentes_pessoas
), cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_acidente
        ORDER BY publicado_em DESC NULLS LAST, arquivo DESC NULLS LAST, id DESC NULLS LAST) AS rn
    FROM (SELECT *, {lenient_int_sql('id')} AS id_acidente FROM acidentes_ocorrencias)
    WHERE id_acidente IS NOT NULL)
  WHERE rn = 1
), rep AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id_acidente ORDER BY publicado_em DESC NULLS LAST,
        id_envolvido ASC NULLS LAST, id_veiculo ASC NULLS LAST, data_acidente ASC NULLS LAST,
        fase_dia ASC NULLS LAST, condicao_metereologica ASC NULLS LAST, {_NULLS_LAST}) AS rn
    FROM det WHERE id_acidente IS NOT NULL)
  WHERE rn = 1
), loc AS (
  SELECT row_number() OVER (ORDER BY {_NULLS_FIRST}) AS id_localizacao, *
  FROM (SELECT DISTINCT {", ".join(LOCATION)} FROM det)
), clima AS (
  SELECT row_number() OVER (ORDER BY fase_dia ASC NULLS FIRST, condicao_metereologica ASC NULLS FIRST) AS id_clima, *
  FROM (SELECT DISTINCT fase_dia, condicao_metereologica FROM det)
), cal AS (
  SELECT row_number() OVER (ORDER BY data_acidente) AS id_calendario, data_acidente
  FROM (SELECT DISTINCT data_acidente FROM det WHERE data_acidente IS NOT NULL)
), bridge AS (
  SELECT rep.id_acidente, rep.id_envolvido, rep.id_veiculo,
         CAST(cal.id_calendario AS INTEGER) AS id_calendario,
         CAST(clima.id_clima AS INTEGER) AS id_clima,
         CAST(loc.id_localizacao AS INTEGER) AS id_localizacao
  FROM rep
  LEFT JOIN loc ON {loc_join}
  LEFT JOIN clima ON rep.fase_dia {eq} clima.fase_dia AND rep.condicao_metereologica {eq} clima.condicao_metereologica
  LEFT JOIN cal ON rep.data_acidente {eq} cal.data_acidente
)"""


def _fact_sql(null_safe: bool) -> str:
    measures = ", ".join(f"{lenient_int_sql('cur.' + m)} AS {m}" for m in MEASURES)
    return f"""{_bridge_ctes(null_safe)}
SELECT cur.id_acidente, bridge.id_localizacao, bridge.id_veiculo, bridge.id_clima, bridge.id_envolvido,
       bridge.id_calendario, {strict_date_sql('cur.data_inversa')} AS data_acidente, cur.horario AS hora_acidente,
       cur.causa_acidente, cur.tipo_acidente, cur.classificacao_acidente, {measures}
FROM cur LEFT JOIN bridge ON cur.id_acidente = bridge.id_acidente
"""


FACT_ACIDENTES_SQL = _fact_sql(null_safe=True)

FACT_ACIDENTES_STRICT_LOOKUP_SQL = f"""
SELECT id_acidente, id_localizacao, id_clima, id_calendario, id_veiculo, id_envolvido, mortos
FROM ({_fact_sql(null_safe=False)})
"""

ACCIDENT_BRIDGE_SQL = f"""{_bridge_ctes(null_safe=True)}
SELECT id_acidente, id_envolvido, id_veiculo, id_calendario, id_clima, id_localizacao FROM bridge
"""

_DIMS_FOR_STAR = f"""
loc AS ({DIM_LOCALIZACAO_SQL}),
clima AS ({DIM_CLIMA_SQL}),
cal AS ({DIM_CALENDARIO_SQL}),
fact AS ({FACT_ACIDENTES_SQL})
"""

STATE_YEAR_WEATHER_SQL = f"""
WITH {_DIMS_FOR_STAR}
SELECT loc.uf, cal.ano, clima.condicao_metereologica,
       CAST(count(*) AS BIGINT) AS accidents,
       CAST(coalesce(sum(fact.mortos), 0) AS BIGINT) AS mortos,
       CAST(coalesce(sum(fact.feridos), 0) AS BIGINT) AS feridos,
       CAST(coalesce(sum(fact.feridos_graves), 0) AS BIGINT) AS feridos_graves
FROM fact
LEFT JOIN loc ON fact.id_localizacao = loc.id_localizacao
LEFT JOIN clima ON fact.id_clima = clima.id_clima
LEFT JOIN cal ON fact.id_calendario = cal.id_calendario
GROUP BY 1, 2, 3
"""

FACT_DEATHS_BY_REPRESENTATIVE_SEX_SQL = f"""
WITH env AS ({DIM_ENVOLVIDOS_SQL}), fact AS ({FACT_ACIDENTES_SQL})
SELECT env.sexo, count(*) AS accidents, CAST(coalesce(sum(fact.mortos), 0) AS BIGINT) AS mortos
FROM fact LEFT JOIN env ON fact.id_envolvido = env.id_envolvido
GROUP BY 1
"""

PREVIEW_FIRST_ROWS_SQL = f"""
SELECT id_acidente, id_localizacao, id_veiculo, id_clima, id_envolvido, id_calendario, data_acidente, mortos
FROM ({FACT_ACIDENTES_SQL}) ORDER BY id_acidente LIMIT 5
"""

STATE_YEAR_SEX_SQL = f"""
WITH {_DIMS_FOR_STAR}, env AS ({DIM_ENVOLVIDOS_SQL})
SELECT loc.uf, cal.ano, env.sexo, count(*) AS accidents,
       CAST(coalesce(sum(fact.mortos), 0) AS BIGINT) AS mortos,
       CAST(coalesce(sum(fact.feridos_graves), 0) AS BIGINT) AS feridos_graves
FROM fact
LEFT JOIN loc ON fact.id_localizacao = loc.id_localizacao
LEFT JOIN cal ON fact.id_calendario = cal.id_calendario
LEFT JOIN env ON fact.id_envolvido = env.id_envolvido
GROUP BY 1, 2, 3
"""

DEATHS_BY_VEHICLE_KIND_STAR_SQL = f"""
WITH veh AS ({DIM_VEICULOS_SQL}), fact AS ({FACT_ACIDENTES_SQL})
SELECT veh.tipo_veiculo, count(*) AS accidents, CAST(coalesce(sum(fact.mortos), 0) AS BIGINT) AS mortos,
       CAST(coalesce(sum(fact.feridos_graves), 0) AS BIGINT) AS feridos_graves
FROM fact LEFT JOIN veh ON fact.id_veiculo = veh.id_veiculo
GROUP BY 1
"""

ACCIDENTS_BY_WEEK_OF_MONTH_SQL = f"""
WITH cal AS ({DIM_CALENDARIO_SQL}), fact AS ({FACT_ACIDENTES_SQL})
SELECT cal.mes, cal.semana_do_mes, count(*) AS accidents, CAST(coalesce(sum(fact.mortos), 0) AS BIGINT) AS mortos
FROM fact LEFT JOIN cal ON fact.id_calendario = cal.id_calendario
GROUP BY 1, 2
"""

FACT_KEY_COVERAGE_SQL = f"""
SELECT CAST(year(data_acidente) AS INTEGER) AS ano, count(*) AS rows,
       count(id_localizacao) / count(*) AS id_localizacao_share,
       count(id_veiculo) / count(*) AS id_veiculo_share,
       count(id_clima) / count(*) AS id_clima_share,
       count(id_envolvido) / count(*) AS id_envolvido_share,
       count(id_calendario) / count(*) AS id_calendario_share
FROM ({FACT_ACIDENTES_SQL}) GROUP BY 1
"""

DEATHS_BY_STATE_YEAR_OVER_STAR_SQL = f"""
WITH {_DIMS_FOR_STAR}
SELECT loc.uf, cal.ano, count(*) AS accidents, CAST(sum(fact.mortos) AS BIGINT) AS mortos
FROM fact
LEFT JOIN loc ON fact.id_localizacao = loc.id_localizacao
LEFT JOIN cal ON fact.id_calendario = cal.id_calendario
GROUP BY 1, 2
"""

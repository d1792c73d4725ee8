"""The people and vehicle reports of ``estrela.plans.people`` stated in plain SQL (DuckDB dialect)."""

from __future__ import annotations

from estrela.plans.reports_sql import LATEST_DETAILS_SQL
from estrela.plans.warehouse_sql import lenient_int_sql as LI
from estrela.plans.warehouse_sql import strict_date_sql as SD

_BASE = f"""
r AS (SELECT * FROM {LATEST_DETAILS_SQL}),
p AS (SELECT id_acidente, pesid, min(estado_fisico) AS estado_fisico, min(tipo_envolvido) AS tipo_envolvido,
             min(sexo) AS sexo, min(idade) AS idade, min(uf) AS uf, min(fase_dia) AS fase_dia
      FROM r WHERE pesid <> 'NA' GROUP BY 1, 2),
v AS (SELECT id_acidente, id_veiculo, min(tipo_veiculo) AS tipo_veiculo, min(ano_fabricacao_veiculo) AS ano_fab,
             min({SD('data_inversa')}) AS data_acidente
      FROM r WHERE id_veiculo <> 'NA' GROUP BY 1, 2),
o AS (SELECT l.id_acidente, l.id_veiculo, l.pesid, p.estado_fisico
      FROM (SELECT DISTINCT id_acidente, id_veiculo, pesid FROM r WHERE pesid <> 'NA' AND id_veiculo <> 'NA') l
      JOIN p ON l.id_acidente = p.id_acidente AND l.pesid = p.pesid)
"""

VEHICLE_TYPE_INVOLVEMENT_SQL = f"""
WITH {_BASE},
k AS (SELECT tipo_veiculo, count(*) AS vehicles, count(DISTINCT id_acidente) AS accidents FROM v GROUP BY 1),
q AS (SELECT DISTINCT v.tipo_veiculo, o.id_acidente, o.pesid, o.estado_fisico
      FROM o JOIN v ON o.id_acidente = v.id_acidente AND o.id_veiculo = v.id_veiculo),
s AS (SELECT tipo_veiculo, count(*) AS occupants, count(*) FILTER (WHERE estado_fisico = 'Óbito') AS obitos,
             count(*) FILTER (WHERE estado_fisico = 'Lesões Graves') AS graves FROM q GROUP BY 1)
SELECT k.tipo_veiculo, k.vehicles, k.accidents, coalesce(s.occupants, 0) AS occupants,
       coalesce(s.obitos, 0) AS obitos, coalesce(s.graves, 0) AS graves
FROM k LEFT JOIN s ON k.tipo_veiculo IS NOT DISTINCT FROM s.tipo_veiculo
"""

VICTIMS_BY_AGE_BAND_SEX_SQL = f"""
WITH {_BASE}
SELECT CASE WHEN {LI('idade')} BETWEEN 0 AND 119 THEN CAST(floor({LI('idade')} / 10) * 10 AS INTEGER) END AS age_band,
       sexo, estado_fisico, count(*) AS persons
FROM p GROUP BY 1, 2, 3
"""

PEDESTRIAN_CASUALTIES_BY_PHASE_SQL = f"""
WITH {_BASE}
SELECT NULLIF(upper(trim(uf)), '') AS uf, fase_dia, count(*) AS pedestrians,
       count(*) FILTER (WHERE estado_fisico = 'Óbito') AS obitos,
       count(*) FILTER (WHERE estado_fisico = 'Lesões Graves') AS graves,
       count(*) FILTER (WHERE estado_fisico = 'Óbito') / count(*) AS death_rate
FROM p WHERE tipo_envolvido = 'Pedestre' GROUP BY 1, 2
"""

VEHICLE_AGE_AT_ACCIDENT_SQL = f"""
WITH {_BASE},
f AS (SELECT DISTINCT id_acidente, id_veiculo FROM o WHERE estado_fisico = 'Óbito'),
a AS (SELECT v.tipo_veiculo, {LI('v.ano_fab')} AS built, CAST(year(v.data_acidente) AS BIGINT) - {LI('v.ano_fab')} AS age,
             f.id_veiculo IS NOT NULL AS fatal
      FROM v LEFT JOIN f ON v.id_acidente = f.id_acidente AND v.id_veiculo = f.id_veiculo)
SELECT tipo_veiculo,
       CASE WHEN built >= 1900 AND age BETWEEN 0 AND 60 THEN CAST(floor(age / 5) * 5 AS INTEGER) END AS age_band,
       count(*) AS vehicles, count(*) FILTER (WHERE fatal) AS fatal_vehicles,
       count(*) FILTER (WHERE fatal) / count(*) AS fatal_share
FROM a GROUP BY 1, 2
"""

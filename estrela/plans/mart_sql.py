"""The flat accident table stated in plain SQL (DuckDB dialect) over the landed feeds."""

from __future__ import annotations

from estrela.plans.warehouse_sql import (
    DIM_CALENDARIO_SQL,
    DIM_CLIMA_SQL,
    DIM_ENVOLVIDOS_SQL,
    DIM_LOCALIZACAO_SQL,
    DIM_VEICULOS_SQL,
    FACT_ACIDENTES_SQL,
)

ACCIDENT_MART_SQL = f"""
WITH loc AS ({DIM_LOCALIZACAO_SQL}), clima AS ({DIM_CLIMA_SQL}), cal AS ({DIM_CALENDARIO_SQL}),
  env AS ({DIM_ENVOLVIDOS_SQL}), veic AS ({DIM_VEICULOS_SQL}), fact AS ({FACT_ACIDENTES_SQL})
SELECT fact.id_acidente, fact.data_acidente, hora_acidente, causa_acidente, tipo_acidente, classificacao_acidente,
  dia_semana, ano, trimestre, mes, dia, semana_do_mes, semana_do_ano, nome_do_mes,
  municipio, uf, br, tipo_pista, km, tracado_via, uso_solo, sentido_via, regional, delegacia, uop, latitude, longitude,
  fase_dia, condicao_metereologica, tipo_envolvido, estado_fisico, idade, sexo, tipo_veiculo, marca, ano_fabricacao_veiculo,
  pessoas, veiculos, ilesos, feridos, feridos_leves, feridos_graves, mortos, ignorados
FROM fact
LEFT JOIN loc USING (id_localizacao)
LEFT JOIN clima USING (id_clima)
LEFT JOIN cal ON fact.id_calendario = cal.id_calendario
LEFT JOIN env USING (id_envolvido)
LEFT JOIN veic USING (id_veiculo)
"""

"""The model checks of ``estrela.plans.model_checks`` stated in plain SQL (DuckDB dialect).

Each statement rebuilds the tables with the statements of
``estrela.plans.warehouse_sql`` and checks them.
"""

from __future__ import annotations

from estrela.plans.model_checks import AT_MOST_ONE_FACT, DECIMAL_LIMITS, RELATIONSHIPS, REQUIRED, TEXT_LIMITS
from estrela.plans.warehouse import PRIMARY_KEYS, TABLES
from estrela.plans.warehouse_sql import (
    DIM_CALENDARIO_SQL,
    DIM_CLIMA_SQL,
    DIM_ENVOLVIDOS_SQL,
    DIM_LOCALIZACAO_SQL,
    DIM_VEICULOS_SQL,
    FACT_ACIDENTES_SQL,
)

_BUILT = {
    "dim_veiculos": DIM_VEICULOS_SQL,
    "dim_envolvidos": DIM_ENVOLVIDOS_SQL,
    "dim_localizacao": DIM_LOCALIZACAO_SQL,
    "dim_clima": DIM_CLIMA_SQL,
    "dim_calendario": DIM_CALENDARIO_SQL,
    "fact_acidentes": FACT_ACIDENTES_SQL,
}

_COLUMNS = {
    "dim_veiculos": ["id_veiculo", "tipo_veiculo", "marca", "ano_fabricacao_veiculo"],
    "dim_envolvidos": ["id_envolvido", "tipo_envolvido", "estado_fisico", "idade", "sexo"],
    "dim_localizacao": ["id_localizacao", "municipio", "uf", "br", "tipo_pista", "km", "tracado_via", "uso_solo",
                        "sentido_via", "regional", "delegacia", "uop", "latitude", "longitude"],
    "dim_clima": ["id_clima", "fase_dia", "condicao_metereologica"],
    "dim_calendario": ["id_calendario", "data_acidente", "dia_semana", "ano", "trimestre", "mes", "dia",
                       "semana_do_mes", "semana_do_ano", "nome_do_mes"],
    "fact_acidentes": REQUIRED["fact_acidentes"] + ["causa_acidente", "tipo_acidente"],
}

_WITH = "WITH " + ",\n".join(f"{t} AS ({sql})" for t, sql in _BUILT.items())

CHECK_PRIMARY_KEYS_SQL = _WITH + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({PRIMARY_KEYS[t]} AS VARCHAR) AS key_value, count(*) AS n FROM {t} "
    f"GROUP BY {PRIMARY_KEYS[t]} HAVING count(*) > 1 OR {PRIMARY_KEYS[t]} IS NULL"
    for t in TABLES
)

CHECK_NOT_NULL_SQL = _WITH + "\n" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) - count({c}) AS nulls, count(*) AS row_count FROM {t}"
    for t in TABLES
    for c in REQUIRED[t]
)


def _type_tests() -> list[str]:
    out = []
    for t in TABLES:
        for c in _COLUMNS[t]:
            if c in TEXT_LIMITS:
                test = f"length({c}) > {TEXT_LIMITS[c]}"
            elif c in DECIMAL_LIMITS:
                p, s = DECIMAL_LIMITS[c]
                test = f"abs({c}) >= {10 ** (p - s)} OR {c} <> round({c}, {s})"
            else:
                continue
            out.append(f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {test}) AS violations FROM {t}")
    return out


CHECK_DECLARED_TYPES_SQL = _WITH + "\n" + " UNION ALL ".join(_type_tests())

CHECK_FOREIGN_KEYS_SQL = _WITH + "\n" + " UNION ALL ".join(
    f"SELECT '{fk}' AS relationship, f.{fk} AS key_value, count(*) AS n FROM fact_acidentes f "
    f"WHERE f.{fk} IS NOT NULL AND f.{fk} NOT IN (SELECT {dk} FROM {dim} WHERE {dk} IS NOT NULL) GROUP BY 1, 2"
    for fk, (dim, dk) in RELATIONSHIPS.items()
)

CHECK_CARDINALITY_SQL = _WITH + "\n" + " UNION ALL ".join(
    f"SELECT '{k}' AS key_name, {k} AS key_value, count(*) AS n, min(id_acidente) AS first_accident, "
    f"max(id_acidente) AS last_accident FROM fact_acidentes WHERE {k} IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1"
    for k in AT_MOST_ONE_FACT
)


def _summary(check: str, sql: str, table: str, amount: str) -> str:
    return f"SELECT '{check}' AS check_name, {table} AS table_name, sum({amount}) AS violations FROM ({sql}) GROUP BY 2"


MODEL_CHECK_SUMMARY_SQL = f"""
WITH expected AS (
  {" UNION ALL ".join(f"SELECT '{c}' AS check_name, '{t}' AS table_name" for c, ts in (("primary_key", TABLES), ("not_null", TABLES), ("declared_type", TABLES), ("foreign_key", ["fact_acidentes"]), ("cardinality", ["fact_acidentes"])) for t in ts)}
), found AS (
  {_summary("primary_key", CHECK_PRIMARY_KEYS_SQL, "table_name", "n")}
  UNION ALL {_summary("not_null", CHECK_NOT_NULL_SQL, "table_name", "nulls")}
  UNION ALL {_summary("declared_type", CHECK_DECLARED_TYPES_SQL, "table_name", "violations")}
  UNION ALL {_summary("foreign_key", CHECK_FOREIGN_KEYS_SQL, "'fact_acidentes'", "n")}
  UNION ALL {_summary("cardinality", CHECK_CARDINALITY_SQL, "'fact_acidentes'", "n")}
)
SELECT e.check_name, e.table_name, CAST(coalesce(f.violations, 0) AS BIGINT) AS violations
FROM expected e LEFT JOIN found f ON e.check_name = f.check_name AND e.table_name = f.table_name
"""

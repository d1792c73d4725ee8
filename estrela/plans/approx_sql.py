"""The exact parts of ``estrela.plans.approx`` stated in plain SQL (DuckDB dialect)."""

from __future__ import annotations

TOP_MUNICIPALITIES_SQL = """
SELECT uf, municipio, est_rows FROM (
  SELECT NULLIF(upper(trim(uf)), '') AS uf, NULLIF(trim(municipio), '') AS municipio, count(*) AS est_rows,
         sum(count(*)) OVER () AS total
  FROM acidentes_pessoas GROUP BY 1, 2)
WHERE est_rows >= 0.01 * total
"""

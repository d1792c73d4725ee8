"""Adjusted odds and rate changes stated in plain SQL (DuckDB dialect), split by split and stratum by stratum."""

from __future__ import annotations

from estrela.plans.details_sql import _CURRENT
from estrela.plans.patterns import FACTOR_COLUMNS
from estrela.plans.warehouse_sql import lenient_int_sql, locale_decimal_sql, strict_date_sql


def _strata_sql(factor: str) -> str:
    """a, b, c and d of each value of ``factor`` in each stratum of the other factors."""
    others = " AND ".join(f"v.{c} IS NOT DISTINCT FROM t.{c}" for c in FACTOR_COLUMNS if c != factor)
    rest = ", ".join(c for c in FACTOR_COLUMNS if c != factor)
    return f"""
SELECT '{factor}' AS factor, v.{factor} AS value, v.a, v.n - v.a AS b, t.a - v.a AS c, t.n - t.a - (v.n - v.a) AS d, t.n
FROM (SELECT {factor}, {rest}, count(*) AS n, sum(fatal) AS a FROM rows GROUP BY ALL) v
JOIN (SELECT {rest}, count(*) AS n, sum(fatal) AS a FROM rows GROUP BY ALL) t ON {others}"""


ADJUSTED_FATALITY_ODDS_SQL = f"""
WITH rows AS (
  SELECT {', '.join(FACTOR_COLUMNS)}, CASE WHEN {lenient_int_sql('mortos')} > 0 THEN 1 ELSE 0 END AS fatal FROM ({_CURRENT})),
strata AS ({' UNION ALL '.join(map(_strata_sql, FACTOR_COLUMNS))}),
parts AS (SELECT *, a * d / n AS r, b * c / n AS s, (a + d) / n AS p, (b + c) / n AS q FROM strata),
sums AS (
  SELECT factor, value, CAST(sum(a + b) AS BIGINT) AS accidents, CAST(sum(a) AS BIGINT) AS fatal, sum(r) AS r, sum(s) AS s,
    sum(p * r) AS pr, sum(p * s + q * r) AS mixed, sum(q * s) AS qs
  FROM parts GROUP BY factor, value),
widths AS (
  SELECT *, CASE WHEN r > 0 AND s > 0 THEN 1.96 * sqrt(pr / (2 * r * r) + mixed / (2 * r * s) + qs / (2 * s * s)) END AS width FROM sums)
SELECT factor, value, accidents, fatal, CASE WHEN s > 0 THEN r / s END AS odds_ratio,
  CASE WHEN s > 0 THEN r / s END * exp(-width) AS low, CASE WHEN s > 0 THEN r / s END * exp(width) AS high
FROM widths
"""

STRETCH_RATE_CHANGES_SQL = f"""
WITH accidents AS (
  SELECT upper(trim(uf)) AS uf, trim(br) AS br, CAST(10 * floor({locale_decimal_sql('km')} / 10) AS INTEGER) AS segment_start,
    date_trunc('month', {strict_date_sql('data_inversa')}) AS month
  FROM ({_CURRENT})),
usable AS (SELECT * FROM accidents WHERE uf <> '' AND br <> '' AND segment_start IS NOT NULL AND month IS NOT NULL),
span AS (SELECT min(month) AS first, date_diff('month', min(month), max(month)) + 1 AS t FROM usable),
splits AS (SELECT unnest(range(12, t - 11)) AS m, t, first FROM span),
counted AS (
  SELECT uf, br, segment_start, m, t, first, count(*) AS n, count(*) FILTER (date_diff('month', first, month) < m) AS a
  FROM usable, splits GROUP BY ALL),
gains AS (
  SELECT *, CASE WHEN a > 0 THEN a * ln(a / m) ELSE 0 END + CASE WHEN n > a THEN (n - a) * ln((n - a) / (t - m)) ELSE 0 END - n * ln(n / t) AS gain
  FROM counted),
best AS (SELECT *, max(gain) OVER (PARTITION BY uf, br, segment_start) AS most FROM gains),
chosen AS (SELECT *, most >= 1e-9 AS changed FROM best WHERE gain >= most - 1e-9
  QUALIFY row_number() OVER (PARTITION BY uf, br, segment_start ORDER BY m) = 1)
SELECT uf, br, segment_start, n AS accidents, CASE WHEN changed THEN CAST(first + to_months(CAST(m AS INTEGER)) AS DATE) END AS change_month,
  CASE WHEN changed THEN a / m ELSE n / t END AS rate_before, CASE WHEN changed THEN (n - a) / (t - m) ELSE n / t END AS rate_after,
  CASE WHEN changed THEN gain ELSE 0.0 END AS gain
FROM chosen
"""

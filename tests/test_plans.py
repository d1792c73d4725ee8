"""Plan shapes: scans read only the columns a report needs, and hot keys are limited before shuffles."""

from __future__ import annotations

import re

from table_rows import data_dir
from estrela.plans import reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_columns(plan: str) -> list[set[str]]:
    return [set(re.findall(r"(\w+):", m)) for m in re.findall(r"ReadSchema: struct<([^>]*)>", plan)]


def test_report_scans_are_pruned(spark):
    plan = _plan(reports.deaths_by_state_year(spark, data_dir("sf0.001")))
    (columns,) = _read_columns(plan)
    assert columns == {"id", "data_inversa", "uf", "mortos", "arquivo", "publicado_em"}


def test_keyed_dedup_is_limited_before_the_shuffle(spark):
    plan = _plan(reports.deaths_by_state_year(spark, data_dir("sf0.001")))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchanges = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(id_acidente" in line]
    assert partial and exchanges and min(partial) > min(exchanges)

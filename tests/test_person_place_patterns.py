"""Persons over time, municipalities, recurrence, provisional figures and frequent factors against plain versions."""

from __future__ import annotations

import re
from collections import defaultdict
from itertools import combinations

import pytest
from table_rows import data_dir

from estrela.plans import  municipalities, recurrence
from estrela.plans.warehouse import stored_warehouse


@pytest.mark.parametrize("width", [3, 400])
def test_latest_accident_in_reach_equals_all_pairs(spark, width):
    # Made-up accidents: many at one place, ties in time, and positions closer than a hundred metres.
    import random

    chance = random.Random(width)
    rows = [(i, "MG", chance.choice(["1", "2"]), chance.randrange(width) * 37, chance.randrange(300)) for i in range(900)]
    rows += [(1000 + i, "MG", "1", 5, i % 7) for i in range(300)]
    frame = spark.createDataFrame(rows, "id_acidente int, uf string, br string, place long, at long")
    got = {r[0]: r[1] for r in recurrence.previous_nearby(frame, reach=500).select("id_acidente", "previous_id").collect()}
    for i, _, br, place, at in rows:
        near = [(-t, abs(p - place), j) for j, _, b, p, t in rows if b == br and t < at and abs(p - place) <= 500]
        assert got[i] == (min(near)[2] if near else None)


def test_letters_are_repaired_once(spark):
    texts = {"SÃ\u0083O": "SÃO", "SÃO": "SÃO", "ÃÃ\u0083\u0083 Âº": "ÃÃ\u0083 º", "": "", "A": "A"}
    frame = spark.createDataFrame([(t,) for t in [*texts, None]], "t string")
    got = dict(frame.select("t", municipalities.repaired_letters("t")).collect())
    assert got == texts | {None: None}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_municipalities_equal_plain_grouping(spark, folder):
    locations = stored_warehouse(spark, data_dir(folder))["dim_localizacao"]
    repair = lambda t: t and re.sub("[ÂÃ][\u0080-¿]", lambda m: m[0].encode("latin-1").decode(), t)
    clean = lambda t: t and t.strip(" ").upper() or None
    groups, names = defaultdict(list), {}
    for i, uf, name in locations.select("id_localizacao", "uf", "municipio").collect():
        groups[clean(uf), clean(repair(name))].append((uf, name))
        names[i] = clean(uf), clean(repair(name))
    order = sorted(groups, key=lambda k: [(v is not None, (v or "").encode()) for v in k])
    got = municipalities.build_dim_municipios(spark, data_dir(folder)).orderBy("id_municipio").collect()
    assert [tuple(r) for r in got] == [(i + 1, *k, len(set(groups[k])), len(groups[k])) for i, k in enumerate(order)]
    _, belongs = municipalities.municipalities(locations)
    assert {i: order[m - 1] for i, m in belongs.collect()} == names


def plain_patterns(accidents, percent):
    """Count every subset of every accident's factors."""
    sets, n, fatal = defaultdict(lambda: [0, 0]), len(accidents), sum(f for _, f in accidents)
    for factors, is_fatal in accidents:
        for size in range(1, len(factors) + 1):
            for some in combinations(sorted(factors, key=str.encode), size):
                sets[some][0] += 1
                sets[some][1] += is_fatal
    return {" & ".join(s): (len(s), a, f) for s, (a, f) in sets.items() if 100 * a >= percent * n}

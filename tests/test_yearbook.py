"""The yearbook, similar municipalities and changing boundaries."""

from __future__ import annotations

import math
import random

import pytest

from statlake.operators import boundaries, yearbook


def test_nearest_points_match_brute_force(spark):
    draw = random.Random(4)
    points = [(draw.gauss(0, 1), draw.gauss(0, 1)) for _ in range(150)] + [(draw.gauss(5, 1e-4), 5.0) for _ in range(60)]
    # A distant point, and points with many ties among them.
    points += [(1e3, -1e3)] + [(float(i % 4), float(i // 4 % 4)) for i in range(32)]
    for rows in (points, points[:7], [(1.0, 1.0)] * 14, points[:1]):
        table = spark.createDataFrame([(str(i), *p) for i, p in enumerate(rows)], "code string, x double, y double")
        got = {(r.code, r.peer_code): r.position for r in yearbook.nearest_points(table).collect()}
        want = {}
        for i, a in enumerate(rows):
            near = sorted((math.sqrt((a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2), j) for j, b in enumerate(rows) if i != j)
            want |= {(str(i), str(j)): 1 + sum(e < d for e, _ in near) for d, j in near if sum(e < d for e, _ in near) < 10}
        assert got == want


def test_populations_are_shared_out_over_several_splits(spark):
    # Made-up lineage: b left a in 2005, c left b in 2010, d left a in 2010 and is extinct; e and f name each other.
    registry = spark.createDataFrame(
        [("a", None, None, None), ("b", 2005, "a", None), ("c", 2010, "b", None), ("d", 2010, "a", 2012),
         ("e", 2008, "f", None), ("f", 2008, "e", None)],
        "muni_code string, created_year int, origin_code string, extinct_year int")
    values = {("a", 2004): 1000, ("a", 2005): 700, ("b", 2005): 300, ("a", 2009): 800, ("b", 2009): 400, ("a", 2010): 600,
              ("b", 2010): 300, ("c", 2010): 100, ("d", 2010): 50, ("e", 2008): 10, ("f", 2008): 20, ("z", 2004): 5}
    current = spark.createDataFrame(
        [("t", "6", code, str(year), "2101", None, float(v)) for (code, year), v in values.items()],
        "table_code string, NC string, D1C string, D2C string, D3C string, D4C string, value double")
    got = boundaries.population_on_current_boundaries(current, registry).collect()
    found = {(r.muni_code, r.year): r.population for r in got}
    assert found[("a", 2004)] == pytest.approx(600) and found[("b", 2004)] == pytest.approx(300)
    assert found[("c", 2004)] == pytest.approx(100) and ("d", 2004) not in found
    assert (found[("b", 2009)], found[("c", 2009)]) == pytest.approx((300, 100)) and found[("a", 2009)] == pytest.approx(800)
    assert found[("d", 2010)] == 50 and found[("z", 2004)] == 5 and found[("e", 2008)] == 10
    for (code, year), value in values.items():
        assert sum(r.population for r in got if (r.holder_code, r.year) == (code, year)) == pytest.approx(value)


def test_the_yearbook_groups_records_that_were_shuffled_once(spark, odd_dir, monkeypatch):
    plans = []
    monkeypatch.setattr(yearbook, "stage", lambda rows: plans.append(rows._jdf.queryExecution().executedPlan().toString()) or rows)
    yearbook.municipal_yearbook_job(spark, odd_dir)
    assert len(plans) == 1 and plans[0].count("Exchange hashpartitioning") == 1


def test_similar_municipalities_come_from_records_shuffled_once(spark, odd_dir, monkeypatch):
    used = []
    current = yearbook.latest_values
    monkeypatch.setattr(yearbook, "latest_values", lambda *args, **kw: used.append(current(*args, **kw)) or used[-1])
    monkeypatch.setattr(yearbook, "comparable_municipalities", lambda rows: rows)
    yearbook.comparable_municipalities_job(spark, odd_dir)
    plan = used[0].groupBy("D1C", "D2C").count()._jdf.queryExecution().executedPlan().toString()
    assert len(used) == 1 and plan.count("Exchange") == 1

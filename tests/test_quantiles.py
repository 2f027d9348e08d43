"""Exact medians in bounded memory against Python's statistics.median."""

from __future__ import annotations

import random
import statistics

from statlake.operators import quantiles
from statlake.operators.municipal import gini_by_state, top_decile_share
from statlake.operators.quantiles import exact_medians, value_positions


def test_exact_medians_match_python(spark):
    rng = random.Random(3)
    rows = []
    # Made-up groups: one large skewed group, ties, tiny groups, a single value, NULLs.
    rows += [("big", float(rng.randint(0, 500))) for _ in range(60_000)]
    rows += [("ties", 5.0)] * 7 + [("ties", 9.0)] * 6
    rows += [("two", 1.0), ("two", 4.0), ("one", -2.5), ("nulls", None), ("nulls", 3.0)]
    rows += [("wide", rng.uniform(-1e9, 1e9)) for _ in range(20_001)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    got = {r["g"]: r["median"] for r in exact_medians(df, ["g"], "x").collect()}
    want = {}
    for g, x in rows:
        if x is not None:
            want.setdefault(g, []).append(x)
    assert got.keys() == want.keys()
    for g, xs in want.items():
        assert abs(got[g] - statistics.median(xs)) <= 1e-9 * max(1.0, abs(statistics.median(xs))), g


def test_value_positions_cover_each_group_in_order(spark):
    rng = random.Random(5)
    # Made-up groups: a large one with 80 % equal values, a small one, one of a single row, one without a key.
    rows = [("big", float(rng.randint(0, 300))) for _ in range(6_000)] + [("big", 17.0)] * 24_000
    rows += [("small", float(v)) for v in [3, 1, 2, 2]] + [("single", 7.0), (None, 2.0), (None, 2.0), ("small", None)]
    df = spark.createDataFrame(rows, "g string, x double").repartition(5)
    got = value_positions(df, ["g"], "x", buckets=16).collect()
    assert len(got) == len({(g, x) for g, x in rows if x is not None})
    for group in {g for g, _ in rows}:
        want = sorted(x for g, x in rows if g == group and x is not None)
        found = sorted((r for r in got if r["g"] == group), key=lambda r: r["before"])
        assert [x for r in found for x in [r["x"]] * r["copies"]] == want
        assert [r["before"] for r in found] == [want.index(r["x"]) for r in found]
        assert {r["group_size"] for r in found} == {len(want)}


def test_state_figures_compute_their_input_once(spark):
    # The accumulator counts how often a made-up row is computed.
    seen = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield batch

    rows = [("t", "35", "2020", str(i), float(i % 4)) for i in range(40)]
    schema = "table_code string, state_code string, D2C string, D1C string, value double"
    pops = spark.createDataFrame(rows, schema).mapInArrow(count, schema)
    assert gini_by_state(pops).collect()[0]["municipalities"] == 40
    assert top_decile_share(pops).collect()[0]["top_sum"] == 12.0
    assert seen.value == 80


def test_medians_put_only_the_middle_in_order(spark, monkeypatch):
    ordered = []

    def positions(rows, *args, put_in_order=quantiles._positions):
        ordered.append(rows.count())
        return put_in_order(rows, *args)

    monkeypatch.setattr(quantiles, "_positions", positions)
    df = spark.range(1600).selectExpr("'g' AS g", "CAST(id AS DOUBLE) AS x")
    assert exact_medians(df, ["g"], "x").first()["median"] == 799.5
    assert 0 < ordered[0] <= 200

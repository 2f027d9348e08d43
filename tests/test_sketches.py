"""Sketch-based estimates checked against exact counts."""

from __future__ import annotations

import pytest

from statlake.operators import sketches
from statlake.sources.tables import read_input


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_territories_within_five_percent(spark, data_dir):
    rows = read_input(spark, data_dir, "raw_records").collect()
    exact, records = {}, {}
    for r in rows:
        if r["V"] == "Valor" or r["D1C"] is None:
            continue
        exact.setdefault(r["table_code"], set()).add((r["NC"], r["D1C"]))
        records[r["table_code"]] = records.get(r["table_code"], 0) + 1
    got = {r["table_code"]: r for r in sketches.approx_distinct_territories_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for code, r in got.items():
        assert r["records"] == records[code]
        assert abs(r["approx_territories"] - len(exact[code])) <= 0.05 * len(exact[code])


def test_heavy_hitters_bounds(spark, data_dir):
    rows = [r for r in read_input(spark, data_dir, "raw_records").select("V", "D1C").collect() if r["V"] != "Valor"]
    n = len(rows)
    counts = {}
    for r in rows:
        counts[r["D1C"]] = counts.get(r["D1C"], 0) + 1
    got = {r["D1C"]: r for r in sketches.heavy_hitter_territories_job(spark, data_dir).collect()}
    for code, c in counts.items():
        if c >= 0.01 * n:
            assert code in got
        if c < 0.009 * n:
            assert code not in got
    for code, r in got.items():
        assert abs(r["approx_rows"] - counts[code]) <= 0.001 * n
        assert abs(r["share"] - r["approx_rows"] / n) < 1e-12

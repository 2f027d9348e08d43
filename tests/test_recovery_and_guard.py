"""Values recovered from totals, and responses merged only if plausible, on made-up tables."""

from __future__ import annotations

import json
import tempfile
from datetime import datetime

import pytest

from statlake.operators import recovery
from statlake.operators.observations import latest_values
from statlake.sources.tables import read_input


def brute_force_recovery(cells):
    """The four steps over {(level, code): value or None} of one table, variable and period."""
    found = {}

    def parts(level, code):
        return [k for k in cells if k[0] == level and k[1].startswith(code)]

    def fill(key, value, step):
        cells[key] = value
        found[key] = (value, step)

    for level, below, step in (("3", "6", 1), ("2", "3", 2)):
        for key in [k for k in cells if k[0] == level and cells[k] is None]:
            own = parts(below, key[1])
            if own and all(cells[k] is not None for k in own):
                fill(key, sum(cells[k] for k in own), step)
    for level, below, step in (("2", "3", 3), ("3", "6", 4)):
        for key in [k for k in cells if k[0] == level and cells[k] is not None]:
            missing = [k for k in parts(below, key[1]) if cells[k] is None]
            if len(missing) == 1:
                fill(missing[0], cells[key] - sum(cells[k] for k in parts(below, key[1]) if k != missing[0]), step)
    return found


def test_recovered_values_match_brute_force(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        current = latest_values(read_input(spark, data_dir, "raw_records"))
        dictionary = read_input(spark, data_dir, "variable_dictionary")
        additive = {r.var_code for r in dictionary.collect() if r.additive}
        groups = {}
        for r in current.filter("D4C IS NULL AND D1C IS NOT NULL AND NC IN ('2', '3', '6')").collect():
            if r.D3C in additive:
                known = r.value is not None and r.value == r.value
                zero = (r.V or "").strip() in ("-", "..")
                groups.setdefault((r.table_code, r.D3C, r.D2C), {})[r.NC, r.D1C] = r.value if known else 0.0 if zero else None
        want = {(*g, *k): v for g, cells in groups.items() for k, v in brute_force_recovery(cells).items()}
        got = {tuple(r[:5]): (r.value, r.step) for r in recovery.recovered_values(current, dictionary).collect()}
        assert got.keys() == want.keys() and want
        assert all(got[k][1] == step and got[k][0] == pytest.approx(value, abs=1e-3) for k, (value, step) in want.items())


def test_recovery_in_all_steps(spark):
    # Made-up values: state 11 from its municipalities, region 1 from its states, state 22 and municipality 2200002 from totals.
    values = {("6", "1100001"): "1", ("6", "1100002"): " - ", ("3", "11"): "X", ("3", "12"): "5", ("2", "1"): "...",
              ("2", "2"): "100", ("3", "21"): "40", ("3", "22"): "X", ("6", "2200001"): "50", ("6", "2200002"): "X",
              ("3", "31"): "X", ("3", "32"): "X", ("2", "3"): "9"}
    raw = spark.createDataFrame(
        [(1, i, "t", datetime(2024, 1, 1), nc, code, None, "2020", "2020", "1", None, v) for i, ((nc, code), v) in enumerate(values.items())],
        "fetch_id long, row_no int, table_code string, landed_at timestamp, NC string, D1C string, D1N string, D2C string, "
        "D2N string, D3C string, D4C string, V string")
    dictionary = spark.createDataFrame([("1", True)], "var_code string, additive boolean")
    got = {r.D1C: (r.value, r.step) for r in recovery.recovered_values(latest_values(raw), dictionary).collect()}
    assert got == {"11": (1.0, 1), "1": (6.0, 2), "22": (60.0, 3), "2200002": (10.0, 4)}

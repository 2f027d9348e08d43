"""Name matching, name history and lineage checked against brute-force Python versions."""

from __future__ import annotations

import datetime as dt

import pytest

from statlake.functions.names import normalize_text
from statlake.operators import names
from statlake.sources.tables import read_input


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _rows(spark, data_dir, table):
    return [r.asDict() for r in read_input(spark, data_dir, table).collect()]


def test_normalize_text_forms():
    composed = "São João"
    decomposed = "São João"
    assert normalize_text("  " + composed.upper() + "\t ") == normalize_text(decomposed)
    assert normalize_text("a   b") == "a b"


def brute_mismatch(raw, registry, changes):
    reg = {r["muni_code"]: normalize_text(r["muni_name"]) for r in registry}
    former = {}
    for c in changes:
        former.setdefault(c["muni_code"], set()).update({normalize_text(c["old_name"]), normalize_text(c["new_name"])})
    out = {}
    for r in raw:
        if r["V"] == "Valor" or r["NC"] != "6" or r["D1C"] is None or r["D1N"] is None:
            continue
        name = r["D1N"]
        if " - " in name:
            name = name[:name.rindex(" - ")]
        key = (r["D1C"], normalize_text(name))
        out[key] = out.get(key, 0) + 1
    result = set()
    for (code, name), n in out.items():
        status = "current" if reg.get(code) == name else ("former" if name in former.get(code, set()) else "unknown")
        result.add((code, name, status, n))
    return result


def test_name_mismatch_matches_brute_force(spark, data_dir):
    got = {tuple(r) for r in names.name_mismatch_report_job(spark, data_dir).collect()}
    want = brute_mismatch(_rows(spark, data_dir, "raw_records"), _rows(spark, data_dir, "municipalities"),
                          _rows(spark, data_dir, "name_changes"))
    assert got == want


def brute_history(registry, changes):
    out = set()
    by_code = {}
    for c in changes:
        if c["effective_date"] is None:
            continue
        by_code.setdefault(c["muni_code"], []).append(c)
    for m in registry:
        reports = by_code.get(m["muni_code"], [])
        events = {}
        for c in reports:
            events.setdefault((c["effective_date"], normalize_text(c["new_name"])), []).append(c)
        firsts = [min(v, key=lambda c: (c["recorded_at"], c["change_id"])) for v in events.values()]
        firsts.sort(key=lambda c: (c["effective_date"], c["recorded_at"], c["change_id"]))
        versions = [(firsts[0]["old_name"] if firsts else m["muni_name"], None)]
        versions += [(c["new_name"], c["effective_date"]) for c in firsts]
        for i, (name, start) in enumerate(versions):
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            out.add((m["muni_code"], i + 1, name, start, end, i + 1 == len(versions)))
    return out


def test_name_history_matches_brute_force(spark, data_dir):
    got = {tuple(r) for r in names.name_history_scd2_job(spark, data_dir).collect()}
    want = brute_history(_rows(spark, data_dir, "municipalities"), _rows(spark, data_dir, "name_changes"))
    assert got == want


def brute_roots(registry):
    origin = {r["muni_code"]: r["origin_code"] for r in registry}
    out = {}
    for code in origin:
        seen, cur, depth = {code}, code, 0
        while origin[cur] is not None and origin[cur] in origin:
            cur = origin[cur]
            depth += 1
            if cur in seen:
                cur, depth = None, None
                break
            seen.add(cur)
        out[code] = (cur, depth)
    return out


def test_lineage_roots_match_brute_force(spark, data_dir):
    got = {r["muni_code"]: (r["root_code"], r["depth"]) for r in names.municipality_lineage_root_job(spark, data_dir).collect()}
    assert got == brute_roots(_rows(spark, data_dir, "municipalities"))


def test_lineage_handles_cycles_and_deep_chains(spark):
    # Made-up registry: a chain of 9 links, a two-node cycle with a tail, and an unregistered origin.
    rows = [("m0", None)] + [(f"m{i}", f"m{i - 1}") for i in range(1, 10)]
    rows += [("c1", "c2"), ("c2", "c1"), ("t1", "c1"), ("u1", "zz")]
    reg = spark.createDataFrame(rows, "muni_code string, origin_code string")
    got = {r["muni_code"]: (r["root_code"], r["depth"]) for r in names.lineage_roots(reg).collect()}
    assert got["m9"] == ("m0", 9) and got["m0"] == ("m0", 0)
    assert got["c1"] == (None, None) and got["t1"] == (None, None)
    assert got["u1"] == ("u1", 0)


def test_name_as_of_year_picks_version_in_force(spark):
    # Made-up registry and renaming reports.
    reg = spark.createDataFrame([("3550308", "Nova Vila")], "muni_code string, muni_name string")
    changes = spark.createDataFrame(
        [(1, "3550308", "Velha Vila", "Nova  Vila", dt.date(2010, 3, 1), dt.datetime(2010, 5, 1), "a"),
         (2, "3550308", "Velha Vila", "nova vila", dt.date(2010, 3, 1), dt.datetime(2012, 5, 1), "b")],
        "change_id long, muni_code string, old_name string, new_name string, effective_date date, "
        "recorded_at timestamp, source string")
    history = names.name_history(reg, changes)
    assert history.count() == 2
    current = spark.createDataFrame(
        [("t", "6", "3550308", "2009", "2101", None, "Velha Vila - XX"),
         ("t", "6", "3550308", "2011", "2101", None, "VELHA VILA - XX")],
        "table_code string, NC string, D1C string, D2C string, D3C string, D4C string, D1N string")
    got = {r["D2C"]: (r["name_in_force"], r["matches"]) for r in names.names_as_of_year(current, history).collect()}
    assert got == {"2009": ("Velha Vila", True), "2011": ("Nova  Vila", False)}


def test_name_as_of_year_matches_brute_force(spark, data_dir):
    from statlake.operators.observations import latest_values
    current = latest_values(read_input(spark, data_dir, "raw_records"))
    history = {}
    for r in names.name_history_scd2_job(spark, data_dir).collect():
        history.setdefault(r["muni_code"], []).append(r)
    want = set()
    for r in current.filter("NC = '6'").collect():
        if r["D2C"] is None or len(r["D2C"]) != 4 or not r["D2C"].isdigit():
            continue
        day = dt.date(int(r["D2C"]), 7, 1)
        in_force = None
        for v in history.get(r["D1C"], []):
            if (v["valid_from"] is None or v["valid_from"] <= day) and (v["valid_to"] is None or v["valid_to"] > day):
                in_force = v["name"]
        landed = r["D1N"]
        matches = None
        if landed is not None and in_force is not None:
            stripped = landed[:landed.rindex(" - ")] if " - " in landed else landed
            matches = normalize_text(stripped) == normalize_text(in_force)
        want.add((r["table_code"], r["D1C"], r["D2C"], r["D3C"], r["D4C"], landed, in_force, matches))
    got = {tuple(r) for r in names.name_as_of_year_job(spark, data_dir).collect()}
    assert got == want

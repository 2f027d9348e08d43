"""Audit jobs against SQL, and payload audits against brute-force parsing with the json module."""

from __future__ import annotations

import json
import re

import pytest

from conftest import assert_same_rows
from statlake.operators import audit
from statlake.sources import payloads
from statlake.sources.tables import read_input


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (audit.value_symbol_census_job, audit.VALUE_SYMBOL_CENSUS_SQL),
    (audit.unit_consistency_check_job, audit.UNIT_CONSISTENCY_CHECK_SQL),
    (audit.catalog_coverage_check_job, audit.CATALOG_COVERAGE_CHECK_SQL),
    (audit.refresh_candidates_job, audit.REFRESH_CANDIDATES_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def brute_reason(r):
    if r["http_status"] is None:
        return "timeout"
    if r["http_status"] != 200:
        return "http_error"
    body = r["body"]
    if body is None or body.strip() == "":
        return "empty_body"
    try:
        doc = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, list):
        return "not_array"
    if not doc:
        return "empty_array"
    if not all(isinstance(x, dict) for x in doc):
        return "not_objects"
    return None


def _responses(spark, data_dir):
    unique = {}
    for r in read_input(spark, data_dir, "api_responses").collect():
        unique.setdefault(r["fetch_id"], r.asDict())
    return unique


def test_rejections_match_json_module(spark, data_dir):
    got = {r["fetch_id"]: r["reason"] for r in
           payloads.rejected_responses(read_input(spark, data_dir, "api_responses")).collect()}
    want = {f: brute_reason(r) for f, r in _responses(spark, data_dir).items() if brute_reason(r)}
    assert got == want


def test_reasons_for_made_up_bodies(spark):
    # Made-up responses covering every rejection reason.
    rows = [(1, "t", 200, '[{"V":"1"}]'), (2, "t", None, None), (3, "t", 500, "<html>"), (4, "t", 200, "  "),
            (5, "t", 200, '[{"V":'), (6, "t", 200, '{"a":"b"}'), (7, "t", 200, "[]"), (8, "t", 200, '[{"V":"1"}, 3]'),
            (1, "t", 200, '[{"V":"1"}]')]
    df = spark.createDataFrame(rows, "fetch_id long, table_code string, http_status int, body string")
    got = {r["fetch_id"]: r["reason"] for r in payloads.classify_responses(df).collect()}
    assert got == {1: None, 2: "timeout", 3: "http_error", 4: "empty_body", 5: "malformed_json",
                   6: "not_array", 7: "empty_array", 8: "not_objects"}


def test_records_and_keys_match_json_module(spark, data_dir):
    responses = _responses(spark, data_dir)
    want_rows, keys = set(), set()
    for f, r in responses.items():
        if brute_reason(r) is None:
            for i, obj in enumerate(json.loads(r["body"])):
                keys.update(obj)
                want_rows.add((f, i, obj.get("V"), obj.get("D1C")))
    parsed = payloads.parse_payload_records(read_input(spark, data_dir, "api_responses"))
    assert set(parsed.columns) == {"fetch_id", "row_no"} | keys
    got = {(r["fetch_id"], r["row_no"], r["V"], r["D1C"]) for r in parsed.collect()}
    assert got == want_rows


def test_fetch_status_and_key_usage(spark, data_dir):
    responses = _responses(spark, data_dir)
    status = {r["table_code"]: r.asDict() for r in audit.fetch_status_summary_job(spark, data_dir).collect()}
    for code, row in status.items():
        mine = [r for r in responses.values() if r["table_code"] == code]
        assert row["responses"] == len(mine)
        assert row["valid"] == sum(brute_reason(r) is None for r in mine)
        assert row["valid"] + row["http_errors"] + row["timeouts"] + row["invalid_bodies"] == row["responses"]
    usage = {r["key_name"]: (r["responses"], r["records"]) for r in audit.payload_schema_drift_job(spark, data_dir).collect()}
    want = {}
    for f, r in responses.items():
        if brute_reason(r) is None:
            seen = set()
            for obj in json.loads(r["body"]):
                for k in obj:
                    n = want.setdefault(k, [0, 0])
                    n[1] += 1
                    if k not in seen:
                        n[0] += 1
                        seen.add(k)
    assert usage == {k: tuple(v) for k, v in want.items()}


def test_request_consistency_matches_brute_force(spark, data_dir):
    responses = _responses(spark, data_dir)
    got = {r["fetch_id"]: tuple(r)[1:] for r in audit.request_response_consistency_job(spark, data_dir).collect()}
    want = {}
    for f, r in responses.items():
        if brute_reason(r) is not None:
            continue
        url = r["url"]
        level = re.search(r"/n([0-9]+)(/|$)", url).group(1)
        variables = re.search(r"/v/([^/]+)", url).group(1)
        periods = re.search(r"/p/([^/]+)", url).group(1)
        table = re.search(r"/t/([^/]+)", url).group(1)
        objs = [o for o in json.loads(r["body"]) if o.get("V") != "Valor"]

        def bad(value, requested):
            return value is None or (requested != "all" and value not in requested.split(","))
        want[f] = (len(objs), sum(o.get("NC") != level for o in objs),
                   sum(bad(o.get("D3C"), variables) for o in objs), sum(bad(o.get("D2C"), periods) for o in objs),
                   table == r["table_code"])
    assert got == want

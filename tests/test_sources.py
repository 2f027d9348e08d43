"""Bronze landing, incremental append, revision merge and the API fetch."""

from __future__ import annotations

import json
import os
import tempfile
from statlake.sources import http, landing
from statlake.sources.payloads import classify_responses, parse_payload_records
from statlake.sources.tables import append_table, read_input, read_table


def fresh() -> str:
    return tempfile.mkdtemp(prefix="statlake-test-")


def _valid_bodies(spark, data_dir):
    out = {}
    for r in read_input(spark, data_dir, "api_responses").collect():
        if r["http_status"] != 200 or r["body"] is None:
            continue
        try:
            doc = json.loads(r["body"])
        except ValueError:
            continue
        if isinstance(doc, list) and doc and all(isinstance(x, dict) for x in doc):
            out[r["fetch_id"]] = (r, doc)
    return out


def test_bronze_ingest_lands_each_fetch_once(spark, odd_dir):
    bronze = landing.bronze_ingest_job(spark, odd_dir)
    assert bronze.columns[:3] == ["fetch_id", "table_code", "row_no"]
    want = {(f, i, o.get("V")) for f, (r, doc) in _valid_bodies(spark, odd_dir).items() for i, o in enumerate(doc)}
    got = [(r["fetch_id"], r["row_no"], r["V"]) for r in bronze.collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_quarantine_lists_each_invalid_fetch(spark, odd_dir):
    got = landing.payload_validation_quarantine_job(spark, odd_dir)
    ids = [r["fetch_id"] for r in got.collect()]
    assert len(ids) == len(set(ids))
    valid = set(_valid_bodies(spark, odd_dir))
    all_ids = {r["fetch_id"] for r in read_input(spark, odd_dir, "api_responses").collect()}
    assert set(ids) == all_ids - valid


def test_bodies_with_text_after_the_array_are_malformed(spark):
    # Made-up bodies: one complete array, and arrays with something behind them or cut short.
    bodies = ['[{"V":"1"}]', ' [{"V":"1"}]\n', '[{"V":"1"}] trailing', '[{"V":"1"}][{"V":"2"}]', '[{"V":"1"}]]', '[{"V":"1"},', "{}", "[]",
              '[{"V":"1"}],"x":1', '[{"V":"1"}],"r":[{"V":"2"}]', '[{"V":"1"}],[{"V":"2"}]']
    rows = [(i, "u", "t", None, 200, b, 1) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows, "fetch_id long, url string, table_code string, requested_at timestamp, "
                                            "http_status int, body string, elapsed_ms int")
    reasons = {r["fetch_id"]: r["reason"] for r in classify_responses(responses).collect()}
    assert reasons == {0: None, 1: None, 2: "malformed_json", 3: "malformed_json", 4: "malformed_json",
                       5: "malformed_json", 6: "not_array", 7: "empty_array", 8: "malformed_json", 9: "malformed_json",
                       10: "malformed_json"}
    kept = spark.sparkContext._jsc.getPersistentRDDs().size()
    assert parse_payload_records(responses).collect() == [(0, 0, "1"), (1, 0, "1")]
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == kept


def test_a_replayed_first_batch_is_not_stored_again(spark):
    path, rows = fresh() + "/table", spark.range(3)
    for _ in range(2):
        append_table(rows, path, label="batch-0")
    assert read_table(spark, path).count() == 3


def test_fetch_reads_local_files_in_parallel(spark):
    folder = fresh()
    # Made-up response body served from a local file.
    body = json.dumps([{"V": "Valor"}, {"V": "1"}])
    path = os.path.join(folder, "t1.json")
    with open(path, "w") as f:
        f.write(body)
    urls = spark.createDataFrame([("t1", "file://" + path), ("t2", "file://" + folder + "/missing.json")],
                                 "table_code string, url string")
    got = {r["table_code"]: r for r in http.fetch_urls(urls, timeout=5, partitions=2).collect()}
    assert got["t1"]["body"] == body
    assert got["t2"]["error"] is not None and got["t2"]["body"] is None


def test_fetched_responses_can_be_landed(spark):
    folder = fresh()
    # Made-up response bodies served from local files; the second one is cut off.
    for name, body in [("a", '[{"V": "Valor"}, {"V": "1"}]'), ("b", '[{"V": "Valor"}, {"V"')]:
        with open(os.path.join(folder, name), "w") as f:
            f.write(body)
    urls = spark.createDataFrame([(n, f"file://{folder}/{n}") for n in "abc"], "table_code string, url string")
    bronze = landing.land_from_api(urls, folder + "/bronze", folder + "/rejected").collect()
    assert sorted((r["table_code"], r["row_no"], r["V"]) for r in bronze) == [("a", 0, "Valor"), ("a", 1, "1")]
    rejected = read_table(spark, folder + "/rejected").collect()
    assert {r["table_code"] for r in rejected} == {"b", "c"}
    assert len({r["fetch_id"] for r in [*bronze, *rejected]}) == 3


def test_busy_and_silent_servers_are_asked_again():
    # Made-up statuses instead of a server; None is a timeout.
    cases = [([429, 503, 200, 200], 200, 3), ([404, 200], 404, 1), ([500] * 9, 500, 4), ([None, 200], 200, 2), ([None] * 9, None, 4),
             ([600, 200], 600, 1)]
    for statuses, want, tries in cases:
        got = http.ask_patiently({}, lambda request, timeout: (statuses[request["attempt"] - 1], None), attempts=4, pause=0)
        assert (got["http_status"], got["attempts"]) == (want, tries)

    def unknown_host(request, timeout):
        raise OSError("no such host")

    got = http.ask_patiently({}, unknown_host, pause=0)
    assert got["attempts"] == 1 and "no such host" in got["error"]


def test_fetched_answers_are_landed_or_set_aside(spark):
    # Made-up answers: the status of each attempt, and the body that comes with 200.
    answers = {1: ([503, 200], '[{"V":"Valor"},{"V":"1"}]'), 2: ([None, None, None], None), 3: ([404], None), 4: ([200], "[]")}

    def answer(request, timeout):
        statuses, body = answers[request["fetch_id"]]
        status = statuses[request["attempt"] - 1]
        return status, body if status == 200 else None

    requests = spark.createDataFrame([(i, "t", f"u{i}") for i in answers], "fetch_id long, table_code string, url string")
    root = fresh()
    got = landing.fetch_to_bronze(requests, root + "/bronze", root + "/rejected", answer, pause=0).collect()
    assert {r.fetch_id: tuple(r[3:]) for r in got} == {
        1: (2, "landed", 2), 2: (3, "timeout", 0), 3: (1, "http_error", 0), 4: (1, "empty_array", 0)}


def test_archive_gives_the_rows_of_the_bodies(spark, odd_dir):
    responses = read_input(spark, odd_dir, "api_responses").filter("http_status = 200 AND body IS NOT NULL")
    root = fresh()
    (responses.dropDuplicates(["fetch_id"]).select("body", "table_code", "fetch_id").write
     .partitionBy("table_code", "fetch_id").text(root + "/archive"))
    got = landing.land_archive(spark, root + "/archive", root + "/bronze", root + "/rejected")
    want = landing.land_responses(responses, root + "/other", root + "/other_rejected")
    assert got.columns == want.columns and sorted(map(str, got.collect())) == sorted(map(str, want.collect()))
    rejected = [sorted(map(str, read_table(spark, root + name).collect())) for name in ("/rejected", "/other_rejected")]
    assert rejected[0] == rejected[1] != []


def test_request_urls_from_catalog(spark, small_dir):
    urls = http.request_urls(read_input(spark, small_dir, "stat_tables"), "https://api.example/values")
    rows = urls.collect()
    assert rows and all(r["url"].startswith("https://api.example/values/t/" + r["table_code"] + "/n") for r in rows)

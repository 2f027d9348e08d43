"""Layer tables, the refresh, its runner and per-table refine."""

from __future__ import annotations

import json
import tempfile

import pytest
from pyspark.sql import functions as F

from statlake.operators import  refine
from statlake.plans import refresh, runner
from statlake.sources.tables import (
    SchemaConflict,
    append_table,
    read_table,
    write_table,
)


def fresh() -> str:
    return tempfile.mkdtemp(prefix="statlake-test-")


def _sorted(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def test_strict_overwrite_rules(spark):
    path = fresh() + "/t"
    write_table(spark.createDataFrame([(1, "a")], "a int, b string"), path)
    write_table(spark.createDataFrame([(2, "b")], "a int, b string"), path)
    assert _sorted(read_table(spark, path)) == [(2, "b")]
    with pytest.raises(SchemaConflict):
        write_table(spark.createDataFrame([(3, "c", "x")], "a int, b string, c string"), path)
    with pytest.raises(SchemaConflict):
        write_table(spark.createDataFrame([("3", "c")], "a string, b string"), path)
    assert _sorted(read_table(spark, path)) == [(2, "b")]
    write_table(spark.createDataFrame([(4,)], "a int"), path)
    assert _sorted(read_table(spark, path)) == [(4, None)]


def test_merge_widens_schema(spark):
    path = fresh() + "/t"
    write_table(spark.createDataFrame([(1, "old")], "a int, b string"), path)
    write_table(spark.createDataFrame([(2, "new")], "a int, c string"), path, "merge")
    got = read_table(spark, path)
    assert got.columns == ["a", "c", "b"]
    assert _sorted(got) == [(2, "new", None)]
    with pytest.raises(SchemaConflict):
        write_table(spark.createDataFrame([("x",)], "a string"), path, "merge")


def test_failed_write_keeps_previous_table(spark):
    path = fresh() + "/t"
    write_table(spark.range(10).withColumnRenamed("id", "a"), path)
    failing = spark.range(1000).repartition(4).select(
        F.when(F.col("id") == 999, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("a"))
    with pytest.raises(Exception):
        write_table(failing, path)
    assert read_table(spark, path).count() == 10


def test_append_batches_once(spark):
    path = fresh() + "/t"
    append_table(spark.createDataFrame([(1,)], "a long"), path, label="b1")
    append_table(spark.createDataFrame([(2,)], "a long"), path, label="b2")
    append_table(spark.createDataFrame([(2,)], "a long"), path, label="b2")
    assert _sorted(read_table(spark, path)) == [(1,), (2,)]


def _made_up_responses(spark, negative: bool):
    # Made-up API responses: a header object and three states for one year.
    header = {"NC": "Territorial Level (Code)", "NN": "Territorial Level", "MC": "Unit (Code)", "MN": "Unit",
              "V": "Valor", "D1C": "State (Code)", "D1N": "State", "D2C": "Year (Code)", "D2N": "Year",
              "D3C": "Variable (Code)", "D3N": "Variable"}
    rows = [header] + [
        {"NC": "3", "NN": "State", "MC": "101", "MN": "Persons", "V": v, "D1C": c, "D1N": n, "D2C": "2020",
         "D2N": "2020", "D3C": "2101", "D3N": "Population"}
        for c, n, v in [("35", "Alpha", "400"), ("31", "Beta", "-5" if negative else "200"), ("23", "Gamma", "...")]]
    return spark.createDataFrame(
        [(1, "https://values.example/t/9/n3/all/v/2101/p/2020", "9", 200, json.dumps(rows)),
         (2, "https://values.example/t/9/n3/all/v/2101/p/2021", "9", 500, "<html>")],
        "fetch_id long, url string, table_code string, http_status int, body string")


def test_gold_refresh_counts(spark, small_dir):
    got = {r["table_name"]: r["row_count"] for r in refresh.gold_refresh_from_bronze_job(spark, small_dir).collect()}
    assert got["silver"] == refine.silver_refine_job(spark, small_dir).count()


def test_runner_stops_at_failing_layer(spark, small_dir):
    layout = refresh.Layout(fresh())
    layers = runner.refresh_layers(_made_up_responses(spark, negative=True), layout)
    statuses, failure = runner.run_layers(spark, layers)
    assert [tuple(r) for r in statuses.collect()] == [
        ("bronze", 1, "succeeded"), ("silver", 2, "succeeded"), ("quality", 3, "failed"), ("gold", 4, "skipped")]
    assert failure.layer == "quality"


def test_recorded_run_stores_statuses_and_names_the_failed_layer(spark):
    def broken():
        raise ValueError("made up")

    path = fresh() + "/statuses"
    with pytest.raises(runner.LayerFailed, match="second"):
        runner.run_and_record(spark, [("first", lambda: None), ("second", broken), ("third", broken)], path)
    assert sorted((r["position"], r["status"]) for r in read_table(spark, path).collect()) == [
        (1, "succeeded"), (2, "failed"), (3, "skipped")]


def test_runner_enforces_time_limit(spark):
    slow = spark.range(0, 50_000_000, numPartitions=4).select(F.sum(F.sqrt("id")))

    def too_slow():
        import time
        slow.collect()
        time.sleep(5)

    statuses, failure = runner.run_layers(spark, [("a", too_slow), ("b", lambda: None)], limit=1)
    assert [r["status"] for r in statuses.collect()] == ["failed", "skipped"]
    assert isinstance(failure.cause, TimeoutError)


def test_multi_table_refine_equals_silver(spark, small_dir):
    got = refresh.multi_table_refine_job(spark, small_dir)
    want = refine.silver_refine_job(spark, small_dir)
    assert got.columns == want.columns
    assert _sorted(got) == _sorted(want)


def test_overwrite_roundtrip(spark, small_dir):
    got = refresh.overwrite_sink_roundtrip_job(spark, small_dir)
    assert _sorted(got) == _sorted(refine.silver_refine_job(spark, small_dir))

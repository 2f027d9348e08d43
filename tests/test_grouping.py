"""Side-table joins and copy removal give the same rows whether the side table is broadcast or not."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from statlake.operators.grouping import (
    SHUFFLE_CLEANUP_CONF,
    attach_group_aggregates,
    discard_staged,
    distinct_rows,
    fits_broadcast,
    shuffled_by,
    stage,
)
from statlake.session import BROADCAST_ROWS_CONF


NO_BROADCAST = {BROADCAST_ROWS_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def no_broadcast(spark):
    for k, v in NO_BROADCAST.items():
        spark.conf.set(k, v)
    yield
    for k in NO_BROADCAST:
        spark.conf.unset(k)


def _rows(df):
    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)


# Made-up rows: a repeated (a, b) key with equal and differing payloads, and NULL keys.
ROWS = [(1, 1, "x"), (1, 1, "x"), (1, 1, "y"), (1, 2, "x"), (None, 1, "z"), (None, 1, "z"), (2, None, None),
        (2, None, None), (3, 3, None)]


def test_distinct_rows_equals_distinct(spark):
    df = spark.createDataFrame(ROWS, "a int, b int, c string").repartition(3)
    assert _rows(distinct_rows(df, ["a", "b"])) == _rows(df.distinct())


def test_distinct_rows_fallback(spark, no_broadcast):
    df = spark.createDataFrame(ROWS, "a int, b int, c string").repartition(3)
    assert _rows(distinct_rows(df, ["a", "b"])) == _rows(df.distinct())


def test_distinct_rows_shuffles_by_the_copy_key_alone(spark, no_broadcast):
    df = spark.createDataFrame([(1, 1, "x"), (1, 1, "x"), (1, 1, "y"), (None, 1, "x"), (None, 1, "x")], "a int, b int, c string")
    found = distinct_rows(df, ["a", "b"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(a" in plan
    assert "Aggregate" not in plan[plan.index("Exchange"):]
    assert found.count() == 3


def test_large_group_tables_are_joined_without_sorting(spark, no_broadcast):
    df = spark.createDataFrame([(1, 2.0), (1, 3.0), (None, 4.0), (None, 5.0)], "g int, v double")
    found = attach_group_aggregates(df, ["g"], {"total": F.sum("v")})
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan and "Broadcast" not in plan
    assert _rows(found) == _rows(spark.createDataFrame(
        [(1, 2.0, 5.0), (1, 3.0, 5.0), (None, 4.0, 9.0), (None, 5.0, 9.0)], "g int, v double, total double"))


def test_group_aggregates_with_null_keys(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 2.0), (None, 5.0), (None, None)], "k string, v double")
    got = _rows(attach_group_aggregates(df, ["k"], {"total": F.sum("v")}))
    assert got == _rows(spark.createDataFrame(
        [("a", 1.0, 3.0), ("a", 2.0, 3.0), (None, 5.0, 5.0), (None, None, 5.0)], "k string, v double, t double"))


def test_remove_staged_deletes_only_staged_folders(spark):
    import os
    from statlake.operators.grouping import remove_staged, stage
    staged = stage(spark.range(3))
    folder = staged.inputFiles()[0].rsplit("/", 1)[0].replace("file:", "")
    assert os.path.isdir(folder)
    assert remove_staged(spark) >= 1
    assert not os.path.exists(folder)


def test_side_tables_are_measured_in_bytes(spark):
    rows = spark.createDataFrame([("k", "x" * 1000, [1, 2])], "k string, v string, `list.of` array<int>")
    assert fits_broadcast(rows) and fits_broadcast(rows.limit(0))
    spark.conf.set("statlake.broadcast.maxBytes", "500")
    try:
        assert not fits_broadcast(rows) and fits_broadcast(rows.drop("v"))
    finally:
        spark.conf.unset("statlake.broadcast.maxBytes")


def test_staging_keeps_the_rows_and_the_session_setting(spark):
    staged = stage(spark.range(100).groupBy((F.col("id") % 7).alias("k")).count())
    assert {r["k"]: r["count"] for r in staged.collect()} == {k: 15 if k < 2 else 14 for k in range(7)}
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


def test_discarding_a_staged_table_leaves_others(spark):
    kept, gone = stage(spark.range(5)), stage(spark.range(6).limit(0))
    assert discard_staged(gone) == 1
    assert kept.count() == 5


def test_shuffled_rows_get_more_tasks_as_they_grow(spark, monkeypatch):
    monkeypatch.setattr("statlake.operators.grouping.ROWS_PER_TASK", 10)
    assert shuffled_by(spark.range(200), ["id"]).rdd.getNumPartitions() == 21
    assert shuffled_by(spark.range(20), ["id"]).rdd.getNumPartitions() <= 8


def test_shuffled_rows_are_not_joined_into_larger_tasks(spark, monkeypatch):
    monkeypatch.setattr("statlake.operators.grouping.ROWS_PER_TASK", 100)
    groups = shuffled_by(spark.range(700), ["id"]).groupBy("id").count()
    sizes = groups.groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 8 and max(r["count"] for r in sizes) < 150

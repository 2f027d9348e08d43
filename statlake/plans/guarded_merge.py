"""Merging new responses only if they agree well enough with the values already stored.

A faulty answer, for example one that is cut short or in another unit, differs from
the stored values in many places at once, while true revisions are few and small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.values import is_numeric_value
from statlake.operators.grouping import join_small, null_safe_condition, stage
from statlake.operators.observations import OBSERVATION_KEY
from statlake.operators.refine import not_header
from statlake.plans.incremental import response_records, store_current, upsert_records
from statlake.session import new_run_dir
from statlake.sources.publishing import publish, read_published
from statlake.sources.tables import read_input

# The most that may be missing or moved, as shares of the values compared, and the change that counts as a move.
MOST_LOST, MOST_MOVED, MOVE = 0.02, 0.02, 0.2
# A response answers for whole slices: all territories of a level, for one period, variable and category.
SLICE = ["table_code", "NC", "D2C", "D3C", "D4C"]


def compare_responses(current: DataFrame, incoming: DataFrame, move: float = MOVE) -> DataFrame:
    """For each fetch, the stored numbers it answers for (scope), and how many of them it lacks (lost) or changes (moved)."""
    new = stage(incoming.groupBy("fetch_id", *OBSERVATION_KEY).agg(F.max_by("value", "row_no").alias("new")))
    slices = new.select(F.col("fetch_id").alias("fetch"), *[F.col(k).alias(f"__{k}") for k in SLICE]).distinct()
    scope = join_small(current.filter(is_numeric_value("value")).select(*OBSERVATION_KEY, F.col("value").alias("old")),
                       slices, [(k, f"__{k}") for k in SLICE], "inner")
    pairs = [("fetch", "fetch_id"), *((k, k) for k in OBSERVATION_KEY)]
    compared = scope.join(new, null_safe_condition(scope, new, pairs), "left").select("fetch", "old", "new")
    lost = ~is_numeric_value("new")
    return compared.groupBy(F.col("fetch").alias("fetch_id")).agg(
        F.count("*").alias("scope"), F.count_if(lost).alias("lost"),
        F.count_if(~lost & (F.abs(F.col("new") - F.col("old")) > move * F.abs("old"))).alias("moved"))


def merge_plausible(responses: DataFrame, landed_fetch_ids: DataFrame, root: str, most_lost: float = MOST_LOST,
                    most_moved: float = MOST_MOVED, move: float = MOVE) -> DataFrame:
    """Merge the plausible ones of the new responses into the current values below ``root``.

    A response is held back, and written to ``quarantine``, if it lacks more than
    ``most_lost`` of the stored numbers it answers for, or changes more than
    ``most_moved`` of the others by more than ``move``.  Returns one row per new
    fetch with these figures, the decision, and how many current values come from it.
    """
    spark = responses.sparkSession
    # Parsing the bodies takes most of the time, so it is done once.
    parsed = stage(response_records(responses, landed_fetch_ids, headers=True))
    fetches, incoming = parsed.select("fetch_id", "table_code").distinct(), parsed.filter(not_header("V"))
    figures = compare_responses(read_published(spark, f"{root}/current"), incoming, move)
    judged = stage(fetches.join(figures, "fetch_id", "left").na.fill(0, ["scope", "lost", "moved"]).withColumn(
        "accepted", (F.col("lost") <= most_lost * F.col("scope"))
        & (F.col("moved") <= most_moved * (F.col("scope") - F.col("lost")))))
    held_back = judged.filter("NOT accepted").select(F.col("fetch_id").alias("__held"), "scope", "lost", "moved")
    publish(join_small(responses, held_back, [("fetch_id", "__held")], "inner"), f"{root}/quarantine")
    plausible = join_small(incoming, held_back.select("__held"), [("fetch_id", "__held")], "leftanti")
    sources = upsert_records(root, plausible).groupBy("fetch_id").agg(F.count("*").alias("current_keys"))
    return judged.join(sources, "fetch_id", "left").na.fill(0, ["current_keys"]).select(
        "fetch_id", "table_code", "scope", "lost", "moved", "accepted", "current_keys")


def guarded_response_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newly arrived responses, compared with the current values of the landed records and merged if plausible."""
    root, records = new_run_dir(spark, "guarded_merge"), read_input(spark, data_dir, "raw_records")
    store_current(records, root)
    return merge_plausible(read_input(spark, data_dir, "api_responses"), records.select("fetch_id"), root)

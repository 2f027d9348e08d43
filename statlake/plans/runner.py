"""Running layer jobs in order, each within a time limit, stopping at the first failure.

Each layer runs in its own thread under a Spark job group.  When a layer
overruns its limit the group's jobs are cancelled, the layer counts as
failed, and the layers after it are skipped.
"""

from __future__ import annotations

import logging
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from statlake.operators.indicators import share_of_total, stored_deviation, top_n_per_group
from statlake.operators.quality import enforce_gate
from statlake.operators.refine import silver_rows
from statlake.plans.refresh import Layout, land_bronze
from statlake.session import new_run_dir
from statlake.sources.tables import read_input, read_table, write_and_count, write_table

# Time limit of one layer, in seconds.
LAYER_TIME_LIMIT = 300

STATUS_SCHEMA = StructType([
    StructField("layer", StringType()),
    StructField("position", IntegerType()),
    StructField("status", StringType()),
])


class LayerFailed(RuntimeError):
    """A layer raised an error or overran its time limit."""

    def __init__(self, layer: str, cause: BaseException | None):
        super().__init__(f"run stopped: layer '{layer}' failed ({cause!r})")
        self.layer = layer
        self.cause = cause


def _run_with_limit(spark: SparkSession, work: Callable[[], object], limit: float) -> BaseException | None:
    group = f"statlake-layer-{uuid.uuid4().hex[:8]}"
    outcome: dict[str, BaseException | None] = {"error": None}

    def target() -> None:
        spark.sparkContext.setJobGroup(group, "layer job", interruptOnCancel=True)
        try:
            work()
        except BaseException as exc:
            outcome["error"] = exc

    thread = threading.Thread(target=target, daemon=True)
    thread.start()
    thread.join(limit)
    if thread.is_alive():
        # Between two jobs there is nothing to cancel, so go on until the layer has really ended.
        while thread.is_alive():
            spark.sparkContext.cancelJobGroup(group)
            thread.join(1)
        return TimeoutError(f"layer overran {limit} seconds")
    return outcome["error"]


def run_layers(spark: SparkSession, layers: list[tuple[str, Callable[[], object]]],
               limit: float = LAYER_TIME_LIMIT) -> tuple[DataFrame, LayerFailed | None]:
    """Run layers in order; returns their statuses and the failure that stopped the run, if any."""
    statuses, failure = [], None
    for position, (name, work) in enumerate(layers, start=1):
        if failure is not None:
            statuses.append((name, position, "skipped"))
            continue
        error = _run_with_limit(spark, work, limit)
        if error is None:
            statuses.append((name, position, "succeeded"))
        else:
            statuses.append((name, position, "failed"))
            failure = LayerFailed(name, error)
    return spark.createDataFrame(statuses, STATUS_SCHEMA), failure


def run_and_record(spark: SparkSession, layers: list[tuple[str, Callable[[], object]]], status_path: str,
                   limit: float = LAYER_TIME_LIMIT) -> None:
    """Run layers in order and store their statuses; ends in LayerFailed, naming the layer, if one failed."""
    statuses, failure = run_layers(spark, layers, limit)
    write_table(statuses, status_path, "replace")
    if failure is not None:
        raise failure


def refresh_layers(responses: DataFrame, layout: Layout) -> list[tuple[str, Callable[[], object]]]:
    """The refresh as four layer jobs: bronze, silver, quality and gold."""
    spark = responses.sparkSession

    def bronze():
        land_bronze(responses, layout)

    def silver():
        write_and_count(silver_rows(read_table(spark, layout.table("bronze"))), layout.table("silver"), "strict")

    def quality():
        enforce_gate(read_table(spark, layout.table("silver")))

    def gold():
        stored = read_table(spark, layout.table("silver"))
        write_and_count(top_n_per_group(stored), layout.table("ranking"), "strict")
        write_and_count(share_of_total(stored), layout.table("share"), "merge")
        write_and_count(stored_deviation(stored), layout.table("deviation"), "strict")

    return [("bronze", bronze), ("silver", silver), ("quality", quality), ("gold", gold)]


def layer_runner_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses of the four refresh layers run in order from the stored API responses.

    The statuses are the result, so a failed layer is reported as a logged
    error instead of an exception.
    """
    layout = Layout(new_run_dir(spark, "layer_runner"))
    path = layout.table("layer_statuses")
    try:
        run_and_record(spark, refresh_layers(read_input(spark, data_dir, "api_responses"), layout), path)
    except LayerFailed as failure:
        logging.getLogger(__name__).error("%s", failure)
    return read_table(spark, path)

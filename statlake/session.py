"""Session helpers: building a session and finding shared storage for job output."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Largest number of rows a side table may have before it is broadcast to every task.
BROADCAST_ROWS_CONF = "statlake.broadcast.maxRows"
DEFAULT_BROADCAST_ROWS = 200_000

# Root folder for tables the jobs write; defaults to a folder below spark.checkpoint.dir.
WAREHOUSE_CONF = "statlake.warehouse.dir"


def build_session(master: str = "local[*]", app_name: str = "statlake",
                  shuffle_partitions: int | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on, the web UI off and UTC timestamps.

    Without ``shuffle_partitions``, Spark's own setting holds.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def broadcast_byte_limit(spark: SparkSession) -> int:
    """Largest measured size of a side table that may be broadcast (``statlake.broadcast.maxBytes``)."""
    return int(spark.conf.get("statlake.broadcast.maxBytes", str(64 << 20)))


def broadcast_row_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(BROADCAST_ROWS_CONF, str(DEFAULT_BROADCAST_ROWS)))


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    On a cluster ``spark.checkpoint.dir`` must name shared storage; it is read
    from the session.  Only a local-mode session without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not _is_local(spark):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="statlake-checkpoint-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def warehouse_dir(spark: SparkSession) -> str:
    """Root folder for tables written by the jobs (``statlake.warehouse.dir``)."""
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/statlake-warehouse"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A folder of its own for one run of a job, below the warehouse root."""
    return f"{warehouse_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"

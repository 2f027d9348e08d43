"""Reading input tables and writing layer tables.

A layer table lives in a folder of its own.  Every write goes to a fresh
folder below ``data/``; only when the write has finished is a commit marker
created under ``_commits/``.  Readers take the newest full write plus the
appends committed after it, so a write that fails part-way leaves the
previous contents readable, and a rerun replaces the table instead of
appending to it.  Nothing is ever deleted: superseded versions stay on
storage until an operator removes them.

Schema rules follow the table's role:

* ``replace`` - the new rows define the schema (Bronze, whose keys come from
  the payloads);
* ``strict`` - a column the stored table lacks, or a changed type, is rejected
  before anything is written; a stored column missing from the rows is stored
  as NULL;
* ``merge`` - new columns are added after the stored ones (widening the
  schema), stored columns missing from the rows are NULL, and type conflicts
  are rejected.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SCHEMA_MODES = ("replace", "strict", "merge")


class SchemaConflict(ValueError):
    """The rows do not fit the stored table under the chosen schema rule."""


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def _commits(spark: SparkSession, path: str) -> list[str]:
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{path}/_commits")
    if not fs.exists(commits):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(commits))


def current_parts(spark: SparkSession, path: str) -> list[str]:
    """Data folders of the current contents: the latest full write and the appends after it."""
    commits = _commits(spark, path)
    start = max((i for i, c in enumerate(commits) if c.endswith(".replace")), default=0)
    return [f"{path}/data/{c.rsplit('.', 1)[0]}" for c in commits[start:]]


def current_version(spark: SparkSession, path: str) -> str | None:
    """Folder of the latest full write of a layer table, or None."""
    parts = current_parts(spark, path)
    return parts[0] if parts else None


def table_exists(spark: SparkSession, path: str) -> bool:
    return bool(_commits(spark, path))


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """The current contents of a layer table."""
    parts = current_parts(spark, path.rstrip("/"))
    if not parts:
        raise FileNotFoundError(f"no committed table at {path}")
    return spark.read.option("mergeSchema", "true").parquet(*parts)


def committed_batches(spark: SparkSession, path: str) -> set[str]:
    """Batch labels committed to a layer table, among them that of the batch that created it."""
    return {c.rsplit(".", 1)[0].split("--", 1)[1] for c in _commits(spark, path.rstrip("/")) if "--" in c}


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    return read_table(spark, path).schema if table_exists(spark, path) else None


def conform(df: DataFrame, stored: StructType | None, mode: str) -> DataFrame:
    """Arrange ``df`` to fit a stored schema under a schema rule, or raise SchemaConflict."""
    if mode not in SCHEMA_MODES:
        raise ValueError(f"schema mode must be one of {SCHEMA_MODES}")
    if stored is None or mode == "replace":
        return df
    new_types = {f.name: f.dataType for f in df.schema.fields}
    old_types = {f.name: f.dataType for f in stored.fields}
    changed = sorted(n for n in new_types if n in old_types and new_types[n] != old_types[n])
    if changed:
        raise SchemaConflict(f"columns change type: {changed}")
    added = [n for n in df.columns if n not in old_types]
    if added and mode == "strict":
        raise SchemaConflict(f"columns not in the stored table: {added}")
    missing = [f for f in stored.fields if f.name not in new_types]
    if mode == "strict":
        cols = [F.col(f.name) if f.name in new_types else F.lit(None).cast(f.dataType).alias(f.name)
                for f in stored.fields]
    else:
        cols = [F.col(n) for n in df.columns] + [F.lit(None).cast(f.dataType).alias(f.name) for f in missing]
    return df.select(*cols)


def _commit(spark: SparkSession, rows: DataFrame, path: str, kind: str, label: str | None = None,
            partition_by: list[str] | None = None) -> str:
    existing = _commits(spark, path)
    sequence = int(existing[-1].split("-", 2)[1]) + 1 if existing else 1
    name = f"v-{sequence:09d}-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    if label:
        name = f"{name}--{label}"
    folder = f"{path}/data/{name}"
    writer = rows.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)
    fs, _ = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_commits/{name}.{kind}"), False).close()
    return folder


def write_table(df: DataFrame, path: str, mode: str = "strict", partition_by: list[str] | None = None) -> str:
    """Replace the contents of the layer table at ``path`` with ``df``.

    Returns the folder of the committed version.  The previous version stays
    readable until the commit marker of the new one exists.  ``partition_by``
    writes one sub-folder per value of those columns, in a single pass.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    stored = None if partition_by else stored_schema(spark, path)
    rows = conform(df, stored, mode)
    return _commit(spark, rows, path, "replace", partition_by=partition_by)


def append_table(df: DataFrame, path: str, mode: str = "merge", label: str | None = None) -> str:
    """Add ``df`` to the layer table at ``path``; rows become visible together when committed.

    ``label`` names the batch; a label already committed is not appended
    again, which makes replaying a batch after a failure harmless.
    """
    spark = df.sparkSession
    path = path.rstrip("/")
    if label is not None and label in committed_batches(spark, path):
        return ""
    rows = conform(df, stored_schema(spark, path), mode)
    return _commit(spark, rows, path, "append" if table_exists(spark, path) else "replace", label)


def write_and_count(df: DataFrame, path: str, mode: str = "strict") -> int:
    """Write a layer table and return the number of rows now stored in it."""
    write_table(df, path, mode)
    return read_table(df.sparkSession, path).count()

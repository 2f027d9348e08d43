"""Group-level values attached to every row without a window over the whole group.

A window partitioned by a coarse key (a year, a table) sends the whole group to
one task, and one group may hold a large share of all rows.  Instead the group
values are computed by an aggregate (partial aggregation before the shuffle,
so a hot group costs no more than any other) and joined back.  The group table
is broadcast only when its size, measured first, is within
``statlake.broadcast.maxRows`` and ``statlake.broadcast.maxBytes``; beyond that
it is joined by shuffle, where adaptive execution splits skewed partitions.
Each task then hashes its part of the side table, so the big table is not sorted.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from statlake.session import broadcast_byte_limit, broadcast_row_limit, checkpoint_dir


def null_safe_condition(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]) -> Column:
    """Equality on every pair of columns, with NULL equal to NULL."""
    return reduce(lambda a, b: a & b, [left[l].eqNullSafe(right[r]) for l, r in pairs])


# Folders this process staged, so that it can remove them again (and nothing else).
_STAGED: list[str] = []

# Rows that one task sorts or groups after a shuffle; they take some hundred MB of memory.
ROWS_PER_TASK = 500_000

# Has Spark delete the shuffle files of an execution as soon as it ends.
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage(df: DataFrame) -> DataFrame:
    """``df`` written once to the cluster's checkpoint folder and read back, cutting its lineage.

    Nothing needs the shuffles behind the written rows any more, so their files are deleted at once.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark).rstrip('/')}/statlake-staged/{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, "false")
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
    _STAGED.append(folder)
    return spark.read.parquet(folder)


def _remove(spark, folders: list[str]) -> int:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    for folder in folders:
        _STAGED.remove(folder)
        path = jvm.org.apache.hadoop.fs.Path(folder)
        if path.getFileSystem(conf).delete(path, True):
            removed += 1
    return removed


def remove_staged(spark) -> int:
    """Delete the folders ``stage`` wrote in this process; call once their queries have run."""
    return _remove(spark, list(_STAGED))


def discard_staged(*tables: DataFrame) -> int:
    """Delete the folders of single tables that ``stage`` returned, once nothing reads them any more."""
    files = [table.inputFiles()[0] for table in tables]
    names = {file.rsplit("/", 2)[-2] for file in files}
    return _remove(tables[0].sparkSession, [folder for folder in _STAGED if folder.rsplit("/", 1)[-1] in names])


def shuffled_by(rows: DataFrame, keys: list[str]) -> DataFrame:
    """``rows`` shuffled by ``keys``, with at most about ROWS_PER_TASK rows in a task however many there are.

    The number of tasks is always given: adaptive execution would join partitions up to a
    size in compressed bytes, which may be several times as many rows, and then tasks spill.
    """
    tasks = max(rows.count() // ROWS_PER_TASK + 1, rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(tasks, *keys)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the measured number and size of ``rows`` are within the limits for a broadcast.

    Texts count by their length, lists and structs by that of their JSON, and other values as eight bytes.
    """
    spark, size = rows.sparkSession, F.lit(8 * len(rows.columns))
    for field in rows.schema.fields:
        value = F.col(f"`{field.name}`")
        if isinstance(field.dataType, (ArrayType, MapType, StructType)):
            value = F.to_json(value)
        elif not isinstance(field.dataType, (StringType, BinaryType)):
            continue
        size = size + F.coalesce(F.octet_length(value), F.lit(0))
    count, total = rows.agg(F.count(F.lit(1)), F.sum(size)).first()
    return count <= broadcast_row_limit(spark) and (total or 0) <= broadcast_byte_limit(spark)


def sized_for_join(small: DataFrame, materialize: bool = True) -> DataFrame:
    """Mark ``small`` for broadcast when its measured size allows it.

    A side table derived from large inputs (``materialize``) is written once
    to the cluster's checkpoint folder and read back, so counting it and
    joining it compute it once, a lost executor does not recompute it, and no
    executor memory stays pinned after the query.  A plain dimension table is
    just measured: reading its file again costs less than writing a copy.
    """
    kept = stage(small) if materialize else small
    return F.broadcast(kept) if fits_broadcast(kept) else kept.hint("shuffle_hash")


def join_small(big: DataFrame, small: DataFrame, pairs: list[tuple[str, str]], how: str = "left",
               materialize: bool = True) -> DataFrame:
    """Join a side table of measured size to ``big`` on null-safe key pairs (big, small).

    ``materialize=False`` is for side tables read straight from a small input table.
    """
    side = sized_for_join(small, materialize)
    joined = big.join(side, null_safe_condition(big, side, pairs), how)
    if how in ("leftsemi", "left_semi", "semi", "leftanti", "left_anti", "anti"):
        return joined
    return joined.drop(*[side[r] for _, r in pairs])


def distinct_rows(df: DataFrame, copy_key: list[str]) -> DataFrame:
    """Distinct rows of ``df`` (all columns compared, NULLs equal), shuffling only possible copies.

    Rows whose ``copy_key`` value occurs once are distinct already and pass
    through without a shuffle; only rows sharing a key value with another
    row are deduplicated.  When those keys are too many to broadcast, all rows
    are shuffled by them first, so that no task has to hold a whole input split
    to look for copies that are mostly elsewhere.
    """
    hidden = [f"__copy_{i}" for i in range(len(copy_key))]
    repeated = stage(
        df.groupBy(*[F.col(k).alias(h) for k, h in zip(copy_key, hidden)]).count()
        .filter(F.col("count") > 1).drop("count"))
    if not fits_broadcast(repeated):
        return df.repartition(*copy_key).distinct()
    side = F.broadcast(repeated)
    cond = null_safe_condition(df, side, list(zip(copy_key, hidden)))
    once = df.join(side, cond, "leftanti")
    copies = df.join(side, cond, "leftsemi").distinct()
    return once.unionByName(copies)


def attach_group_aggregates(df: DataFrame, keys: list[str], aggregates: dict[str, Column]) -> DataFrame:
    """``df`` with one extra column per aggregate, computed over its group of ``keys``.

    NULL keys form their own group, as in a window partition.
    """
    return attach_groups(df, df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in aggregates.items()]), keys)


def attach_groups(df: DataFrame, groups: DataFrame, keys: list[str]) -> DataFrame:
    """``df`` with the other columns of ``groups``, which holds one row per value of ``keys`` (NULLs equal)."""
    hidden = [f"__group_key_{i}" for i in range(len(keys))]
    renamed = groups.select(*[F.col(k).alias(h) for k, h in zip(keys, hidden)],
                            *[c for c in groups.columns if c not in keys])
    return join_small(df, renamed, list(zip(keys, hidden)))

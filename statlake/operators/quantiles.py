"""Exact medians and positions within arbitrarily large groups, without one task per group.

Spark's exact ``percentile`` keeps every distinct value of a group in one
aggregation buffer, and a window orders a whole group in one task.  Here equal
values are counted first, so that ties cost one row however many there are.  A
quantile sketch then cuts the distinct values of each group into buckets; the
sizes of the buckets give the position each one starts at, and only the values
within a bucket are put in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from statlake.operators.grouping import join_small, stage

# Rank accuracy of the sketch that cuts groups into buckets.
ACCURACY = 10_000
# Value buckets per group: its distinct values are ordered in about this many tasks.
BUCKETS = 64
# Medians need few buckets, as only those in the middle are put in order.
MEDIAN_BUCKETS = 16


def _in_buckets(counted: DataFrame, keys: list[str], value: str, buckets: int) -> tuple[DataFrame, DataFrame]:
    """Rows with the bucket of their value, and one row per bucket: rows before it in its group, and in it."""
    cuts = [i / buckets for i in range(1, buckets)]
    hidden = [f"__g{i}" for i in range(len(keys))]
    hidden_keys = [F.col(k).alias(h) for k, h in zip(keys, hidden)]
    bounds = counted.groupBy(*hidden_keys).agg(
        F.percentile_approx(value, cuts, ACCURACY).alias("__bounds"), F.sum("copies").alias("group_size"))
    bucketed = join_small(counted, bounds, list(zip(keys, hidden)), "inner").withColumn(
        "__bucket", F.size(F.filter("__bounds", lambda b: b < F.col(value)))).drop("__bounds")
    sizes = bucketed.groupBy(*hidden_keys, F.col("__bucket").alias("__b")).agg(F.sum("copies").alias("__c"))
    earlier = Window.partitionBy(*hidden).orderBy("__b").rowsBetween(Window.unboundedPreceding, -1)
    return bucketed, sizes.withColumn("__offset", F.coalesce(F.sum("__c").over(earlier), F.lit(0)))


def _positions(bucketed: DataFrame, offsets: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Rows of the buckets in ``offsets``, one per value, with their place in their group."""
    pairs = [(k, f"__g{i}") for i, k in enumerate(keys)] + [("__bucket", "__b")]
    smaller = Window.partitionBy(*keys, "__bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    return join_small(bucketed, offsets, pairs, "inner").withColumn(
        "before", F.col("__offset") + F.coalesce(F.sum("copies").over(smaller), F.lit(0))).select(
        *keys, value, "copies", "before", "group_size")


def value_positions(df: DataFrame, keys: list[str], value: str, buckets: int = BUCKETS) -> DataFrame:
    """One row per group of ``keys`` and distinct non-NULL ``value``, with its place in ascending order.

    ``copies`` counts the rows with that value, ``before`` those of the group
    with a smaller one and ``group_size`` all of them, so the rows of a value
    take the positions ``before + 1`` to ``before + copies``.  ``df`` is
    computed once: the counts are written to the checkpoint folder.
    """
    counted = stage(df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("copies")))
    bucketed, offsets = _in_buckets(counted, keys, value, buckets)
    return _positions(bucketed, offsets.drop("__c"), keys, value)


def exact_medians(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """One row per group of ``keys`` with the exact median of ``value`` (NULLs ignored).

    For an even count the median is the mean of the two middle values.
    Groups whose values are all NULL are absent.  Only the buckets that hold
    the middle of a group are shuffled and put in order.
    """
    def value_at(position):
        inside = (F.col("before") < position) & (position <= F.col("before") + F.col("copies"))
        return F.max(F.when(inside, F.col(value)))

    n = F.col("group_size")
    low, high = F.floor((n + 1) / 2), F.floor(n / 2) + 1
    rows = stage(df.select(*keys, value).filter(F.col(value).isNotNull())).withColumn("copies", F.lit(1))
    bucketed, offsets = _in_buckets(rows, keys, value, MEDIAN_BUCKETS)
    total = F.sum("__c").over(Window.partitionBy(*[f"__g{i}" for i in range(len(keys))]))
    middle_buckets = offsets.withColumn("group_size", total).filter(
        (F.col("__offset") < high) & (low <= F.col("__offset") + F.col("__c"))).drop("__c", "group_size")
    counted = join_small(bucketed, middle_buckets.drop("__offset"), [(k, f"__g{i}") for i, k in enumerate(keys)] + [("__bucket", "__b")],
                         "leftsemi").groupBy(*keys, value, "__bucket", "group_size").agg(F.sum("copies").alias("copies"))
    middle = _positions(counted, middle_buckets, keys, value).groupBy(*keys).agg(
        value_at(low).alias("__low"), value_at(high).alias("__high"))
    median = F.when(F.col("__low") == F.col("__high"), F.col("__low")).otherwise((F.col("__low") + F.col("__high")) / 2)
    return middle.select(*keys, median.alias(name))

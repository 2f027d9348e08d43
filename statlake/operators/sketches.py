"""Cheap size estimates used before heavy work: distinct territories and skewed territories.

Both are one aggregate pass.  Distinct counts use HyperLogLog++ sketches,
which merge across partitions in constant memory.  Heavy hitters count rows
per territory with partial aggregation before the shuffle, so a territory
holding a large share of the records is no slower to count than any other;
the total used for the cut-off is a scalar subquery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.refine import not_header
from statlake.sources.tables import read_input

# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# Share of all records from which a territory counts as a heavy hitter.
HEAVY_SHARE = 0.01


def approx_territories(raw: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Records and estimated distinct (level, territory) pairs per aggregate table."""
    kept = raw.filter(not_header("V") & F.col("D1C").isNotNull())
    return kept.groupBy("table_code").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct(F.struct("NC", "D1C"), rsd).cast("double").alias("approx_territories"))


def heavy_hitters(raw: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Territories carrying at least ``share`` of all records, with their row counts and shares."""
    kept = raw.filter(not_header("V"))
    total = kept.select(F.count(F.lit(1))).scalar()
    counts = kept.groupBy("D1C").agg(F.count(F.lit(1)).cast("double").alias("approx_rows"))
    return (
        counts.filter(F.col("approx_rows") >= F.lit(share) * total)
        .select("D1C", "approx_rows", (F.col("approx_rows") / total).alias("share"))
    )


def approx_distinct_territories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct territories per aggregate table."""
    return approx_territories(read_input(spark, data_dir, "raw_records"))


def heavy_hitter_territories_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Territories carrying at least 1% of the records."""
    return heavy_hitters(read_input(spark, data_dir, "raw_records"))

"""Distribution of population across the municipalities of each state.

Municipal populations are the current resident population estimates of
municipalities (no category, a number of at least zero); a group is one
(table, state, year), the state being the first two digits of the code.

Counts, sums, bands and approximate percentiles are plain aggregates.  The
exact median, the Gini coefficient and the top-decile share need each value's
position in its group; positions are found within value buckets of the group
(see ``quantiles``), so no task orders a whole state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import code_prefix, is_numeric_value
from statlake.operators.grouping import join_small, stage
from statlake.operators.observations import LATEST_VALUE_PER_KEY_SQL, latest_values
from statlake.operators.quantiles import exact_medians, value_positions
from statlake.operators.series import MUNICIPALITY, POPULATION
from statlake.sources.tables import read_input

GROUP = ["table_code", "state_code", "D2C"]
# Size bands: name and lower bound (inclusive), smallest first.
SIZE_BANDS = [("under_5k", 0.0), ("5k_20k", 5_000.0), ("20k_100k", 20_000.0),
              ("100k_500k", 100_000.0), ("500k_plus", 500_000.0)]
# Rank accuracy of the approximate percentiles (relative error 1 / accuracy).
PERCENTILE_ACCURACY = 10_000


def municipal_populations(current: DataFrame) -> DataFrame:
    """(table_code, state_code, D2C, D1C, value) for every municipal population estimate."""
    return (
        current.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION)
                       & F.col("D4C").isNull() & is_numeric_value("value") & (F.col("value") >= 0))
        .select("table_code", code_prefix("D1C", 2).alias("state_code"), "D2C", "D1C", "value")
    )


def gini_by_state(pops: DataFrame) -> DataFrame:
    """Gini coefficient of municipal populations per group.

    With values sorted ascending and positions i = 1..n, the sum of
    |x_i - x_j| over all ordered pairs equals 2 * sum((2i - n - 1) * x_i), so
    gini = sum((2i - n - 1) * x_i) / (n * total): positions, no pairs.  For c
    equal values behind b smaller ones, the sum of 2i - 1 is c * (2b + c).
    """
    copies = F.col("copies")
    sums = value_positions(pops, GROUP, "value").groupBy(*GROUP).agg(
        F.sum(copies).alias("municipalities"),
        F.sum(copies * F.col("value")).alias("population"),
        F.sum(copies * (2 * F.col("before") + copies) * F.col("value")).alias("weighted"))
    n = F.col("municipalities")
    gini = F.try_divide(F.col("weighted") - n * F.col("population"), n * F.col("population"))
    return sums.select(*GROUP, "municipalities", "population",
                       F.when(F.col("population") != 0, gini).alias("gini"))


def median_by_state(pops: DataFrame) -> DataFrame:
    """Exact median, smallest and largest municipal population per group."""
    stats = pops.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("municipalities"),
        F.min("value").alias("smallest"),
        F.max("value").alias("largest"))
    medians = exact_medians(pops, GROUP, "value").select(*[F.col(k).alias(f"__m_{k}") for k in GROUP], "median")
    joined = join_small(stats, medians, [(k, f"__m_{k}") for k in GROUP])
    return joined.select(*GROUP, "municipalities", "median", "smallest", "largest")


def approx_percentiles_by_state(pops: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles per group from mergeable sketches."""
    q = F.percentile_approx("value", [0.1, 0.5, 0.9], accuracy)
    return (
        pops.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("municipalities"), q.alias("q"))
        .select(*GROUP, "municipalities", F.col("q")[0].alias("p10"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p90"))
    )


def size_band(value: str = "value"):
    band = None
    for name, lower in reversed(SIZE_BANDS):
        band = (F.when(F.col(value) >= lower, F.lit(name)) if band is None
                else band.when(F.col(value) >= lower, F.lit(name)))
    return band


def size_bands_by_state(pops: DataFrame) -> DataFrame:
    """Municipalities and their population per size band and group."""
    return pops.withColumn("band", size_band()).groupBy(*GROUP, "band").agg(
        F.count(F.lit(1)).alias("municipalities"), F.sum("value").alias("population"))


def top_decile_share(pops: DataFrame) -> DataFrame:
    """Share of each group's population living in its largest tenth of municipalities."""
    k = F.ceil(F.col("group_size") / 10)
    up_to = F.col("before") + F.col("copies")
    in_top = F.greatest(up_to - F.greatest(F.col("before"), F.col("group_size") - k), F.lit(0))
    sums = value_positions(pops, GROUP, "value").groupBy(*GROUP).agg(
        F.first("group_size").alias("municipalities"), F.first(k).alias("top_k"),
        F.sum(in_top * F.col("value")).alias("top_sum"),
        F.sum(F.col("copies") * F.col("value")).alias("total"))
    return sums.select(*GROUP, "municipalities", F.col("top_k").cast("bigint").alias("top_k"), "top_sum",
                       F.when(F.col("total") != 0, F.col("top_sum") / F.col("total")).alias("share"))


def top_municipalities(pops: DataFrame, registry: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` most populous municipalities of each group (ties included) with registry names."""
    order = Window.partitionBy(*GROUP).orderBy(F.col("value").desc())
    top = pops.withColumn("rank", F.rank().over(order)).filter(F.col("rank") <= n)
    names = registry.select(F.col("muni_code").alias("__code"), "muni_name")
    named = join_small(top, names, [("D1C", "__code")], materialize=False)
    return named.select(*GROUP, F.col("D1C").alias("muni_code"), "muni_name",
                        F.col("value").alias("population"), "rank")


def population_density(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Inhabitants per square kilometre of every municipality and year."""
    pops = current.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION)
                          & F.col("D4C").isNull() & is_numeric_value("value"))
    areas = registry.select(F.col("muni_code").alias("__code"), "area_km2")
    joined = join_small(pops, areas, [("D1C", "__code")], materialize=False)
    return joined.select(
        "table_code", F.col("D1C").alias("muni_code"), F.col("D2C").alias("year"),
        F.col("value").alias("population"), "area_km2",
        F.when(F.col("area_km2") != 0, F.col("value") / F.col("area_km2")).alias("density"))


def _pops(spark: SparkSession, data_dir: str) -> DataFrame:
    return municipal_populations(latest_values(read_input(spark, data_dir, "raw_records")))


def state_concentration_gini_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gini coefficient of municipal population per state and year."""
    return gini_by_state(_pops(spark, data_dir))


def median_municipal_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median municipal population per state and year."""
    return median_by_state(stage(_pops(spark, data_dir)))


def approx_municipal_percentiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate municipal population percentiles per state and year."""
    return approx_percentiles_by_state(_pops(spark, data_dir))


def population_size_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities per size band, state and year."""
    return size_bands_by_state(_pops(spark, data_dir))


def top_decile_share_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population share of each state's largest tenth of municipalities."""
    return top_decile_share(_pops(spark, data_dir))


def top5_municipalities_per_state_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five most populous municipalities of each state and year."""
    return top_municipalities(_pops(spark, data_dir), read_input(spark, data_dir, "municipalities"))


def population_density_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population density of every municipality and year."""
    current = latest_values(read_input(spark, data_dir, "raw_records"))
    return population_density(current, read_input(spark, data_dir, "municipalities"))


_G = ", ".join(GROUP)
_POPS = f"""
WITH lv AS ({LATEST_VALUE_PER_KEY_SQL}),
pops AS (SELECT table_code, substring(D1C, 1, 2) AS state_code, D2C, D1C, value FROM lv
         WHERE NC = '6' AND D3C = '2101' AND D4C IS NULL AND value IS NOT NULL AND NOT isnan(value)
           AND value >= 0)
"""

STATE_CONCENTRATION_GINI_SQL = f"""{_POPS},
pairs AS (SELECT a.table_code, a.state_code, a.D2C, sum(abs(a.value - b.value)) AS d
          FROM pops a JOIN pops b ON a.table_code = b.table_code
           AND a.state_code IS NOT DISTINCT FROM b.state_code AND a.D2C IS NOT DISTINCT FROM b.D2C
          GROUP BY ALL),
g AS (SELECT {_G}, count(*) AS municipalities, sum(value) AS population FROM pops GROUP BY ALL)
SELECT g.table_code, g.state_code, g.D2C, municipalities, population,
       CASE WHEN population = 0 THEN NULL
            ELSE d / (2.0 * municipalities * municipalities * (population / municipalities)) END AS gini
FROM g JOIN pairs p ON g.table_code = p.table_code AND g.state_code IS NOT DISTINCT FROM p.state_code
 AND g.D2C IS NOT DISTINCT FROM p.D2C
"""

MEDIAN_MUNICIPAL_POPULATION_SQL = f"""{_POPS}
SELECT {_G}, count(*) AS municipalities, median(value) AS median, min(value) AS smallest,
       max(value) AS largest
FROM pops GROUP BY ALL
"""

POPULATION_SIZE_BANDS_SQL = f"""{_POPS}
SELECT {_G}, CASE WHEN value < 5000 THEN 'under_5k' WHEN value < 20000 THEN '5k_20k'
                  WHEN value < 100000 THEN '20k_100k' WHEN value < 500000 THEN '100k_500k'
                  ELSE '500k_plus' END AS band,
       count(*) AS municipalities, sum(value) AS population
FROM pops GROUP BY ALL
"""

TOP_DECILE_SHARE_SQL = f"""{_POPS},
r AS (SELECT *, row_number() OVER (PARTITION BY {_G} ORDER BY value DESC) AS pos,
             count(*) OVER (PARTITION BY {_G}) AS n FROM pops)
SELECT {_G}, max(n) AS municipalities, CAST(ceil(max(n) / 10.0) AS BIGINT) AS top_k,
       sum(CASE WHEN pos <= ceil(n / 10.0) THEN value ELSE 0 END) AS top_sum,
       CASE WHEN sum(value) = 0 THEN NULL
            ELSE sum(CASE WHEN pos <= ceil(n / 10.0) THEN value ELSE 0 END) / sum(value) END AS share
FROM r GROUP BY ALL
"""

TOP5_MUNICIPALITIES_PER_STATE_SQL = f"""{_POPS},
r AS (SELECT *, CAST(rank() OVER (PARTITION BY {_G} ORDER BY value DESC) AS INTEGER) AS rank FROM pops)
SELECT r.table_code, r.state_code, r.D2C, r.D1C AS muni_code, m.muni_name, r.value AS population, r.rank
FROM r LEFT JOIN municipalities m ON m.muni_code = r.D1C WHERE r.rank <= 5
"""

POPULATION_DENSITY_SQL = f"""
WITH lv AS ({LATEST_VALUE_PER_KEY_SQL})
SELECT lv.table_code, lv.D1C AS muni_code, lv.D2C AS year, lv.value AS population, m.area_km2,
       CASE WHEN m.area_km2 = 0 THEN NULL ELSE lv.value / m.area_km2 END AS density
FROM lv LEFT JOIN municipalities m ON m.muni_code = lv.D1C
WHERE lv.NC = '6' AND lv.D3C = '2101' AND lv.D4C IS NULL AND lv.value IS NOT NULL AND NOT isnan(lv.value)
"""

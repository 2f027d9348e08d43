"""The municipal yearbook, and the municipalities most like each other in it.

The yearbook has one row per municipality and year with all published variables side
by side.  Comparable municipalities are exact nearest neighbours in population and
density.  They are found through square cells of several sizes: a municipality is
looked up in the smallest cells that hold eleven or more, which bounds the distance
of its tenth neighbour, so only the cells around it need to be compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import code_prefix, percent_of, round_half_up, safe_divide
from statlake.operators.demography import RESOLVED_VALUES_SQL, resolved_values
from statlake.operators.grouping import attach_group_aggregates, join_small, stage
from statlake.operators.observations import latest_values
from statlake.operators.refine import store
from statlake.operators.series import MUNICIPALITY, POPULATION
from statlake.sources.tables import read_input

# Variables of the yearbook, each in a column named v and its code.
YEARBOOK_VARIABLES = ["2101", "2102", "2203", "2304", "2305", "2306", "2407", "2408", "2509", "2510", "2611", "2612",
                      "2713", "2714", "2815", "2916"]
PEERS = 10
# Cells are halved up to this many times.
FINEST_LEVEL = 16


def municipal_yearbook(current: DataFrame, registry: DataFrame, states: DataFrame,
                       variables: list[str] | None = None) -> DataFrame:
    """One row per municipality and year with a value of any of the variables, names, density and share of the state."""
    variables = variables or YEARBOOK_VARIABLES
    values = resolved_values(current.filter((F.col("NC") == MUNICIPALITY) & F.col("D1C").isNotNull() & F.col("D2C").isNotNull()
                                            & F.col("D3C").isin(variables)))
    wide = values.groupBy(F.col("D1C").alias("muni_code"), F.col("D2C").alias("year")).agg(
        *[F.max(F.when(F.col("D3C") == v, F.col("value"))).alias(f"v{v}") for v in variables])
    population = F.col(f"v{POPULATION}")
    # Stored, as both the totals of the states and the rows themselves are read from it.
    wide = attach_group_aggregates(stage(wide).withColumn("__state", code_prefix("muni_code", 2)), ["year", "__state"],
                                   {"__total": F.sum(population)})
    named = join_small(wide, registry.select(F.col("muni_code").alias("__code"), "muni_name", "area_km2"),
                       [("muni_code", "__code")], materialize=False)
    named = join_small(named, states.select("state_code", "state_name", "region_name"), [("__state", "state_code")],
                       materialize=False)
    return named.select(
        "muni_code", "year", "muni_name", "state_name", "region_name", *[f"v{v}" for v in variables],
        safe_divide(population, F.col("area_km2")).alias("density"),
        round_half_up(percent_of(population, F.col("__total"))).alias("state_share"))


def nearest_points(points: DataFrame, k: int = PEERS) -> DataFrame:
    """The ``k`` nearest other points of each (code, x, y), ties included: code, peer_code, position and distance.

    Positions count the points that are strictly nearer, plus one.
    """
    low = points.agg(F.min("x").alias("x"), F.min("y").alias("y"), F.greatest(
        F.max("x") - F.min("x"), F.max("y") - F.min("y")).alias("side")).first()
    side = (low.side or 1.0) * 1.001
    width = F.lit(side) / F.pow(F.lit(2.0), F.col("level"))
    cells = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL)))).withColumns({
        "i": F.floor((F.col("x") - F.lit(low.x)) / width), "j": F.floor((F.col("y") - F.lit(low.y)) / width)})
    cells = stage(cells)
    full = cells.groupBy("level", "i", "j").count().filter(F.col("count") > k)
    # The smallest cell that holds k others: the k-th nearest is no farther than its diagonal.
    own = cells.join(full, ["level", "i", "j"]).groupBy("code").agg(F.max("level").alias("level"))
    asked = cells.join(own.withColumnRenamed("level", "own"), "code", "left").filter(
        F.col("level") == F.coalesce("own", F.lit(0)))
    around = F.explode(F.sequence(F.lit(-2), F.lit(2)))
    asked = (asked.select("code", "x", "y", "level", "i", "j", around.alias("di")).select("*", around.alias("dj"))
             .select("code", "x", "y", "level", (F.col("i") + F.col("di")).alias("i"), (F.col("j") + F.col("dj")).alias("j")))
    others = cells.select(F.col("code").alias("peer_code"), F.col("x").alias("px"), F.col("y").alias("py"), "level", "i", "j")
    distance = F.sqrt(F.pow(F.col("x") - F.col("px"), F.lit(2)) + F.pow(F.col("y") - F.col("py"), F.lit(2)))
    nearest = Window.partitionBy("code").orderBy("distance")
    return (asked.join(others, ["level", "i", "j"]).filter(F.col("code") != F.col("peer_code"))
            .select("code", "peer_code", distance.alias("distance"))
            .withColumn("position", F.rank().over(nearest)).filter(F.col("position") <= k)
            .select("code", "peer_code", "position", "distance"))


def comparable_municipalities(yearbook: DataFrame, k: int = PEERS) -> DataFrame:
    """The municipalities most like each other in population and density, each in its latest year with both."""
    population, density = F.col(f"v{POPULATION}"), F.col("density")
    usable = yearbook.filter((population > 0) & (density > 0) & ~F.isnan(population) & ~F.isnan(density))
    latest = stage(usable.groupBy(F.col("muni_code").alias("code")).agg(
        F.max_by(F.struct(F.log(population).alias("x"), F.log(density).alias("y")), "year").alias("at"))
        .select("code", "at.x", "at.y"))
    spread = latest.agg(F.stddev_pop("x").alias("x"), F.stddev_pop("y").alias("y")).first()
    points = latest.select("code", (F.col("x") / (spread.x or 1.0)).alias("x"), (F.col("y") / (spread.y or 1.0)).alias("y"))
    return nearest_points(points, k).withColumnRenamed("code", "muni_code")


def _yearbook(spark: SparkSession, data_dir: str) -> DataFrame:
    # All records of a territory and period meet in one task, so that the yearbook needs no further shuffle.
    yearbook = municipal_yearbook(latest_values(read_input(spark, data_dir, "raw_records"), together=["D1C", "D2C"]),
                                  read_input(spark, data_dir, "municipalities"), read_input(spark, data_dir, "state_registry"))
    return store(yearbook, "municipal_yearbook", "yearbook")


def municipal_yearbook_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The yearbook of all municipalities, written by full overwrite and read back."""
    return _yearbook(spark, data_dir)


def comparable_municipalities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten municipalities most like each one."""
    return comparable_municipalities(_yearbook(spark, data_dir))


_COLUMNS = ", ".join(f"max(value) FILTER (WHERE D3C = '{v}') AS v{v}" for v in YEARBOOK_VARIABLES)
_NAMES = ", ".join(f"v{v}" for v in YEARBOOK_VARIABLES)

# The yearbook as SQL over the input tables.
MUNICIPAL_YEARBOOK_SQL = f"""{RESOLVED_VALUES_SQL},
wide AS (
  SELECT D1C AS muni_code, D2C AS year, {_COLUMNS} FROM res
  WHERE NC = '6' AND D1C IS NOT NULL AND D2C IS NOT NULL AND D3C IN ({", ".join(f"'{v}'" for v in YEARBOOK_VARIABLES)})
  GROUP BY D1C, D2C),
t AS (SELECT *, sum(v2101) OVER (PARTITION BY year, substring(muni_code, 1, 2)) AS total FROM wide)
SELECT t.muni_code, year, muni_name, state_name, region_name, {_NAMES},
       CASE WHEN m.area_km2 <> 0 THEN v2101 / m.area_km2 END AS density,
       CASE WHEN total <> 0 THEN CAST(round(CAST(CAST(v2101 / total * 100 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) END
         AS state_share
FROM t LEFT JOIN municipalities m ON t.muni_code = m.muni_code
LEFT JOIN state_registry s ON substring(t.muni_code, 1, 2) = s.state_code
"""

# The most similar municipalities as SQL, by comparing all pairs.
COMPARABLE_MUNICIPALITIES_SQL = f"""
WITH yearbook AS ({MUNICIPAL_YEARBOOK_SQL}),
l AS (SELECT muni_code, arg_max(v2101, year) AS p, arg_max(density, year) AS d FROM yearbook
      WHERE v2101 > 0 AND density > 0 AND NOT isnan(v2101) AND NOT isnan(density) GROUP BY muni_code),
s AS (SELECT muni_code, ln(p) / (SELECT coalesce(nullif(stddev_pop(ln(p)), 0), 1) FROM l) AS x,
             ln(d) / (SELECT coalesce(nullif(stddev_pop(ln(d)), 0), 1) FROM l) AS y FROM l),
pairs AS (SELECT a.muni_code, b.muni_code AS peer_code, sqrt((a.x - b.x) ** 2 + (a.y - b.y) ** 2) AS distance
          FROM s a JOIN s b ON a.muni_code <> b.muni_code)
SELECT muni_code, peer_code, CAST(rank() OVER (PARTITION BY muni_code ORDER BY distance) AS INTEGER) AS position, distance
FROM pairs QUALIFY position <= 10
"""

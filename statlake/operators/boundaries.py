"""Changing municipal boundaries: creations, extinctions and populations on today's boundaries.

Before a municipality was split off, its people were counted with its origin.  To
compare series over time, the value published then is shared out among all of today's
municipalities that lay within it.  Their shares are those of their populations in the
first year when all of them existed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.grouping import attach_group_aggregates, stage
from statlake.operators.observations import latest_values
from statlake.operators.series import MUNICIPALITY, POPULATION, numeric_points
from statlake.sources.tables import read_input


def creations_and_extinctions(registry: DataFrame) -> DataFrame:
    """Municipalities created and extinct per state and year, with those they were split from."""
    events = registry.select("state_code", "muni_code", "origin_code", F.explode(F.array(
        F.struct(F.col("created_year").alias("year"), F.lit(True).alias("created")),
        F.struct(F.col("extinct_year").alias("year"), F.lit(False).alias("created")))).alias("event")).select(
        "*", "event.year", "event.created").filter("year IS NOT NULL")

    def listed(kind, code: str):
        return F.sort_array(F.collect_set(F.when(kind, F.col(code))))

    created, extinct = F.col("created"), ~F.col("created")
    return events.groupBy("state_code", "year").agg(
        F.count_if(created).alias("created"), F.count_if(extinct).alias("extinct"),
        listed(created, "muni_code").alias("created_codes"), listed(created, "origin_code").alias("created_origins"),
        listed(extinct, "muni_code").alias("extinct_codes"), listed(extinct, "origin_code").alias("extinct_origins"))


def earlier_holders(registry: DataFrame) -> DataFrame:
    """Which municipality held the territory of a younger one: muni_code, holder_code, and the years from and until.

    One row per step back along the origins, ``from_year`` (NULL: always) up to
    but without ``until_year``.  Origins that run in a circle end where it closes.
    """
    known = registry.select(F.col("muni_code").alias("holder_code"), F.col("created_year").alias("from_year"),
                            F.col("origin_code").alias("next_code"))
    step = registry.filter("created_year IS NOT NULL AND origin_code IS NOT NULL").select(
        "muni_code", F.col("origin_code").alias("holder_code"), F.col("created_year").alias("until_year"),
        F.array("muni_code").alias("seen"))
    steps = []
    # Chains of splits are a few steps long, whatever the number of municipalities.
    while not step.isEmpty():
        step = stage(step.join(known, "holder_code", "left"))
        steps.append(step.filter("from_year IS NULL OR from_year < until_year")
                     .select("muni_code", "holder_code", "from_year", "until_year"))
        step = step.filter("from_year IS NOT NULL AND next_code IS NOT NULL").select(
            "muni_code", F.col("next_code").alias("holder_code"), F.least("until_year", "from_year").alias("until_year"),
            F.array_append("seen", F.col("holder_code")).alias("seen")).filter(~F.array_contains("seen", F.col("holder_code")))
    if not steps:
        return registry.limit(0).select("muni_code", F.col("muni_code").alias("holder_code"),
                                        F.col("created_year").alias("from_year"), F.col("created_year").alias("until_year"))
    return reduce(DataFrame.union, steps)


def population_on_current_boundaries(current: DataFrame, registry: DataFrame) -> DataFrame:
    """Populations of today's municipalities in all published years, also before they were split off.

    Returns table_code, muni_code, year, population, and what it was taken from:
    holder_code with its published value and the share of it.  The shares of a
    published value add up to one.  A municipality that has become extinct keeps
    its own value, unless others that still exist lay within it; one that is not
    registered keeps its own as well.
    """
    points = stage(numeric_points(current).filter(
        (F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION) & F.col("D4C").isNull() & F.col("D1C").isNotNull())
        .select("table_code", F.col("D1C").alias("holder_code"), "year", F.col("value").alias("published")))
    younger = earlier_holders(registry)
    within = points.join(younger, "holder_code").filter(
        (F.col("year") < F.col("until_year")) & (F.col("from_year").isNull() | (F.col("year") >= F.col("from_year"))))
    columns = ["table_code", "holder_code", "year", "published"]
    members = points.select(*columns, F.col("holder_code").alias("muni_code")).union(within.select(*columns, "muni_code"))

    about = registry.select("muni_code", "created_year", F.col("extinct_year").isNotNull().alias("extinct"))
    # One entry per published year, so a series stays short.
    series = points.groupBy("table_code", F.col("holder_code").alias("muni_code")).agg(
        F.sort_array(F.collect_list(F.struct("year", "published"))).alias("series"))
    group = ["table_code", "holder_code", "year"]
    members = members.join(about, "muni_code", "left").join(series, ["table_code", "muni_code"], "left")
    members = attach_group_aggregates(members, group, {"complete_from": F.max("created_year"), "n": F.count("*")})
    later = F.filter("series", lambda p: p["year"] >= F.greatest("complete_from", "year"))
    size = F.coalesce(F.try_element_at(later, F.lit(1)), F.try_element_at("series", F.lit(-1)))["published"]
    alone = F.col("n") == 1
    members = members.withColumn("weight", F.when(alone, 1.0).when(F.col("extinct"), 0.0).otherwise(
        F.greatest(F.coalesce(size, F.lit(0.0)), F.lit(0.0))))
    members = attach_group_aggregates(members, group, {"weights": F.sum("weight")})
    # Where nothing is known of today's municipalities, the holder keeps the value.
    share = F.when(F.col("weights") > 0, F.col("weight") / F.col("weights")).otherwise(
        (F.col("muni_code") == F.col("holder_code")).cast("double"))
    return (members.withColumn("share", share).filter("share > 0")
            .select("table_code", "muni_code", "year", (F.col("published") * F.col("share")).alias("population"),
                    "holder_code", "published", "share"))


def municipal_creation_extinction_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creations and extinctions of all registered municipalities."""
    return creations_and_extinctions(read_input(spark, data_dir, "municipalities"))


def current_boundary_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All municipal populations on today's boundaries."""
    return population_on_current_boundaries(latest_values(read_input(spark, data_dir, "raw_records")),
                                            read_input(spark, data_dir, "municipalities"))


# Creations and extinctions as SQL over the registry.
MUNICIPAL_CREATION_EXTINCTION_BY_YEAR_SQL = """
WITH e AS (SELECT *, created_year AS year, true AS born FROM municipalities WHERE created_year IS NOT NULL
           UNION ALL SELECT *, extinct_year, false FROM municipalities WHERE extinct_year IS NOT NULL)
SELECT state_code, year, count(*) FILTER (WHERE born) AS created, count(*) FILTER (WHERE NOT born) AS extinct,
       coalesce(list(DISTINCT muni_code ORDER BY muni_code) FILTER (WHERE born), []) AS created_codes,
       coalesce(list(DISTINCT origin_code ORDER BY origin_code) FILTER (WHERE born AND origin_code IS NOT NULL), [])
         AS created_origins,
       coalesce(list(DISTINCT muni_code ORDER BY muni_code) FILTER (WHERE NOT born), []) AS extinct_codes,
       coalesce(list(DISTINCT origin_code ORDER BY origin_code) FILTER (WHERE NOT born AND origin_code IS NOT NULL), [])
         AS extinct_origins
FROM e GROUP BY state_code, year
"""

"""Missing values that published totals determine exactly.

Values of additive variables add up from municipalities to states and from states to
regions.  Where all parts of a total are known, so is the total; where all parts but
one are, so is that one.  This fills gaps without guessing, and shows which withheld
values the published totals give away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.values import code_prefix, is_numeric_value
from statlake.operators.grouping import attach_groups, stage
from statlake.operators.observations import latest_values
from statlake.operators.series import MUNICIPALITY, REGION, STATE
from statlake.operators.territory import additive_only
from statlake.sources.tables import read_input

# What adds up: one variable of one table in one period.
GROUP = ["table_code", "D3C", "D2C"]
# Symbols for a value of zero and for one that cannot occur.
ZERO_SYMBOLS = ["-", ".."]


def _parts_of(cells: DataFrame, parent: str, name: str) -> DataFrame:
    """For each parent, how many parts it has and lacks values of, and what the known ones add up to."""
    return cells.filter(F.col(parent).isNotNull()).groupBy(*GROUP, F.col(parent).alias("D1C")).agg(F.struct(
        F.count("*").alias("n"), F.count_if(F.col("value").isNull()).alias("missing"),
        F.coalesce(F.sum("value"), F.lit(0.0)).alias("sum")).alias(name))


def _filled_from_parts(totals: DataFrame, parts: DataFrame, name: str, step: int) -> DataFrame:
    """Totals with ``parts`` attached, and the missing ones filled where no part is missing."""
    found = F.col("value").isNull() & (F.col(f"{name}.n") > 0) & (F.col(f"{name}.missing") == 0)
    return attach_groups(totals, parts, [*GROUP, "D1C"]).withColumn("step", F.when(found, F.lit(step))).withColumn(
        "value", F.when(found, F.col(f"{name}.sum")).otherwise(F.col("value")))


def _filled_from_total(cells: DataFrame, totals: DataFrame, parent: str, name: str, step: int) -> DataFrame:
    """Cells with the only missing part of each known total filled."""
    known = totals.filter(F.col("value").isNotNull() & (F.col(f"{name}.missing") == 1)).select(
        *GROUP, F.col("D1C").alias(parent), (F.col("value") - F.col(f"{name}.sum")).alias("rest"))
    found = F.col("value").isNull() & F.col("rest").isNotNull()
    return attach_groups(cells, known, [*GROUP, parent]).withColumn(
        "step", F.when(found, F.lit(step)).otherwise(F.col("step"))).withColumn("value", F.coalesce("value", "rest")).drop("rest")


def recovered_values(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Every missing value that the published ones determine, with the step that found it.

    States are filled from their municipalities (1), regions from their states
    (2), a region's only missing state from the rest of the region (3) and a
    state's only missing municipality likewise (4), each with what was found before.
    Only observations with a record are counted or filled.
    """
    symbol = F.regexp_replace("V", r"^\s+|\s+$", "")
    value = F.when(is_numeric_value("value"), F.col("value")).when(symbol.isin(ZERO_SYMBOLS), 0.0)
    cells = stage(additive_only(current.filter(F.col("D1C").isNotNull()), dictionary)
                  .filter(F.col("NC").isin(REGION, STATE, MUNICIPALITY))
                  .select(*GROUP, "NC", "D1C", value.alias("value"), F.lit(None).cast("int").alias("step")))
    munis = cells.filter(F.col("NC") == MUNICIPALITY).withColumn("state", code_prefix("D1C", 2))
    states = cells.filter(F.col("NC") == STATE).withColumn("region", code_prefix("D1C", 1))
    states = _filled_from_parts(states, _parts_of(munis, "state", "munis"), "munis", 1)
    regions = _filled_from_parts(cells.filter(F.col("NC") == REGION), _parts_of(states, "region", "states"), "states", 2)
    states = _filled_from_total(states, regions, "region", "states", 3)
    munis = _filled_from_total(munis, states, "state", "munis", 4)
    return reduce(DataFrame.union, [rows.filter("step IS NOT NULL").select(*GROUP, "NC", "D1C", "value", "step")
                                    for rows in (states, regions, munis)])


def values_recovered_from_totals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All missing current values that totals determine."""
    return recovered_values(latest_values(read_input(spark, data_dir, "raw_records")),
                            read_input(spark, data_dir, "variable_dictionary"))

"""Municipality names and lineage: matching landed names, name history and split ancestry.

Registry names, renaming reports and landed names are compared in a
normalised form (see ``functions.names``).  Landed names are normalised once
per distinct name, not once per record, and joined back.

Lineage follows each municipality's ``origin_code`` to the oldest ancestor by
pointer jumping: every round joins the current ancestor pointers with
themselves, doubling the path length covered, so chains of any depth resolve
in a logarithmic number of rounds.  Each round is written to the cluster's
checkpoint folder and read back, which keeps plans short and lets a lost
executor resume from the last round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.names import normalize_name, strip_state_suffix
from statlake.functions.values import is_numeric_value, is_year_code
from statlake.operators.grouping import join_small, sized_for_join, stage
from statlake.operators.observations import latest_values
from statlake.operators.refine import not_header
from statlake.operators.series import MUNICIPALITY, POPULATION
from statlake.sources.tables import read_input

# Day of the year at which the name in force is taken (1 July).
NAME_IN_FORCE_DAY = "07-01"


def record_names(raw: DataFrame) -> DataFrame:
    """Landed municipal names per code, normalised, with their record counts."""
    named = raw.filter(not_header("V") & (F.col("NC") == MUNICIPALITY)
                       & F.col("D1C").isNotNull() & F.col("D1N").isNotNull())
    distinct_names = named.groupBy("D1C", "D1N").agg(F.count(F.lit(1)).alias("n"))
    return (
        distinct_names.withColumn("record_name", normalize_name(strip_state_suffix("D1N")))
        .groupBy("D1C", "record_name").agg(F.sum("n").alias("records"))
    )


def name_mismatches(raw: DataFrame, registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Each landed (code, name) as the registry's current name, a former name, or unknown."""
    current = registry.select(F.col("muni_code").alias("__c_code"),
                              normalize_name("muni_name").alias("__c_name"))
    former = (
        changes.select("muni_code", F.col("old_name").alias("name"))
        .unionByName(changes.select("muni_code", F.col("new_name").alias("name")))
        .select(F.col("muni_code").alias("__f_code"), normalize_name("name").alias("__f_name"))
        .distinct()
        .withColumn("__former", F.lit(True))
    )
    names = record_names(raw)
    with_current = join_small(names, current.withColumn("__current", F.lit(True)),
                              [("D1C", "__c_code"), ("record_name", "__c_name")])
    with_former = join_small(with_current, former, [("D1C", "__f_code"), ("record_name", "__f_name")])
    status = (F.when(F.col("__current"), F.lit("current"))
              .when(F.col("__former"), F.lit("former")).otherwise(F.lit("unknown")))
    return with_former.select("D1C", "record_name", status.alias("status"), "records")


def name_history(registry: DataFrame, changes: DataFrame) -> DataFrame:
    """Validity history (SCD type 2) of every registered municipality's name.

    Reports of one municipality with the same effective date and the same
    normalised new name are one event, named by its earliest report.  Version
    1 carries the name before the first event (or the registry name when there
    are none); each event opens the next version.
    """
    reports = changes.filter(F.col("effective_date").isNotNull()).withColumn("norm", normalize_name("new_name"))
    events = (
        reports.groupBy("muni_code", "effective_date", "norm")
        .agg(F.min(F.struct("recorded_at", "change_id", "new_name", "old_name")).alias("first"))
        .select("muni_code", "effective_date", F.col("first.recorded_at").alias("recorded_at"),
                F.col("first.change_id").alias("change_id"), F.col("first.new_name").alias("name"),
                F.col("first.old_name").alias("old_name"))
    )
    codes = registry.select(F.col("muni_code").alias("__code"))
    events = join_small(events, codes, [("muni_code", "__code")], "leftsemi", materialize=False)
    order = Window.partitionBy("muni_code").orderBy("effective_date", "recorded_at", "change_id")
    numbered = (
        events.withColumn("version", (F.row_number().over(order) + 1).cast("int"))
        .withColumn("valid_to", F.lead("effective_date").over(order))
        .withColumn("is_current", F.lead("effective_date").over(order).isNull())
    )
    first = numbered.filter(F.col("version") == 2).select(
        F.col("muni_code").alias("__first_code"), F.col("old_name").alias("__first_old"),
        F.col("effective_date").alias("__first_date"))
    base = registry.select("muni_code", "muni_name").join(
        first, F.col("muni_code") == F.col("__first_code"), "left")
    version_one = base.select(
        "muni_code", F.lit(1).alias("version"),
        F.coalesce(F.col("__first_old"), F.col("muni_name")).alias("name"),
        F.lit(None).cast("date").alias("valid_from"), F.col("__first_date").alias("valid_to"),
        F.col("__first_code").isNull().alias("is_current"))
    later = numbered.select("muni_code", "version", "name", F.col("effective_date").alias("valid_from"),
                            "valid_to", "is_current")
    return version_one.unionByName(later)


def names_as_of_year(current: DataFrame, history: DataFrame) -> DataFrame:
    """Every municipal observation with the name in force on 1 July of its year."""
    munis = current.filter((F.col("NC") == MUNICIPALITY) & is_year_code("D2C")).withColumn(
        "__day", F.to_date(F.concat(F.col("D2C"), F.lit("-" + NAME_IN_FORCE_DAY))))
    side = sized_for_join(history.select(
        F.col("muni_code").alias("__code"), F.col("name").alias("name_in_force"),
        normalize_name("name").alias("__in_force_norm"), F.col("valid_from").alias("__from"),
        F.col("valid_to").alias("__to")))
    in_force = ((F.col("D1C") == F.col("__code"))
                & (F.col("__from").isNull() | (F.col("__from") <= F.col("__day")))
                & (F.col("__to").isNull() | (F.col("__to") > F.col("__day"))))
    landed_names = munis.select(F.col("D1N").alias("__landed")).filter(F.col("__landed").isNotNull()).distinct()
    landed_names = landed_names.withColumn("__landed_norm", normalize_name(strip_state_suffix("__landed")))
    with_norm = join_small(munis, landed_names, [("D1N", "__landed")])
    joined = with_norm.join(side, in_force, "left")
    matches = F.when(F.col("D1N").isNotNull() & F.col("name_in_force").isNotNull(),
                     F.col("__landed_norm") == F.col("__in_force_norm"))
    return joined.select("table_code", "D1C", "D2C", "D3C", "D4C", F.col("D1N").alias("landed_name"),
                         "name_in_force", matches.alias("matches"))


def lineage_roots(registry: DataFrame) -> DataFrame:
    """The oldest registered ancestor of every municipality and the number of links to it.

    Municipalities whose origin links run into a cycle get NULL root and depth.
    """
    links = registry.select("muni_code", "origin_code")
    codes = links.select(F.col("muni_code").alias("__known"), F.lit(True).alias("__registered"))
    known = join_small(links, codes, [("origin_code", "__known")], materialize=False)
    parent = F.when(F.col("__registered") & F.col("origin_code").isNotNull(), F.col("origin_code"))
    state = known.select(
        "muni_code",
        F.coalesce(parent, F.col("muni_code")).alias("anc"),
        F.when(parent.isNotNull(), 1).otherwise(0).alias("depth"),
        parent.isNull().alias("done"),
    )
    state = stage(state)
    total = state.count()
    rounds = max(1, math.ceil(math.log2(max(total, 2)))) + 1
    for _ in range(rounds):
        if state.filter(~F.col("done")).limit(1).count() == 0:
            break
        hop = state.select(F.col("muni_code").alias("__m"), F.col("anc").alias("__anc"),
                           F.col("depth").alias("__depth"), F.col("done").alias("__done"))
        moved = state.join(hop, F.col("anc") == F.col("__m"), "left")
        state = moved.select(
            "muni_code",
            F.when(F.col("done"), F.col("anc")).otherwise(F.col("__anc")).alias("anc"),
            F.when(F.col("done"), F.col("depth")).otherwise(F.col("depth") + F.col("__depth")).alias("depth"),
            (F.col("done") | F.col("__done")).alias("done"),
        )
        state = stage(state)
    return state.select(
        "muni_code",
        F.when(F.col("done"), F.col("anc")).alias("root_code"),
        F.when(F.col("done"), F.col("depth")).cast("int").alias("depth"))


def harmonized_population(current: DataFrame, roots: DataFrame) -> DataFrame:
    """Municipal populations added up by oldest common ancestor, for time-comparable series."""
    pops = current.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION)
                          & F.col("D4C").isNull() & is_numeric_value("value"))
    mapping = roots.select(F.col("muni_code").alias("__code"), F.col("root_code").alias("__root"))
    joined = join_small(pops, mapping, [("D1C", "__code")])
    return (
        joined.withColumn("root_code", F.coalesce(F.col("__root"), F.col("D1C")))
        .groupBy("table_code", "root_code", "D2C")
        .agg(F.sum("value").alias("population"), F.count(F.lit(1)).alias("members"))
    )


def name_mismatch_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed municipal names matched to registry names."""
    return name_mismatches(read_input(spark, data_dir, "raw_records"),
                           read_input(spark, data_dir, "municipalities"),
                           read_input(spark, data_dir, "name_changes"))


def name_history_scd2_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name history of every registered municipality."""
    return name_history(read_input(spark, data_dir, "municipalities"),
                        read_input(spark, data_dir, "name_changes"))


def name_as_of_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipal observations with the name in force in their year."""
    history = name_history(read_input(spark, data_dir, "municipalities"),
                           read_input(spark, data_dir, "name_changes"))
    return names_as_of_year(latest_values(read_input(spark, data_dir, "raw_records")), history)


def municipality_lineage_root_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oldest ancestor of every municipality."""
    return lineage_roots(read_input(spark, data_dir, "municipalities"))


def lineage_harmonized_population_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population series summed by common ancestor."""
    roots = lineage_roots(read_input(spark, data_dir, "municipalities"))
    return harmonized_population(latest_values(read_input(spark, data_dir, "raw_records")), roots)


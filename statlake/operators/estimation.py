"""Estimates: raking age by sex counts, imputing withheld values, clustering growth shapes, audit samples.

* Raking (iterative proportional fitting) adjusts the country's age by sex
  counts of one table and year to the published age totals and sex totals.
  Each (table, year) is a small table of at most a few hundred cells, fitted
  by ``applyInPandas``: Spark spreads the groups, numpy fits each one.
* Imputation estimates municipal values published as withheld ('X') or not
  available ('...') from the same series' neighbouring years, or, with no
  usable year, from the per-inhabitant level of the state's other
  municipalities times the municipality's population.
* Clustering describes each municipal population series by its
  standardised yearly growth and groups the profiles with MLlib k-means.
* The audit sample takes, per table, the revised observations with the
  smallest seeded hash: reproducible, independent of partitioning, and
  planned as a per-group top-k that Spark limits before the shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import code_prefix, is_numeric_value
from statlake.operators.demography import MEN_TOTAL, WOMEN_TOTAL
from statlake.operators.grouping import attach_group_aggregates, stage
from statlake.operators.observations import OBSERVATION_KEY, late_revisions, latest_values
from statlake.operators.quantiles import exact_medians
from statlake.operators.series import (
    COUNTRY,
    MUNICIPALITY,
    POPULATION,
    SERIES,
    year_over_year,
    yearly_points,
)
from statlake.sources.tables import read_input

# A category of one sex and one age label ('Men, 0 to 4 years', 'Women, 7 years').
SEX_AGE_CATEGORY = r"^(Men|Women), (.+ years?( or more)?)$"
# Raking stops when every margin is met within this relative error, or after the round limit.
RAKING_TOLERANCE = 1e-10
RAKING_ROUNDS = 200
# Value symbols that hide a published number: withheld, and not available.
HIDDEN_SYMBOLS = ["X", "..."]
# Growth profiles: clusters, the least number of growth years, and the random seed.
PROFILE_CLUSTERS = 4
PROFILE_MIN_YEARS = 3
PROFILE_SEED = 7
# Revised observations drawn per aggregate table, and the seed of the draw.
SAMPLE_PER_TABLE = 25
SAMPLE_SEED = 20240601

# The ages count as complete if their totals come this close to the sex totals.
COMPLETE_AGES = 0.02

RAKED_SCHEMA = ("table_code string, D2C string, sex string, age_group string, original double, "
                "adjusted double, margins string, rounds int, converged boolean, sex_margin_scale double")


def _rake_group(cells: pd.DataFrame) -> pd.DataFrame:
    """Fit one (table, year); see ``rake_age_sex``."""
    cells = cells.reset_index(drop=True)
    fit = cells["age_total"].notna() & (cells.groupby("age_group")["sex"].transform("nunique") == 2)
    cells["adjusted"], cells["margins"] = cells["value"], np.where(fit, "age", "none")
    rounds, converged, scale = 0, True, float("nan")
    if fit.any():
        table = cells[fit].pivot_table(index="age_group", columns="sex", values="value", aggfunc="first")
        fitted = table.to_numpy(dtype=float)
        age_total = cells[fit].groupby("age_group")["age_total"].first().reindex(table.index).to_numpy(dtype=float)
        sex_total = cells.groupby("sex")["sex_total"].first().reindex(table.columns).to_numpy(dtype=float)
        if fit.all() and sex_total.sum() > 0 and abs(age_total.sum() / sex_total.sum() - 1) <= COMPLETE_AGES:
            # Margins that disagree a little on the grand total are both met after scaling the sex totals.
            scale = float(age_total.sum() / sex_total.sum())
            cells["margins"] = "age and sex"
        for rounds in range(1, RAKING_ROUNDS + 1):
            rows = fitted.sum(axis=1)
            fitted = fitted * np.divide(age_total, rows, out=np.ones_like(rows), where=rows > 0)[:, None]
            columns = fitted.sum(axis=0)
            wanted = columns if np.isnan(scale) else sex_total * scale
            converged = bool(np.all(np.abs(columns - wanted) <= RAKING_TOLERANCE * np.maximum(np.abs(wanted), 1.0)))
            if converged:
                break
            fitted = fitted * np.divide(wanted, columns, out=np.ones_like(columns), where=columns > 0)[None, :]
        adjusted = pd.DataFrame(fitted, table.index, table.columns).stack()
        cells.loc[fit, "adjusted"] = adjusted.reindex(
            pd.MultiIndex.from_frame(cells.loc[fit, ["age_group", "sex"]])).to_numpy()
    return cells.assign(original=cells["value"], rounds=rounds, converged=converged, sex_margin_scale=scale)[
        [field.split()[0] for field in RAKED_SCHEMA.split(", ")]]


def rake_age_sex(current: DataFrame) -> DataFrame:
    """The country's age by sex counts adjusted to agree with the published age totals and sex totals.

    Every cell gets a row, and ``margins`` says what it was fitted to.  An age
    whose total or one of whose sexes is missing keeps its values ("none").
    Sex totals cover all ages, so they count only where every age can be fitted
    and the ages add up to them ("age and sex", else "age").  ``converged`` is
    false where the round limit came first.
    """
    country = current.filter((F.col("NC") == COUNTRY) & (F.col("D3C") == POPULATION)
                             & is_numeric_value("value"))
    cells = (
        country.filter(F.col("D4N").rlike(SEX_AGE_CATEGORY))
        .select("table_code", "D2C", F.regexp_extract("D4N", SEX_AGE_CATEGORY, 1).alias("sex"),
                F.regexp_extract("D4N", SEX_AGE_CATEGORY, 2).alias("age_group"), "value")
    )
    age_totals = country.filter(F.col("D4N").startswith("Total, ") & (F.col("D4N") != "Total, Total")).select(
        "table_code", "D2C", F.substring_index("D4N", ", ", -1).alias("age_group"), F.col("value").alias("age_total"))
    sex_totals = country.filter(F.col("D4N").isin(MEN_TOTAL, WOMEN_TOTAL)).select(
        "table_code", "D2C", F.substring_index("D4N", ",", 1).alias("sex"), F.col("value").alias("sex_total"))
    framed = (cells.join(age_totals, ["table_code", "D2C", "age_group"], "left")
              .join(sex_totals, ["table_code", "D2C", "sex"], "left"))
    return (
        framed.select("table_code", "D2C", "sex", "age_group", "value", "age_total", "sex_total")
        .groupBy("table_code", "D2C").applyInPandas(_rake_group, RAKED_SCHEMA)
    )


def impute_hidden_values(current: DataFrame) -> DataFrame:
    """Estimates for municipal values published only as withheld or unavailable symbols."""
    munis = current.filter(F.col("NC") == MUNICIPALITY)
    hidden = munis.filter(F.trim("V").isin(*HIDDEN_SYMBOLS) & F.col("D2C").rlike("^[0-9]{4}$")).select(
        *SERIES, F.col("D2C").cast("int").alias("year"), F.trim("V").alias("symbol"))
    points = yearly_points(munis).filter("numeric")
    by_series = points.groupBy(*SERIES).agg(
        F.map_from_entries(F.collect_list(F.struct("year", "value"))).alias("values"))
    keys = [(k, f"__s_{k}") for k in SERIES]
    side = by_series.select(*[F.col(k).alias(a) for k, a in keys], "values")
    cond = None
    for k, a in keys:
        c = hidden[k].eqNullSafe(side[a])
        cond = c if cond is None else cond & c
    joined = hidden.join(side, cond, "left").drop(*[a for _, a in keys])
    known = F.coalesce(F.map_keys("values"), F.array().cast("array<int>"))
    before = F.array_max(F.filter(known, lambda y: y < F.col("year")))
    after = F.array_min(F.filter(known, lambda y: y > F.col("year")))
    with_neighbours = joined.withColumn("__from", before).withColumn("__to", after)
    v0 = F.element_at("values", F.col("__from"))
    v1 = F.element_at("values", F.col("__to"))
    interpolated = v0 + (v1 - v0) * (F.col("year") - F.col("__from")) / (F.col("__to") - F.col("__from"))
    nearest = F.when(F.col("__to").isNull(), v0).otherwise(v1)
    # Per-inhabitant level of the state's other municipalities, times this municipality's population.
    rates = _per_capita_levels(current)
    estimate = with_neighbours.withColumn("state_code", code_prefix("D1C", 2))
    estimate = estimate.join(
        rates, (estimate["table_code"] == rates["__rt"]) & (estimate["D3C"] == rates["__rv"])
        & (estimate["year"] == rates["__ry"]) & estimate["state_code"].eqNullSafe(rates["__rs"]), "left")
    pops = _municipal_population(current)
    estimate = estimate.join(pops, (estimate["D1C"] == pops["__pd"]) & (estimate["year"] == pops["__py"]), "left")
    by_capita = F.col("__rate") * F.col("__pop")
    method = (F.when(F.col("__from").isNotNull() & F.col("__to").isNotNull(), F.lit("interpolated"))
              .when(F.col("__from").isNotNull() | F.col("__to").isNotNull(), F.lit("nearest_year"))
              .when(by_capita.isNotNull(), F.lit("state_per_capita")))
    value = (F.when(method == "interpolated", interpolated).when(method == "nearest_year", nearest)
             .when(method == "state_per_capita", by_capita))
    return estimate.select(*SERIES, "year", "symbol", value.alias("estimate"), method.alias("method"))


def _municipal_population(current: DataFrame) -> DataFrame:
    pops = current.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION) & F.col("D4C").isNull()
                          & is_numeric_value("value") & F.col("D2C").rlike("^[0-9]{4}$"))
    return pops.groupBy(F.col("D1C").alias("__pd"), F.col("D2C").cast("int").alias("__py")).agg(
        F.min_by("value", "table_code").alias("__pop"))


def _per_capita_levels(current: DataFrame) -> DataFrame:
    values = current.filter((F.col("NC") == MUNICIPALITY) & F.col("D4C").isNull() & is_numeric_value("value")
                            & F.col("D2C").rlike("^[0-9]{4}$")).select(
        "table_code", "D3C", "D1C", F.col("D2C").cast("int").alias("year"), "value")
    pops = _municipal_population(current)
    joined = values.join(pops, (values["D1C"] == pops["__pd"]) & (values["year"] == pops["__py"]), "inner")
    rates = joined.filter(F.col("__pop") > 0).select(
        F.col("table_code").alias("__rt"), F.col("D3C").alias("__rv"), F.col("year").alias("__ry"),
        code_prefix("D1C", 2).alias("__rs"), (F.col("value") / F.col("__pop")).alias("__per_capita"))
    return exact_medians(rates, ["__rt", "__rv", "__ry", "__rs"], "__per_capita", "__rate")


def growth_profiles(growth: DataFrame) -> DataFrame:
    """Standardised yearly growth of every municipal population series, over all years with growth in the data."""
    rates = growth.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION)
                          & F.col("growth").isNotNull())
    per_series = rates.groupBy("table_code", "D1C").agg(
        F.map_from_entries(F.collect_list(F.struct("year", "growth"))).alias("g"),
        F.avg("growth").alias("mean_growth"), F.stddev_pop("growth").alias("sd"),
        F.count(F.lit(1)).alias("years_used"))
    first, last = rates.agg(F.min("year"), F.max("year")).first()
    years = list(range(first, last + 1)) if first is not None else [0]
    filled = F.array(*[F.coalesce(F.element_at("g", F.lit(y)), F.col("mean_growth")) for y in years])
    scale = F.when(F.col("sd") > 0, F.col("sd")).otherwise(F.lit(1.0))
    shape = F.transform(filled, lambda x: (x - F.col("mean_growth")) / scale)
    return (
        per_series.select("table_code", F.col("D1C").alias("muni_code"), "mean_growth",
                F.col("years_used").cast("int").alias("years_used"), array_to_vector(shape).alias("features"))
    )


def cluster_growth_profiles(growth: DataFrame, k: int = PROFILE_CLUSTERS) -> DataFrame:
    """Municipalities grouped by the shape of their population growth, with k-means on the profiles.

    A series with fewer than three years of growth has no shape yet: it gets a row with a NULL cluster.
    """
    profiles = stage(growth_profiles(growth))
    shaped = F.col("years_used") >= PROFILE_MIN_YEARS
    cluster = F.lit(None).cast("int")
    if profiles.filter(shaped).isEmpty():
        return profiles.select("table_code", "muni_code", cluster.alias("cluster"), "mean_growth", "years_used")
    model = KMeans(k=k, seed=PROFILE_SEED, featuresCol="features", predictionCol="cluster").fit(profiles.filter(shaped))
    return model.transform(profiles).select(
        "table_code", "muni_code", F.when(shaped, F.col("cluster")).cast("int").alias("cluster"), "mean_growth",
        "years_used")


def revision_sample(revisions: DataFrame, per_table: int = SAMPLE_PER_TABLE, seed: int = SAMPLE_SEED) -> DataFrame:
    """Up to ``per_table`` revised observations per aggregate table, drawn by a seeded hash."""
    draw = F.xxhash64(F.lit(seed), *OBSERVATION_KEY)
    order = Window.partitionBy("table_code").orderBy(draw, *OBSERVATION_KEY)
    with_stratum = attach_group_aggregates(revisions, ["table_code"], {"revised_in_table": F.count(F.lit(1))})
    return (
        with_stratum.withColumn("draw", F.row_number().over(order))
        .filter(F.col("draw") <= per_table)
        .select(*OBSERVATION_KEY, "first_value", "latest_value", "change", "relative_change",
                "revised_in_table", "draw")
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(read_input(spark, data_dir, "raw_records"), extra_fields=("D4N",))


def age_sex_raking_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country's age by sex counts raked to the published margins."""
    return rake_age_sex(_current(spark, data_dir))


def withheld_value_imputation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimates for withheld or unavailable municipal values."""
    return impute_hidden_values(stage(latest_values(read_input(spark, data_dir, "raw_records"))))


def growth_profile_clustering_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities clustered by growth shape."""
    return cluster_growth_profiles(year_over_year(latest_values(read_input(spark, data_dir, "raw_records"))))


def revision_sample_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible sample of revised observations per table."""
    return revision_sample(stage(late_revisions(read_input(spark, data_dir, "raw_records"))))

"""Demographic indicators built from current values.

Resolved values combine tables: for one (variable, level, territory, period)
without category, the numeric current value of the table with the smallest
code is used, so births, deaths and population may come from different
tables.  The country's age and sex categories give pyramids, sex ratios and
dependency ratios.  All are aggregates over keys that spread the data; the
only window runs over one territory's years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import is_numeric_value, is_year_code, safe_divide
from statlake.operators.grouping import null_safe_condition
from statlake.operators.observations import LATEST_WITH_CATEGORY_SQL, latest_values
from statlake.operators.series import COUNTRY, POPULATION
from statlake.operators.territory import additive_only
from statlake.sources.tables import read_input

# Variable codes of registered births, registered deaths and net migration.
BIRTHS, DEATHS, NET_MIGRATION = "2304", "2305", "2306"
# Category names of the country's totals by sex.
MEN_TOTAL, WOMEN_TOTAL = "Men, Total", "Women, Total"
# A five-year age group category: sex, then 'A to B years'.
AGE_GROUP_CATEGORY = r"^(Men|Women), ([0-9]+ to [0-9]+ years)$"
# Single-year age categories of both sexes together.
SINGLE_AGE_CATEGORY = r"^Total, ([0-9]+) years?$"
OLDEST_AGE_CATEGORY = "Total, 100 years or more"
# Age limits of the dependency ratio: young below 15, old from 65.
WORKING_AGE_FROM, OLD_AGE_FROM = 15, 65

TERRITORY_PERIOD = ["NC", "D1C", "D2C"]


def resolved_values(current: DataFrame) -> DataFrame:
    """(D3C, NC, D1C, D2C, value): numeric values without category, from the smallest table code."""
    numeric = current.filter(F.col("D4C").isNull() & is_numeric_value("value"))
    return numeric.groupBy("D3C", *TERRITORY_PERIOD).agg(F.min_by("value", "table_code").alias("value"))


def _pick(variable: str) -> Column:
    return F.max(F.when(F.col("D3C") == variable, F.col("value")))


def per_capita(current: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each additive variable divided by the population of the same territory and year."""
    resolved = resolved_values(additive_only(current, dictionary))
    values = resolved.filter(F.col("D3C") != POPULATION)
    pops = resolved.filter(F.col("D3C") == POPULATION).select(
        *[F.col(k).alias(f"__p_{k}") for k in TERRITORY_PERIOD], F.col("value").alias("population"))
    joined = values.join(pops, null_safe_condition(values, pops, [(k, f"__p_{k}") for k in TERRITORY_PERIOD]),
                         "left")
    return joined.select(*TERRITORY_PERIOD, F.col("D3C").alias("variable"), "value", "population",
                         safe_divide("value", "population").alias("per_capita"))


def natural_increase(current: DataFrame) -> DataFrame:
    """Births minus deaths per territory and period, and the rate per thousand inhabitants."""
    resolved = resolved_values(current).filter(F.col("D3C").isin(POPULATION, BIRTHS, DEATHS))
    per_place = resolved.groupBy(*TERRITORY_PERIOD).agg(
        _pick(BIRTHS).alias("births"), _pick(DEATHS).alias("deaths"), _pick(POPULATION).alias("population"))
    increase = F.col("births") - F.col("deaths")
    return (
        per_place.filter(F.col("births").isNotNull() | F.col("deaths").isNotNull())
        .select(*TERRITORY_PERIOD, "births", "deaths", increase.alias("natural_increase"),
                (safe_divide(increase, F.col("population")) * 1000).alias("rate_per_1000"))
    )


def demographic_balance(current: DataFrame) -> DataFrame:
    """Yearly population change against births minus deaths plus net migration."""
    resolved = resolved_values(current).filter(
        is_year_code("D2C") & F.col("D3C").isin(POPULATION, BIRTHS, DEATHS, NET_MIGRATION))
    yearly = resolved.groupBy("NC", "D1C", F.col("D2C").cast("int").alias("year")).agg(
        _pick(POPULATION).alias("pop"), _pick(BIRTHS).alias("births"), _pick(DEATHS).alias("deaths"),
        _pick(NET_MIGRATION).alias("migration"))
    by_year = Window.partitionBy("NC", "D1C").orderBy("year")
    previous = F.when(F.lag("year").over(by_year) == F.col("year") - 1, F.lag("pop").over(by_year))
    change = F.col("pop") - F.col("previous_pop")
    components = F.col("births") - F.col("deaths") + F.col("migration")
    return (
        yearly.withColumn("previous_pop", previous)
        .filter(F.col("pop").isNotNull() & F.col("previous_pop").isNotNull() & F.col("births").isNotNull()
                & F.col("deaths").isNotNull() & F.col("migration").isNotNull())
        .select("NC", "D1C", "year", change.alias("population_change"), components.alias("components"),
                (change - components).alias("residual"),
                safe_divide(change - components, F.col("previous_pop")).alias("relative_residual"))
    )


def _country_population(current: DataFrame) -> DataFrame:
    return current.filter((F.col("NC") == COUNTRY) & (F.col("D3C") == POPULATION))


def _number(value: str = "value") -> Column:
    return F.when(is_numeric_value(value), F.col(value))


def sex_ratio(current: DataFrame) -> DataFrame:
    """Men per 100 women in the country per table and year."""
    totals = _country_population(current).filter(F.col("D4N").isin(MEN_TOTAL, WOMEN_TOTAL))
    per_year = totals.groupBy("table_code", "D2C").agg(
        F.max(F.when(F.col("D4N") == MEN_TOTAL, _number())).alias("men"),
        F.max(F.when(F.col("D4N") == WOMEN_TOTAL, _number())).alias("women"))
    return per_year.select("table_code", "D2C", "men", "women",
                           (safe_divide("men", "women") * 100).alias("ratio"))


def age_pyramid(current: DataFrame) -> DataFrame:
    """The country's population by five-year age group and sex, per table and year."""
    groups = (
        _country_population(current).filter(F.col("D4N").rlike(AGE_GROUP_CATEGORY))
        .withColumn("sex", F.regexp_extract("D4N", AGE_GROUP_CATEGORY, 1))
        .withColumn("age_group", F.regexp_extract("D4N", AGE_GROUP_CATEGORY, 2))
    )
    per_group = groups.groupBy("table_code", "D2C", "age_group").agg(
        F.max(F.when(F.col("sex") == "Men", _number())).alias("men"),
        F.max(F.when(F.col("sex") == "Women", _number())).alias("women"))
    total = F.col("men") + F.col("women")
    return per_group.select("table_code", "D2C", "age_group", "men", "women", total.alias("total"),
                            safe_divide(F.col("men"), total).alias("men_share"))


def single_age(category: Column) -> Column:
    """Age in years of a single-year category of both sexes; NULL for any other category."""
    n = F.regexp_extract(category, SINGLE_AGE_CATEGORY, 1)
    singular = category.endswith(" year")
    well_formed = category.rlike(SINGLE_AGE_CATEGORY) & (F.length(n) <= 2) & ((n == "1") == singular) \
        & ~((F.length(n) == 2) & n.startswith("0"))
    return (F.when(category == OLDEST_AGE_CATEGORY, F.lit(100))
            .when(well_formed, n.cast("int")))


def dependency_ratio(current: DataFrame) -> DataFrame:
    """Young plus old per 100 people of working age, for the country per table and year."""
    ages = (
        _country_population(current).filter(is_numeric_value("value"))
        .withColumn("age", single_age(F.col("D4N")))
        .filter(F.col("age").isNotNull())
    )
    age = F.col("age")
    per_year = ages.groupBy("table_code", "D2C").agg(
        F.sum(F.when(age < WORKING_AGE_FROM, F.col("value")).otherwise(0.0)).alias("young"),
        F.sum(F.when((age >= WORKING_AGE_FROM) & (age < OLD_AGE_FROM), F.col("value")).otherwise(0.0))
        .alias("working"),
        F.sum(F.when(age >= OLD_AGE_FROM, F.col("value")).otherwise(0.0)).alias("old"))
    ratio = safe_divide(F.col("young") + F.col("old"), F.col("working")) * 100
    return per_year.select("table_code", "D2C", "young", "working", "old", ratio.alias("ratio"))


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(read_input(spark, data_dir, "raw_records"), extra_fields=("D4N",))


def per_capita_indicator_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive variables per inhabitant."""
    return per_capita(_current(spark, data_dir), read_input(spark, data_dir, "variable_dictionary"))


def natural_increase_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Births minus deaths per territory and year."""
    return natural_increase(_current(spark, data_dir))


def demographic_balance_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population change against its components."""
    return demographic_balance(_current(spark, data_dir))


def sex_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Men per 100 women in the country."""
    return sex_ratio(_current(spark, data_dir))


def age_pyramid_national_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country's age pyramid."""
    return age_pyramid(_current(spark, data_dir))


def dependency_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country's age dependency ratio."""
    return dependency_ratio(_current(spark, data_dir))


# Resolved values (``res``) as the head of an SQL query over the landed records.
RESOLVED_VALUES_SQL = f"""
WITH lv AS ({LATEST_WITH_CATEGORY_SQL}),
res AS (SELECT D3C, NC, D1C, D2C, arg_min(value, table_code) AS value FROM lv
        WHERE D4C IS NULL AND value IS NOT NULL AND NOT isnan(value) GROUP BY ALL)
"""

PER_CAPITA_INDICATOR_SQL = f"""{RESOLVED_VALUES_SQL},
v AS (SELECT res.* FROM res JOIN variable_dictionary d ON d.var_code = res.D3C AND d.additive
      WHERE res.D3C <> '2101'),
p AS (SELECT * FROM res WHERE D3C = '2101')
SELECT v.NC, v.D1C, v.D2C, v.D3C AS variable, v.value, p.value AS population,
       CASE WHEN p.value <> 0 THEN v.value / p.value END AS per_capita
FROM v LEFT JOIN p ON v.NC IS NOT DISTINCT FROM p.NC AND v.D1C IS NOT DISTINCT FROM p.D1C
 AND v.D2C IS NOT DISTINCT FROM p.D2C
"""

NATURAL_INCREASE_SQL = f"""{RESOLVED_VALUES_SQL},
g AS (SELECT NC, D1C, D2C, max(value) FILTER (WHERE D3C = '2304') AS births,
             max(value) FILTER (WHERE D3C = '2305') AS deaths, max(value) FILTER (WHERE D3C = '2101') AS pop
      FROM res GROUP BY ALL)
SELECT NC, D1C, D2C, births, deaths, births - deaths AS natural_increase,
       CASE WHEN pop <> 0 THEN (births - deaths) / pop * 1000 END AS rate_per_1000
FROM g WHERE births IS NOT NULL OR deaths IS NOT NULL
"""

DEMOGRAPHIC_BALANCE_CHECK_SQL = f"""{RESOLVED_VALUES_SQL},
g AS (SELECT NC, D1C, CAST(D2C AS INTEGER) AS year, max(value) FILTER (WHERE D3C = '2101') AS pop,
             max(value) FILTER (WHERE D3C = '2304') AS b, max(value) FILTER (WHERE D3C = '2305') AS d,
             max(value) FILTER (WHERE D3C = '2306') AS m
      FROM res WHERE regexp_full_match(D2C, '[0-9]{{4}}') GROUP BY ALL)
SELECT a.NC, a.D1C, a.year, a.pop - p.pop AS population_change, a.b - a.d + a.m AS components,
       (a.pop - p.pop) - (a.b - a.d + a.m) AS residual,
       CASE WHEN p.pop <> 0 THEN ((a.pop - p.pop) - (a.b - a.d + a.m)) / p.pop END AS relative_residual
FROM g a JOIN g p ON a.NC IS NOT DISTINCT FROM p.NC AND a.D1C IS NOT DISTINCT FROM p.D1C AND p.year = a.year - 1
WHERE a.pop IS NOT NULL AND p.pop IS NOT NULL AND a.b IS NOT NULL AND a.d IS NOT NULL AND a.m IS NOT NULL
"""

SEX_RATIO_SQL = f"""
WITH lv AS ({LATEST_WITH_CATEGORY_SQL}),
g AS (SELECT table_code, D2C,
             max(CASE WHEN NOT isnan(value) THEN value END) FILTER (WHERE D4N = 'Men, Total') AS men,
             max(CASE WHEN NOT isnan(value) THEN value END) FILTER (WHERE D4N = 'Women, Total') AS women
      FROM lv WHERE NC = '1' AND D3C = '2101' AND D4N IN ('Men, Total', 'Women, Total') GROUP BY ALL)
SELECT *, CASE WHEN women <> 0 THEN men / women * 100 END AS ratio FROM g
"""

AGE_PYRAMID_NATIONAL_SQL = f"""
WITH lv AS ({LATEST_WITH_CATEGORY_SQL}),
a AS (SELECT table_code, D2C, regexp_extract(D4N, '^(Men|Women), ([0-9]+ to [0-9]+ years)$', 1) AS sex,
             regexp_extract(D4N, '^(Men|Women), ([0-9]+ to [0-9]+ years)$', 2) AS age_group,
             CASE WHEN NOT isnan(value) THEN value END AS v
      FROM lv WHERE NC = '1' AND D3C = '2101' AND regexp_full_match(D4N, '(Men|Women), [0-9]+ to [0-9]+ years')),
g AS (SELECT table_code, D2C, age_group, max(v) FILTER (WHERE sex = 'Men') AS men,
             max(v) FILTER (WHERE sex = 'Women') AS women FROM a GROUP BY ALL)
SELECT *, men + women AS total, CASE WHEN men + women <> 0 THEN men / (men + women) END AS men_share FROM g
"""

DEPENDENCY_RATIO_SQL = f"""
WITH lv AS ({LATEST_WITH_CATEGORY_SQL}),
a AS (SELECT table_code, D2C, value,
             CASE WHEN D4N = 'Total, 100 years or more' THEN 100
                  WHEN D4N = 'Total, 1 year' THEN 1
                  WHEN regexp_full_match(D4N, 'Total, ([0-9]|[1-9][0-9]) years') AND D4N <> 'Total, 1 years'
                    THEN CAST(regexp_extract(D4N, '([0-9]+)', 1) AS INTEGER) END AS age
      FROM lv WHERE NC = '1' AND D3C = '2101' AND value IS NOT NULL AND NOT isnan(value)),
g AS (SELECT table_code, D2C, coalesce(sum(value) FILTER (WHERE age < 15), 0) AS young,
             coalesce(sum(value) FILTER (WHERE age >= 15 AND age < 65), 0) AS working,
             coalesce(sum(value) FILTER (WHERE age >= 65), 0) AS old
      FROM a WHERE age IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN working <> 0 THEN (young + old) / working * 100 END AS ratio FROM g
"""

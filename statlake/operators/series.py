"""Yearly series built from current observation values.

A series is (table, level, territory, variable, category); its points are the
current values (see ``observations.latest_values``) whose period code is a
four-digit year.  A series holds at most one point per year of the published
period span, which does not grow with the data, so per-series work (lags,
year lists, fits) is bounded.  Peer groups across territories do grow, so the
outlier statistics are exact medians computed in bounded memory
(``quantiles``) and joined back rather than windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import is_numeric_value, is_year_code, safe_divide
from statlake.operators.grouping import join_small, stage
from statlake.operators.quantiles import exact_medians
from statlake.operators.observations import LATEST_VALUE_PER_KEY_SQL, SERIES, latest_values
from statlake.sources.tables import read_input

# Variable code of the resident population estimate.
POPULATION = "2101"
# Territorial level codes: country, major region, state, municipality.
COUNTRY, REGION, STATE, MUNICIPALITY = "1", "2", "3", "6"
# Population size at which a municipality counts as a city of 100 thousand.
CITY_THRESHOLD = 100_000.0
# Robust z-score: scale of the median absolute deviation, and the outlier cut.
MAD_SCALE = 1.4826
OUTLIER_CUT = 3.5


def yearly_points(current: DataFrame) -> DataFrame:
    """Current values with a year code, as (series..., year, value, numeric)."""
    return (
        current.filter(is_year_code("D2C"))
        .select(*SERIES, F.col("D2C").cast("int").alias("year"), "value",
                is_numeric_value("value").alias("numeric"))
    )


def numeric_points(current: DataFrame) -> DataFrame:
    return yearly_points(current).filter("numeric").drop("numeric")


def year_over_year(current: DataFrame) -> DataFrame:
    """Each numeric point with the value of the year before and the growth since."""
    points = numeric_points(current)
    by_year = Window.partitionBy(*SERIES).orderBy("year")
    prev_year = F.lag("year").over(by_year)
    prev_value = F.lag("value").over(by_year)
    return (
        points.withColumn("previous_value", F.when(prev_year == F.col("year") - 1, prev_value))
        .withColumn("growth", safe_divide(F.col("value") - F.col("previous_value"), F.col("previous_value")))
        .select(*SERIES, "year", "value", "previous_value", "growth")
    )


def compound_growth(current: DataFrame, variable: str = POPULATION) -> DataFrame:
    """Average yearly growth rate between the first and last year with a positive value."""
    points = numeric_points(current).filter((F.col("D3C") == variable) & (F.col("value") > 0))
    spans = points.groupBy(*SERIES).agg(
        F.min("year").alias("first_year"), F.max("year").alias("last_year"),
        F.min_by("value", "year").alias("first_value"), F.max_by("value", "year").alias("last_value"))
    span = F.col("last_year") - F.col("first_year")
    return spans.select(
        *SERIES, "first_year", "last_year", "first_value", "last_value", span.alias("years_span"),
        F.when(span > 0, F.pow(F.col("last_value") / F.col("first_value"), 1.0 / span) - 1).alias("cagr"))


def threshold_crossings(growth: DataFrame, threshold: float = CITY_THRESHOLD) -> DataFrame:
    """Municipal population points that crossed ``threshold`` since the year before."""
    t = F.lit(threshold)
    up = (F.col("previous_value") < t) & (t <= F.col("value"))
    down = (F.col("value") < t) & (t <= F.col("previous_value"))
    return (
        growth.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION)
                      & F.col("previous_value").isNotNull() & (up | down))
        .select("table_code", F.col("D1C").alias("muni_code"), "year", "previous_value", "value",
                F.when(up, F.lit("up")).otherwise(F.lit("down")).alias("direction"))
    )


def _series_years(current: DataFrame) -> DataFrame:
    """Per series: numeric years with their values, every year present, and the numeric span."""
    points = yearly_points(current)
    return (
        points.groupBy(*SERIES).agg(
            F.map_from_entries(F.collect_list(F.when(F.col("numeric"), F.struct("year", "value"))))
            .alias("values"),
            F.collect_set("year").alias("present"),
            F.min(F.when(F.col("numeric"), F.col("year"))).alias("first_year"),
            F.max(F.when(F.col("numeric"), F.col("year"))).alias("last_year"),
            F.count_if("numeric").alias("numeric_years"))
        .filter(F.col("numeric_years") >= 2)
    )


def period_gaps(current: DataFrame) -> DataFrame:
    """Years inside each series' numeric span whose value is missing or not a number."""
    spans = _series_years(current)
    year = F.explode(F.sequence("first_year", "last_year")).alias("year")
    return (
        spans.select(*SERIES, "values", "present", year)
        .filter(~F.map_contains_key("values", F.col("year")))
        .select(*SERIES, "year",
                F.when(F.array_contains("present", F.col("year")), F.lit("not_numeric"))
                .otherwise(F.lit("absent")).alias("reason"))
    )


def interpolate_gaps(current: DataFrame) -> DataFrame:
    """Straight-line values for every gap year between its nearest numeric neighbours."""
    spans = _series_years(current)
    year = F.explode(F.sequence("first_year", "last_year")).alias("year")
    known = F.map_keys("values")
    gaps = (
        spans.select(*SERIES, "values", year)
        .filter(~F.map_contains_key("values", F.col("year")))
        .withColumn("from_year", F.array_max(F.filter(known, lambda y: y < F.col("year"))))
        .withColumn("to_year", F.array_min(F.filter(known, lambda y: y > F.col("year"))))
    )
    v0 = F.element_at("values", F.col("from_year"))
    v1 = F.element_at("values", F.col("to_year"))
    value = v0 + (v1 - v0) * (F.col("year") - F.col("from_year")) / (F.col("to_year") - F.col("from_year"))
    return gaps.select(*SERIES, "year", value.alias("value"), "from_year", "to_year")


def trend_forecast(growth: DataFrame, horizon: int = 3, min_years: int = 3) -> DataFrame:
    """Least-squares line through each municipal population series, projected past its last year."""
    points = growth.filter((F.col("NC") == MUNICIPALITY) & (F.col("D3C") == POPULATION))
    fits = (
        points.groupBy(*SERIES).agg(
            F.regr_slope("value", "year").alias("slope"),
            F.regr_intercept("value", "year").alias("intercept"),
            F.count(F.lit(1)).cast("int").alias("years_fitted"),
            F.max("year").alias("last_year"))
        .filter(F.col("years_fitted") >= min_years)
    )
    year = F.explode(F.sequence(F.col("last_year") + 1, F.col("last_year") + horizon)).alias("year")
    return (
        fits.select("table_code", "D1C", "slope", "intercept", "years_fitted", year)
        .select("table_code", "D1C", "year",
                (F.col("intercept") + F.col("slope") * F.col("year")).alias("forecast"),
                "slope", "years_fitted")
    )


def _renamed(groups: DataFrame, keys: list[str]) -> DataFrame:
    return groups.select(*[F.col(k).alias(f"__p_{k}") for k in keys],
                         *[c for c in groups.columns if c not in keys])


def growth_outliers(growth: DataFrame) -> DataFrame:
    """Robust z-score of each growth rate within its (table, variable, level, year) peers."""
    peers = ["table_code", "D3C", "NC", "year"]
    rates = growth.filter(F.col("growth").isNotNull()).drop("value", "previous_value")
    with_med = join_small(rates, _renamed(exact_medians(rates, peers, "growth", "med"), peers),
                          [(k, f"__p_{k}") for k in peers])
    deviations = with_med.withColumn("__dev", F.abs(F.col("growth") - F.col("med")))
    with_mad = join_small(deviations, _renamed(exact_medians(deviations, peers, "__dev", "mad"), peers),
                          [(k, f"__p_{k}") for k in peers])
    z = F.when(F.col("mad") != 0, (F.col("growth") - F.col("med")) / (F.lit(MAD_SCALE) * F.col("mad")))
    return (
        with_mad.withColumn("robust_z", z)
        .select(*SERIES, "year", "growth", "med", "mad", "robust_z",
                F.coalesce(F.abs("robust_z") > OUTLIER_CUT, F.lit(False)).alias("outlier"))
    )


def years_wide(current: DataFrame, first_year: int = 2001, last_year: int = 2025) -> DataFrame:
    """State population estimates with one column per year (pivot on a fixed year list)."""
    years = [str(y) for y in range(first_year, last_year + 1)]
    states = current.filter((F.col("NC") == STATE) & (F.col("D3C") == POPULATION) & F.col("D4C").isNull()
                            & F.col("D2C").isin(years))
    wide = states.groupBy("table_code", "D1C").pivot("D2C", years).agg(F.first("value"))
    return wide.select("table_code", "D1C", *[F.col(y).alias(f"y{y}") for y in years])


def state_rank_moves(current: DataFrame) -> DataFrame:
    """States ranked by population each year, with the places moved since the year before."""
    states = (
        numeric_points(current)
        .filter((F.col("NC") == STATE) & (F.col("D3C") == POPULATION) & F.col("D4C").isNull())
        .select("table_code", F.col("D1C").alias("state_code"), "year", "value")
    )
    ranked = states.withColumn(
        "rank", F.rank().over(Window.partitionBy("table_code", "year").orderBy(F.col("value").desc())))
    by_state = Window.partitionBy("table_code", "state_code").orderBy("year")
    prev = F.when(F.lag("year").over(by_state) == F.col("year") - 1, F.lag("rank").over(by_state))
    return (
        ranked.withColumn("previous_rank", prev)
        .select("table_code", "state_code", "year", "value", "rank", "previous_rank",
                (F.col("previous_rank") - F.col("rank")).alias("places_up"))
    )


def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_values(read_input(spark, data_dir, "raw_records"))


def year_over_year_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth of every series over the year before."""
    return year_over_year(_current(spark, data_dir))


def compound_annual_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average yearly growth of every population series."""
    return compound_growth(_current(spark, data_dir))


def threshold_crossings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Municipalities crossing 100,000 inhabitants."""
    return threshold_crossings(year_over_year(_current(spark, data_dir)))


def missing_period_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing years inside each series."""
    return period_gaps(_current(spark, data_dir))


def linear_interpolation_missing_years_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated values for the missing years of each series."""
    return interpolate_gaps(_current(spark, data_dir))


def population_trend_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year linear projection of every municipal population series."""
    return trend_forecast(year_over_year(_current(spark, data_dir)))


def growth_outlier_detection_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth rates flagged against their peers."""
    return growth_outliers(stage(year_over_year(_current(spark, data_dir))))


def years_pivot_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """State population estimates, one column per year."""
    return years_wide(_current(spark, data_dir))


def state_rank_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly state ranks and moves."""
    return state_rank_moves(_current(spark, data_dir))


_S = ", ".join(SERIES)


def _on(a: str, b: str) -> str:
    return " AND ".join(f"{a}.{k} IS NOT DISTINCT FROM {b}.{k}" for k in SERIES)


_ON = _on("a", "b")
_POINTS = f"""
WITH lv AS ({LATEST_VALUE_PER_KEY_SQL}),
pts AS (SELECT {_S}, CAST(D2C AS INTEGER) AS year, value,
               (value IS NOT NULL AND NOT isnan(value)) AS numeric
        FROM lv WHERE regexp_full_match(D2C, '[0-9]{{4}}')),
num AS (SELECT * FROM pts WHERE numeric)
"""

YEAR_OVER_YEAR_GROWTH_SQL = f"""{_POINTS},
g AS (SELECT a.*, b.value AS previous_value FROM num a LEFT JOIN num b ON {_ON} AND b.year = a.year - 1)
SELECT {_S}, year, value, previous_value,
       CASE WHEN previous_value = 0 THEN NULL ELSE (value - previous_value) / previous_value END AS growth
FROM g
"""

COMPOUND_ANNUAL_GROWTH_SQL = f"""{_POINTS},
p AS (SELECT * FROM num WHERE D3C = '2101' AND value > 0),
s AS (SELECT {_S}, min(year) AS first_year, max(year) AS last_year,
             arg_min(value, year) AS first_value, arg_max(value, year) AS last_value
      FROM p GROUP BY {_S})
SELECT {_S}, first_year, last_year, first_value, last_value, last_year - first_year AS years_span,
       CASE WHEN last_year > first_year
            THEN pow(last_value / first_value, 1.0 / (last_year - first_year)) - 1 END AS cagr
FROM s
"""

THRESHOLD_CROSSINGS_SQL = f"""
WITH g AS ({YEAR_OVER_YEAR_GROWTH_SQL})
SELECT table_code, D1C AS muni_code, year, previous_value, value,
       CASE WHEN previous_value < 100000 AND 100000 <= value THEN 'up' ELSE 'down' END AS direction
FROM g WHERE NC = '6' AND D3C = '2101' AND previous_value IS NOT NULL
  AND ((previous_value < 100000 AND 100000 <= value) OR (value < 100000 AND 100000 <= previous_value))
"""

_SPANS = f"""{_POINTS},
span AS (SELECT {_S}, min(year) AS lo, max(year) AS hi FROM num GROUP BY {_S} HAVING count(*) >= 2),
cand AS (SELECT {", ".join("s." + k for k in SERIES)}, y.year
         FROM span s, LATERAL (SELECT unnest(range(s.lo, s.hi + 1)) AS year) y),
gap AS (SELECT a.*, b.numeric FROM cand a LEFT JOIN pts b ON {_ON} AND b.year = a.year
        WHERE b.numeric IS NULL OR NOT b.numeric)
"""

MISSING_PERIOD_GAPS_SQL = f"""{_SPANS}
SELECT {_S}, year, CASE WHEN numeric IS NULL THEN 'absent' ELSE 'not_numeric' END AS reason FROM gap
"""

LINEAR_INTERPOLATION_MISSING_YEARS_SQL = f"""{_SPANS},
nb AS (SELECT a.{_S.replace(", ", ", a.")}, a.year,
              (SELECT max(b.year) FROM num b WHERE {_ON} AND b.year < a.year) AS from_year,
              (SELECT min(b.year) FROM num b WHERE {_ON} AND b.year > a.year) AS to_year
       FROM gap a)
SELECT {", ".join("nb." + k for k in SERIES)}, nb.year,
       v0.value + (v1.value - v0.value) * (nb.year - nb.from_year) / (nb.to_year - nb.from_year) AS value,
       nb.from_year, nb.to_year
FROM nb JOIN num v0 ON {_on("nb", "v0")} AND v0.year = nb.from_year
        JOIN num v1 ON {_on("nb", "v1")} AND v1.year = nb.to_year
"""

POPULATION_TREND_FORECAST_SQL = f"""{_POINTS},
f AS (SELECT {_S}, regr_slope(value, year) AS slope, regr_intercept(value, year) AS intercept,
             CAST(count(*) AS INTEGER) AS years_fitted, max(year) AS last_year
      FROM num WHERE NC = '6' AND D3C = '2101' GROUP BY {_S} HAVING count(*) >= 3)
SELECT table_code, D1C, CAST(last_year + h AS INTEGER) AS year, intercept + slope * (last_year + h) AS forecast,
       slope, years_fitted
FROM f, (SELECT unnest([1, 2, 3]) AS h) hs
"""

GROWTH_OUTLIER_DETECTION_SQL = f"""
WITH g AS (SELECT * FROM ({YEAR_OVER_YEAR_GROWTH_SQL}) WHERE growth IS NOT NULL),
m AS (SELECT *, median(growth) OVER (PARTITION BY table_code, D3C, NC, year) AS med FROM g),
d AS (SELECT *, median(abs(growth - med)) OVER (PARTITION BY table_code, D3C, NC, year) AS mad FROM m)
SELECT {_S}, year, growth, med, mad,
       CASE WHEN mad <> 0 THEN (growth - med) / (1.4826 * mad) END AS robust_z,
       coalesce(abs(CASE WHEN mad <> 0 THEN (growth - med) / (1.4826 * mad) END) > 3.5, false) AS outlier
FROM d
"""

YEARS_PIVOT_WIDE_SQL = f"""
WITH lv AS ({LATEST_VALUE_PER_KEY_SQL})
SELECT table_code, D1C,
       {", ".join(f"max(value) FILTER (WHERE D2C = '{y}') AS y{y}" for y in range(2001, 2026))}
FROM lv WHERE NC = '3' AND D3C = '2101' AND D4C IS NULL GROUP BY table_code, D1C
"""

STATE_RANK_MOVERS_SQL = f"""{_POINTS},
s AS (SELECT table_code, D1C AS state_code, year, value,
             CAST(rank() OVER (PARTITION BY table_code, year ORDER BY value DESC) AS INTEGER) AS rank
      FROM num WHERE NC = '3' AND D3C = '2101' AND D4C IS NULL)
SELECT a.table_code, a.state_code, a.year, a.value, a.rank, b.rank AS previous_rank,
       b.rank - a.rank AS places_up
FROM s a LEFT JOIN s b ON a.table_code = b.table_code AND a.state_code IS NOT DISTINCT FROM b.state_code
  AND b.year = a.year - 1
"""

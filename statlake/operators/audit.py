"""Audits of what arrived: value symbols, units, catalog coverage, fetch outcomes and payload keys.

These jobs look at landed records and raw API responses before they are
trusted.  They are single-pass aggregates keyed by table, fetch or key name;
response bodies are parsed once on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.functions.values import read_number, sql_read_number
from statlake.operators.grouping import join_small, null_safe_condition
from statlake.operators.refine import not_header
from statlake.sources.http import DEFAULT_BASE_URL
from statlake.sources.payloads import EXPECTED_KEYS, classify_responses, record_maps, records_of
from statlake.sources.tables import read_input

# URL path patterns of a values request: table, territorial level, variables and periods.
URL_TABLE = r"/t/([^/?]+)"
URL_LEVEL = r"/n([0-9]+)(/|$|\?)"
URL_VARIABLES = r"/v/([^/?]+)"
URL_PERIODS = r"/p/([^/?]+)"
ANY_VALUE = "all"
# The most values to ask for in one request.
VALUES_PER_REQUEST = 20_000


def value_symbols(raw: DataFrame) -> DataFrame:
    """Value texts that do not read as numbers, per table, with how often they arrive."""
    return (
        raw.filter(not_header("V") & read_number("V").isNull())
        .groupBy("table_code", F.col("V").alias("value_text"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def unit_consistency(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Each landed (variable, unit) pair against the unit the dictionary gives the variable."""
    pairs = raw.filter(not_header("V")).groupBy("D3C", "MC").agg(F.count(F.lit(1)).alias("rows"))
    units = dictionary.select(F.col("var_code").alias("__var"), F.col("unit_code").alias("__unit"),
                              F.lit(True).alias("__known"))
    joined = join_small(pairs, units, [("D3C", "__var")], materialize=False)
    known = F.coalesce(F.col("__known"), F.lit(False))
    matches = F.when(known, F.coalesce(F.col("__unit") == F.col("MC"), F.lit(False)))
    return joined.select("D3C", "MC", "rows", known.alias("in_dictionary"), matches.alias("matches_unit"))


def expected_series(catalog: DataFrame) -> DataFrame:
    """Every series (level, variable, year) that the catalog says its tables publish."""
    years = F.transform(F.sequence(F.col("first_period").cast("int"), F.col("last_period").cast("int")),
                        lambda y: y.cast("string"))
    return (
        catalog.select("table_code", F.explode(F.array_distinct(F.array_compact("levels"))).alias("NC"),
                       F.array_distinct(F.array_compact("variable_codes")).alias("vars"), years.alias("years"))
        .select("table_code", "NC", F.explode("vars").alias("D3C"), "years")
        .select("table_code", "NC", "D3C", F.explode("years").alias("D2C"))
    )


def landed_series(raw: DataFrame) -> DataFrame:
    """Every series with a landed record."""
    return (
        raw.filter(not_header("V") & F.col("NC").isNotNull() & F.col("D3C").isNotNull() & F.col("D2C").isNotNull())
        .select("table_code", "NC", "D3C", "D2C").distinct()
    )


def fetch_plan(catalog: DataFrame, raw: DataFrame, municipalities: DataFrame, states: DataFrame, base_url: str = DEFAULT_BASE_URL,
               most_values: int = VALUES_PER_REQUEST) -> DataFrame:
    """The requests that bring the landed records up to the catalog: one table, level and variable each, and some years.

    A series is due if it has not landed or its table was updated since.  A
    request asks for as many due years as ``most_values`` values allow, but at
    least one; a year has one value for each territory of the level.
    """
    outdated = refresh_candidates(catalog, raw).select("table_code", F.lit(True).alias("outdated"))
    series = ["table_code", "NC", "D3C", "D2C"]
    expected = expected_series(catalog).distinct()
    missing = expected.join(landed_series(raw), series, "leftanti")
    due = missing.union(expected.join(outdated, "table_code", "leftsemi")).distinct()
    counts = {"6": municipalities.count(), "3": states.count(), "2": states.select("region_code").distinct().count()}
    territories = reduce(lambda other, level: F.when(F.col("NC") == level, counts[level]).otherwise(other), counts, F.lit(1))
    at_once = F.greatest(F.floor(F.lit(most_values) / F.greatest(territories, F.lit(1))), F.lit(1)).cast("int")
    # The years of one series are few, whatever the number of tables.
    years = due.groupBy("table_code", "NC", "D3C").agg(F.sort_array(F.collect_list(F.col("D2C").cast("int"))).alias("due"))
    requests = years.select("*", F.explode(F.sequence(F.lit(1), F.size("due"), at_once)).alias("start")).select(
        "table_code", F.col("NC").alias("level"), F.col("D3C").alias("variable_code"), F.slice("due", F.col("start"), at_once).alias("due"))
    return requests.select(
        "table_code", "level", "variable_code", F.col("due")[0].alias("first_year"), F.element_at("due", -1).alias("last_year"),
        F.size("due").alias("years"), F.concat(
            F.lit(base_url.rstrip("/") + "/t/"), "table_code", F.lit("/n"), "level", F.lit("/all/v/"), "variable_code",
            F.lit("/p/"), F.array_join(F.col("due").cast("array<string>"), ",")).alias("url"))


def catalog_fetch_plan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The requests that are due for all tables of the catalog."""
    return fetch_plan(*(read_input(spark, data_dir, name) for name in (
        "stat_tables", "raw_records", "municipalities", "state_registry")))


def catalog_coverage(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Series (level, variable, year) each catalog table promises against those landed."""
    expected = expected_series(catalog).withColumn("__expected", F.lit(True))
    landed = landed_series(raw).withColumn("__landed", F.lit(True))
    keys = ["table_code", "NC", "D3C", "D2C"]
    side = landed.select(*[F.col(k).alias(f"__{k}") for k in keys], "__landed")
    both = expected.join(side, null_safe_condition(expected, side, [(k, f"__{k}") for k in keys]), "full")
    code = F.coalesce(F.col("table_code"), F.col("__table_code")).alias("code")
    counts = both.groupBy(code).agg(
        F.count_if(F.col("__expected")).alias("expected_series"),
        F.count_if(F.col("__landed")).alias("landed_series"),
        F.count_if(F.col("__expected") & F.col("__landed").isNull()).alias("missing_series"),
        F.count_if(F.col("__landed") & F.col("__expected").isNull()).alias("unexpected_series"))
    tables = catalog.select("table_code")
    out = tables.join(counts, tables["table_code"] == counts["code"], "left")
    return out.select("table_code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in
                                      ["expected_series", "landed_series", "missing_series", "unexpected_series"]])


def refresh_candidates(catalog: DataFrame, raw: DataFrame) -> DataFrame:
    """Catalog tables never landed, or updated after their latest landing."""
    last = raw.groupBy(F.col("table_code").alias("__code")).agg(F.max("landed_at").alias("last_landed_at"))
    joined = join_small(catalog.select("table_code", "updated_at"), last, [("table_code", "__code")])
    reason = (F.when(F.col("last_landed_at").isNull(), F.lit("never_landed"))
              .when(F.col("updated_at") > F.col("last_landed_at"), F.lit("catalog_newer")))
    return (
        joined.select("table_code", "updated_at", "last_landed_at", reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def fetch_status(responses: DataFrame) -> DataFrame:
    """Fetch outcomes per aggregate table, each fetch counted once."""
    status = F.col("http_status")
    return classify_responses(responses).groupBy("table_code").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(F.col("reason").isNull()).alias("valid"),
        F.count_if(status.isNotNull() & (status != 200)).alias("http_errors"),
        F.count_if(status.isNull()).alias("timeouts"),
        F.count_if((status == 200) & F.col("reason").isNotNull()).alias("invalid_bodies"),
        F.max("elapsed_ms").alias("max_elapsed_ms"))


def key_usage(responses: DataFrame) -> DataFrame:
    """Every key found in valid response records, how widely it is used, and whether it is expected."""
    keys = record_maps(responses).select("fetch_id", F.explode(F.map_keys("record")).alias("key_name"))
    return (
        keys.groupBy("key_name").agg(F.count_distinct("fetch_id").alias("responses"),
                                     F.count(F.lit(1)).alias("records"))
        .withColumn("expected", F.col("key_name").isin(*EXPECTED_KEYS))
    )


def _accepts(requested: Column, field: Column) -> Column:
    """A non-NULL record field among the comma-separated requested values, or any value allowed."""
    listed = F.array_contains(F.split(requested, ","), field)
    return F.coalesce(field.isNotNull() & (requested.isNull() | (requested == ANY_VALUE) | listed), F.lit(False))


def request_consistency(responses: DataFrame) -> DataFrame:
    """Records of every valid response checked against the level, variables and periods its URL asked for."""
    classified = classify_responses(responses)
    records = records_of(classified, extra=["url"]).filter(
        ~F.col("record").getItem("V").eqNullSafe(F.lit("Valor")))
    url = F.col("url")
    level = F.nullif(F.regexp_extract(url, URL_LEVEL, 1), F.lit(""))
    variables = F.nullif(F.regexp_extract(url, URL_VARIABLES, 1), F.lit(""))
    periods = F.nullif(F.regexp_extract(url, URL_PERIODS, 1), F.lit(""))
    nc = F.col("record").getItem("NC")
    d3c = F.col("record").getItem("D3C")
    d2c = F.col("record").getItem("D2C")
    level_ok = F.coalesce(nc.isNotNull() & (level.isNull() | (nc == level)), F.lit(False))
    per_fetch = records.groupBy("fetch_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(~level_ok).alias("level_mismatches"),
        F.count_if(~_accepts(variables, d3c)).alias("variable_mismatches"),
        F.count_if(~_accepts(periods, d2c)).alias("period_mismatches"))
    valid = classified.filter(F.col("reason").isNull()).select(
        F.col("fetch_id").alias("__fetch"),
        F.coalesce(F.regexp_extract(url, URL_TABLE, 1) == F.col("table_code"), F.lit(False)).alias("table_matches"))
    joined = valid.join(per_fetch, F.col("__fetch") == F.col("fetch_id"), "left")
    return joined.select(
        F.col("__fetch").alias("fetch_id"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ["records", "level_mismatches", "variable_mismatches", "period_mismatches"]],
        "table_matches")


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_records")


def value_symbol_census_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric value texts per table."""
    return value_symbols(_raw(spark, data_dir))


def unit_consistency_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed units against the variable dictionary."""
    return unit_consistency(_raw(spark, data_dir), read_input(spark, data_dir, "variable_dictionary"))


def catalog_coverage_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promised against landed series per catalog table."""
    return catalog_coverage(read_input(spark, data_dir, "stat_tables"), _raw(spark, data_dir))


def refresh_candidates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tables to fetch again."""
    return refresh_candidates(read_input(spark, data_dir, "stat_tables"), _raw(spark, data_dir))


def fetch_status_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch outcomes per aggregate table."""
    return fetch_status(read_input(spark, data_dir, "api_responses"))


def payload_schema_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys used by response records."""
    return key_usage(read_input(spark, data_dir, "api_responses"))


def request_response_consistency_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Response records against their request URL."""
    return request_consistency(read_input(spark, data_dir, "api_responses"))


VALUE_SYMBOL_CENSUS_SQL = f"""
SELECT table_code, V AS value_text, count(*) AS rows FROM raw_records
WHERE V IS DISTINCT FROM 'Valor' AND {sql_read_number("V")} IS NULL GROUP BY ALL
"""

UNIT_CONSISTENCY_CHECK_SQL = """
SELECT r.D3C, r.MC, count(*) AS rows, d.var_code IS NOT NULL AS in_dictionary,
       CASE WHEN d.var_code IS NOT NULL THEN coalesce(d.unit_code = r.MC, false) END AS matches_unit
FROM raw_records r LEFT JOIN variable_dictionary d ON d.var_code = r.D3C
WHERE r.V IS DISTINCT FROM 'Valor' GROUP BY r.D3C, r.MC, d.var_code, d.unit_code
"""

CATALOG_COVERAGE_CHECK_SQL = """
WITH e2 AS (SELECT DISTINCT s.table_code, l.NC, v.D3C, CAST(y.y AS VARCHAR) AS D2C FROM stat_tables s,
        (SELECT table_code, unnest(levels) AS NC FROM stat_tables) l,
        (SELECT table_code, unnest(variable_codes) AS D3C FROM stat_tables) v,
        (SELECT table_code, unnest(range(CAST(first_period AS INTEGER), CAST(last_period AS INTEGER) + 1)) AS y
         FROM stat_tables) y
       WHERE l.table_code = s.table_code AND v.table_code = s.table_code AND y.table_code = s.table_code),
l AS (SELECT DISTINCT table_code, NC, D3C, D2C FROM raw_records
      WHERE V IS DISTINCT FROM 'Valor' AND NC IS NOT NULL AND D3C IS NOT NULL AND D2C IS NOT NULL),
j AS (SELECT coalesce(e2.table_code, l.table_code) AS code, e2.NC IS NOT NULL AS ex, l.NC IS NOT NULL AS la
      FROM e2 FULL JOIN l ON e2.table_code = l.table_code AND e2.NC = l.NC AND e2.D3C = l.D3C AND e2.D2C = l.D2C)
SELECT s.table_code, coalesce(count(*) FILTER (WHERE ex), 0) AS expected_series,
       coalesce(count(*) FILTER (WHERE la), 0) AS landed_series,
       coalesce(count(*) FILTER (WHERE ex AND NOT la), 0) AS missing_series,
       coalesce(count(*) FILTER (WHERE la AND NOT ex), 0) AS unexpected_series
FROM stat_tables s LEFT JOIN j ON j.code = s.table_code GROUP BY s.table_code
"""

REFRESH_CANDIDATES_SQL = """
WITH l AS (SELECT table_code, max(landed_at) AS last_landed_at FROM raw_records GROUP BY table_code)
SELECT s.table_code, s.updated_at, l.last_landed_at,
       CASE WHEN l.last_landed_at IS NULL THEN 'never_landed' ELSE 'catalog_newer' END AS reason
FROM stat_tables s LEFT JOIN l ON l.table_code = s.table_code
WHERE l.last_landed_at IS NULL OR s.updated_at > l.last_landed_at
"""

# Requests that are due, as SQL; every year of a request has the same number of values.
CATALOG_FETCH_PLAN_SQL = f"""
WITH e AS (
  SELECT DISTINCT table_code, level, variable_code, year
  FROM (SELECT table_code, unnest(levels) AS level, variable_codes, first_period, last_period FROM stat_tables),
       (SELECT unnest(range(1900, 2101)) AS year), (SELECT var_code AS variable_code FROM variable_dictionary)
  WHERE level IS NOT NULL AND list_contains(variable_codes, variable_code)
    AND year BETWEEN CAST(first_period AS INTEGER) AND CAST(last_period AS INTEGER)),
l AS (SELECT DISTINCT table_code, NC AS level, D3C AS variable_code, D2C FROM raw_records WHERE V IS DISTINCT FROM 'Valor'),
due AS (
  SELECT e.*, CASE level WHEN '6' THEN (SELECT count(*) FROM municipalities) WHEN '3' THEN (SELECT count(*) FROM state_registry)
                         WHEN '2' THEN (SELECT count(DISTINCT region_code) FROM state_registry) ELSE 1 END AS size
  FROM e WHERE table_code IN (SELECT table_code FROM ({REFRESH_CANDIDATES_SQL}))
    OR NOT EXISTS (SELECT 1 FROM l WHERE l.table_code = e.table_code AND l.level = e.level
                   AND l.variable_code = e.variable_code AND l.D2C = CAST(e.year AS VARCHAR))),
n AS (SELECT *, (row_number() OVER (PARTITION BY table_code, level, variable_code ORDER BY year) - 1)
             // greatest(20000 // greatest(size, 1), 1) AS request FROM due)
SELECT table_code, level, variable_code, CAST(min(year) AS INTEGER) AS first_year, CAST(max(year) AS INTEGER) AS last_year,
       CAST(count(*) AS INTEGER) AS years,
       'https://stats.example.org/values/t/' || table_code || '/n' || level || '/all/v/' || variable_code || '/p/'
         || string_agg(year, ',' ORDER BY year) AS url
FROM n GROUP BY table_code, level, variable_code, request
"""

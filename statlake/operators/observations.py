"""Observations across landings: current values, revisions, conflicts and copies.

An observation is identified by (table, level, territory, period, variable,
category); NULLs are equal to each other.  Later fetches re-deliver recent
years with revised values, and some fetches were landed twice.

Every job here is a group-by or a short chain of them, and no window has to
hold a whole group in one task.  Where groups are large, Spark aggregates
partially before the shuffle, so a fetch or table holding a large share of the
records costs no more than any other.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from statlake.functions.values import is_numeric_value, is_year_code, read_number, sql_read_number
from statlake.operators.grouping import distinct_rows, join_small, shuffled_by
from statlake.operators.refine import HEADER_MARKER, not_header
from statlake.sources.tables import read_input

# The observation key.
OBSERVATION_KEY = ["table_code", "NC", "D1C", "D2C", "D3C", "D4C"]
# All observations that differ in their period only; they are few, so one task can hold them.
SERIES = [key for key in OBSERVATION_KEY if key != "D2C"]
# The moment that current values are compared with unless another is given.
RELEASE = datetime(2025, 1, 1, tzinfo=timezone.utc)


def _records(raw: DataFrame) -> DataFrame:
    return raw.filter(not_header("V"))


def _by_series(raw: DataFrame) -> DataFrame:
    """Records without headers, shuffled by series: then neither their keys nor their series need another shuffle."""
    return shuffled_by(_records(raw), SERIES)


def latest_values(raw: DataFrame, extra_fields: tuple[str, ...] = (), keep_row_no: bool = False,
                  together: list[str] = SERIES) -> DataFrame:
    """The most recently landed record of every observation.

    The winner has the greatest landed_at, then fetch_id, then row_no; its
    value stays as it is even when it is NULL or a symbol.  ``versions``
    counts the distinct fetches with a record of the key.  The records are
    shuffled once, by series, and only then sorted and grouped: few of them are
    repeated, so combining them before would sort every input split for
    nothing, and a second shuffle would move them all again.  ``extra_fields``
    are further record fields of the winner to keep.  ``together`` names other
    parts of the key to shuffle by, for later steps that group by these.
    """
    fields = ["landed_at", "fetch_id", "row_no", "D1N", "D2N", "V", *extra_fields]
    picked = shuffled_by(_records(raw), together).groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct(*fields)).alias("w"),
        F.count_distinct("fetch_id").alias("versions"))
    return picked.select(
        *OBSERVATION_KEY, "w.D1N", "w.D2N", "w.V", read_number("w.V").alias("value"),
        "w.landed_at", "w.fetch_id", "versions", *[f"w.{f}" for f in extra_fields],
        *(["w.row_no"] if keep_row_no else []))


def values_as_of(raw: DataFrame, moment: datetime) -> DataFrame:
    """The current value of every observation as it stood at a moment (UTC, unless it has a time zone)."""
    return latest_values(raw.filter(F.col("landed_at") < _instant(moment)))


def _instant(moment: datetime) -> Column:
    at = moment if moment.tzinfo else moment.replace(tzinfo=timezone.utc)
    return F.timestamp_micros(F.lit(round(at.timestamp() * 1_000_000)))


def release_comparison(raw: DataFrame, moment: datetime = RELEASE) -> DataFrame:
    """How the current values differ from those at an earlier moment, counted per table and period.

    An observation is added (it had no record then), revised (a different
    number), withdrawn (a number then only), restored (a number now only, though
    it had a record) or unchanged.  One grouping finds the record that counted
    then and the one that counts now.
    """
    record = F.struct("landed_at", "fetch_id", "row_no", "V")
    then, now = read_number("then.V"), read_number("now.V")
    was, is_ = is_numeric_value("was"), is_numeric_value("is")
    change = (F.when(F.col("then").isNull(), "added").when(was & is_ & (F.col("was") != F.col("is")), "revised")
              .when(was & ~is_, "withdrawn").when(~was & is_, "restored").otherwise("unchanged"))
    compared = (
        _by_series(raw).groupBy(*OBSERVATION_KEY)
        .agg(F.max(F.when(F.col("landed_at") < _instant(moment), record)).alias("then"), F.max(record).alias("now"))
        .withColumn("was", then).withColumn("is", now).withColumn("change", change))
    return compared.groupBy("table_code", "D2C").agg(*[
        F.count_if(F.col("change") == kind).alias(kind) for kind in ("added", "revised", "withdrawn", "restored", "unchanged")])


def late_revisions(raw: DataFrame) -> DataFrame:
    """Observations whose value changed between their first and latest landing."""
    order = ["landed_at", "fetch_id", "row_no"]
    ends = _by_series(raw).groupBy(*OBSERVATION_KEY).agg(
        F.min(F.struct(*order, "V")).alias("first"),
        F.max(F.struct(*order, "V")).alias("latest"))
    first_value = read_number("first.V")
    latest_value = read_number("latest.V")
    return (
        ends.select(*OBSERVATION_KEY, first_value.alias("first_value"), latest_value.alias("latest_value"),
                    F.col("first.landed_at").alias("first_landed_at"),
                    F.col("latest.landed_at").alias("latest_landed_at"))
        .filter(F.col("first_value").isNotNull() & ~F.isnan("first_value")
                & F.col("latest_value").isNotNull() & ~F.isnan("latest_value")
                & (F.col("first_value") != F.col("latest_value")))
        .select(*OBSERVATION_KEY, "first_value", "latest_value",
                (F.col("latest_value") - F.col("first_value")).alias("change"),
                F.try_divide(F.col("latest_value") - F.col("first_value"),
                             F.abs("first_value")).alias("relative_change"),
                "first_landed_at", "latest_landed_at")
    )


def revision_magnitude(revisions: DataFrame) -> DataFrame:
    """How many observations of each table were revised and how large the revisions are."""
    return revisions.groupBy("table_code").agg(
        F.count(F.lit(1)).alias("revised_keys"),
        F.avg(F.abs("relative_change")).alias("mean_abs_relative_change"),
        F.max(F.abs("change")).alias("max_abs_change"),
        (F.count_if(F.col("change") > 0) / F.count(F.lit(1))).alias("upward_share"),
    )


def revision_bias(raw: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Mean signed revision of the values of each table and year that more than one fetch has delivered.

    Above zero, first releases ran low; below zero, they ran high.  Values that
    should not be negative but are count as errors, and their keys are left out.
    """
    record = F.struct("landed_at", "fetch_id", "row_no", "V")
    ends = (
        _by_series(raw.filter(is_year_code("D2C"))).groupBy(*OBSERVATION_KEY)
        .agg(F.min(record).alias("first"), F.max(record).alias("latest"),
             (F.min("fetch_id") < F.max("fetch_id")).alias("revisited"))
        .filter("revisited")
        .select("table_code", "D2C", "D3C", read_number("first.V").alias("first"), read_number("latest.V").alias("latest"))
        .filter(is_numeric_value("first") & is_numeric_value("latest") & (F.col("first") != 0)))
    signed = dictionary.filter("may_be_negative").select(F.col("var_code").alias("__signed"), F.lit(True).alias("signed"))
    kept = join_small(ends, signed, [("D3C", "__signed")], materialize=False).filter(
        F.col("signed") | (F.least("first", "latest") >= 0))
    return kept.groupBy("table_code", "D2C").agg(
        F.count("*").alias("observations"), F.count_if(F.col("latest") > F.col("first")).alias("raised"),
        F.count_if(F.col("latest") < F.col("first")).alias("lowered"),
        F.avg((F.col("latest") - F.col("first")) / F.abs("first")).alias("mean_revision"))


def cross_table_conflicts(current: DataFrame) -> DataFrame:
    """Observations that several tables publish with different current values, with the newest of these."""
    same = ["NC", "D1C", "D2C", "D3C", "D4C"]
    comparable = current.filter(is_numeric_value("value") & F.col("NC").isNotNull() & F.col("D1C").isNotNull()
                                & F.col("D2C").isNotNull() & F.col("D3C").isNotNull())
    newest_first = F.struct(-F.unix_micros("landed_at"), "table_code", "value")
    compared = comparable.groupBy(*same).agg(
        F.count("*").alias("tables"), F.min("value").alias("lowest"), F.max("value").alias("highest"),
        F.min(newest_first).alias("newest"))
    return compared.filter("lowest < highest").select(
        *same, "tables", "lowest", "highest",
        F.try_divide(F.col("highest") - F.col("lowest"), F.abs("lowest")).alias("relative_spread"),
        F.col("newest.table_code").alias("newest_table"), F.col("newest.value").alias("newest_value"))


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """Keys whose latest landing time holds more than one distinct value text (NULL included)."""
    texts = _by_series(raw).groupBy(*OBSERVATION_KEY, "landed_at", "V").agg(F.count(F.lit(1)).alias("n"))
    landings = texts.groupBy(*OBSERVATION_KEY, "landed_at").agg(
        F.count(F.lit(1)).alias("distinct_values"), F.sum("n").alias("records"))
    latest = landings.groupBy(*OBSERVATION_KEY).agg(
        F.max(F.struct("landed_at", "distinct_values", "records")).alias("l"))
    return (
        latest.select(*OBSERVATION_KEY, "l.landed_at", "l.distinct_values", "l.records")
        .filter(F.col("distinct_values") > 1)
    )


def distinct_landings(raw: DataFrame) -> DataFrame:
    """Landed records with exact copies removed; header rows and all columns kept.

    Only records sharing a (fetch, position) with another record can be
    copies, so only those are shuffled (see ``distinct_rows``).
    """
    return distinct_rows(raw, ["fetch_id", "row_no"])


def landing_audit(raw: DataFrame) -> DataFrame:
    """Per fetch: rows landed, positions present, missing and repeated, and the header check."""
    # Few positions repeat, so combining them before the shuffle would sort every input split for nothing.
    positions = shuffled_by(raw, ["fetch_id", "row_no"]).groupBy("fetch_id", "row_no").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("table_code").alias("table_code"),
        F.max(F.col("V").eqNullSafe(F.lit(HEADER_MARKER))).alias("is_header"))
    return (
        positions.groupBy("fetch_id").agg(
            F.min("table_code").alias("table_code"),
            F.sum("n").alias("landed_rows"),
            F.count(F.lit(1)).alias("distinct_positions"),
            F.max("row_no").alias("max_row_no"),
            F.coalesce(F.max(F.when(F.col("row_no") == 0, F.col("is_header"))), F.lit(False)).alias("has_header"),
            F.count_if(~F.col("is_header")).alias("data_rows"))
        .select("fetch_id", "table_code", "landed_rows", "distinct_positions", "max_row_no",
                (F.col("max_row_no") + 1 - F.col("distinct_positions")).alias("missing_positions"),
                (F.col("landed_rows") - F.col("distinct_positions")).alias("repeated_rows"),
                "has_header", "data_rows")
    )


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_records")


def latest_value_per_key_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value of every observation."""
    return latest_values(_raw(spark, data_dir))


def late_revision_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations revised between their first and latest landing."""
    return late_revisions(_raw(spark, data_dir))


def release_comparison_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What has changed in the current values since the start of 2025."""
    return release_comparison(_raw(spark, data_dir))


def revision_magnitude_by_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revision counts and sizes per aggregate table."""
    return revision_magnitude(late_revisions(_raw(spark, data_dir)))


def series_revision_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether first releases run high or low, per table and year."""
    return revision_bias(_raw(spark, data_dir), read_input(spark, data_dir, "variable_dictionary"))


def cross_table_value_conflicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observations whose current value differs between tables."""
    return cross_table_conflicts(latest_values(_raw(spark, data_dir)))


def conflicting_duplicate_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose latest landing is ambiguous."""
    return conflicting_keys(_raw(spark, data_dir))


def duplicate_landing_removal_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records, each copy once."""
    return distinct_landings(_raw(spark, data_dir))


def landing_audit_per_fetch_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness and double-landing audit of every landed fetch."""
    return landing_audit(_raw(spark, data_dir))


_KEY = ", ".join(OBSERVATION_KEY)
_KEY_JOIN = " AND ".join(f"p.{k} IS NOT DISTINCT FROM v.{k}" for k in OBSERVATION_KEY)

# Current values as SQL over the landed records.
LATEST_VALUE_PER_KEY_SQL = f"""
WITH r AS (SELECT * FROM raw_records WHERE V IS DISTINCT FROM 'Valor'),
v AS (SELECT {_KEY}, count(DISTINCT fetch_id) AS versions FROM r GROUP BY {_KEY}),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}
                      ORDER BY landed_at DESC, fetch_id DESC, row_no DESC) AS rn FROM r) WHERE rn = 1)
SELECT {", ".join("p." + k for k in OBSERVATION_KEY)}, p.D1N, p.D2N, p.V, {sql_read_number("p.V")} AS value,
       p.landed_at, p.fetch_id, v.versions
FROM p JOIN v ON {_KEY_JOIN}
"""

# Current values with the category name of the picked record.
LATEST_WITH_CATEGORY_SQL = LATEST_VALUE_PER_KEY_SQL.replace("p.fetch_id, v.versions", "p.fetch_id, v.versions, p.D4N")

# Revisions as SQL over the landed records.
LATE_REVISION_REPORT_SQL = f"""
WITH r AS (SELECT * FROM raw_records WHERE V IS DISTINCT FROM 'Valor'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}
        ORDER BY landed_at, fetch_id, row_no) AS rn FROM r) WHERE rn = 1),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}
        ORDER BY landed_at DESC, fetch_id DESC, row_no DESC) AS rn FROM r) WHERE rn = 1),
j AS (SELECT {", ".join("p." + k for k in OBSERVATION_KEY)}, {sql_read_number("v.V")} AS first_value,
             {sql_read_number("p.V")} AS latest_value, v.landed_at AS first_landed_at,
             p.landed_at AS latest_landed_at
      FROM p JOIN f v ON {_KEY_JOIN})
SELECT {_KEY}, first_value, latest_value, latest_value - first_value AS change,
       CASE WHEN first_value = 0 THEN NULL ELSE (latest_value - first_value) / abs(first_value) END
         AS relative_change, first_landed_at, latest_landed_at
FROM j WHERE first_value IS NOT NULL AND latest_value IS NOT NULL AND NOT isnan(first_value)
  AND NOT isnan(latest_value) AND first_value <> latest_value
"""

# Changes since the start of 2025 as SQL over the landed records.
_THEN_SQL = LATEST_VALUE_PER_KEY_SQL.replace("FROM raw_records WHERE", "FROM raw_records WHERE landed_at < TIMESTAMPTZ '2025-01-01 00:00:00+00' AND")
RELEASE_COMPARISON_SQL = f"""
WITH now_ AS ({LATEST_VALUE_PER_KEY_SQL}), then_ AS ({_THEN_SQL}),
c AS (
  SELECT p.table_code, p.D2C, v.table_code IS NULL AS new, p.value AS b, v.value AS a,
         coalesce(NOT isnan(p.value), false) AS is_, coalesce(NOT isnan(v.value), false) AS was
  FROM now_ p LEFT JOIN then_ v ON {_KEY_JOIN})
SELECT table_code, D2C, count(*) FILTER (WHERE new) AS added,
       count(*) FILTER (WHERE was AND is_ AND a <> b) AS revised,
       count(*) FILTER (WHERE was AND NOT is_) AS withdrawn,
       count(*) FILTER (WHERE NOT new AND NOT was AND is_) AS restored,
       count(*) FILTER (WHERE NOT new AND ((was AND is_ AND a = b) OR (NOT was AND NOT is_))) AS unchanged
FROM c GROUP BY table_code, D2C
"""

REVISION_MAGNITUDE_BY_TABLE_SQL = f"""
WITH rev AS ({LATE_REVISION_REPORT_SQL})
SELECT table_code, count(*) AS revised_keys, avg(abs(relative_change)) AS mean_abs_relative_change,
       max(abs(change)) AS max_abs_change,
       (count(*) FILTER (WHERE change > 0))::DOUBLE / count(*) AS upward_share
FROM rev GROUP BY table_code
"""

# Mean revisions as SQL over the landed records.
SERIES_REVISION_BIAS_SQL = f"""
WITH r AS (SELECT * FROM raw_records WHERE V IS DISTINCT FROM 'Valor' AND regexp_full_match(D2C, '[0-9]{{4}}')),
e AS (SELECT {_KEY}, {sql_read_number("arg_min(coalesce(V, ''), (landed_at, fetch_id, row_no))")} AS a,
             {sql_read_number("arg_max(coalesce(V, ''), (landed_at, fetch_id, row_no))")} AS b
      FROM r GROUP BY {_KEY} HAVING count(DISTINCT fetch_id) > 1)
SELECT table_code, D2C, count(*) AS observations, count(*) FILTER (WHERE b > a) AS raised,
       count(*) FILTER (WHERE b < a) AS lowered, avg((b - a) / abs(a)) AS mean_revision
FROM e LEFT JOIN variable_dictionary ON D3C = var_code
WHERE a IS NOT NULL AND b IS NOT NULL AND NOT isnan(a) AND NOT isnan(b) AND a <> 0
  AND ((a >= 0 AND b >= 0) OR coalesce(may_be_negative, false))
GROUP BY table_code, D2C
"""

# Values that differ between tables as SQL over the landed records.
CROSS_TABLE_VALUE_CONFLICTS_SQL = f"""
WITH c AS (SELECT * FROM ({LATEST_VALUE_PER_KEY_SQL}) WHERE value IS NOT NULL AND NOT isnan(value) AND NC IS NOT NULL
           AND D1C IS NOT NULL AND D2C IS NOT NULL AND D3C IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY NC, D1C, D2C, D3C, D4C ORDER BY landed_at DESC, table_code) AS newest FROM c)
SELECT NC, D1C, D2C, D3C, D4C, count(*) AS tables, min(value) AS lowest, max(value) AS highest,
       CASE WHEN min(value) <> 0 THEN (max(value) - min(value)) / abs(min(value)) END AS relative_spread,
       max(table_code) FILTER (WHERE newest = 1) AS newest_table, max(value) FILTER (WHERE newest = 1) AS newest_value
FROM n GROUP BY NC, D1C, D2C, D3C, D4C HAVING min(value) < max(value)
"""

CONFLICTING_DUPLICATE_KEYS_SQL = f"""
WITH r AS (SELECT * FROM raw_records WHERE V IS DISTINCT FROM 'Valor'),
m AS (SELECT *, max(landed_at) OVER (PARTITION BY {_KEY}) AS last_at FROM r)
SELECT {_KEY}, landed_at,
       count(DISTINCT V) + max(CASE WHEN V IS NULL THEN 1 ELSE 0 END) AS distinct_values,
       count(*) AS records
FROM m WHERE landed_at = last_at GROUP BY {_KEY}, landed_at
HAVING count(DISTINCT V) + max(CASE WHEN V IS NULL THEN 1 ELSE 0 END) > 1
"""

DUPLICATE_LANDING_REMOVAL_SQL = "SELECT DISTINCT * FROM raw_records"

LANDING_AUDIT_PER_FETCH_SQL = """
SELECT fetch_id, min(table_code) AS table_code, count(*) AS landed_rows,
       count(DISTINCT row_no) AS distinct_positions, max(row_no) AS max_row_no,
       max(row_no) + 1 - count(DISTINCT row_no) AS missing_positions,
       count(*) - count(DISTINCT row_no) AS repeated_rows,
       coalesce(bool_or(row_no = 0 AND V IS NOT DISTINCT FROM 'Valor'), false) AS has_header,
       count(DISTINCT row_no) FILTER (WHERE V IS DISTINCT FROM 'Valor') AS data_rows
FROM raw_records GROUP BY fetch_id
"""


def vintage_history(raw: DataFrame) -> DataFrame:
    """Every landed version of every observation, in landing order, with the change since the version before.

    A version is one fetch's record of the key (its last position when a
    fetch repeats a key).  Versions are ordered by landing time, then fetch
    id; the window runs over one key's versions only.
    """
    per_fetch = _by_series(raw).groupBy(*OBSERVATION_KEY, "fetch_id").agg(
        F.max(F.struct("landed_at", "row_no", "V")).alias("r"))
    order = Window.partitionBy(*OBSERVATION_KEY).orderBy("landed_at", "fetch_id")
    versions = per_fetch.select(*OBSERVATION_KEY, "fetch_id", F.col("r.landed_at").alias("landed_at"),
                                F.col("r.V").alias("V"), read_number("r.V").alias("value"))
    return (
        versions.withColumn("version", F.row_number().over(order).cast("int"))
        .withColumn("previous_value", F.lag("value").over(order))
        .withColumn("change", F.col("value") - F.col("previous_value"))
        .select(*OBSERVATION_KEY, "version", "fetch_id", "landed_at", "V", "value", "previous_value", "change")
    )


def revision_vintage_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed versions of every observation with their changes."""
    return vintage_history(_raw(spark, data_dir))


REVISION_VINTAGE_HISTORY_SQL = f"""
WITH r AS (SELECT * FROM raw_records WHERE V IS DISTINCT FROM 'Valor'),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {_KEY}, fetch_id
                                 ORDER BY landed_at DESC, row_no DESC) AS rn FROM r) WHERE rn = 1),
v AS (SELECT {_KEY}, fetch_id, landed_at, V, {sql_read_number("V")} AS value FROM f)
SELECT {_KEY}, CAST(row_number() OVER w AS INTEGER) AS version, fetch_id, landed_at, V, value,
       lag(value) OVER w AS previous_value, value - lag(value) OVER w AS change
FROM v WINDOW w AS (PARTITION BY {_KEY} ORDER BY landed_at, fetch_id)
"""

"""One line per aggregate table with the findings of all data checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from statlake.operators.audit import CATALOG_COVERAGE_CHECK_SQL, REFRESH_CANDIDATES_SQL, catalog_coverage, refresh_candidates
from statlake.operators.grouping import stage
from statlake.operators.observations import (
    CONFLICTING_DUPLICATE_KEYS_SQL,
    LANDING_AUDIT_PER_FETCH_SQL,
    conflicting_keys,
    landing_audit,
    latest_values,
)
from statlake.operators.refine import silver_rows
from statlake.operators.series import MISSING_PERIOD_GAPS_SQL, period_gaps
from statlake.operators.territory import MUNICIPAL_STATE_RECONCILIATION_SQL, municipal_state_reconciliation
from statlake.plans.table_rules import TABLE_RULES_REFRESH_SQL, with_broken_rule
from statlake.sources.tables import read_input

# A state's value may differ from the sum of its municipalities by this much through rounding.
ROUNDING = 0.5


def table_scorecard(records: DataFrame, catalog: DataFrame, dictionary: DataFrame) -> DataFrame:
    """What each check found for every table of the catalog or the records, and how many checks found something.

    ``missing_series`` is NULL for a table that the catalog doesn't list.
    """
    current = stage(latest_values(records))
    rejected = with_broken_rule(silver_rows(records), catalog, dictionary).filter("broken_rule IS NOT NULL")
    unbalanced = municipal_state_reconciliation(current, dictionary).filter(
        (F.abs("difference") > ROUNDING) & ~F.isnan("difference"))
    found = {"repeated_rows": landing_audit(records).groupBy("table_code").agg(F.sum("repeated_rows").alias("repeated_rows"))}
    for name, rows in {"rejected_rows": rejected.withColumnRenamed("Cod_Tabela", "table_code"),
                       "conflicting_keys": conflicting_keys(records), "gap_years": period_gaps(current),
                       "unbalanced_sums": unbalanced}.items():
        found[name] = rows.groupBy("table_code").agg(F.count("*").alias(name))
    refresh = refresh_candidates(catalog, records).select("table_code", F.lit(True).alias("needs_refresh"))
    tables = records.select("table_code").union(catalog.select("table_code")).distinct()
    lines = tables.join(catalog_coverage(catalog, records).select("table_code", "missing_series"), "table_code", "left")
    lines = reduce(lambda left, right: left.join(right, "table_code", "left"), [*found.values(), refresh], lines)
    lines = lines.na.fill(0, list(found)).na.fill(False, ["needs_refresh"])
    failed = [(F.coalesce(F.col(c), F.lit(0)) > 0).cast("int") for c in ["missing_series", *found]]
    return lines.select("table_code", "missing_series", *found, "needs_refresh",
                        sum(failed, F.col("needs_refresh").cast("int")).alias("failed_checks"))


def table_quality_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scorecard of all aggregate tables."""
    return table_scorecard(*(read_input(spark, data_dir, name) for name in ("raw_records", "stat_tables", "variable_dictionary")))


# The scorecard as SQL over the results of the single checks.
TABLE_QUALITY_SCORECARD_SQL = f"""
WITH found AS (
  SELECT table_code, 'repeated_rows' AS name, sum(repeated_rows) AS n FROM ({LANDING_AUDIT_PER_FETCH_SQL}) GROUP BY ALL
  UNION ALL SELECT table_code, 'rejected_rows', silver_rows - accepted_rows FROM ({TABLE_RULES_REFRESH_SQL})
  UNION ALL SELECT table_code, 'conflicting_keys', count(*) FROM ({CONFLICTING_DUPLICATE_KEYS_SQL}) GROUP BY ALL
  UNION ALL SELECT table_code, 'gap_years', count(*) FROM ({MISSING_PERIOD_GAPS_SQL}) GROUP BY ALL
  UNION ALL SELECT table_code, 'unbalanced_sums', count(*) FROM ({MUNICIPAL_STATE_RECONCILIATION_SQL})
            WHERE abs(difference) > 0.5 AND NOT isnan(difference) GROUP BY ALL
  UNION ALL SELECT table_code, 'needs_refresh', 1 FROM ({REFRESH_CANDIDATES_SQL})
  UNION ALL SELECT table_code, 'missing_series', missing_series FROM ({CATALOG_COVERAGE_CHECK_SQL})),
t AS (SELECT table_code FROM raw_records UNION SELECT table_code FROM stat_tables)
SELECT t.table_code, CAST(sum(n) FILTER (WHERE name = 'missing_series') AS BIGINT) AS missing_series,
       {", ".join(f"CAST(coalesce(sum(n) FILTER (WHERE name = '{c}'), 0) AS BIGINT) AS {c}" for c in
                  ("repeated_rows", "rejected_rows", "conflicting_keys", "gap_years", "unbalanced_sums"))},
       coalesce(bool_or(name = 'needs_refresh'), false) AS needs_refresh,
       CAST(count(*) FILTER (WHERE n > 0) AS INTEGER) AS failed_checks
FROM t LEFT JOIN found USING (table_code) GROUP BY t.table_code
"""

"""The star schema and the plan of requests."""

from __future__ import annotations

import tempfile

from conftest import assert_same_rows

from statlake.operators import audit
from statlake.operators.observations import latest_values
from statlake.sources.tables import read_input


def test_fetch_plan_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(audit.catalog_fetch_plan_job(spark, data_dir), audit.CATALOG_FETCH_PLAN_SQL, data_dir)


def test_requests_hold_no_more_values_than_allowed(spark, small_dir):
    tables = [read_input(spark, small_dir, name) for name in ("stat_tables", "raw_records", "municipalities", "state_registry")]
    whole, split = (audit.fetch_plan(*tables, most_values=n).collect() for n in (10**9, 27 * 3 + 1))

    def asked(plan):
        return sorted((r.table_code, r.level, r.variable_code, year) for r in plan for year in r.url.rsplit("/", 1)[1].split(","))

    assert asked(whole) == asked(split) and len(set(asked(split))) == len(asked(split))
    assert max(r.years for r in split if r.level == "3") == 3 and max(r.years for r in split if r.level == "6") == 1

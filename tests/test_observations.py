"""Current values, revisions, conflicts, copies and landing audit against SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from statlake.operators import observations as obs
from statlake.operators import series


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (obs.latest_value_per_key_job, obs.LATEST_VALUE_PER_KEY_SQL),
    (obs.late_revision_report_job, obs.LATE_REVISION_REPORT_SQL),
    (obs.revision_magnitude_by_table_job, obs.REVISION_MAGNITUDE_BY_TABLE_SQL),
    (obs.conflicting_duplicate_keys_job, obs.CONFLICTING_DUPLICATE_KEYS_SQL),
    (obs.duplicate_landing_removal_job, obs.DUPLICATE_LANDING_REMOVAL_SQL),
    (obs.landing_audit_per_fetch_job, obs.LANDING_AUDIT_PER_FETCH_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir)


def test_vintage_history_matches_sql(spark, data_dir):
    assert_same_rows(obs.revision_vintage_history_job(spark, data_dir), obs.REVISION_VINTAGE_HISTORY_SQL, data_dir)


@pytest.mark.parametrize("job", [
    obs.latest_value_per_key_job,
    series.year_over_year_growth_job,
    series.linear_interpolation_missing_years_job,
    series.missing_period_gaps_job,
])
def test_current_values_shuffle_records_once_and_before_sorting(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString().splitlines()
    scan = next(i for i, line in enumerate(plan) if "FileScan" in line)
    above = [line for line in plan[:scan] if "Exchange" in line or "Sort" in line]
    assert "Exchange hashpartitioning(table_code" in above[-1]
    assert not any("Exchange" in line and "fetch_id" in line for line in plan)


@pytest.mark.parametrize("job", [
    obs.conflicting_duplicate_keys_job,
    obs.release_comparison_job,
    obs.series_revision_bias_job,
    obs.revision_vintage_history_job,
    obs.landing_audit_per_fetch_job,
])
def test_records_are_not_sorted_or_grouped_before_their_only_shuffle(spark, small_dir, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    below = plan[plan.rindex("REPARTITION_BY_NUM"):]
    assert "Sort" not in below and "Aggregate" not in below
    # Results per table or fetch are few, and take a shuffle of their own.
    assert plan.count("Exchange hashpartitioning") <= 2

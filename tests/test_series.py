"""Yearly series jobs against SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from statlake.operators import series


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (series.year_over_year_growth_job, series.YEAR_OVER_YEAR_GROWTH_SQL),
    (series.compound_annual_growth_job, series.COMPOUND_ANNUAL_GROWTH_SQL),
    (series.threshold_crossings_job, series.THRESHOLD_CROSSINGS_SQL),
    (series.missing_period_gaps_job, series.MISSING_PERIOD_GAPS_SQL),
    (series.linear_interpolation_missing_years_job, series.LINEAR_INTERPOLATION_MISSING_YEARS_SQL),
    (series.population_trend_forecast_job, series.POPULATION_TREND_FORECAST_SQL),
    (series.growth_outlier_detection_job, series.GROWTH_OUTLIER_DETECTION_SQL),
    (series.years_pivot_wide_job, series.YEARS_PIVOT_WIDE_SQL),
    (series.state_rank_movers_job, series.STATE_RANK_MOVERS_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel_tol=1e-6)


def test_wide_table_skips_states_with_other_years_only(spark):
    # Made-up values: the second state has none in the published years.
    current = spark.createDataFrame(
        [("t", "3", "11", "2101", None, "2001", 5.0), ("t", "3", "12", "2101", None, "1999", 7.0)],
        "table_code string, NC string, D1C string, D3C string, D4C string, D2C string, value double")
    assert [(r["D1C"], r["y2001"]) for r in series.years_wide(current).collect()] == [("11", 5.0)]


def test_growth_shuffles_the_records_only_once(spark, small_dir):
    plan = series.year_over_year_growth_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


def test_interpolation_gets_a_given_number_of_tasks(spark, small_dir):
    plan = series.linear_interpolation_missing_years_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_NUM" in plan and "REPARTITION_BY_COL" not in plan

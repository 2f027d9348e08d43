"""Demographic indicator jobs against SQL over the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from statlake.operators import demography


@pytest.fixture(params=["small_dir", "odd_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (demography.per_capita_indicator_job, demography.PER_CAPITA_INDICATOR_SQL),
    (demography.natural_increase_job, demography.NATURAL_INCREASE_SQL),
    (demography.demographic_balance_check_job, demography.DEMOGRAPHIC_BALANCE_CHECK_SQL),
    (demography.sex_ratio_job, demography.SEX_RATIO_SQL),
    (demography.age_pyramid_national_job, demography.AGE_PYRAMID_NATIONAL_SQL),
    (demography.dependency_ratio_job, demography.DEPENDENCY_RATIO_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel_tol=1e-6)


def test_single_age_categories(spark):
    names = ["Total, 0 years", "Total, 1 year", "Total, 1 years", "Total, 2 year", "Total, 64 years",
             "Total, 100 years or more", "Total, Total", "Men, 3 years", "Total, 05 years"]
    df = spark.createDataFrame([(n,) for n in names], "D4N string")
    got = [r[0] for r in df.select(demography.single_age(F.col("D4N"))).collect()]
    assert got == [0, 1, None, None, 64, 100, None, None, None]

"""Silver, gate and Gold indicators against SQL over the same tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from statlake.operators import  refine


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_silver_matches_sql(spark, data_dir):
    assert_same_rows(refine.silver_refine_job(spark, data_dir), refine.SILVER_ROWS_SQL, data_dir)


def test_header_removal_matches_sql(spark, data_dir):
    assert_same_rows(refine.header_row_removal_job(spark, data_dir), refine.HEADER_ROW_REMOVAL_SQL, data_dir)


def test_strict_silver_fails_on_symbols(spark, small_dir):
    with pytest.raises(refine.UnreadableValues):
        refine.silver_refine_strict_job(spark, small_dir)


def test_read_number_cases(spark):
    rows = [(" 12 ",), ("-3.5",), ("NaN",), ("-",), ("..",), ("...",), ("X",), ("",), (None,), ("1e3",),
            ("+7",), ("12.",)]
    df = spark.createDataFrame(rows, "V string").select(refine.read_number("V").alias("x"))
    got = [r["x"] for r in df.collect()]
    assert got[0] == 12.0 and got[1] == -3.5 and got[2] != got[2]
    assert got[3:10] == [None] * 7
    assert got[10] == 7.0 and got[11] is None

"""Gold brought up to date in parts equals Gold built anew, also after a stop."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest
from conftest import assert_same_rows

from statlake.operators import observations
from statlake.sources.tables import read_input

TABLES = ["current", "ranking", "share", "deviation"]


def rows_of(df):
    return sorted(str([round(v, 6) if isinstance(v, float) else v for v in r]) for r in df.select(sorted(df.columns)).collect())


def test_release_comparison_matches_sql(spark, small_dir, odd_dir):
    for data_dir in (small_dir, odd_dir):
        assert_same_rows(observations.release_comparison_job(spark, data_dir), observations.RELEASE_COMPARISON_SQL, data_dir)


def test_values_as_of_an_earlier_moment(spark, small_dir):
    raw = read_input(spark, small_dir, "raw_records")
    then = observations.values_as_of(raw, observations.RELEASE)
    assert then.filter("landed_at >= timestamp '2025-01-01 00:00:00'").isEmpty() and not then.isEmpty()

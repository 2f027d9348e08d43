"""Municipal distribution jobs against SQL, and percentile bounds checked by brute force."""

from __future__ import annotations

import math

import pytest

from conftest import assert_same_rows
from statlake.operators import municipal


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("job,sql", [
    (municipal.state_concentration_gini_job, municipal.STATE_CONCENTRATION_GINI_SQL),
    (municipal.median_municipal_population_job, municipal.MEDIAN_MUNICIPAL_POPULATION_SQL),
    (municipal.population_size_bands_job, municipal.POPULATION_SIZE_BANDS_SQL),
    (municipal.top_decile_share_job, municipal.TOP_DECILE_SHARE_SQL),
    (municipal.top5_municipalities_per_state_job, municipal.TOP5_MUNICIPALITIES_PER_STATE_SQL),
    (municipal.population_density_job, municipal.POPULATION_DENSITY_SQL),
])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), sql, data_dir, rel_tol=1e-6)


def test_approx_percentiles_within_rank_error(spark, data_dir):
    from statlake.operators.observations import latest_values
    from statlake.sources.tables import read_input
    pops = municipal.municipal_populations(latest_values(read_input(spark, data_dir, "raw_records")))
    groups = {}
    for r in pops.collect():
        groups.setdefault((r["table_code"], r["state_code"], r["D2C"]), []).append(r["value"])
    got = municipal.approx_municipal_percentiles_job(spark, data_dir).collect()
    assert len(got) == len(groups)
    for r in got:
        values = sorted(groups[(r["table_code"], r["state_code"], r["D2C"])])
        n = len(values)
        assert r["municipalities"] == n
        for p, col in [(0.1, "p10"), (0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == r[col]]
            assert ranks and any(abs(k - target) <= 0.01 * n + 1e-9 for k in ranks), (r, p)

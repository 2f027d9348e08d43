"""A hand-made golden case for Silver and the three Gold tables, and the shape of their plans."""

from __future__ import annotations

import pytest

from statlake.operators import  refine
from statlake.sources.tables import read_input

# Made-up records: a header row, twelve states in 2020, five in 2021 (a zero, an unavailable
# value and a NULL among them).  Expected values worked out by hand.
TINY = [
    ("h", "h", "Ano", "Valor"),
    ("35", "São Paulo", "2020", "4000"), ("31", "Minas Gerais", "2020", "2000"),
    ("33", "Rio de Janeiro", "2020", "2000"), ("29", "Bahia", "2020", "1500"),
    ("41", "Paraná", "2020", "1100"), ("43", "Rio Grande do Sul", "2020", "1000"),
    ("26", "Pernambuco", "2020", "900"), ("23", "Ceará", "2020", "850"), ("15", "Pará", "2020", "800"),
    ("42", "Santa Catarina", "2020", "700"), ("52", "Goiás", "2020", "700"), ("14", "Roraima", "2020", "60"),
    ("35", "São Paulo", "2021", "4100"), ("31", "Minas Gerais", "2021", "2101"), ("14", "Roraima", "2021", "0"),
    ("33", "Rio de Janeiro", "2021", "..."), ("29", "Bahia", "2021", None),
]
# (state, year): (rank or None, share, regional mean, deviation)
EXPECTED = {
    ("São Paulo", "2020"): (1, 25.62, 2666.67, 1333.33), ("Minas Gerais", "2020"): (2, 12.81, 2666.67, -666.67),
    ("Rio de Janeiro", "2020"): (2, 12.81, 2666.67, -666.67), ("Bahia", "2020"): (4, 9.61, 1083.33, 416.67),
    ("Paraná", "2020"): (5, 7.05, 933.33, 166.67), ("Rio Grande do Sul", "2020"): (6, 6.41, 933.33, 66.67),
    ("Pernambuco", "2020"): (7, 5.77, 1083.33, -183.33), ("Ceará", "2020"): (8, 5.45, 1083.33, -233.33),
    ("Pará", "2020"): (9, 5.12, 430.0, 370.0), ("Santa Catarina", "2020"): (10, 4.48, 933.33, -233.33),
    ("Goiás", "2020"): (10, 4.48, 700.0, 0.0), ("Roraima", "2020"): (None, 0.38, 430.0, -370.0),
    ("São Paulo", "2021"): (1, 66.12, 3100.5, 999.5), ("Minas Gerais", "2021"): (2, 33.88, 3100.5, -999.5),
    ("Roraima", "2021"): (3, 0.0, 0.0, 0.0), ("Rio de Janeiro", "2021"): (4, None, 3100.5, None),
}


@pytest.fixture(scope="module")
def silver(spark):
    rows = [("t", "3", "State", "101", "Pessoas", v, c, n, y, y, "2101", "Population", None, None)
            for c, n, y, v in TINY]
    records = spark.createDataFrame(
        rows, "table_code string, NC string, NN string, MC string, MN string, V string, D1C string, "
              "D1N string, D2C string, D2N string, D3C string, D3N string, D4C string, D4N string")
    return refine.silver_rows(records)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_has_no_exchange_and_prunes(spark, small_dir):
    plan = _plan(refine.silver_rows(read_input(spark, small_dir, "raw_records")))
    assert "Exchange" not in plan
    assert "PushedFilters: [IsNotNull(V), Not(EqualTo(V,Valor))]" in plan

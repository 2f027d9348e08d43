"""Raking, imputation, growth clustering and the audit sample."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from statlake.operators import estimation
from statlake.operators.observations import latest_values
from statlake.sources.tables import read_input


def _cells(spark, rows):
    cols = "table_code string, NC string, D1C string, D2C string, D3C string, D4C string, D4N string, value double"
    return spark.createDataFrame(rows, cols)


def test_raking_meets_both_margins(spark):
    # Made-up country counts: two age groups by sex, with age totals and sex totals that agree in sum.
    cells = [("Men, 0 to 4 years", 10.0), ("Women, 0 to 4 years", 10.0), ("Men, 5 to 9 years", 10.0),
             ("Women, 5 to 9 years", 30.0), ("Total, 0 to 4 years", 30.0), ("Total, 5 to 9 years", 50.0),
             ("Men, Total", 35.0), ("Women, Total", 45.0)]
    df = _cells(spark, [("t", "1", "1", "2020", "2101", str(i), name, v) for i, (name, v) in enumerate(cells)])
    got = estimation.rake_age_sex(df).collect()
    by_age, by_sex = {}, {}
    for r in got:
        by_age[r["age_group"]] = by_age.get(r["age_group"], 0) + r["adjusted"]
        by_sex[r["sex"]] = by_sex.get(r["sex"], 0) + r["adjusted"]
    assert math.isclose(by_age["0 to 4 years"], 30) and math.isclose(by_age["5 to 9 years"], 50)
    assert math.isclose(by_sex["Men"], 35) and math.isclose(by_sex["Women"], 45)
    assert all(r["sex_margin_scale"] == 1.0 for r in got)


def test_raking_leaves_incomplete_ages_alone(spark):
    # Made-up counts: the first age lacks its women, and the ages cover only a part of the sex totals.
    cells = [("Men, 0 to 4 years", 10.0), ("Men, 5 to 9 years", 10.0), ("Women, 5 to 9 years", 30.0),
             ("Total, 0 to 4 years", 30.0), ("Total, 5 to 9 years", 80.0), ("Men, Total", 500.0), ("Women, Total", 900.0)]
    df = _cells(spark, [("t", "1", "1", "2020", "2101", str(i), name, v) for i, (name, v) in enumerate(cells)])
    got = {(r["sex"], r["age_group"]): (r["adjusted"], r["margins"]) for r in estimation.rake_age_sex(df).collect()}
    assert got == {("Men", "0 to 4 years"): (10.0, "none"), ("Men", "5 to 9 years"): (20.0, "age"),
                   ("Women", "5 to 9 years"): (60.0, "age")}


def test_raking_on_tables_meets_age_margin(spark, medium_dir):
    got = estimation.age_sex_raking_job(spark, medium_dir)
    current = latest_values(read_input(spark, medium_dir, "raw_records"), extra_fields=("D4N",))
    totals = {(r["table_code"], r["D2C"], r["D4N"][len("Total, "):]): r["value"]
              for r in current.filter("NC = '1' AND D3C = '2101' AND D4N LIKE 'Total, %'").collect()}
    sums = {}
    for r in got.filter("margins != 'none'").collect():
        key = (r["table_code"], r["D2C"], r["age_group"])
        sums[key] = sums.get(key, 0.0) + r["adjusted"]
    assert sums
    for key, total in sums.items():
        assert math.isclose(total, totals[key], rel_tol=1e-6)


def test_imputation_recovers_held_out_values(spark, medium_dir):
    # Hide known municipal population values behind the withheld symbol and estimate them back.
    raw = read_input(spark, medium_dir, "raw_records")
    current = latest_values(raw)
    target = (F.col("NC") == "6") & (F.col("D3C") == "2101") & (F.col("value") > 0) \
        & (F.xxhash64("D1C", "D2C") % 13 == 0) & (F.col("D2C") > "2002") & (F.col("D2C") < "2024")
    truth = {(r["table_code"], r["D1C"], int(r["D2C"])): r["value"] for r in current.filter(target).collect()}
    masked = current.withColumn("V", F.when(target, F.lit("X")).otherwise(F.col("V"))) \
        .withColumn("value", F.when(target, F.lit(None).cast("double")).otherwise(F.col("value")))
    got = {(r["table_code"], r["D1C"], r["year"]): r["estimate"]
           for r in estimation.impute_hidden_values(masked).filter("D3C = '2101'").collect()}
    errors = [abs(got[k] - v) / v for k, v in truth.items() if got.get(k) is not None]
    assert len(errors) >= 0.9 * len(truth)
    errors.sort()
    assert errors[len(errors) // 2] < 0.2


def test_clusters_separate_made_up_shapes(spark):
    # Made-up municipal growth series: half accelerate, half decline, with small noise.
    rows = []
    for m in range(40):
        for y in range(2002, 2014):
            step = (y - 2002) / 10
            g = (0.01 + 0.05 * step) if m % 2 == 0 else (0.05 - 0.05 * step)
            g += ((m * 7 + y) % 5 - 2) * 0.0005
            rows.append(("t", "6", f"m{m:03d}", "2101", None, y, 1.0, 1.0, g))
    growth = spark.createDataFrame(
        rows, "table_code string, NC string, D1C string, D3C string, D4C string, year int, value double, "
              "previous_value double, growth double")
    short = growth.filter("D1C = 'm000' AND year < 2004").withColumn("D1C", F.lit("short"))
    got = estimation.cluster_growth_profiles(growth.union(short), k=2).collect()
    clusters = {r["muni_code"]: r["cluster"] for r in got}
    assert clusters["short"] is None and len(clusters) == 41
    even = {clusters[f"m{m:03d}"] for m in range(0, 40, 2)}
    odd = {clusters[f"m{m:03d}"] for m in range(1, 40, 2)}
    assert len(even) == 1 and len(odd) == 1 and even != odd


def test_revision_sample_is_reproducible_and_stratified(spark, medium_dir):
    first = estimation.revision_sample_audit_job(spark, medium_dir).collect()
    second = estimation.revision_sample_audit_job(spark, medium_dir).collect()
    assert sorted(map(str, first)) == sorted(map(str, second))
    per_table = {}
    for r in first:
        per_table.setdefault(r["table_code"], []).append(r)
    for rows in per_table.values():
        assert len(rows) == min(estimation.SAMPLE_PER_TABLE, rows[0]["revised_in_table"])


def test_revision_sample_finds_revisions_once(spark, small_dir):
    sample = estimation.revision_sample_audit_job(spark, small_dir)
    assert not any("raw_records" in file for file in sample.inputFiles())

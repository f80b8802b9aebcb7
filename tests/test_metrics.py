"""Metrics on small cases with known answers, checked against brute force."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from loadwatch.operators.metrics import categorical_rows, category_counts, drift_rows, js_distance
from loadwatch.operators.profile import bin_index, binned_counts, profile
from loadwatch.operators.report import status
from loadwatch.plans.training import ndcg


def _js(p, q):
    m = [(a + b) / 2 for a, b in zip(p, q)]
    t = sum(a * math.log2(a / c) for a, c in zip(p, m) if a > 0) + sum(b * math.log2(b / c) for b, c in zip(q, m) if b > 0)
    return math.sqrt(max(t / 2, 0))


@pytest.mark.parametrize(
    "base, prod, want",
    [((50, 50), (50, 50), 0.0), ((50, 50), (60, 40), 0.085435), ((50, 50), (100, 0), 0.557923), ((100, 0), (0, 100), 1.0)],
)
def test_js_small_cases(spark, base, prod, want):
    base_bins = list(base) + [0] * 8
    prod_counts = [0] + list(prod) + [0] * 9
    df = spark.createDataFrame([(base_bins, sum(base), prod_counts, sum(prod))], "b array<bigint>, nb bigint, p array<bigint>, np bigint")
    got = df.select(js_distance("b", "nb", "p", "np").alias("v")).first().v
    assert got == pytest.approx(want, abs=1e-6)


def test_js_is_null_without_data(spark):
    df = spark.createDataFrame([([1] + [0] * 9, 1, [0] * 12, 0)], "b array<bigint>, nb bigint, p array<bigint>, np bigint")
    assert df.select(js_distance("b", "nb", "p", "np").alias("v")).first().v is None


def test_bins_edge_values(spark):
    df = spark.createDataFrame(
        [(5.0, 5.0, 5.0), (10.0, 0.0, 10.0), (0.0, 0.0, 10.0), (-1.0, 0.0, 10.0), (11.0, 0.0, 10.0), (None, 0.0, 10.0)],
        "x double, lo double, hi double",
    )
    got = [r.b for r in df.select(bin_index(F.col("x"), F.col("lo"), F.col("hi")).alias("b")).collect()]
    assert got == [0, 9, 0, -1, 10, None]


def test_drift_matches_brute_force_on_random_rows(spark):
    # Random rows made up for the test, with NULLs and NaNs mixed in.
    rng = random.Random(7)
    base = [(rng.choice([None, float("nan"), rng.gauss(0, 1)]),) for _ in range(400)]
    prod = [(g, rng.choice([None, rng.gauss(0.3, 1.2)])) for g in ("a", "b") for _ in range(200)]
    bdf = spark.createDataFrame(base, "x double")
    pdf = spark.createDataFrame(prod, "g string, x double")
    prof = profile(bdf, ["x"])
    rows = drift_rows(binned_counts(pdf, ["x"], prof, keys=["g"]), prof, keys=["g"])
    got = {r.g: r.value for r in rows.collect()}

    bv = [x for (x,) in base if x is not None and not math.isnan(x)]
    lo, hi = min(bv), max(bv)

    def b(x):
        if x < lo:
            return -1
        if x > hi:
            return 10
        return 0 if lo == hi else min(9, math.floor((x - lo) * 10 / (hi - lo)))

    for g in ("a", "b"):
        pv = [x for (gg, x) in prod if gg == g and x is not None]
        p = [sum(1 for x in bv if b(x) == k) / len(bv) for k in range(-1, 11)]
        q = [sum(1 for x in pv if b(x) == k) / len(pv) for k in range(-1, 11)]
        assert got[g] == pytest.approx(_js(p, q), abs=1e-9)


def test_drift_of_a_table_against_itself_is_zero(spark):
    df = spark.createDataFrame([(float(i % 17),) for i in range(300)], "x double")
    prof = profile(df, ["x"])
    v = drift_rows(binned_counts(df, ["x"], prof), prof).first().value
    assert v == pytest.approx(0.0, abs=1e-12)


@pytest.mark.parametrize(
    "base, prod, want",
    [((50, 50), (60, 40), 0.155218), ((50, 50), (70, 30), 0.003892), ((50, 50, 0), (40, 40, 20), 0.000015), ((10,), (7,), 1.0)],
)
def test_chi_squared_small_cases(spark, base, prod, want):
    def rows(counts):
        return [(str(i),) for i, n in enumerate(counts) for _ in range(n)]

    b = category_counts(spark.createDataFrame(rows(base), "c string"), ["c"])
    p = category_counts(spark.createDataFrame(rows(prod), "c string"), ["c"])
    got = categorical_rows(b, p, ["c"]).first()
    assert got.p_value == pytest.approx(want, abs=1e-6)


def test_out_of_bounds_counts_unseen_values_over_all_rows(spark):
    b = category_counts(spark.createDataFrame([("a",), ("b",)], "c string"), ["c"])
    p = category_counts(spark.createDataFrame([("a",), ("z",), ("z",), (None,)], "c string"), ["c"])
    got = categorical_rows(b, p, ["c"]).first()
    assert got.oob_rate == pytest.approx(0.5) and got.n_production == 3


@pytest.mark.parametrize("order, want", [("acb", 0.968799), ("bac", 0.868076), ("cba", 0.702125)])
def test_ndcg_small_cases(spark, order, want):
    base = spark.createDataFrame([("a", 0.6), ("b", 0.3), ("c", 0.1)], "feature string, importance double")
    prod = spark.createDataFrame([(f, float(3 - i)) for i, f in enumerate(order)], "feature string, importance double")
    assert ndcg(base, prod).first().value == pytest.approx(want, abs=1e-6)


def test_status_rules(spark):
    df = spark.createDataFrame([(0.01,), (0.02,), (None,)], "v double")
    got = [r.s for r in df.select(status(F.col("v"), F.lit(0.01)).alias("s")).collect()]
    assert got == ["ok", "breach", "no_data"]
    low = [r.s for r in df.select(status(F.col("v"), F.lit(0.02), lower_is_breach=True).alias("s")).collect()]
    assert low == ["breach", "ok", "no_data"]


def test_out_of_range_rate_counts_values_outside_the_baseline(spark):
    from loadwatch.operators.metrics import out_of_range_rows

    base = spark.createDataFrame([(float(x),) for x in range(10)], "x double")
    prod = spark.createDataFrame([(-1.0,), (5.0,), (9.0,), (12.0,), (None,)], "x double")
    prof = profile(base, ["x"])
    got = out_of_range_rows(binned_counts(prod, ["x"], prof), prof).first()
    assert got.value == pytest.approx(2 / 5) and got.n_production == 4 and got.n_baseline == 10


def test_sites_are_sent_to_the_feature_lines_and_not_the_reverse(spark, tmp_path, capsys):
    """Equal lines take little room in a file, however many they are."""
    from loadwatch.plans.monitoring import drift_by_site

    readings = spark.range(3_000).selectExpr(
        "id % 5 as meter_id", "concat('S', id % 5) as site", "string(timestamp_ntz'2014-01-01' + make_dt_interval(0, int(id))) as timeStamp",
        "rand(1) as demand", "rand(2) as precip", "rand(3) as temp",
    )
    readings.write.parquet(f"{tmp_path}/meter_readings.parquet")
    columns = ["'0.5' as precip", "'0.5' as temp", *(f"'1' as {c}" for c in ("hour", "dayofmonth", "dayofweek", "dayofyear", "weekofyear", "year"))]
    lines = spark.range(2_000).selectExpr("'features/2016/01/02/energy_features_m1.csv' as file_path", *columns)
    lines.coalesce(1).write.parquet(f"{tmp_path}/daily_features.parquet")
    drift = drift_by_site(spark, str(tmp_path))
    assert {r.n_production for r in drift.collect()} == {2_000}
    drift.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin [meter_id" in plan and "Inner, BuildLeft" not in plan

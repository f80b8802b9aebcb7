"""Approximate queries against exact answers computed here."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from loadwatch.plans import inputs
from loadwatch.plans.online import (
    approx_baseline_quantiles,
    approx_daily_prediction_median,
    approx_distinct_requests_per_day,
)


def _rank_ok(values: np.ndarray, q: float, p: float) -> bool:
    """The value's rank range among sorted values meets ceil(p n) within 0.01 n."""
    n = len(values)
    lo = int(np.searchsorted(values, q, side="left")) + 1
    hi = int(np.searchsorted(values, q, side="right"))
    target = math.ceil(p * n)
    return lo - 0.01 * n <= target <= hi + 0.01 * n


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_baseline_quantiles_rank_within_tolerance(spark, sf):
    got = approx_baseline_quantiles(spark, sf).collect()
    base = inputs.baseline(spark, sf).toPandas()
    for r in got:
        col = base[r.feature].astype(float)
        values = np.sort(col[~col.isna()].to_numpy())
        assert r.n == len(values)
        assert _rank_ok(values, r.quantile, r.p), (r.feature, r.p)


def test_daily_median_rank_within_tolerance(spark, sf):
    got = approx_daily_prediction_median(spark, sf).collect()
    outs = inputs.captured_outputs(spark, sf).where(~F.isnan("prediction")).toPandas()
    groups = {k: np.sort(g["prediction"].to_numpy()) for k, g in outs.groupby(["deployment", "day"])}
    assert len(got) == len(groups)
    for r in got:
        values = groups[(r.deployment, r.day)]
        assert r.n == len(values)
        assert _rank_ok(values, r.p50, 0.5) and _rank_ok(values, r.p95, 0.95)


def test_distinct_requests_exact_when_small(spark, sf):
    got = {(r.deployment, r.day): r for r in approx_distinct_requests_per_day(spark, sf).collect()}
    req = spark.read.parquet(os.path.join(sf, "scoring_requests.parquet"))
    exact = req.groupBy("deployment", F.to_date("request_time").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("correlation_id").alias("d")
    )
    for r in exact.collect():
        g = got[(r.deployment, r.day)]
        assert g.n_deliveries == r.n
        if r.d < 100:
            assert g.approx_requests == r.d
        else:
            assert abs(g.approx_requests - r.d) <= 0.05 * r.d

"""The forest: fit, hold-out quality, save and load, scoring of bad rows.

A small forest keeps the test quick; the split rules are the production ones."""

from __future__ import annotations

import os
import tempfile

import pytest

from loadwatch import FEATURES
from loadwatch.operators.forest import (
    ForestParams,
    fit_forest,
    fit_trees,
    importance_table,
    load_forest,
    regression_metrics,
    score,
)
from loadwatch.plans.training import holdout_rows, training_rows

SMALL = ForestParams(num_trees=12, max_depth=10, name="test")


@pytest.fixture(scope="module")
def fitted(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    return fit_forest(training_rows(spark, d), SMALL), d


def test_holdout_quality(spark, fitted):
    model, d = fitted
    m = regression_metrics(score(model, holdout_rows(spark, d))).first()
    assert m.n_rows > 0 and m.r2 > 0.5 and m.rmse == pytest.approx(m.mse ** 0.5)


def test_save_and_load_give_the_same_predictions(spark, fitted):
    model, d = fitted
    path = tempfile.mkdtemp(prefix="run-") + "/model"
    model.save(path)
    loaded = load_forest(spark, path)
    rows = holdout_rows(spark, d).limit(50)
    a = [r.prediction for r in score(model, rows).orderBy(*FEATURES, "demand").collect()]
    b = [r.prediction for r in score(loaded, rows).orderBy(*FEATURES, "demand").collect()]
    assert a == b


def test_missing_feature_gives_null_prediction_and_error(spark, fitted):
    model, _ = fitted
    row = {f: 1.0 for f in FEATURES}
    row["temp"] = None
    df = spark.createDataFrame([row], ", ".join(f"{f} double" for f in FEATURES))
    got = score(model, df).first()
    assert got.prediction is None and got.error == "missing_feature"


def test_importances_rank_all_features(spark, fitted):
    model, _ = fitted
    table = importance_table(spark, model).collect()
    assert sorted(r.feature for r in table) == sorted(FEATURES)
    assert sum(r.importance for r in table) == pytest.approx(1.0)
    top = {r.feature for r in table if r.rank <= 4}
    assert {"hour", "temp"} <= top
    assert [r.rank for r in sorted(table, key=lambda r: r.rank)] == list(range(1, 9))


def test_request_stream_scores_each_request_row_once(spark, data_dir, monkeypatch):
    import loadwatch.plans.training as training
    from loadwatch.plans.online import explode_requests
    from loadwatch.streaming.requests import stream_score_requests, stream_validate_requests

    d = os.path.join(data_dir, "sf0.001")
    small = fit_forest(training_rows(spark, d), ForestParams(num_trees=3, max_depth=4, name="stream-test"))
    monkeypatch.setattr(training, "demand_model", lambda *args, **kwargs: small)
    first = stream_score_requests(spark, d).collect()
    again = stream_score_requests(spark, d).collect()
    want = {(r.correlation_id, r.row_pos) for r in explode_requests(spark, d).collect()}
    keys = [(r.correlation_id, r.row_pos) for r in first]
    assert len(keys) == len(set(keys)) and set(keys) == want
    assert len(again) == len(first)
    assert all((r.prediction is None) == any(getattr(r, f) is None for f in FEATURES) for r in first)
    quarantined = stream_validate_requests(spark, d).collect()
    assert len({r.correlation_id for r in quarantined}) == len(quarantined)


def test_online_answers_follow_the_request_shape(spark, data_dir, monkeypatch):
    import loadwatch.plans.online as online
    from loadwatch.plans import inputs
    from loadwatch.sources.tables import read_table

    d = os.path.join(data_dir, "sf0.001")
    small = fit_forest(training_rows(spark, d), ForestParams(num_trees=3, max_depth=4, name="online-test"))
    monkeypatch.setattr(online, "demand_model", lambda *args, **kwargs: small)
    got = {r.correlation_id: r for r in online.score_online_requests(spark, d).collect()}
    standing = inputs.labelled_requests(inputs.standing_deliveries(read_table(spark, d, "scoring_requests")))
    want = {r.correlation_id: r for r in standing.select("correlation_id", "error", "n_rows").collect()}
    assert set(got) == set(want)
    for cid, w in want.items():
        g = got[cid]
        assert g.error == w.error
        if w.error is not None:
            assert g.predictions is None
        else:
            assert len(g.predictions) == w.n_rows
            assert all(p is None or 0 < p < 20000 for p in g.predictions)


def test_rescoring_compares_each_complete_pair_with_its_logged_prediction(spark, data_dir, monkeypatch):
    import loadwatch.plans.online as online

    d = os.path.join(data_dir, "sf0.001")
    small = fit_forest(training_rows(spark, d), ForestParams(num_trees=3, max_depth=4, name="rescore-test"))
    monkeypatch.setattr(online, "demand_model", lambda *args, **kwargs: small)
    got = {(r.deployment, r.day): r for r in online.rescore_captured_inputs(spark, d).collect()}
    pairs = online.correlate_inputs_outputs(spark, d).dropna(subset=[*FEATURES, "prediction"])
    rows = score(small, pairs.withColumnRenamed("prediction", "logged")).toPandas()
    groups = dict(list(rows.groupby(["deployment", "day"])))
    assert groups and set(got) == set(groups)
    for key, group in groups.items():
        assert got[key].n_rows == len(group)
        assert got[key].mean_abs_diff == pytest.approx((group["prediction"] - group["logged"]).abs().mean())
        assert got[key].mean_logged == pytest.approx(group["logged"].mean())


def test_groups_of_trees_score_like_the_whole_forest(spark, fitted, monkeypatch):
    from loadwatch.operators import forest

    model, d = fitted
    monkeypatch.setattr(forest, "GROUP_NODES", 3_000)
    dealt = forest.Forest(model.trees)
    assert len(model.groups) == 1 and len(dealt.groups) > 2
    rows = holdout_rows(spark, d).limit(60)
    whole, parts = ([r.prediction for r in score(m, rows).orderBy(*FEATURES, "demand").collect()] for m in (model, dealt))
    assert parts == pytest.approx(whole)


def test_a_filter_on_the_prediction_applies_the_trees_once(spark, fitted):
    model, d = fitted
    plan = score(model, holdout_rows(spark, d)).where("prediction is not null")._jdf.queryExecution().optimizedPlan()
    assert plan.toString().count("ArrowEvalPython") == 1


def test_few_rows_still_spread_their_trees_over_tasks(spark, data_dir):
    rows = training_rows(spark, os.path.join(data_dir, "sf0.001"))
    assert fit_trees(rows, SMALL).rdd.getNumPartitions() == SMALL.num_trees


def test_training_jobs_with_a_small_forest(spark, data_dir):
    """Every training report runs on one small forest and agrees with its rows."""
    from loadwatch.plans import online, training

    d = os.path.join(data_dir, "sf0.001")
    fit = training.train_demand_forest(spark, d, SMALL).first()
    counts = training.training_size(spark, d).first()
    assert fit.training_size == counts.training_size and fit.n_trees == 12 and fit.r2 > 0.5
    total, by_site = training.holdout_regression_metrics(spark, d, SMALL).first(), training.holdout_metrics_by_site(spark, d, SMALL)
    assert total.n_rows == sum(r.n_rows for r in by_site.collect()) > 0
    ranked = training.feature_importances(spark, d, SMALL).collect()
    assert [r["rank"] for r in ranked] == list(range(1, 9)) and sum(r.importance for r in ranked) == pytest.approx(1)
    top = training.top_n_feature_drift(spark, d, 3, SMALL).collect()
    assert {r.feature for r in top} == {r.feature for r in ranked[:3]}
    value = training.attribution_drift(spark, d, SMALL).first()
    assert 0 < value.value <= 1 and value.status == ("breach" if value.value < 0.9 else "ok")


def test_search_prefers_deeper_trees_where_depth_matters(spark, data_dir):
    from loadwatch.plans.training import grid_search_forest

    grid = tuple(ForestParams(num_trees=3, max_depth=depth, name="search") for depth in (1, 12))
    best, worst = grid_search_forest(spark, os.path.join(data_dir, "sf0.001"), grid=grid).orderBy("rank").collect()
    assert (best.max_depth, worst.max_depth) == (12, 1) and best.mean_rmse < worst.mean_rmse

"""Empty windows and histories, strict parsing, tables of several files, large
groups, and results stored by older rules.  All rows are made up for the tests."""

from __future__ import annotations

import glob
import os
import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from loadwatch import FEATURES, session
from loadwatch.functions.records import decode_prediction_line, parse_body, request_parts, text_number
from loadwatch.functions.values import text_to_double
from loadwatch.operators.profile import profile
from loadwatch.plans import monitoring, online, training
from loadwatch.streaming import jobs


@pytest.fixture(scope="module")
def sf(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_an_empty_window_reports_no_data(spark, sf):
    days = {"start": "2031-01-01T00:00:00Z", "end": "2031-01-02T00:00:00Z"}
    report = monitoring.batch_drift_monitor(spark, sf, **days).collect()
    assert len(report) == 17
    assert {(r.status, r.value, r.n_production) for r in report} == {("no_data", None, 0)}
    drift = monitoring.feature_drift(spark, sf, **days).collect()
    assert sorted(r.feature for r in drift) == sorted(FEATURES)
    assert len(monitoring.data_quality(spark, sf, **days).collect()) == 8
    assert len(monitoring.prediction_drift(spark, sf, **days).collect()) == 1
    assert len(monitoring.trailing_30_day_drift(spark, sf, end="2031-01-01").collect()) == 8


def test_an_empty_history_still_has_a_profile(spark):
    none = spark.createDataFrame([], "demand double, temp double")
    rows = {r.feature: r for r in profile(none, ["demand", "temp"]).collect()}
    assert set(rows) == {"demand", "temp"}
    assert (rows["temp"].n_rows, rows["temp"].n_missing, rows["temp"].lo, rows["temp"].bin_counts) == (0, 0, None, [0] * 10)


def test_large_groups_are_dealt_to_several_tasks(spark):
    rows = spark.range(500).select(F.lit("hub").alias("site"), F.col("id").cast("double").alias("temp"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        result = profile(rows, ["temp"], ["site"])
        assert "_part" in result._jdf.queryExecution().executedPlan().toString()
        (row,) = result.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert (row.n_rows, row.lo, row.hi, sum(row.bin_counts)) == (500, 0.0, 499.0, 500)


@pytest.mark.parametrize("text, value", [(" 1.5 ", 1.5), ("1.5d", None), ("2f", None), ("0x1p3", None), ("1e400", None), ("-3E2", -300.0)])
def test_numbers_are_read_strictly(spark, text, value):
    df = spark.createDataFrame([(text, text.strip())], "a string, b string")
    assert tuple(df.select(text_to_double(F.col("a")), text_number(F.col("b"))).first()) == (value, value)


@pytest.mark.parametrize("line, value", [
    ('["a.csv", 1.0]', 1.0), ("['a.csv', '1.0'] ", 1.0), ('["a.csv", 1.0] junk', None), ('["a.csv", "1.5d"]', None),
    ('["a.csv", 1.0] ["b.csv", 2.0]', None), ('["a.csv"]', None), ("", None)])
def test_log_lines_are_one_array(spark, line, value):
    df = spark.createDataFrame([(line,)], "value string")
    assert df.select(decode_prediction_line(F.col("value"))[1]).first()[0] == value


@pytest.mark.parametrize("body, valid", [('{"a": 1}', True), (' {"a": 1}\n', True), ('{"a": 1} x', False), ('{"a": 1} {}', False),
                                         ("[1]", False), ('{"a": 1, "a": 2}', False), ("", False)])
def test_bodies_are_one_object(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string").select(parse_body(F.col("body")).alias("doc"))
    assert df.select(F.coalesce(request_parts(F.col("doc"), parsed=True)["doc_is_object"], F.lit(False))).first()[0] is valid


def test_streams_read_tables_of_several_files_and_go_on(spark, sf):
    folder = tempfile.mkdtemp(prefix="parts-")
    lines = spark.read.parquet(f"{sf}/prediction_lines.parquet").withColumn("part", F.pmod(F.xxhash64("value"), F.lit(2)))
    target = f"{folder}/prediction_lines.parquet"
    lines.where("part = 0").drop("part").repartition(3).write.parquet(target)
    assert len(glob.glob(f"{target}/*.parquet")) == 3
    first = jobs.stream_prediction_log_ingest(spark, folder).count()
    assert first == lines.where("part = 0").count() > 0
    lines.where("part = 1").drop("part").write.mode("append").parquet(target)
    assert jobs.stream_prediction_log_ingest(spark, folder).count() == lines.count()
    assert jobs.stream_prediction_log_ingest(spark, folder).count() == lines.count()


def test_results_of_older_rules_are_not_read(spark, monkeypatch):
    before = session.work_path(spark, "profiles"), session.model_store(spark, "demand")
    monkeypatch.setattr(session, "RULES", "next")
    after = session.work_path(spark, "profiles"), session.model_store(spark, "demand")
    assert not set(before) & set(after)


def test_training_size_counts_infinite_values_as_present(spark):
    root = tempfile.mkdtemp(prefix="history-")
    rows = [(1, "S", "2014-01-01 00:00:00", x, 0.0, 50.0) for x in (1.0, float("inf"), float("nan"), None)]
    schema = "meter_id bigint, site string, timeStamp string, demand double, precip double, temp double"
    spark.createDataFrame(rows, schema).write.parquet(f"{root}/meter_readings.parquet")
    assert training.training_size(spark, root).first()["training_size"] == 2


def test_scoring_runs_twice_in_one_session(spark, sf, monkeypatch):
    """With a small forest in place of the large one."""
    from loadwatch.operators.forest import ForestParams

    monkeypatch.setattr(online, "REFERENCE_FOREST", ForestParams(num_trees=2, max_depth=4, name="small"))
    one, two = (online.batch_score_daily_features(spark, sf) for _ in range(2))
    assert one.count() == two.count() > 0
    assert len({tuple(online.score_and_monitor_window(spark, sf).columns) for _ in range(2)}) == 1

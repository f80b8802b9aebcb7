"""Streams whose results are revised: neither the number of starts nor the order
in which rows arrive changes the final result."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from loadwatch import FEATURES
from loadwatch.functions.times import utc_date
from loadwatch.operators.capture import KEY
from loadwatch.operators.forest import ForestParams
from loadwatch.operators.profile import binned_counts
from loadwatch.plans import inputs, monitoring
from loadwatch.streaming.common import partitions_of
from loadwatch.streaming.jobs import capture_merge_stream, stream_capture_join
from loadwatch.streaming.requests import stream_score_requests, stream_serve_and_monitor, stream_validate_requests

SMALL = ForestParams(num_trees=3, name="small")


@pytest.fixture(scope="module")
def deliveries(spark, data_dir):
    """Requests, a third of which also have an earlier delivery made up for the
    test: two days before, by the other deployment, some with a broken body."""
    sent = spark.read.parquet(f"{data_dir}/sf0.001/scoring_requests.parquet")
    h = F.pmod(F.hash("correlation_id"), F.lit(12))
    earlier = sent.where(h < 4).select(
        "correlation_id",
        (F.col("request_time") - F.expr("interval 2 days")).alias("request_time"),
        F.when(F.col("deployment") == "blue", "green").otherwise("blue").alias("deployment"),
        F.when(h == 0, F.lit("{")).otherwise(F.col("body")).alias("body"),
    )
    path = tempfile.mkdtemp(prefix="run-") + "/requests"
    sent.select(earlier.columns).unionByName(earlier).write.parquet(path)
    return spark.read.parquet(path)


def starts(spark, data_dir, deliveries, number, job):
    """The result after the deliveries arrived in as many parts, latest first."""
    folder = tempfile.mkdtemp(prefix="run-")
    spark.read.parquet(f"{data_dir}/sf0.001/meter_readings.parquet").write.parquet(f"{folder}/meter_readings.parquet")
    bounds = deliveries.agg(F.percentile_approx("request_time", [i / number for i in range(1, number)] or [0.5])).first()[0]
    part = sum((F.col("request_time") <= F.lit(b)).cast("int") for b in bounds[: number - 1]) if number > 1 else F.lit(0)
    for i in range(number):
        rows = deliveries.where(part == i).select("correlation_id", "request_time", "deployment", "body")
        rows.write.mode("append").parquet(f"{folder}/scoring_requests.parquet")
        result = job(spark, folder)
    again = job(spark, folder)
    rows = sorted(map(tuple, result.collect()), key=str)
    assert rows == sorted(map(tuple, again.collect()), key=str)
    return rows


@pytest.mark.parametrize("number", [1, 3])
def test_one_quarantined_row_per_request(spark, data_dir, deliveries, number):
    got = starts(spark, data_dir, deliveries, number, stream_validate_requests)
    standing = inputs.labelled_requests(inputs.standing_deliveries(deliveries))
    want = standing.where("error is not null").select("correlation_id", "deployment", "request_time", "error")
    assert got == sorted(map(tuple, want.collect()), key=str) != []


def test_scored_rows_are_those_of_the_standing_deliveries(spark, data_dir, deliveries):
    got = starts(spark, data_dir, deliveries, 3, lambda s, d: stream_score_requests(s, d, SMALL))
    rows = inputs.exploded_rows(inputs.labelled_requests(inputs.standing_deliveries(deliveries)))
    want = rows.withColumn("day", utc_date(F.col("request_time"))).select(
        "correlation_id", "row_pos", "row_index", "request_time", "deployment", "day", *FEATURES
    )
    assert [r[:-1] for r in got] == sorted(map(tuple, want.collect()), key=str)
    assert all((r[-1] is None) == (None in r[6:-1]) for r in got)


@pytest.mark.parametrize("number", [1, 4])
def test_reports_follow_late_deliveries(spark, data_dir, deliveries, number):
    got = starts(spark, data_dir, deliveries, number, lambda s, d: stream_serve_and_monitor(s, d, SMALL))
    tables = f"{data_dir}/sf0.001"
    keys = ["deployment", "period_start"]
    rows = inputs.exploded_rows(inputs.labelled_requests(inputs.standing_deliveries(deliveries)))
    counts = binned_counts(
        rows.withColumn("period_start", utc_date(F.col("request_time"))), FEATURES, monitoring.shared_profile(spark, tables), keys=keys
    )
    want = monitoring.group_signals(monitoring.shared_profile(spark, tables), counts, keys)
    assert got == sorted(map(tuple, want.collect()), key=str) != []


def test_streams_over_empty_tables(spark, data_dir, deliveries):
    folder = tempfile.mkdtemp(prefix="run-")
    for name in ("meter_readings", "captured_inputs", "captured_outputs"):
        table = spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet")
        (table if name == "meter_readings" else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    deliveries.limit(0).write.parquet(f"{folder}/scoring_requests.parquet")
    assert stream_validate_requests(spark, folder).count() == 0
    assert stream_score_requests(spark, folder, SMALL).count() == 0
    assert stream_serve_and_monitor(spark, folder, SMALL).count() == 0
    assert stream_capture_join(spark, folder).count() == 0
    assert capture_merge_stream(spark, folder).count() == 0


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_batches_read_only_their_own_days(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-") + "/captured"
    table = spark.read.parquet(f"{data_dir}/sf0.001/captured_inputs.parquet")
    table.write.partitionBy("deployment", "day").parquet(folder)
    day = table.agg(F.max("day")).first()[0]
    part = partitions_of(spark.read.parquet(folder), table.where(F.col("day") == day), ["day"])
    assert part.select("day").distinct().count() == 1
    assert "PartitionFilters: [isnotnull(day" in plan(part)


def test_merged_captures_stay_one_row_per_key(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="run-")
    table = spark.read.parquet(f"{data_dir}/sf0.001/captured_inputs.parquet")
    for part in (table.where("row_pos % 2 = 0"), table):
        part.write.mode("append").parquet(f"{folder}/captured_inputs.parquet")
        merged = capture_merge_stream(spark, folder)
        assert merged.count() == part.select(*KEY).distinct().count()
    assert merged.exceptAll(table.distinct()).count() == 0

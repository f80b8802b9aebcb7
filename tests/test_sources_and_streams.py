"""File layouts round-trip, merges and streams are idempotent, and the
window rules hold on small rows built here."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loadwatch.operators.capture import merge_new_rows
from loadwatch.plans import inputs
from loadwatch.streaming.jobs import stream_capture_join, stream_prediction_log_ingest


def _write_csv(path, header, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(header + "\n")
        for r in rows:
            fh.write(r + "\n")


HEADER = "precip,temp,hour,dayofmonth,dayofweek,dayofyear,weekofyear,year"


def test_window_keeps_both_bound_days(spark):
    # P4: midnight rows of 1 to 4 January, window 2 January 09:45Z to 3 January 09:45Z.
    lines = spark.createDataFrame(
        [(f"f/2016/01/0{d}/energy_features_m1.csv", "0", "1", "0", "1", "1", "1", "1", "2016") for d in (1, 2, 3, 4)],
        "file_path string, precip string, temp string, hour string, dayofmonth string, dayofweek string, "
        "dayofyear string, weekofyear string, year string",
    )
    lo, hi = inputs.window_dates("2016-01-02T09:45:00.000000Z", "2016-01-03T09:45:00.000000Z")
    kept = inputs.prepared_features(inputs.typed_feature_lines(lines), lo, hi)
    assert sorted(r.timestamp.day for r in kept.collect()) == [2, 3]


def test_merge_is_idempotent(spark, data_dir):
    batch = spark.read.parquet(os.path.join(data_dir, "sf0.001", "captured_inputs.parquet"))
    first = merge_new_rows(batch, None)
    n = first.count()
    again = merge_new_rows(batch, first)
    assert again.count() == 0
    assert n == batch.select("correlation_id", "row_pos").distinct().count()


def test_stream_restart_writes_nothing_twice(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    first = stream_prediction_log_ingest(spark, d).count()
    second = stream_prediction_log_ingest(spark, d).count()
    lines = spark.read.parquet(os.path.join(d, "prediction_lines.parquet")).count()
    assert first == second == lines


def test_capture_join_keeps_pairs_that_arrive_late(spark, data_dir):
    folder = tempfile.mkdtemp()
    names = ("captured_inputs", "captured_outputs")
    tables = [spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet") for name in names]
    middle = tables[0].agg(F.percentile_approx("request_time", 0.5)).first()[0]
    keys = ["correlation_id", "row_pos", "request_time"]
    want = tables[0].select(keys).distinct().join(tables[1].select(keys).distinct(), keys)
    for newer in (True, False):
        for name, table in zip(names, tables):
            part = table.where((F.col("request_time") > middle) == newer)
            part.write.mode("append").parquet(f"{folder}/{name}.parquet")
        got = stream_capture_join(spark, folder)
        expected = want.where(F.col("request_time") > middle) if newer else want
        assert got.count() == expected.count() > 0
    assert got.select(keys).exceptAll(want).count() == 0


def test_distinct_captured_keeps_one_row_per_key(spark, data_dir):
    d = os.path.join(data_dir, "sf0.001")
    rows = inputs.captured_inputs(spark, d)
    assert rows.count() == rows.select("correlation_id", "row_pos").distinct().count()
    assert rows.groupBy("correlation_id", "row_pos").count().where(F.col("count") > 1).count() == 0


def test_fingerprint_changes_with_the_input(spark):
    from loadwatch.sources.tables import fingerprint

    path = tempfile.mkdtemp(prefix="run-") + "/t"
    spark.range(10).write.parquet(path)
    first = fingerprint(spark.read.parquet(path), "x")
    assert first == fingerprint(spark.read.parquet(path), "x")
    assert first != fingerprint(spark.read.parquet(path), "y")
    spark.range(11).write.mode("overwrite").parquet(path)
    assert first != fingerprint(spark.read.parquet(path), "x")


def test_day_window_closed_sides(spark):
    from loadwatch.operators.windows import filter_before_cutoff, filter_day_window

    df = spark.createDataFrame([(dt.date(2016, 1, d), dt.datetime(2016, 1, d)) for d in (1, 2, 3, 4)], "day date, ts timestamp_ntz")
    both = filter_day_window(df, "day", dt.date(2016, 1, 2), dt.date(2016, 1, 3))
    left = filter_day_window(df, "day", dt.date(2016, 1, 2), dt.date(2016, 1, 3), closed="left")
    assert sorted(r.day.day for r in both.collect()) == [2, 3]
    assert [r.day.day for r in left.collect()] == [2]
    assert sorted(r.day.day for r in filter_before_cutoff(df, "ts", "2016-01-03 00:00:00").collect()) == [1, 2]


def test_commit_once_ignores_a_replay_and_snapshots_keep_versions(spark):
    from loadwatch.sources.tables import commit_once, write_snapshot

    root = tempfile.mkdtemp(prefix="run-")
    target = f"{root}/batch_id=0"
    assert commit_once(spark, target, lambda p: spark.range(3).write.parquet(p))
    assert not commit_once(spark, target, lambda p: spark.range(5).write.parquet(p))
    assert spark.read.parquet(target).count() == 3
    first = write_snapshot(spark.range(2), f"{root}/table")
    second = write_snapshot(spark.range(4), f"{root}/table")
    assert first != second
    assert spark.read.parquet(first).count() == 2 and spark.read.parquet(second).count() == 4


def test_failed_attempts_stay_invisible_to_readers(spark):
    from loadwatch.sources.tables import commit_once

    root = tempfile.mkdtemp(prefix="run-")

    def fail(path):
        spark.range(7).write.parquet(path)
        raise RuntimeError("made-up failure after a partial write")

    with pytest.raises(RuntimeError):
        commit_once(spark, f"{root}/batch_id=1", fail)
    assert commit_once(spark, f"{root}/batch_id=0", lambda p: spark.range(3).write.parquet(p))
    assert spark.read.parquet(root).count() == 3

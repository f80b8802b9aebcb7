"""The backfill job on scheduler rows made up for the test, with odd bounds."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil
import tempfile

from loadwatch.plans.monitoring import backfill_scheduled_windows, batch_drift_monitor


def test_backfill_handles_odd_bounds(spark, data_dir):
    src = os.path.join(data_dir, "sf0.001")
    tables = tempfile.mkdtemp(prefix="run-")
    for path in glob.glob(os.path.join(src, "*.parquet")):
        if not path.endswith("monitor_windows.parquet"):
            shutil.copy(path, tables)
    # Scheduler rows made up for the test.
    when = dt.datetime(2016, 1, 3, 9, 45)
    runs = [
        (1, "batch", when, "2016-01-02T09:45:00.000000Z", "2016-01-03T09:45:00.000000Z"),
        (2, "batch", when, "2016-01-02T10:45:00+01:00", "2016-01-03T09:45:00Z"),
        (3, "batch", when, "not a time", "2016-01-03T09:45:00Z"),
        (4, "batch", when, "2016-01-05T09:45:00Z", "2016-01-04T09:45:00Z"),
        (5, "online", when, "2016-01-02T09:45:00Z", "2016-01-03T09:45:00Z"),
    ]
    spark.createDataFrame(
        runs, "run_id bigint, monitor string, scheduled_for timestamp, window_start string, window_end string"
    ).write.parquet(os.path.join(tables, "monitor_windows.parquet"))
    got = backfill_scheduled_windows(spark, tables).collect()
    by_run = {}
    for r in got:
        by_run.setdefault(r.run_id, []).append(r)
    assert sorted(by_run) == [1, 2, 4]
    assert all(len(rows) == 17 for rows in by_run.values())
    # An offset bound is applied before cutting to the date: both runs cover the same days.
    single = {(r.signal, r.feature): (r.value, r.status) for r in batch_drift_monitor(spark, tables).collect()}
    for run in (1, 2):
        assert {(r.signal, r.feature): (r.value, r.status) for r in by_run[run]} == single
    # An inverted window holds no days, so every signal reports no data.
    assert {r.status for r in by_run[4]} == {"no_data"}

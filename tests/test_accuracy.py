"""Current readings across restarts, matched predictions, and monitor
definitions.  All readings and log lines are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from loadwatch.plans import monitoring
from loadwatch.streaming import jobs

READINGS = "meter_id bigint, site string, timeStamp string, demand double, precip double, temp double, recorded_at timestamp"


def at(day: int) -> datetime:
    return datetime(2016, 1, day)


def test_corrections_stand_in_any_order_and_restarts_add_nothing(spark, tmp_path):
    def arrive(*rows):
        spark.createDataFrame(rows, READINGS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/later_readings.parquet")

    def current():
        return sorted((r.meter_id, r.timestamp.hour, r.demand, r.temp) for r in jobs.stream_current_readings(spark, str(tmp_path)).collect())

    correction = (1, "A", "2016-01-01T05:00:00", 110.0, 0.1, None, at(9))
    arrive(correction, (1, "A", "2016-01-01 06:00:00", 50.0, 0.0, 3.0, at(2)), (1, "A", "#REF!", 1.0, 0.0, 3.0, at(3)))
    assert current() == [(1, 5, 110.0, None), (1, 6, 50.0, 3.0)]
    arrive((1, "A", "2016-01-01 05:00:00", 90.0, 0.0, 4.0, at(2)), correction, (1, "A", "2016-01-01 06:00:00", None, 0.0, 9.0, at(8)))
    for _ in range(2):
        assert current() == [(1, 5, 110.0, None), (1, 6, 50.0, 3.0)]


def test_definitions_agree_with_the_daily_monitor(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    daily = monitoring.MonitorDefinition("daily", "day", exclude=("year",))
    weekly = monitoring.MonitorDefinition("weekly", "week", include=("temp", "year"), exclude=("year",))
    got = monitoring.run_monitor_definitions(spark, folder, (daily, weekly)).collect()
    want = {(r.deployment, r.period_start, r.feature): r for r in monitoring.monitor_by_day(spark, folder).collect() if r.feature != "year"}
    found = {(r.deployment, r.period_start.date(), r.feature): r for r in got if r.monitor == "daily"}
    assert found.keys() == want.keys()
    assert all(found[k].value == pytest.approx(want[k].value) and found[k].status == want[k].status for k in want)
    weeks = [r for r in got if r.monitor == "weekly"]
    assert {r.feature for r in weeks} == {"temp"} and {r.period_start.weekday() for r in weeks} == {0}
    assert sum(r.n_production for r in weeks) == sum(r.n_production for k, r in want.items() if k[2] == "temp")

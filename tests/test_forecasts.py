"""Forecast bands, completed logs and calibrated thresholds on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from loadwatch import FEATURES
from loadwatch.operators.forest import ForestParams
from loadwatch.plans import forecasts, inputs, monitoring

READINGS = "meter_id bigint, site string, timeStamp string, demand double, precip double, temp double, recorded_at timestamp"


def log_line(meter, day, hour, prediction):
    return f"hourly_predictions/{day:%Y/%m/%d}/predictions.csv", f'["energy_features_m{meter}.csv", {prediction}, {hour}]'


def test_band_holds_nine_tenths_of_recent_errors(spark, tmp_path):
    first = dt.date(2016, 1, 1)
    lines, readings = [], []
    for meter in (1, 2):
        for day in range(45):
            for hour in (0, 23) if day % 7 else ():
                date, error = first + dt.timedelta(day), (day * 5 + hour * meter) % 19
                lines += [log_line(meter, date, hour, 100.0 + day)] * (1 + day % 2)
                if day % 5:
                    readings.append((meter, "A", f"{date} {hour:02d}:00:00", 100.0 + day - error, 0.0, 1.0, dt.datetime(2016, 3, 1)))
    spark.createDataFrame(lines, "file_path string, value string").write.parquet(f"{tmp_path}/hourly_prediction_lines.parquet")
    spark.createDataFrame(readings, READINGS).write.parquet(f"{tmp_path}/later_readings.parquet")
    got = forecasts.publish_forecast_bands(spark, str(tmp_path)).collect()
    errors = defaultdict(list)
    for meter, _, text, demand, *_ in readings:
        date = dt.date.fromisoformat(text[:10])
        errors[meter].append((date, 100.0 + (date - first).days - demand))
    assert len(got) == len(set(lines))
    for r in got:
        day = r.timestamp.date()
        near = sorted(e for d, e in errors[r.meter_id] if day - dt.timedelta(28) <= d < day)
        margin = near[math.ceil(0.9 * len(near)) - 1] if near else None
        bounds = (r.prediction - margin, r.prediction + margin) if near else (None, None)
        assert (r.n_errors, r.lower, r.upper) == (len(near), *bounds)


def test_completed_logs_are_not_completed_again(spark, data_dir, tmp_path):
    spark.read.parquet(f"{data_dir}/sf0.001/meter_readings.parquet").write.parquet(f"{tmp_path}/meter_readings.parquet")
    day = dt.date(2016, 1, 2)
    cells = {"precip": "0.1", "temp": "30", "dayofmonth": "2", "dayofweek": "5", "dayofyear": "2", "weekofyear": "53", "year": "2016"}
    name = "features/2016/01/02/energy_features_m5{}.csv"
    rows = [(name.format(""), {**cells, "hour": str(h)}) for h in (0, 1, 2, 2)]
    rows += [(name.format("_retry"), {**cells, "hour": "3", "temp": "n/a"}), (name.format(""), {**cells, "hour": "24"})]
    table = spark.createDataFrame([(path, *(row[f] for f in FEATURES)) for path, row in rows], ["file_path", *FEATURES])
    table.write.parquet(f"{tmp_path}/daily_features.parquet")
    log = spark.createDataFrame([log_line(5, day, 1, 4000.0), log_line(5, day, 2, "null")], "file_path string, value string")
    log.write.parquet(f"{tmp_path}/hourly_prediction_lines.parquet")
    params = ForestParams(num_trees=3, name="small")
    first = sorted(map(tuple, forecasts.complete_prediction_logs(spark, str(tmp_path), params).collect()))
    assert [(r[0], r[2], r[4]) for r in first] == [(5, 0, None), (5, 2, None), (5, 3, "missing_feature")]
    assert all(0 < r[3] < 20_000 for r in first[:2])
    for _ in range(2):
        again = forecasts.complete_prediction_logs(spark, str(tmp_path), params).collect()
        assert [tuple(r) for r in again] == [(5, day, 3, None, "missing_feature")]


def test_threshold_is_what_ordinary_days_stay_below(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    got = {r.feature: r for r in monitoring.calibrate_drift_thresholds(spark, tables).collect()}
    assert set(got) == set(monitoring.PROFILED)
    prof = monitoring.shared_profile(spark, tables)
    base = inputs.baseline(spark, tables).selectExpr("*", "to_date(timestamp) as day")
    day = base.where("temp is not null").selectExpr("min(day)").first()[0]
    counts = monitoring.binned_counts(base, ["temp"], prof, keys=["day"])
    values = sorted(r.value for r in monitoring.drift_rows(counts, prof, ["day"]).collect() if r.value is not None)
    temp = got["temp"]
    assert day and temp.n_history_days == len(values)
    assert temp.threshold == pytest.approx(values[math.ceil(0.99 * len(values)) - 1])
    assert 0 <= temp.n_breaches <= temp.n_breaches_fixed <= temp.n_production_days

"""Jobs over folders of files: columns bind by header, damage stays in its line."""

from __future__ import annotations

import tempfile
from pathlib import Path

from pyspark.sql import functions as F

from loadwatch import FEATURES, LABEL
from loadwatch.plans import inputs, monitoring
from loadwatch.plans.exports import import_exports
from loadwatch.sources.tables import write_snapshot


def write(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def test_partitions_are_written_without_sorting_the_rows(spark, tmp_path):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    rows = spark.range(90).select("id", (F.col("id") % 3).alias("kind"))
    version = write_snapshot(rows, str(tmp_path / "table"), partition_by=["kind"])
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    plan = spark._jsparkSession.sharedState().statusStore().executionsList().last().physicalPlanDescription()
    assert "WriteFiles" in plan and "Sort" not in plan
    assert spark.conf.get(setting) == before
    assert sorted(tuple(r) for r in spark.read.parquet(version).collect()) == [(i, i % 3) for i in range(90)]


def test_monitor_of_folders_equals_monitor_of_their_lines(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    root = Path(tempfile.mkdtemp(prefix="run-"))
    day = {"dayofmonth": 2, "dayofweek": 5, "dayofyear": 2, "weekofyear": 53, "year": 2016}
    lines, values = [], []
    for meter in (1, 2):
        rows = [{"precip": 0.01 * h, "temp": 30 + h + meter, "hour": h, **day} for h in range(24)]
        header = FEATURES[:: 1 if meter == 1 else -1]
        name = f"2016/01/02/energy_features_m{meter}.csv"
        write(root / "features" / name, ",".join(header), *(",".join(str(r[c]) for c in header) for r in rows))
        lines += [(name, *(str(r[c]) for c in FEATURES)) for r in rows]
        values += [f'["energy_features_m{meter}.csv", {4000 + h}]' for h in range(24)]
    write(root / "predictions/2016/01/02/predictions.csv", *values, "not a prediction")
    # Files that take no part: another name, an unpadded and an impossible day, a day outside the window.
    for name in ("2016/01/02/tmp_features_m1.csv", "2016/1/2/energy_features_m1.csv", "2016/02/30/energy_features_m1.csv",
                 "2017/01/02/energy_features_m1.csv"):
        write(root / "features" / name, ",".join(FEATURES), "9,9,9,9,9,9,9,9")
    (root / "features/2016/01/03").mkdir()
    got = monitoring.monitor_folders(spark, tables, str(root), "2016-01-01T00:00:00Z", "2016-12-31T00:00:00Z")
    typed = inputs.typed_feature_lines(spark.createDataFrame(lines, ["file_path", *FEATURES]))
    predictions = spark.createDataFrame([(float(4000 + h),) for _ in (1, 2) for h in range(24)] + [(None,)], f"{LABEL} double")
    want = monitoring.window_signals(monitoring.shared_profile(spark, tables), typed, predictions)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert {r.n_production for r in got.collect()} == {48}
    empty = monitoring.monitor_folders(spark, tables, str(root), "2018-01-01T00:00:00Z", "2018-01-02T00:00:00Z")
    assert {(r.signal, r.status) for r in empty.collect()} == {
        (s, "no_data") for s in ("prediction_drift", "data_drift", "data_quality")
    }


def test_damaged_lines_are_quarantined(spark):
    root = Path(tempfile.mkdtemp(prefix="run-"))
    # Made-up exports with a torn line, a line that is too long and a time that cannot be read.
    write(root / "readings_1.csv", "temp,precip,demand,timeStamp,site,meter_id", '30,0.1,4000,"2014-01-01 00:00:00","Hub, N",1', "30,0.1")
    write(root / "readings_2.csv", "meter_id,site,timeStamp,demand,precip,temp", "2,S,#VALUE!,1,,x", "2,S,,1,2,3,")
    got = sorted((tuple(r) for r in import_exports(spark, str(root)).collect()), key=str)
    times = [r[4] and r[4].isoformat() for r in got]
    assert [(r[0], r[1], r[2], r[3], t, *r[5:]) for r, t in zip(got, times)] == [
        ("readings_1.csv", "cell_count", None, None, None, None, None, None),
        ("readings_1.csv", None, 1, "Hub, N", "2014-01-01T00:00:00", 4000.0, 0.1, 30.0),
        ("readings_2.csv", "cell_count", None, None, None, None, None, None),
        ("readings_2.csv", None, 2, "S", None, 1.0, None, None),
    ]

"""Streaming jobs over tables that grow by appended files.

Every job reads its source table as a file stream, writes through a sink
that is exactly-once on restart (Spark's file sink, or ``foreachBatch``
writing a folder per batch id that a replayed batch overwrites), keeps its
checkpoint in the shared folder and bounds its state by event-time
watermarks.  Each job runs with ``availableNow`` - it processes what has
arrived and stops - so the same code serves a scheduled run or, with a
processing-time trigger, an always-on stream.  Jobs return the sink table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch import FEATURES
from loadwatch.operators.capture import KEY, merge_new_rows
from loadwatch.operators.metrics import JS_METRIC, drift_rows, missing_counts, report_rows
from loadwatch.operators.profile import binned_counts
from loadwatch.operators.report import DRIFT_THRESHOLD
from loadwatch.plans import accuracy, inputs
from loadwatch.session import configure
from loadwatch.sources.tables import commit_once, read_table
from loadwatch.streaming.common import partitions_of, run_stream, stream_paths, table_stream, written

LATENESS = "3 days"
"""How late a captured row may arrive and still be counted in its period."""


# --------------------------------------------------------------------------
# Captured inputs: merge batches into one partitioned table
# --------------------------------------------------------------------------


def capture_merge_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge arriving captured-input batches into one table partitioned by
    deployment and day, one row per ``(correlation_id, row_pos)``.  Each
    batch inserts only unseen keys, so replays and reruns add nothing, and reads
    only the partitions that it has rows for."""
    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "upsert_captured_inputs")
    table = read_table(spark, tables_dir, "captured_inputs")

    def merge(batch: DataFrame, batch_id: int) -> None:
        existing = partitions_of(written(spark, out, table.schema), batch, ["deployment", "day"])
        merge_new_rows(batch, existing).write.mode("append").partitionBy("deployment", "day").parquet(out)

    run_stream(table_stream(spark, tables_dir, "captured_inputs").writeStream.foreachBatch(merge), checkpoint)
    return written(spark, out, table.schema).select(*table.columns)


# --------------------------------------------------------------------------
# Captured streams: join, monitors
# --------------------------------------------------------------------------


def _captured_stream(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A captured table as a stream with a watermark, repeats dropped.  Copies
    share their request time, so deduplicating on key and time lets the
    watermark expire the dedup state."""
    return (
        table_stream(spark, tables_dir, name)
        .withWatermark("request_time", LATENESS)
        .dropDuplicates([*KEY, "request_time"])
    )


def stream_capture_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join captured inputs and outputs into monitoring rows as both arrive.

    Both tables are one stream.  The two halves of a pair share their request
    time, so each batch stores its new rows by day and joins the stored rows of
    these days only.  A pair is written when its second half arrives, however
    late that is, and no state is held in memory."""
    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "capture_join")
    on = [*KEY, "request_time"]
    sides = [
        table_stream(spark, tables_dir, f"captured_{side}").withColumn("side", F.lit(side)) for side in ("inputs", "outputs")
    ]
    rows = sides[0].unionByName(sides[1].select(*on, "deployment", "day", "prediction", "side"), allowMissingColumns=True)
    paired = rows.select(*on, "deployment", "day", *FEATURES, "prediction").schema
    schema = rows.schema.add("batch_id", "integer")

    def join(batch: DataFrame, batch_id: int) -> None:
        place = ["day", "side"]
        stored = partitions_of(written(spark, f"{out}/rows", schema), batch, ["day"]).where(F.col("batch_id") < batch_id)
        new = batch.dropDuplicates([*on, "side"]).join(stored, [*on, *place], "left_anti")
        commit_once(
            spark, f"{out}/rows/batch_id={batch_id}", lambda p: new.repartition(*place).write.partitionBy(*place).parquet(p)
        )
        known = partitions_of(written(spark, f"{out}/rows", schema), batch, ["day"]).where(F.col("batch_id") <= batch_id)
        is_new = (F.col("batch_id") == batch_id).alias("is_new")
        found = known.where("side = 'inputs'").select(*on, "deployment", "day", *FEATURES, is_new)
        predicted = known.where("side = 'outputs'").select(*on, "day", "prediction", is_new.alias("new_output"))
        both = found.join(predicted, [*on, "day"]).where("is_new or new_output").select(*paired.names)
        commit_once(spark, f"{out}/pairs/batch_id={batch_id}", lambda p: both.write.parquet(p))

    run_stream(rows.writeStream.foreachBatch(join), checkpoint)
    return written(spark, f"{out}/pairs", paired).select(*paired.names)


def stream_prediction_log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode new prediction-log lines into a table partitioned by day; the
    file sink's log makes every line land exactly once, across restarts."""
    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "prediction_log_ingest")
    decoded = inputs.decoded_lines(table_stream(spark, tables_dir, "prediction_lines"))
    run_stream(decoded.writeStream.format("parquet").option("path", out).partitionBy("day").outputMode("append"), checkpoint)
    return spark.read.parquet(out).select("file_path", "value", "day", "inputfile", "prediction")


def stream_drift_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emit a data-drift report for each UTC day of captured traffic once the
    day closes (three days' allowance for late rows).  The baseline profile is
    a static, broadcast input; per-day bin counts are the streaming state."""
    from loadwatch.plans.monitoring import shared_profile

    configure(spark)
    prof = shared_profile(spark, tables_dir)
    checkpoint, out = stream_paths(spark, tables_dir, "drift_monitor")
    rows = _captured_stream(spark, tables_dir, "captured_inputs").withColumn(
        "period", F.window("request_time", "1 day")
    )
    counts = binned_counts(rows, FEATURES, prof, keys=["period"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        report = report_rows(drift_rows(batch, prof, keys=["period"]), "data_drift", JS_METRIC, DRIFT_THRESHOLD)
        rows = report.select(
            F.to_date(F.col("period.start")).alias("period_start"), "feature", "value", "status", "n_production"
        )
        commit_once(spark, f"{out}/batch_id={batch_id}", lambda p: rows.write.parquet(p))

    run_stream(counts.writeStream.outputMode("append").foreachBatch(emit), checkpoint)
    return spark.read.parquet(out).drop("batch_id")


def stream_quality_monitor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly missing-value rates per deployment, emitted as each hour closes;
    breaches are also written to an alerts table."""
    from loadwatch.plans.monitoring import hourly_quality_rows

    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "quality_monitor")
    rows = _captured_stream(spark, tables_dir, "captured_inputs").withColumn(
        "period", F.window("request_time", "1 hour")
    )
    counts = missing_counts(rows, FEATURES, keys=["deployment", "period"])

    def emit(batch: DataFrame, batch_id: int) -> None:
        hourly = hourly_quality_rows(batch.withColumn("period_start", F.col("period.start")))
        report_path, alerts_path = f"{out}/report/batch_id={batch_id}", f"{out}/alerts/batch_id={batch_id}"
        commit_once(spark, report_path, lambda p: hourly.write.parquet(p))
        alerts = spark.read.parquet(report_path).where(F.col("status") == "breach")
        commit_once(spark, alerts_path, lambda p: alerts.write.parquet(p))

    run_stream(counts.writeStream.outputMode("append").foreachBatch(emit), checkpoint)
    return spark.read.parquet(f"{out}/report").drop("batch_id")


def stream_current_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current reading per meter and hour while readings and corrections
    arrive.  Each batch adds its own latest readings, committed once, and the
    latest of all batches is taken on reading, so no batch rereads or rewrites
    the table; readings without a time or a demand go to a quarantine table."""
    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "current_readings")

    def add(batch: DataFrame, batch_id: int) -> None:
        timed = accuracy.timed_readings(batch)
        good = accuracy.latest_readings(timed.where("error is null"))
        bad = timed.where("error is not null").drop("timestamp")
        commit_once(spark, f"{out}/readings/batch_id={batch_id}", lambda p: good.write.parquet(p))
        commit_once(spark, f"{out}/quarantine/batch_id={batch_id}", lambda p: bad.write.parquet(p))

    run_stream(table_stream(spark, tables_dir, "later_readings").writeStream.foreachBatch(add), checkpoint)
    return accuracy.latest_readings(spark.read.parquet(f"{out}/readings"))

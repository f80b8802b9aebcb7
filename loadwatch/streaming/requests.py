"""Scoring requests as a stream whose results are revised when an earlier
delivery of a request arrives late.

A request can be delivered several times; its earliest delivery stands.  A
ledger, dealt to buckets by a hash of the request id, holds the deliveries that
stood when they arrived.  A batch looks its ids up in its own buckets, passes on
only new ids and earlier deliveries, and notes which delivery each one replaces.
Captured rows are never rewritten: readers leave out those of replaced deliveries.

Every table of a batch is committed once, and a batch reads only what earlier
batches wrote, so a replayed batch gives the same tables again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch import CALENDAR, LABEL, WEATHER
from loadwatch.functions.times import utc_date
from loadwatch.operators.capture import INPUT_COLUMNS, KEY, capture_inference
from loadwatch.operators.forest import REFERENCE_FOREST, Forest, ForestParams, score
from loadwatch.operators.profile import binned_counts, sum_counts
from loadwatch.operators.report import REPORT_COLUMNS
from loadwatch.plans import inputs
from loadwatch.plans.monitoring import PROFILED, group_signals, shared_profile
from loadwatch.plans.training import demand_model
from loadwatch.session import configure
from loadwatch.sources.tables import commit_once
from loadwatch.streaming.common import partitions_of, run_stream, stream_paths, table_stream, written

BUCKETS = 64

DELIVERY = ("correlation_id", "deployment", "request_time", "error")

_DELIVERIES = "correlation_id string, deployment string, request_time timestamp, error string"
_LEDGER = f"{_DELIVERIES}, replaced_deployment string, replaced_time timestamp, batch_id int, bucket int"
_PLACE = "deployment string, day date, batch_id int"
_INPUTS = (
    "correlation_id string, row_pos int, row_index string, request_time timestamp, "
    + ", ".join([f"{f} double" for f in WEATHER] + [f"{f} int" for f in CALENDAR])
    + f", {_PLACE}"
)
_OUTPUTS = f"correlation_id string, row_pos int, request_time timestamp, prediction double, {_PLACE}"
_GROUP = ["deployment", "period_start"]
_COUNTS = (
    "deployment string, period_start date, feature string, n_rows bigint, n_missing bigint, n bigint, "
    "counts array<bigint>, batch_id int"
)


class RequestLog:
    """The tables that a request stream keeps below ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self, name: str, schema: str) -> DataFrame:
        return written(self.spark, f"{self.path}/{name}", schema)

    def commit(self, rows: DataFrame, name: str, batch_id: int, *partition_by: str) -> None:
        commit_once(
            self.spark,
            f"{self.path}/{name}/batch_id={batch_id}",
            lambda staging: rows.write.partitionBy(*partition_by).parquet(staging),
        )

    def take(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The deliveries of the batch that stand from now on, decoded, with the
        deployment and time of the delivery that each replaces, if any.  They
        are cached, entered in the ledger and, with an error, in quarantine."""
        bucket = F.pmod(F.xxhash64("correlation_id"), F.lit(BUCKETS)).cast("int")
        arrived = inputs.standing_deliveries(batch).withColumn("bucket", bucket).persist()
        ledger = partitions_of(self.read("ledger", _LEDGER).where(F.col("batch_id") < batch_id), arrived, ["bucket"])
        known = (
            ledger.join(arrived.select("correlation_id"), "correlation_id", "left_semi")
            .groupBy("correlation_id")
            .agg(F.min("request_time").alias("replaced_time"), F.min_by("deployment", "request_time").alias("replaced_deployment"))
        )
        standing = arrived.join(known, "correlation_id", "left").where(
            F.col("replaced_time").isNull() | (F.col("request_time") < F.col("replaced_time"))
        )
        taken = inputs.labelled_requests(standing).persist()
        self.commit(taken.select(*DELIVERY, "replaced_deployment", "replaced_time", "bucket"), "ledger", batch_id, "bucket")
        self.commit(taken.where("error is not null").select(*DELIVERY), "quarantine", batch_id)
        arrived.unpersist()
        return taken

    def standing(self, rows: DataFrame) -> DataFrame:
        """Rows of requests without those of deliveries that were replaced."""
        replaced = self.read("ledger", _LEDGER).where("replaced_time is not null")
        return rows.join(
            replaced.select("correlation_id", F.col("replaced_time").alias("request_time")), ["correlation_id", "request_time"], "left_anti"
        )

    def quarantined(self) -> DataFrame:
        return self.standing(self.read("quarantine", f"{_DELIVERIES}, batch_id int")).select(*DELIVERY)

    def capture(self, taken: DataFrame, model: Forest, batch_id: int) -> None:
        """Score the rows of valid requests and log inputs and outputs by
        deployment and day."""
        rows = inputs.exploded_rows(taken).withColumn("day", utc_date(F.col("request_time")))
        places = [f"{self.path}/{side}/batch_id={batch_id}" for side in ("inputs", "outputs")]
        capture_inference(score(model, rows), *places)

    def captured(self) -> DataFrame:
        """Every logged row with its prediction and ``batch_id``; rows of
        replaced deliveries are still among them."""
        on = [*KEY, "request_time", "deployment", "day", "batch_id"]
        return self.read("inputs", _INPUTS).join(self.read("outputs", _OUTPUTS), on, "left")


def stream_validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine invalid requests as they arrive, once per request id."""
    configure(spark)
    checkpoint, out = stream_paths(spark, tables_dir, "request_quarantine")
    log = RequestLog(spark, out)
    requests = table_stream(spark, tables_dir, "scoring_requests")
    run_stream(requests.writeStream.foreachBatch(lambda batch, n: log.take(batch, n).unpersist()), checkpoint)
    return log.quarantined()


def stream_score_requests(spark: SparkSession, tables_dir: str, params: ForestParams = REFERENCE_FOREST) -> DataFrame:
    """Score requests as they arrive and capture model inputs and outputs,
    partitioned by deployment and day.  The model is loaded once; invalid
    requests go to a quarantine table."""
    configure(spark)
    model = demand_model(spark, tables_dir, params)
    checkpoint, out = stream_paths(spark, tables_dir, "request_scoring")
    log = RequestLog(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        taken = log.take(batch, batch_id)
        log.capture(taken, model, batch_id)
        taken.unpersist()

    run_stream(table_stream(spark, tables_dir, "scoring_requests").writeStream.foreachBatch(handle), checkpoint)
    return log.standing(log.captured()).select(*INPUT_COLUMNS, "prediction")


def stream_serve_and_monitor(spark: SparkSession, tables_dir: str, params: ForestParams = REFERENCE_FOREST) -> DataFrame:
    """One always-on application: validate, score and capture requests as they
    arrive, and keep the monitor report of each deployment and day current.

    Each batch adds the bin counts of its rows to those of their days and takes
    off the counts of the rows that it replaces.  So a late request revises the
    report of its day from a few stored counts, and only the replaced rows are
    read again.  Returns the data drift and data quality of every deployment and
    day; their prediction drift is in the same table of reports."""
    configure(spark)
    model = demand_model(spark, tables_dir, params)
    profile = shared_profile(spark, tables_dir)
    checkpoint, out = stream_paths(spark, tables_dir, "serve_and_monitor")
    log = RequestLog(spark, out)

    def counted(rows: DataFrame) -> DataFrame:
        days = rows.withColumnsRenamed({"day": "period_start", "prediction": LABEL})
        return binned_counts(days, PROFILED, profile, keys=_GROUP)

    def handle(batch: DataFrame, batch_id: int) -> None:
        taken = log.take(batch, batch_id)
        log.capture(taken, model, batch_id)
        replaced = taken.where("replaced_time is not null").select(
            "correlation_id",
            F.col("replaced_time").alias("request_time"),
            F.col("replaced_deployment").alias("deployment"),
            utc_date(F.col("replaced_time")).alias("day"),
        )
        captured = log.captured()
        earlier = partitions_of(captured.where(F.col("batch_id") < batch_id), replaced, ["deployment", "day"])
        gone = counted(earlier.join(replaced, replaced.columns, "left_semi"))
        numbers = ("n_rows", "n_missing", "n")
        less = gone.withColumns({c: -F.col(c) for c in numbers} | {"counts": F.transform("counts", lambda x: -x)})
        log.commit(counted(captured.where(F.col("batch_id") == batch_id)).unionByName(less), "counts", batch_id)
        taken.unpersist()

        counts = log.read("counts", _COUNTS).where(F.col("batch_id") <= batch_id)
        touched = counts.where(F.col("batch_id") == batch_id).select(*_GROUP).distinct()
        current = sum_counts(counts.join(touched, _GROUP, "left_semi"), _GROUP)
        log.commit(group_signals(profile, current, _GROUP), "reports", batch_id)

    run_stream(table_stream(spark, tables_dir, "scoring_requests").writeStream.foreachBatch(handle), checkpoint)
    schema = "deployment string, period_start date, signal string, feature string, metric string, value double, threshold double, "
    reports = log.read("reports", schema + "status string, n_baseline bigint, n_production bigint, batch_id int")
    # A day's latest report stands; one without rows is of a day that lost them all.
    latest = reports.withColumns(
        {
            "latest": F.max("batch_id").over(Window.partitionBy(*_GROUP)),
            "rows": F.max(F.when(F.col("signal") == "data_quality", F.col("n_production"))).over(
                Window.partitionBy(*_GROUP, "batch_id")
            ),
        }
    ).where("batch_id = latest and rows > 0 and signal <> 'prediction_drift'")
    return latest.select(*_GROUP, *REPORT_COLUMNS)

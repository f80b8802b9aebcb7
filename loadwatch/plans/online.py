"""Online traffic jobs: request validation and decoding, scoring of request
tables and daily feature files, captured-traffic joins and summaries."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch import CALENDAR, FEATURES, LABEL
from loadwatch.functions.paths import file_name
from loadwatch.functions.times import calendar_columns, parse_index_time, utc_date
from loadwatch.functions.values import is_missing
from loadwatch.operators.capture import correlate, orphans
from loadwatch.operators.forest import REFERENCE_FOREST, score
from loadwatch.plans import inputs
from loadwatch.plans.training import demand_model
from loadwatch.session import LOG, configure, input_tag, work_path
from loadwatch.sources.files import write_prediction_logs
from loadwatch.sources.tables import read_table, write_snapshot

# --------------------------------------------------------------------------
# Requests
# --------------------------------------------------------------------------


def validate_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivery with its row count and the first reason it cannot be scored."""
    configure(spark)
    labelled = inputs.labelled_requests(inputs.requests(spark, tables_dir))
    return labelled.select("correlation_id", "request_time", "deployment", F.col("n_rows").cast("int"), "error")


def explode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed model-input rows of every valid request, bound by column name."""
    configure(spark)
    return inputs.request_rows(spark, tables_dir)


def request_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily deliveries, requests and rows by deployment and error kind."""
    configure(spark)
    labelled = inputs.labelled_requests(inputs.requests(spark, tables_dir)).select(
        "deployment",
        utc_date(F.col("request_time")).alias("day"),
        F.coalesce(F.col("error"), F.lit("ok")).alias("error"),
        "correlation_id",
        "request_time",
        "body",
        "n_rows",
    )
    keys = ["deployment", "day", "error"]
    per_id = labelled.groupBy(*keys, "correlation_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.min(F.struct("request_time", "n_rows")).getField("n_rows").alias("rows"),
    )
    return per_id.groupBy(*keys).agg(
        F.sum("n").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_requests"),
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("n_rows"),
    )


def approx_distinct_requests_per_day(spark: SparkSession, tables_dir: str, log2_size: int = 14) -> DataFrame:
    """Deliveries and an estimate of distinct request ids per deployment and day.

    One mergeable sketch per group, so no ids are shuffled; it is exact for
    small groups."""
    configure(spark)
    req = read_table(spark, tables_dir, "scoring_requests").select(
        "deployment", utc_date(F.col("request_time")).alias("day"), "correlation_id"
    )
    keys = ["deployment", "day"]
    return req.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.hll_sketch_estimate(F.hll_sketch_agg("correlation_id", log2_size)).alias("approx_requests"),
    )


def score_online_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Answer every request with its predictions in row order, as the online
    endpoint does, over a whole table: invalid requests are quarantined with
    their error, and one bad request never fails the job."""
    configure(spark)
    model = demand_model(spark, tables_dir, REFERENCE_FOREST)
    standing = inputs.labelled_requests(inputs.standing_deliveries(read_table(spark, tables_dir, "scoring_requests")))
    rows = inputs.exploded_rows(standing)
    scored = score(model, rows).select("correlation_id", "row_pos", "prediction")
    # A request holds at most a few hundred rows, so regrouping them is bounded.
    answers = scored.groupBy("correlation_id").agg(
        F.array_sort(F.collect_list(F.struct("row_pos", "prediction"))).alias("pairs")
    )
    out = standing.select("correlation_id", "error").join(answers, ["correlation_id"], "left")
    predictions = F.when(
        F.col("error").isNull(),
        F.coalesce(F.transform("pairs", lambda p: p.getField("prediction")), F.array().cast("array<double>")),
    )
    return out.select("correlation_id", "error", predictions.alias("predictions"))


# --------------------------------------------------------------------------
# Batch scoring of daily feature files
# --------------------------------------------------------------------------


def scored_feature_lines(model, typed: DataFrame) -> DataFrame:
    kept = typed.where(F.col("usable")).select("file_path", "day", *FEATURES)
    return score(model, kept).select("file_path", "day", *FEATURES, "prediction", "error")


def batch_score_daily_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every usable daily feature line and write the daily prediction
    logs (one per day folder, one line per scored row).  Bad rows get a
    NULL prediction and an error, never a failed job."""
    configure(spark)
    model = demand_model(spark, tables_dir, REFERENCE_FOREST)
    scored = scored_feature_lines(model, inputs.feature_lines(spark, tables_dir))
    run = work_path(spark, "scoring", input_tag(tables_dir), f"batch_{uuid.uuid4().hex}")
    result = spark.read.parquet(write_snapshot(scored, f"{run}/scored"))
    logs = result.select("day", file_name(F.col("file_path")).alias("inputfile"), "prediction")
    written = write_prediction_logs(logs, f"{run}/predictions")
    LOG.info("batch scoring wrote %d daily logs", len(written))
    return result


def rescore_captured_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shadow comparison of the newly trained model with what the live
    service returned, per deployment and day."""
    configure(spark)
    model = demand_model(spark, tables_dir, REFERENCE_FOREST)
    pairs = correlate(inputs.captured_inputs(spark, tables_dir), inputs.captured_outputs(spark, tables_dir))
    ok = F.col("prediction").isNotNull()
    for f in FEATURES:
        ok = ok & F.col(f).isNotNull()
    logged = pairs.where(ok).withColumnRenamed("prediction", "logged")
    new = score(model, logged)
    return new.groupBy("deployment", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col("prediction") - F.col("logged"))).alias("mean_abs_diff"),
        F.avg("prediction").alias("mean_new"),
        F.avg("logged").alias("mean_logged"),
    )


def score_and_monitor_window(
    spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END
) -> DataFrame:
    """One application: score the window's feature files, write their
    prediction logs and report prediction drift of the new predictions with
    the data drift and quality of the window."""
    from loadwatch.plans.monitoring import shared_profile, window_signals

    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    model = demand_model(spark, tables_dir, REFERENCE_FOREST)
    prof = shared_profile(spark, tables_dir)
    typed = inputs.feature_lines(spark, tables_dir)
    window = typed.where(F.col("usable") & F.col("day").between(F.lit(lo), F.lit(hi)))
    run = work_path(spark, "scoring", input_tag(tables_dir), f"window_{lo}_{hi}_{uuid.uuid4().hex}")
    scored = spark.read.parquet(write_snapshot(scored_feature_lines(model, window), f"{run}/scored"))
    write_prediction_logs(
        scored.select("day", file_name(F.col("file_path")).alias("inputfile"), "prediction"), f"{run}/predictions"
    )
    features = scored.select(F.col("day").cast("timestamp_ntz").alias("timestamp"), *FEATURES)
    predictions = scored.where(F.col("prediction").isNotNull()).select(F.col("prediction").alias(LABEL))
    return spark.read.parquet(write_snapshot(window_signals(prof, features, predictions).coalesce(1), f"{run}/report"))


# --------------------------------------------------------------------------
# Captured traffic
# --------------------------------------------------------------------------


def correlate_inputs_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each captured input with its logged prediction (NULL when the call failed)."""
    configure(spark)
    return correlate(inputs.captured_inputs(spark, tables_dir), inputs.captured_outputs(spark, tables_dir))


def orphan_captured_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request rows logged on only one side, input or output."""
    configure(spark)
    return orphans(inputs.captured_inputs(spark, tables_dir), inputs.captured_outputs(spark, tables_dir))


def calendar_mismatch_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Captured rows whose caller-supplied calendar features disagree with the
    hour in their index label; ``bad_columns`` lists them in model order."""
    configure(spark)
    rows = inputs.captured_inputs(spark, tables_dir)
    ts = parse_index_time(F.col("row_index"))
    derived = calendar_columns(ts)
    flags = [
        F.when(ts.isNull() | ~F.col(c).eqNullSafe(derived[c]), F.lit(c)) for c in CALENDAR
    ]
    bad = F.filter(F.array(*flags), lambda x: x.isNotNull())
    out = rows.select("correlation_id", "row_pos", "row_index", bad.alias("bad_columns"))
    return out.where(F.size("bad_columns") > 0)


def upsert_captured_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge captured input batches into one table partitioned by deployment
    and day, one row per request row, safe to rerun or replay.  The batches
    arrive through :func:`loadwatch.streaming.jobs.capture_merge_stream`."""
    from loadwatch.streaming.jobs import capture_merge_stream

    configure(spark)
    return capture_merge_stream(spark, tables_dir)


def approx_daily_prediction_median(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate daily median and 95th percentile of online predictions per
    deployment, from mergeable quantile sketches (one per group)."""
    configure(spark)
    outs = inputs.captured_outputs(spark, tables_dir).where(~is_missing(F.col("prediction")))
    q = F.percentile_approx("prediction", [0.5, 0.95], accuracy)
    return outs.groupBy("deployment", "day").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "deployment", "day", "n", F.get("q", 0).alias("p50"), F.get("q", 1).alias("p95")
    )


def approx_baseline_quantiles(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate percentiles of demand and each feature over the whole
    baseline, every column from one pass of quantile sketches."""
    configure(spark)
    ps = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]
    base = inputs.baseline(spark, tables_dir)
    cols = [LABEL, *FEATURES]
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        v = F.when(~is_missing(x), x)
        aggs += [F.percentile_approx(v, ps, accuracy).alias(f"{c}__q"), F.count(v).alias(f"{c}__n")]
    wide = base.agg(*aggs)
    entries = [
        F.struct(
            F.lit(c).alias("feature"),
            F.lit(p).alias("p"),
            F.get(F.col(f"{c}__q"), i).alias("quantile"),
            F.col(f"{c}__n").alias("n"),
        )
        for c in cols
        for i, p in enumerate(ps)
    ]
    return wide.select(F.inline(F.array(*entries)))


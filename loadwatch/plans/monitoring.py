"""Monitoring jobs: prediction drift, data drift and data quality against the
training baseline, for one window, per period, per site and per deployment.

Every job follows the same plan: reduce the baseline once to a profile (a
handful of rows), count production values into that profile's bins per
group in one aggregation, then compute the metrics on the small count
tables.  No job launches work per column, per day or per run, and no data
row reaches the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch import FEATURES, LABEL
from loadwatch.functions.paths import FEATURE_FILE_PREFIX, is_prediction_file
from loadwatch.functions.times import parse_iso_instant, utc_date
from loadwatch.operators.metrics import (
    CHI2_METRIC,
    JS_METRIC,
    NULL_RATE_METRIC,
    OOB_METRIC,
    categorical_rows,
    category_counts,
    drift_rows,
    missing_counts,
    null_rate_rows,
    report_rows,
)
from loadwatch.operators.profile import BINS, PROFILE_COLUMNS, binned_counts, for_every, materialize, profile, sum_counts
from loadwatch.operators.report import (
    CHI2_THRESHOLD,
    DRIFT_THRESHOLD,
    NULL_RATE_THRESHOLD,
    OOB_THRESHOLD,
    report,
)
from loadwatch.operators.windows import trailing_window
from loadwatch.plans import inputs
from loadwatch.plans.preparation import write_features, write_predictions
from loadwatch.session import configure, input_tag, work_path
from loadwatch.sources.files import read_feature_files, read_prediction_logs
from loadwatch.sources.tables import fingerprint, read_table, stored, write_snapshot

PROFILED = (LABEL, *FEATURES)
"""Columns of the baseline profile: the label and the eight model inputs."""


# --------------------------------------------------------------------------
# Baseline profile
# --------------------------------------------------------------------------


def stored_profile(spark: SparkSession, baseline: DataFrame, name: str, columns, keys=()) -> DataFrame:
    """The profile of ``baseline``, computed once per version of its input
    files and stored in the shared folder; every later job and signal reads
    the stored rows instead of rescanning the history."""
    version = fingerprint(baseline, name, *columns, *keys)
    path = work_path(spark, "profiles", f"{name}_{version}")
    return stored(spark, path, lambda: profile(baseline, columns, keys))


def shared_profile(spark: SparkSession, tables_dir: str, columns=PROFILED) -> DataFrame:
    """The profile of the whole parsed history, shared by every signal."""
    return stored_profile(spark, inputs.baseline(spark, tables_dir), "history", columns)


def baseline_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per column of the baseline (demand and the eight features): rows,
    missing values, finite bounds and ten bin counts."""
    configure(spark)
    return shared_profile(spark, tables_dir).select(*PROFILE_COLUMNS)


# --------------------------------------------------------------------------
# One window of the batch monitor
# --------------------------------------------------------------------------


def _drift_report(counts, prof, signal, keys=(), bound_keys=(), names=None, how="left"):
    rows = drift_rows(counts, prof, keys, bound_keys, names, how)
    return report_rows(rows, signal, JS_METRIC, DRIFT_THRESHOLD)


def _quality_report(counts, prof, keys=(), bound_keys=(), threshold=NULL_RATE_THRESHOLD, how="left"):
    """Null-value rates of long missing counts; ``n_baseline`` is the row
    count of the matching baseline group, read from its profile."""
    base = prof.select(*bound_keys, "feature", F.col("n_rows").alias("_n_base"))
    on = [*bound_keys, "feature"]
    joined = counts.join(F.broadcast(base) if not bound_keys else base, on, how if bound_keys else "left")
    rows = null_rate_rows(joined, keys, n_baseline=F.coalesce(F.col("_n_base"), F.lit(0)))
    return report_rows(rows, "data_quality", NULL_RATE_METRIC, threshold)


def window_signals(prof: DataFrame, features: DataFrame, predictions: DataFrame) -> DataFrame:
    """The 17 report rows of one window: prediction drift of the label, data
    drift and data quality of the eight features."""
    pred_counts = binned_counts(predictions, [LABEL], prof)
    feat_counts = binned_counts(features, FEATURES, prof)
    return report(
        _drift_report(pred_counts, prof, "prediction_drift")
        .unionByName(_drift_report(feat_counts, prof, "data_drift"))
        .unionByName(_quality_report(feat_counts, prof))
    )


def group_signals(prof: DataFrame, counts: DataFrame, keys) -> DataFrame:
    """The same 17 rows for each group of ``keys``, from binned counts of the
    label and the features."""
    drift = _drift_report(counts, prof, "data_drift", keys=keys)
    signal = F.when(F.col("feature") == LABEL, F.lit("prediction_drift")).otherwise(F.col("signal"))
    quality = _quality_report(counts.where(F.col("feature") != LABEL), prof, keys=keys)
    return report(drift.withColumn("signal", signal).unionByName(quality), keys)


def prediction_drift(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """Production predictions of the window against the training label."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    prof = shared_profile(spark, tables_dir)
    preds = inputs.prepared_predictions(inputs.prediction_lines(spark, tables_dir), lo, hi)
    return report(_drift_report(binned_counts(preds, [LABEL], prof), prof, "prediction_drift"))


def feature_drift(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """Each model input of the window against its training distribution."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    prof = shared_profile(spark, tables_dir)
    feats = inputs.prepared_features(inputs.feature_lines(spark, tables_dir), lo, hi)
    return report(_drift_report(binned_counts(feats, FEATURES, prof), prof, "data_drift"))


def data_quality(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """Share of missing values of each model input in the window."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    prof = shared_profile(spark, tables_dir)
    feats = inputs.prepared_features(inputs.feature_lines(spark, tables_dir), lo, hi)
    return report(_quality_report(missing_counts(feats, FEATURES), prof))


def batch_drift_monitor(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """The daily batch monitor: three signals over one shared baseline profile,
    written as the run's report table."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    prof = shared_profile(spark, tables_dir)
    feats = inputs.prepared_features(inputs.feature_lines(spark, tables_dir), lo, hi)
    preds = inputs.prepared_predictions(inputs.prediction_lines(spark, tables_dir), lo, hi)
    path = work_path(spark, "reports", input_tag(tables_dir), f"batch_monitor_{lo}_{hi}")
    return spark.read.parquet(write_snapshot(window_signals(prof, feats, preds).coalesce(1), path))


def monitor_folders(spark: SparkSession, tables_dir: str, root: str, start: str, end: str) -> DataFrame:
    """The daily batch monitor as deployed, on dated folders of files instead of
    tables: ``<root>/features/yyyy/MM/dd/energy_features_*.csv`` and
    ``<root>/predictions/yyyy/MM/dd/predictions.csv``, against the history in
    ``tables_dir``.

    Only the folders of the window's days are listed; days without files are
    skipped.  The prepared tables and the report are written."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    features = read_feature_files(spark, f"{root}/features", lo, hi, file_glob=f"{FEATURE_FILE_PREFIX}*.csv")
    logs = read_prediction_logs(spark, f"{root}/predictions", lo, hi)
    out = work_path(spark, "prepared", input_tag(root))
    feats = write_features(inputs.typed_feature_lines(features), lo, hi, f"{out}/features_{lo}_{hi}")
    preds = write_predictions(inputs.decoded_lines(logs), lo, hi, f"{out}/predictions_{lo}_{hi}")
    signals = window_signals(shared_profile(spark, tables_dir), spark.read.parquet(feats), spark.read.parquet(preds))
    path = work_path(spark, "reports", input_tag(root), f"batch_monitor_{lo}_{hi}")
    return spark.read.parquet(write_snapshot(signals.coalesce(1), path))


def categorical_calendar_drift(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """``hour`` and ``dayofweek`` as categories: chi-squared drift test and
    out-of-bounds rate of the window."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    cols = ["hour", "dayofweek"]
    history = inputs.baseline(spark, tables_dir)
    version = fingerprint(history, "history_categories", *cols)
    base = stored(spark, work_path(spark, "profiles", f"history_categories_{version}"), lambda: category_counts(history, cols))
    feats = inputs.prepared_features(inputs.feature_lines(spark, tables_dir), lo, hi)
    rows = categorical_rows(base, category_counts(feats, cols), cols)
    chi = report_rows(rows.withColumn("value", F.col("p_value")), "data_drift", CHI2_METRIC, CHI2_THRESHOLD, lower_is_breach=True)
    oob = report_rows(rows.withColumn("value", F.col("oob_rate")), "data_quality", OOB_METRIC, OOB_THRESHOLD)
    return report(chi.unionByName(oob))


def prediction_drift_vs_validation(spark: SparkSession, tables_dir: str, start: str = inputs.WINDOW_START, end: str = inputs.WINDOW_END) -> DataFrame:
    """Prediction drift against the validation part of history (2015 on)."""
    configure(spark)
    lo, hi = inputs.window_dates(start, end)
    validation = inputs.baseline(spark, tables_dir).where(F.col("timestamp") >= inputs.cutoff())
    prof = stored_profile(spark, validation, f"validation_from_{inputs.TRAINING_CUTOFF[:10]}", [LABEL])
    preds = inputs.prepared_predictions(inputs.prediction_lines(spark, tables_dir), lo, hi)
    return report(_drift_report(binned_counts(preds, [LABEL], prof), prof, "prediction_drift"))


# --------------------------------------------------------------------------
# Many windows in one job
# --------------------------------------------------------------------------


def drift_by_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature drift per site: all usable feature lines of each site's meters
    against that site's own history (bins from the site's baseline)."""
    configure(spark)
    base = inputs.baseline(spark, tables_dir)
    prof = stored_profile(spark, base, "history_by_site", FEATURES, ["site"])
    # Written first, so that its size is known and the join sends it, not the many feature lines, to every task.
    sites = materialize(read_table(spark, tables_dir, "meter_readings").select("meter_id", "site").distinct())
    lines = inputs.feature_lines(spark, tables_dir).where(F.col("usable") & F.col("meter_id").isNotNull())
    prod = lines.join(sites, ["meter_id"], "inner")
    counts = binned_counts(prod, FEATURES, prof, keys=["site"], bound_keys=["site"])
    rows = _drift_report(counts, prof, "data_drift", keys=["site"], bound_keys=["site"])
    return rows.select("site", "feature", "value", "status", "n_baseline", "n_production")


def drift_by_meter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feature drift per meter: all usable feature lines of a meter (the
    meter named in the file name) against that meter's own history, with
    bins from the meter's baseline.  Meters without history report
    ``no_data``."""
    configure(spark)
    base = inputs.baseline(spark, tables_dir)
    prof = stored_profile(spark, base, "history_by_meter", FEATURES, ["meter_id"])
    lines = inputs.feature_lines(spark, tables_dir).where(F.col("usable") & F.col("meter_id").isNotNull())
    counts = binned_counts(lines, FEATURES, prof, keys=["meter_id"], bound_keys=["meter_id"])
    rows = _drift_report(counts, prof, "data_drift", keys=["meter_id"], bound_keys=["meter_id"])
    return rows.select("meter_id", "feature", "value", "status", "n_baseline", "n_production")


def monitor_by_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data drift of every production week (Monday to Sunday) in one job."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    lines = inputs.feature_lines(spark, tables_dir).where(F.col("usable"))
    weekly = lines.withColumn("period_start", F.to_date(F.date_trunc("week", F.col("day"))))
    counts = binned_counts(weekly, FEATURES, prof, keys=["period_start"])
    return report(_drift_report(counts, prof, "data_drift", keys=["period_start"]), ["period_start"])


def scheduled_runs(spark: SparkSession, tables_dir: str, monitor: str) -> DataFrame:
    """Runs of one monitor with their window bounds cut to UTC dates; a bound
    that does not parse leaves the run without dates."""
    runs = read_table(spark, tables_dir, "monitor_windows").where(F.col("monitor") == monitor)
    return runs.select(
        "run_id",
        utc_date(parse_iso_instant(F.col("window_start"))).alias("start_date"),
        utc_date(parse_iso_instant(F.col("window_end"))).alias("end_date"),
    )


def _every_feature(groups: DataFrame, key: str, columns) -> DataFrame:
    """One row per group and column (no join: the columns are a literal list)."""
    return groups.select(key, F.explode(F.array(*[F.lit(c) for c in columns])).alias("feature"))


def _zero_filled(counts: DataFrame) -> DataFrame:
    """NULL counts of groups without production rows become zeros."""
    zeros = F.array(*[F.lit(0).cast("bigint")] * (BINS + 2))
    return counts.withColumns(
        {
            "n_rows": F.coalesce(F.col("n_rows"), F.lit(0)),
            "n_missing": F.coalesce(F.col("n_missing"), F.lit(0)),
            "n": F.coalesce(F.col("n"), F.lit(0)),
            "counts": F.coalesce(F.col("counts"), zeros),
        }
    )


def backfill_scheduled_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch monitor for every scheduled batch run, in one job.

    Production is counted once per day (each day folder read once); a run's
    counts are the sum of its days' counts, since bin counts add up."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    runs = scheduled_runs(spark, tables_dir, "batch").where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    )
    lines = inputs.feature_lines(spark, tables_dir).where(F.col("usable"))
    feat_daily = binned_counts(lines, FEATURES, prof, keys=["day"])
    preds = inputs.prediction_lines(spark, tables_dir).where(
        F.col("day").isNotNull() & is_prediction_file(F.col("file_path"))
    ).withColumnRenamed("prediction", LABEL)
    pred_daily = binned_counts(preds, [LABEL], prof, keys=["day"])

    run_days = runs.where(F.col("start_date") <= F.col("end_date")).select(
        "run_id", F.explode(F.sequence("start_date", "end_date")).alias("day")
    )
    per_run = runs.select("run_id")

    def by_run(daily, columns):
        summed = sum_counts(run_days.join(daily, ["day"], "inner"), ["run_id"])
        return _zero_filled(_every_feature(per_run, "run_id", columns).join(summed, ["run_id", "feature"], "left"))

    feat_runs = by_run(feat_daily, FEATURES)
    pred_runs = by_run(pred_daily, [LABEL])
    out = (
        _drift_report(pred_runs, prof, "prediction_drift", keys=["run_id"])
        .unionByName(_drift_report(feat_runs, prof, "data_drift", keys=["run_id"]))
        .unionByName(_quality_report(feat_runs, prof, keys=["run_id"]))
    )
    return report(out, ["run_id"])


# --------------------------------------------------------------------------
# Captured online traffic
# --------------------------------------------------------------------------


def captured_prediction_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each deployment's logged online predictions against the training label."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    outs = inputs.captured_outputs(spark, tables_dir).withColumnRenamed("prediction", LABEL)
    counts = binned_counts(outs, [LABEL], prof, keys=["deployment"])
    return report(_drift_report(counts, prof, "prediction_drift", keys=["deployment"]), ["deployment"])


def captured_data_quality(spark: SparkSession, tables_dir: str, threshold: float = 0.03) -> DataFrame:
    """Missing-value rate of each input in each deployment's captured traffic."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    counts = missing_counts(inputs.captured_inputs(spark, tables_dir), FEATURES, keys=["deployment"])
    return report(_quality_report(counts, prof, keys=["deployment"], threshold=threshold), ["deployment"])


def drift_by_deployment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data drift of each deployment's captured inputs against training."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    counts = binned_counts(inputs.captured_inputs(spark, tables_dir), FEATURES, prof, keys=["deployment"])
    return report(_drift_report(counts, prof, "data_drift", keys=["deployment"]), ["deployment"])


def monitor_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily data drift of each deployment's captured inputs, all days in one job."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    daily = inputs.captured_inputs(spark, tables_dir).withColumn("period_start", utc_date(F.col("request_time")))
    keys = ["deployment", "period_start"]
    counts = binned_counts(daily, FEATURES, prof, keys=keys)
    return report(_drift_report(counts, prof, "data_drift", keys=keys), keys)


def trailing_30_day_drift(spark: SparkSession, tables_dir: str, end: str = "2017-01-01", days: int = 30) -> DataFrame:
    """Data drift of the trailing period ``[end - days, end)`` of captured
    traffic, both deployments together."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    recent = trailing_window(inputs.captured_inputs(spark, tables_dir), "request_time", end, days)
    counts = binned_counts(recent, FEATURES, prof)
    return report(_drift_report(counts, prof, "data_drift"))


def sliding_30_day_drift(
    spark: SparkSession, tables_dir: str, first_end: str = "2016-01-02", last_end: str = "2017-01-01", days: int = 30
) -> DataFrame:
    """Data drift over a window of ``days`` days sliding by one day: for each
    ``window_end`` the rows with ``window_end - days <= request_time < window_end``.

    Rows are counted once per day; each day's counts then feed the ``days``
    windows that contain it, so the data is read once however many windows."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    daily = binned_counts(
        inputs.captured_inputs(spark, tables_dir).withColumn("day", utc_date(F.col("request_time"))),
        FEATURES, prof, keys=["day"],
    )
    ends = F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", days))).alias("window_end")
    fanned = daily.select("*", ends).where(
        F.col("window_end").between(F.lit(first_end).cast("date"), F.lit(last_end).cast("date"))
    )
    counts = sum_counts(fanned, ["window_end"])
    rows = _drift_report(counts, prof, "data_drift", keys=["window_end"])
    return rows.select("window_end", "feature", "value", "status", "n_production")


def online_traffic_monitor(
    spark: SparkSession,
    tables_dir: str,
    baseline_period: tuple[str, str] = ("2016-01-01", "2016-02-01"),
    production_period: tuple[str, str] = ("2016-12-01", "2017-01-01"),
) -> DataFrame:
    """Each deployment's captured traffic of one period against an earlier
    period of the same deployment: prediction drift, data drift and data
    quality, written as a report table.  Only the two periods' day
    partitions are read."""
    configure(spark)
    keys = ["deployment"]

    def period(df, bounds):
        lo, hi = (F.lit(b).cast("date") for b in bounds)
        in_days = (F.col("day") >= lo) & (F.col("day") < hi)
        t = F.col("request_time")
        return df.where(in_days & (t >= lo.cast("timestamp")) & (t < hi.cast("timestamp")))

    ins = read_table(spark, tables_dir, "captured_inputs")
    outs = read_table(spark, tables_dir, "captured_outputs")
    base_in = inputs.distinct_captured(period(ins, baseline_period))
    prod_in = inputs.distinct_captured(period(ins, production_period))
    base_out = inputs.distinct_captured(period(outs, baseline_period))
    prod_out = inputs.distinct_captured(period(outs, production_period))

    prof_in = materialize(profile(base_in, FEATURES, keys))
    prof_out = materialize(profile(base_out, ["prediction"], keys))
    in_counts = binned_counts(prod_in, FEATURES, prof_in, keys, keys)
    out_counts = binned_counts(prod_out, ["prediction"], prof_out, keys, keys)
    pred = _drift_report(out_counts, prof_out, "prediction_drift", keys, keys, how="full")
    drift = _drift_report(in_counts, prof_in, "data_drift", keys, keys, how="full")
    quality = _quality_report(in_counts, prof_in, keys, keys, how="full")
    out = report(pred.unionByName(drift).unionByName(quality), keys)
    path = work_path(spark, "reports", input_tag(tables_dir), "online_traffic_monitor")
    return spark.read.parquet(write_snapshot(out.coalesce(1), path))


def deployment_prediction_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily Jensen-Shannon distance of green predictions against blue ones."""
    configure(spark)
    outs = inputs.captured_outputs(spark, tables_dir)
    blue = outs.where(F.col("deployment") == "blue")
    green = outs.where(F.col("deployment") == "green")
    prof = materialize(profile(blue, ["prediction"], ["day"]))
    counts = binned_counts(green, ["prediction"], prof, ["day"], ["day"])
    rows = _drift_report(counts, prof, "prediction_drift", ["day"], ["day"], how="full")
    return rows.select(
        "day", "value", "status", F.col("n_baseline").alias("n_blue"), F.col("n_production").alias("n_green")
    )


def hourly_data_quality(spark: SparkSession, tables_dir: str, threshold: float = NULL_RATE_THRESHOLD) -> DataFrame:
    """Missing-value rate of each input per deployment and UTC hour."""
    configure(spark)
    hourly = inputs.captured_inputs(spark, tables_dir).withColumn(
        "period_start", F.date_trunc("hour", F.col("request_time"))
    )
    return hourly_quality_rows(missing_counts(hourly, FEATURES, ["deployment", "period_start"]), threshold)


def hourly_quality_rows(counts: DataFrame, threshold: float = NULL_RATE_THRESHOLD) -> DataFrame:
    """Per-hour long missing counts with value, threshold and status."""
    value = F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows"))
    return counts.select(
        "deployment",
        "period_start",
        "feature",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_missing").cast("bigint").alias("n_missing"),
        value.alias("value"),
        F.lit(float(threshold)).alias("threshold"),
        F.when(value > threshold, F.lit("breach")).otherwise(F.lit("ok")).alias("status"),
    )


def quality_incidents(spark: SparkSession, tables_dir: str, threshold: float = NULL_RATE_THRESHOLD) -> DataFrame:
    """Runs of days on which too many values of an input were missing, so that
    a broken feed is one incident and not one alert a day.  Days without
    traffic neither end an incident nor count."""
    configure(spark)
    daily = inputs.captured_inputs(spark, tables_dir).withColumn("period", utc_date(F.col("request_time")))
    rates = missing_counts(daily, FEATURES, ["deployment", "period"]).withColumn("rate", F.col("n_missing") / F.col("n_rows"))
    series = Window.partitionBy("deployment", "feature")
    ordered = series.orderBy("period")
    breaches = (
        rates.withColumns({"place": F.row_number().over(ordered), "latest": F.max("period").over(series)})
        .where(F.col("rate") > threshold)
        .withColumn("run", F.col("place") - F.row_number().over(ordered))
    )
    return breaches.groupBy("deployment", "feature", "run").agg(
        F.min("period").alias("first_day"),
        F.max("period").alias("last_day"),
        F.count("*").alias("n_days"),
        F.max("rate").alias("worst_value"),
        (F.max("period") == F.max("latest")).alias("is_open"),
    ).drop("run")


def calibrate_drift_thresholds(spark: SparkSession, tables_dir: str, share: int = 99) -> DataFrame:
    """How far an ordinary day drifts: for each feature and for demand, the
    distance from the whole history that ``share`` percent of its days do not
    exceed, and on how many production days the fixed threshold and this one
    raise an alarm.  The thresholds are saved for the monitors.

    History and production are each counted once, by day."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)

    def distances(rows: DataFrame, columns) -> DataFrame:
        counts = binned_counts(rows, columns, prof, keys=["day"])
        return drift_rows(counts, prof, keys=["day"]).where("n_production > 0").select("feature", "value")

    history = distances(inputs.baseline(spark, tables_dir).withColumn("day", F.to_date("timestamp")), PROFILED)
    # One value per day, so a list of all of them stays short.
    ordered = history.groupBy("feature").agg(F.array_sort(F.collect_list("value")).alias("values"))
    place = F.expr(f"(size(values) * {share} + 99) div 100 - 1").cast("int")
    limits = ordered.select("feature", F.size("values").cast("bigint").alias("n_history_days"), F.get("values", place).alias("threshold"))

    lines = inputs.feature_lines(spark, tables_dir).where(F.col("usable"))
    predictions = inputs.prediction_lines(spark, tables_dir).where("day is not null and prediction is not null")
    production = distances(lines, FEATURES).unionByName(distances(predictions.withColumnRenamed("prediction", LABEL), [LABEL]))
    slack = 1e-9
    days = production.join(F.broadcast(limits), "feature", "left").groupBy("feature").agg(
        F.count("*").alias("n_production_days"),
        F.count_if(F.col("value") > DRIFT_THRESHOLD + slack).alias("n_breaches_fixed"),
        F.count_if(F.col("value") > F.col("threshold") + slack).alias("n_breaches"),
    )
    found = for_every(PROFILED, limits).join(days, "feature", "left").fillna(0, ["n_history_days", "n_production_days"])
    known = F.col("threshold").isNotNull()
    found = found.select(
        "feature", "n_history_days", "threshold", "n_production_days",
        *[F.when(known, F.coalesce(c, F.lit(0))).alias(c) for c in ("n_breaches_fixed", "n_breaches")],
    )
    return spark.read.parquet(write_snapshot(found.coalesce(1), work_path(spark, "thresholds", input_tag(tables_dir))))


PERIODS = ("minute", "hour", "day", "week", "month")
"""Periods of monitor definitions; each is made of whole periods of the first three."""


@dataclass(frozen=True)
class MonitorDefinition:
    """A drift monitor with its own period and features.  Without ``include``
    it has all features; ``exclude`` wins over ``include``."""

    name: str
    period: str
    include: tuple[str, ...] = ()
    exclude: tuple[str, ...] = ()

    def features(self) -> list[str]:
        return [f for f in FEATURES if f in (self.include or FEATURES) and f not in self.exclude]


DEFINITIONS = (
    MonitorDefinition("weather_by_hour", "hour", include=("precip", "temp")),
    MonitorDefinition("inputs_by_month", "month", exclude=("year", "dayofyear")),
)
"""Features that name a date always drift, so long periods leave them out."""


def run_monitor_definitions(
    spark: SparkSession, tables_dir: str, definitions: tuple[MonitorDefinition, ...] = DEFINITIONS
) -> DataFrame:
    """Data drift of captured inputs for several monitors in one job.  Rows are
    counted once, by the shortest period; longer periods add the counts up."""
    configure(spark)
    prof = shared_profile(spark, tables_dir)
    # Weeks and months do not nest, but both are made of days.
    shortest = PERIODS[min([2, *(PERIODS.index(d.period) for d in definitions)])]
    rows = inputs.captured_inputs(spark, tables_dir).withColumn("slot", F.date_trunc(shortest, "request_time"))
    columns = [f for f in FEATURES if any(f in d.features() for d in definitions)]
    counts = binned_counts(rows, columns, prof, keys=["deployment", "slot"])
    wanted = [
        F.when(
            F.col("feature").isin(d.features()),
            F.struct(F.lit(d.name).alias("monitor"), F.date_trunc(d.period, "slot").alias("period_start")),
        )
        for d in definitions
    ]
    keys = ["monitor", "deployment", "period_start"]
    summed = sum_counts(counts.select("*", F.inline(F.array_compact(F.array(*wanted)))), keys)
    return _drift_report(summed, prof, "data_drift", keys=keys).select(
        *keys, "feature", "value", "threshold", "status", "n_baseline", "n_production"
    )

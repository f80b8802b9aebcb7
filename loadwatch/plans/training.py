"""Training jobs: the prepared training table, its row counts, quarantine of
unparsable history, the baseline snapshot, the demand forest, its hold-out
metrics and importances, and feature-importance drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch import CALENDAR, FEATURES, LABEL, WEATHER
from loadwatch.functions.values import is_missing
from loadwatch.operators.forest import (
    COMPACT_FOREST,
    REFERENCE_FOREST,
    ForestParams,
    cross_validate,
    importance_table,
    load_forest,
    load_or_fit,
    model_path,
    promoted,
    regression_metrics,
    score,
)
from loadwatch.operators.profile import attach
from loadwatch.operators.report import NDCG_THRESHOLD, status
from loadwatch.operators.windows import filter_before_cutoff
from loadwatch.plans import inputs
from loadwatch.session import LOG, configure, input_tag, work_path
from loadwatch.sources.tables import write_snapshot

TRAINING_COLUMNS = ("timestamp", "meter_id", "site", LABEL, *WEATHER, *CALENDAR)


def training_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History strictly before the 2015 cutoff with parsed time and calendar
    features; unparsable times drop, repeats stay."""
    configure(spark)
    base = filter_before_cutoff(inputs.baseline(spark, tables_dir), "timestamp", inputs.TRAINING_CUTOFF)
    return base.select(*TRAINING_COLUMNS)


def training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows the forest fits on: before the cutoff, label and all
    eight features present and finite."""
    return training_frame(spark, tables_dir).where(inputs.complete(inputs.MEASURED))


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History on or after the cutoff with label and all features finite."""
    base = inputs.baseline(spark, tables_dir).where(F.col("timestamp") >= inputs.cutoff())
    return base.where(inputs.complete(inputs.MEASURED))


def training_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows before the cutoff, rows complete enough to train on,
    and rows whose time does not parse - one pass."""
    configure(spark)
    r = inputs.readings(spark, tables_dir)
    before = F.col(inputs.PARSED_TIME) < inputs.cutoff()
    present = ~is_missing(F.col(LABEL)) & ~is_missing(F.col(WEATHER[0])) & ~is_missing(F.col(WEATHER[1]))
    return r.agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(before).alias("rows_before_cutoff"),
        F.count_if(before & present).alias("training_size"),
        F.count_if(F.col(inputs.PARSED_TIME).isNull()).alias("rows_unparsed"),
    )


def unparseable_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows whose time text does not parse, with the reason."""
    configure(spark)
    r = inputs.readings(spark, tables_dir).where(F.col(inputs.PARSED_TIME).isNull())
    reason = (
        F.when(F.col("timeStamp").isNull(), F.lit("null"))
        .when(F.trim(F.col("timeStamp")) == "", F.lit("empty"))
        .otherwise(F.lit("format"))
    )
    return r.select("meter_id", "site", "timeStamp", reason.alias("reason"))


def prepare_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed baseline snapshot of every history row, no window and no cutoff,
    written once for the monitors; rows read and written are logged."""
    configure(spark)
    obs = Observation("prepare_baseline")
    r = inputs.readings(spark, tables_dir).select(
        "meter_id", "site", F.col(inputs.PARSED_TIME).alias("timestamp"), LABEL, *WEATHER
    )
    r = r.observe(obs, F.count(F.lit(1)).alias("rows"))
    path = work_path(spark, "prepared", input_tag(tables_dir), "baseline")
    version = write_snapshot(r, path, rebalance=())
    LOG.info("prepare_baseline rows read and written: %s", obs.get)
    return spark.read.parquet(version)


def demand_model(spark: SparkSession, tables_dir: str, params: ForestParams = REFERENCE_FOREST):
    """The forest that scoring jobs use for this history: the one promoted by
    the last retraining, else the demand forest, fitted and saved if need be."""
    rows = training_rows(spark, tables_dir)
    current = model_path(spark, rows, params)
    chosen = promoted(spark, current)
    return load_or_fit(spark, rows, params) if chosen == current else load_forest(spark, chosen)


def train_demand_forest(spark: SparkSession, tables_dir: str, params: ForestParams = REFERENCE_FOREST) -> DataFrame:
    """Fit the demand forest on history before 2015 and save it where the
    scoring jobs load it; one saved for the same history and settings is kept.
    Reports rows used, parsed rows before the cutoff dropped for a missing
    value, the number of trees and the training R²."""
    configure(spark)
    frame = training_frame(spark, tables_dir)
    counts = frame.agg(
        F.count_if(inputs.complete(inputs.MEASURED)).alias("training_size"),
        F.count_if(~inputs.complete(inputs.MEASURED)).alias("rows_dropped"),
    )
    rows = frame.where(inputs.complete(inputs.MEASURED))
    fit = regression_metrics(score(load_or_fit(spark, rows, params), rows)).select("r2")
    return attach(counts, fit, []).select(
        "training_size", "rows_dropped", F.lit(params.num_trees).cast("int").alias("n_trees"), "r2"
    )


def holdout_regression_metrics(spark: SparkSession, tables_dir: str, params: ForestParams = COMPACT_FOREST) -> DataFrame:
    """MSE, RMSE, MAE and R² of the forest on held-out 2015 history."""
    configure(spark)
    model = demand_model(spark, tables_dir, params)
    return regression_metrics(score(model, holdout_rows(spark, tables_dir)))


def holdout_metrics_by_site(spark: SparkSession, tables_dir: str, params: ForestParams = COMPACT_FOREST) -> DataFrame:
    """Hold-out error of the single forest, per site."""
    configure(spark)
    model = demand_model(spark, tables_dir, params)
    m = regression_metrics(score(model, holdout_rows(spark, tables_dir)), keys=["site"])
    return m.select("site", "n_rows", "mae", "rmse", "r2")


def feature_importances(spark: SparkSession, tables_dir: str, params: ForestParams = COMPACT_FOREST) -> DataFrame:
    """Ranked importance of the eight features in the fitted forest."""
    configure(spark)
    return importance_table(spark, demand_model(spark, tables_dir, params))


def top_n_feature_drift(spark: SparkSession, tables_dir: str, n: int = 20, params: ForestParams = COMPACT_FOREST) -> DataFrame:
    """Feature drift of the window for the ``n`` most important features."""
    from loadwatch.plans.monitoring import feature_drift

    configure(spark)
    ranked = importance_table(spark, demand_model(spark, tables_dir, params)).where(F.col("rank") <= n)
    drift = feature_drift(spark, tables_dir).select("feature", "value", "status")
    return ranked.join(drift, ["feature"], "inner").select("feature", "importance", "rank", "value", "status")


def ndcg(baseline: DataFrame, production: DataFrame) -> DataFrame:
    """NDCG (Järvelin and Kekäläinen 2002) of the production ranking of
    features, with each feature's baseline importance as its gain; ties
    break by name.  Both inputs are ``feature, importance`` tables."""
    by_base = Window.orderBy(F.desc("importance"), F.asc("feature"))
    by_prod = Window.orderBy(F.desc("p_importance"), F.asc("feature"))
    ranked = (
        baseline.withColumn("b_rank", F.row_number().over(by_base))
        .join(production.select("feature", F.col("importance").alias("p_importance")), ["feature"], "inner")
        .withColumn("p_rank", F.row_number().over(by_prod))
    )
    return ranked.agg(
        (
            F.sum(F.col("importance") / F.log2(F.col("p_rank") + 1))
            / F.sum(F.col("importance") / F.log2(F.col("b_rank") + 1))
        ).alias("value")
    )


def attribution_drift(spark: SparkSession, tables_dir: str, params: ForestParams = COMPACT_FOREST) -> DataFrame:
    """Feature attribution drift: NDCG between the baseline forest's ranking
    of feature importance and that of the same kind of forest fitted to the
    logged online predictions."""
    from loadwatch.operators.capture import correlate

    configure(spark)
    base = importance_table(spark, demand_model(spark, tables_dir, params))
    pairs = correlate(inputs.captured_inputs(spark, tables_dir), inputs.captured_outputs(spark, tables_dir))
    logged = pairs.where(inputs.complete(("prediction", *FEATURES))).withColumnRenamed("prediction", "_logged")
    prod_model = load_or_fit(spark, logged.withColumnRenamed("_logged", LABEL), params, tag="logged")
    prod = importance_table(spark, prod_model)
    value = F.col("value")
    return ndcg(base, prod).select(
        F.lit("feature_attribution_drift").alias("signal"),
        F.lit("normalized_discounted_cumulative_gain").alias("metric"),
        value,
        F.lit(NDCG_THRESHOLD).alias("threshold"),
        status(value, F.lit(NDCG_THRESHOLD), lower_is_breach=True).alias("status"),
    )


GRID = tuple(
    ForestParams(num_trees=20, max_depth=depth, min_instances_per_node=least, name="search")
    for depth in (8, 16, 50)
    for least in (2, 10)
)
"""Settings that the search compares, with fewer trees than the final forest."""


def grid_search_forest(
    spark: SparkSession, tables_dir: str, folds: int = 3, grid: tuple[ForestParams, ...] = GRID
) -> DataFrame:
    """Cross-validated RMSE of the demand forest for a grid of settings, fitted
    in parallel; one row per setting, best first."""
    configure(spark)
    names = ("num_trees", "max_depth", "min_instances_per_node")
    places = [(i, *(getattr(p, n) for n in names)) for i, p in enumerate(grid)]
    settings = spark.createDataFrame(places, "setting int, " + ", ".join(f"{n} int" for n in names))
    results = settings.join(cross_validate(training_rows(spark, tables_dir), grid, folds), "setting", "left").drop("setting")
    return results.withColumn("rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("mean_rmse"), *names)).cast("int"))

"""Published forecasts: bands around the logged predictions, and predictions for
the hours that batch scoring missed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loadwatch import FEATURES, LABEL
from loadwatch.operators.forest import REFERENCE_FOREST, ForestParams, score
from loadwatch.plans import inputs
from loadwatch.plans.accuracy import at_hour, logged_predictions, recorded_demand
from loadwatch.plans.training import demand_model
from loadwatch.session import configure, input_tag, work_path
from loadwatch.sources.tables import exists, read_table, spread, write_snapshot

HOUR = ["meter_id", "timestamp"]


def publish_forecast_bands(spark: SparkSession, tables_dir: str, days: int = 28, share: int = 90) -> DataFrame:
    """The forecast of each meter and hour with a band that would have held
    ``share`` percent of the meter's errors of the ``days`` days before.

    Errors are gathered by meter and day, so at most 24 at a time, and each day
    looks back over those of ``days`` days.  Without any the band is NULL.  The
    share of recorded demands inside the bands is written for each day."""
    configure(spark)
    logged = logged_predictions(spread(read_table(spark, tables_dir, "hourly_prediction_lines")))
    # Adding in a fixed order keeps the mean the same for any order of lines.
    mean = F.aggregate(F.array_sort(F.collect_set("prediction")), F.lit(0.0), lambda total, x: total + x)
    hourly = (
        logged.where("meter_id is not null and timestamp is not null")
        .groupBy(*HOUR)
        .agg((mean / F.size(F.collect_set("prediction"))).alias("prediction"))
        .join(recorded_demand(spark, tables_dir), HOUR, "left")
        .withColumn("day", F.unix_date(F.to_date("timestamp")))
    )
    before = Window.partitionBy("meter_id").orderBy("day").rangeBetween(-days, -1)
    errors = F.array_sort(F.flatten(F.collect_list("errors").over(before)))
    daily = hourly.groupBy("meter_id", "day").agg(F.collect_list(F.abs(F.col("prediction") - F.col(LABEL))).alias("errors"))
    known = daily.select("meter_id", "day", errors.alias("errors"))
    place = F.expr(f"(size(errors) * {share} + 99) div 100 - 1").cast("int")
    margins = known.select("meter_id", "day", F.size("errors").cast("bigint").alias("n_errors"), F.get("errors", place).alias("margin"))
    bands = hourly.join(margins, ["meter_id", "day"]).select(
        *HOUR, "prediction", "n_errors", (F.col("prediction") - F.col("margin")).alias("lower"),
        (F.col("prediction") + F.col("margin")).alias("upper"), LABEL,
    )
    out = work_path(spark, "forecasts", input_tag(tables_dir))
    published = spark.read.parquet(write_snapshot(bands, f"{out}/bands", rebalance=()))
    inside = published.where(F.col(LABEL).isNotNull() & F.col("lower").isNotNull()).groupBy(F.to_date("timestamp").alias("day"))
    coverage = inside.agg(
        F.count("*").alias("n_recorded"),
        (F.count_if(F.col(LABEL).between(F.col("lower"), F.col("upper"))) / F.count("*")).alias("share_inside"),
    )
    write_snapshot(coverage.coalesce(1), f"{out}/coverage")
    return published.drop(LABEL)


def complete_prediction_logs(spark: SparkSession, tables_dir: str, params: ForestParams = REFERENCE_FOREST) -> DataFrame:
    """Every meter and hour that has a line in the daily feature files but no
    logged prediction, now scored: ``meter_id, day, hour, prediction, error``.

    The new predictions are added to the logs of their days, in lines that name
    the hour, so the next run finds them there.  Hours none of whose lines has
    all features stay open, with ``missing_feature`` as their error."""
    configure(spark)
    model = demand_model(spark, tables_dir, params)
    log = read_table(spark, tables_dir, "hourly_prediction_lines").select("file_path", "value")
    added = work_path(spark, "forecasts", input_tag(tables_dir), "added_lines")
    if exists(spark, added):
        log = log.unionByName(spark.read.parquet(added).select("file_path", "value"))
    hour = ["meter_id", "day", "hour"]
    lines = inputs.feature_lines(spark, tables_dir).where("meter_id is not null and day is not null and hour between 0 and 23")
    # Of several complete lines the smallest counts, whatever their order.
    line = F.min(F.when(inputs.complete(FEATURES), F.struct(*FEATURES))).alias("line")
    given = lines.groupBy(*hour).agg(line).withColumn("timestamp", at_hour(F.col("day"), F.col("hour")))
    missed = given.join(logged_predictions(spread(log)).select(*HOUR), HOUR, "left_anti")
    scored = score(model, missed.select("meter_id", "day", F.col("hour").alias("missed_hour"), *[f"line.{f}" for f in FEATURES]))
    found = scored.select("meter_id", "day", F.col("missed_hour").alias("hour"), "prediction", "error")
    path = work_path(spark, "forecasts", input_tag(tables_dir), f"completed/{uuid.uuid4().hex}")
    found.write.parquet(path)
    completed = spark.read.parquet(path)
    text = F.format_string('["energy_features_m%d.csv", %s, %d]', "meter_id", F.col("prediction").cast("string"), "hour")
    folder = F.date_format("day", "yyyy/MM/dd")
    new = completed.where("prediction is not null").select(
        F.concat(F.lit("hourly_predictions/"), folder, F.lit("/predictions.csv")).alias("file_path"), text.alias("value"), "day"
    )
    new.repartition("day").write.mode("append").partitionBy("day").parquet(added)
    return completed

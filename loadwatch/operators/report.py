"""The monitoring report: one row per signal, feature and metric.

``status`` is ``no_data`` (with a NULL value) when a needed side is empty,
``breach`` when the value is beyond its threshold - above it for distances
and rates, below it for p-values and rankings - and ``ok`` otherwise; a value
equal to its threshold is ``ok``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = (
    "signal",
    "feature",
    "metric",
    "value",
    "threshold",
    "status",
    "n_baseline",
    "n_production",
)

DRIFT_THRESHOLD = 0.01
CHI2_THRESHOLD = 0.02
NULL_RATE_THRESHOLD = 0.05
OOB_THRESHOLD = 0.05
NDCG_THRESHOLD = 0.9


def status(value: Column, threshold: Column, lower_is_breach: bool = False) -> Column:
    beyond = value < threshold if lower_is_breach else value > threshold
    return F.when(value.isNull(), F.lit("no_data")).when(beyond, F.lit("breach")).otherwise(F.lit("ok"))


def with_status(rows: DataFrame, lower_is_breach: bool = False) -> DataFrame:
    return rows.withColumn("status", status(F.col("value"), F.col("threshold"), lower_is_breach))


def report(rows: DataFrame, keys=()) -> DataFrame:
    """Select the report columns in their order, after any group keys."""
    return rows.select(
        *keys,
        F.col("signal").cast("string"),
        F.col("feature").cast("string"),
        F.col("metric").cast("string"),
        F.col("value").cast("double"),
        F.col("threshold").cast("double"),
        F.col("status").cast("string"),
        F.col("n_baseline").cast("bigint"),
        F.col("n_production").cast("bigint"),
    )

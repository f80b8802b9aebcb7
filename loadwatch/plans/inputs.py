"""Derived inputs shared by the jobs: the baseline, the prepared monitoring
windows, decoded prediction lines, distinct captured rows and requests.

Everything here is a lazy DataFrame; nothing is computed until a job acts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch import CALENDAR, FEATURES, LABEL, WEATHER
from loadwatch.functions.paths import (
    feature_file_meter,
    file_name,
    is_feature_file,
    is_prediction_file,
    path_date,
)
from loadwatch.functions.records import (
    cell_text,
    decode_prediction_line,
    parse_body,
    request_error,
    request_parts,
    text_number,
    whole_number,
)
from loadwatch.functions.times import calendar_columns, iso_bound_date, parse_reading_time
from loadwatch.functions.values import text_to_double, text_to_int
from loadwatch.operators.windows import day_window
from loadwatch.sources.tables import read_table, spread

WINDOW_START = "2016-01-02T09:45:00.000000Z"
WINDOW_END = "2016-01-03T09:45:00.000000Z"
"""Window bounds of the daily batch monitor run the jobs default to."""

TRAINING_CUTOFF = "2015-01-01 00:00:00"
"""Training keeps history strictly before this time; later history is hold-out."""


def window_dates(start: str, end: str) -> tuple[date, date]:
    """Both ISO-8601 window bounds cut to their UTC dates."""
    return date.fromisoformat(iso_bound_date(start)), date.fromisoformat(iso_bound_date(end))


def cutoff() -> Column:
    return F.lit(TRAINING_CUTOFF).cast("timestamp_ntz")


# --------------------------------------------------------------------------
# History
# --------------------------------------------------------------------------


PARSED_TIME = "parsed_time"
"""Name of the parsed reading time; column names are case-insensitive, so
it cannot be ``timestamp`` while the raw ``timeStamp`` is still present."""


def readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """meter_readings with ``parsed_time``: the parsed ``timeStamp`` or NULL."""
    m = spread(read_table(spark, tables_dir, "meter_readings"))
    return m.withColumn(PARSED_TIME, parse_reading_time(F.col("timeStamp")))


def baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every history row whose time parses, repeats included, no cutoff, with
    calendar features from that time; values as stored (-999 included)."""
    r = readings(spark, tables_dir).where(F.col(PARSED_TIME).isNotNull())
    return r.select(
        "meter_id", "site", F.col(PARSED_TIME).alias("timestamp"), LABEL, *WEATHER
    ).withColumns(calendar_columns(F.col("timestamp")))


MEASURED = (LABEL, *WEATHER)
"""What a timed reading can lack; its calendar features follow from the time."""


def complete(cols=(LABEL, *FEATURES)) -> Column:
    """All of ``cols`` non-NULL and finite (-999 is a value)."""
    cond = F.lit(True)
    for c in cols:
        x = F.col(c).cast("double")
        cond = cond & x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return cond


# --------------------------------------------------------------------------
# Daily feature files
# --------------------------------------------------------------------------


def typed_feature_lines(lines: DataFrame) -> DataFrame:
    """Feature-file lines with ``day`` (the folder date), ``usable`` (an
    ``energy_features_*.csv`` file under a valid date folder), the meter of
    the file name and the eight features typed from text."""
    path = F.col("file_path")
    typed = {f: text_to_double(F.col(f)) for f in WEATHER}
    typed.update({f: text_to_int(F.col(f)) for f in CALENDAR})
    day = path_date(path)
    return lines.select(
        "file_path",
        day.alias("day"),
        (is_feature_file(path) & day.isNotNull()).alias("usable"),
        feature_file_meter(path).alias("meter_id"),
        *[typed[f].alias(f) for f in FEATURES],
    )


def feature_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return typed_feature_lines(spread(read_table(spark, tables_dir, "daily_features")))


def prepared_features(typed: DataFrame, start: date, end: date) -> DataFrame:
    """Usable lines whose folder date lies in ``[start, end]``, both included;
    ``timestamp`` is that date at midnight."""
    kept = typed.where(F.col("usable") & day_window(F.col("day"), start, end))
    return kept.select(F.col("day").cast("timestamp_ntz").alias("timestamp"), *FEATURES)


# --------------------------------------------------------------------------
# Prediction logs
# --------------------------------------------------------------------------


def decoded_lines(lines: DataFrame) -> DataFrame:
    """One row per log line: ``file_path, value, day, inputfile, prediction``."""
    inputfile, prediction = decode_prediction_line(F.col("value"))
    return lines.select(
        "file_path",
        "value",
        path_date(F.col("file_path")).alias("day"),
        inputfile.alias("inputfile"),
        prediction.alias("prediction"),
    )


def prediction_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decoded_lines(spread(read_table(spark, tables_dir, "prediction_lines")))


def prepared_predictions(decoded: DataFrame, start: date, end: date) -> DataFrame:
    """Lines of ``predictions.csv`` logs dated in ``[start, end]``, bad lines
    included, as one column named like the label."""
    kept = decoded.where(is_prediction_file(F.col("file_path")) & day_window(F.col("day"), start, end))
    return kept.select(F.col("prediction").alias(LABEL))


# --------------------------------------------------------------------------
# Captured traffic
# --------------------------------------------------------------------------

CAPTURE_KEY = ("correlation_id", "row_pos")


def distinct_captured(df: DataFrame) -> DataFrame:
    """One row per request row.  Rows with the same key are copies, so
    deduplicating by key is enough; partial aggregation collapses repeats
    before the shuffle, and the output is partitioned by the key, which a
    later join on the key reuses."""
    return df.dropDuplicates(list(CAPTURE_KEY))


def captured_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_captured(read_table(spark, tables_dir, "captured_inputs"))


def captured_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_captured(read_table(spark, tables_dir, "captured_outputs"))


# --------------------------------------------------------------------------
# Scoring requests
# --------------------------------------------------------------------------


def labelled_requests(requests: DataFrame) -> DataFrame:
    """Every delivery with ``n_rows`` and ``error`` (NULL when valid) and the
    decoded ``data``/``index``/``columns``.

    Staged projections parse each body once: Spark does not share an
    expression that appears only inside later CASE branches, so computing
    the error straight from the body would parse it once per check."""
    cols = requests.columns
    parsed = requests.select(*cols, parse_body(F.col("body")).alias("_doc"))
    parts = request_parts(F.col("_doc"), parsed=True)
    split = parsed.select(*cols, *[v.alias(f"_{k}") for k, v in parts.items()])
    held = {k: F.col(f"_{k}") for k in parts}
    return split.select(
        *cols,
        F.size(held["data"]).alias("n_rows"),
        request_error(held).alias("error"),
        held["data"].alias("data"),
        held["index"].alias("index"),
        held["columns"].alias("columns"),
    )


def standing_deliveries(requests: DataFrame) -> DataFrame:
    """One delivery per correlation_id: the earliest, then the smallest body.

    A single aggregation of the minimum (request_time, body, deployment);
    retries of a hot id collapse in the map-side partial aggregate."""
    first = F.min(F.struct("request_time", "body", "deployment")).alias("s")
    return requests.groupBy("correlation_id").agg(first).select(
        "correlation_id", "s.request_time", "s.deployment", "s.body"
    )


def exploded_rows(labelled: DataFrame) -> DataFrame:
    """Model-input rows of the valid requests among labelled ones, bound by
    column name.

    Invalid requests are skipped inside the explode rather than by a filter:
    a filter on ``error`` would be pushed below the staged projections and
    parse every body again.  Staged like :func:`labelled_requests`: each
    row's cells are converted once, then each bound cell's text once, then
    the numbers."""
    keys = ["correlation_id", "request_time", "deployment"]
    valid_data = F.when(F.col("error").isNull(), F.col("data"))
    rows = labelled.select(*keys, "index", "columns", F.posexplode(valid_data).alias("row_pos", "row"))
    cells = rows.select(
        *keys, "index", "columns", "row_pos", F.try_variant_get(F.col("row"), "$", "array<variant>").alias("_cells")
    )
    texts = cells.select(
        *keys,
        F.col("row_pos").cast("int").alias("row_pos"),
        F.get(F.col("index"), F.col("row_pos")).alias("row_index"),
        *[cell_text(F.col("_cells"), F.col("columns"), f).alias(f"_t_{f}") for f in FEATURES],
    )
    numbers = texts.select(
        *keys, "row_pos", "row_index", *[text_number(F.col(f"_t_{f}")).alias(f) for f in FEATURES]
    )
    return numbers.select(
        "correlation_id",
        "row_pos",
        "row_index",
        "request_time",
        "deployment",
        *[(whole_number(F.col(f)) if f in CALENDAR else F.col(f)).alias(f) for f in FEATURES],
    )


def requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """scoring_requests, spread over the cores: decoding bodies is the costly part."""
    return spread(read_table(spark, tables_dir, "scoring_requests"))


def request_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the standing delivery of every valid request."""
    standing = labelled_requests(standing_deliveries(read_table(spark, tables_dir, "scoring_requests")))
    return exploded_rows(standing)


__all__ = [
    "baseline",
    "captured_inputs",
    "captured_outputs",
    "complete",
    "decoded_lines",
    "feature_lines",
    "file_name",
    "labelled_requests",
    "prepared_features",
    "prepared_predictions",
    "readings",
    "request_rows",
    "standing_deliveries",
    "typed_feature_lines",
    "window_dates",
]

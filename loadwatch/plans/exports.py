"""Import of meter history from CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from loadwatch import LABEL, WEATHER
from loadwatch.functions.paths import file_name
from loadwatch.functions.times import parse_reading_time
from loadwatch.session import LOG, configure, input_tag, work_path
from loadwatch.sources.headed import read_headed_csv
from loadwatch.sources.tables import write_snapshot

EXPORTED = ("meter_id", "site", "timeStamp", LABEL, *WEATHER)
"""Columns of an export, in whatever order its header has them."""


def import_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Import the ``*.csv`` exports in ``folder``, each bound by its own header.

    Returns a row per line below the headers: ``file_name``, ``error`` and the
    typed reading.  A line with too few or too many cells has an error and no
    reading.  A time or number that cannot be read is NULL and no error, as in
    the tables.

    One pass writes the new baseline table with a folder for each kind of error:
    the rows without one are the baseline, the others the quarantine, which keeps
    the lines as written.  The numbers of both are logged."""
    configure(spark)
    counts = Observation("import_exports")
    lines = read_headed_csv(spark, f"{folder.rstrip('/')}/*.csv", EXPORTED)
    rows = lines.select(
        file_name(F.col("file_path")).alias("file_name"),
        F.col("meter_id").try_cast("bigint").alias("meter_id"),
        "site",
        parse_reading_time(F.col("timeStamp")).alias("timestamp"),
        *[F.col(c).try_cast("double").alias(c) for c in (LABEL, *WEATHER)],
        F.when(F.col("error").isNotNull(), F.col("value")).alias("line"),
        "error",
    ).observe(
        counts,
        F.count("*").alias("lines_read"),
        F.count_if(F.col("error").isNull()).alias("rows_kept"),
        F.count("error").alias("lines_quarantined"),
    )
    path = work_path(spark, "prepared", input_tag(folder), "imported_baseline")
    version = write_snapshot(rows, path, partition_by=["error"], rebalance=["error"])
    LOG.info("import_exports %s: %s", folder, counts.get)
    imported = spark.read.schema(rows.schema).parquet(version)
    return imported.select("file_name", "error", "meter_id", "site", "timestamp", LABEL, *WEATHER)

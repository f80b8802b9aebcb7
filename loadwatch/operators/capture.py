"""Captured online traffic: inputs and outputs of the live service, logged
as two tables keyed by ``(correlation_id, row_pos)``.

Both sides are deduplicated by the key first (rows sharing a key are
copies), which hash-partitions them by the key; the joins below then reuse
that partitioning instead of shuffling again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadwatch import FEATURES

KEY = ["correlation_id", "row_pos"]

INPUT_COLUMNS = ("correlation_id", "row_pos", "row_index", "request_time", "deployment", "day", *FEATURES)


def correlate(inputs: DataFrame, outputs: DataFrame, how: str = "left") -> DataFrame:
    """Each input with the prediction logged for it; with ``how="left"`` an
    input whose call failed keeps a NULL prediction."""
    return inputs.select(*INPUT_COLUMNS).join(outputs.select(*KEY, "prediction"), KEY, how)


def orphans(inputs: DataFrame, outputs: DataFrame) -> DataFrame:
    """Keys present in exactly one of the two tables, with the side that has it."""
    i = inputs.select(*KEY, F.col("deployment").alias("i_dep"), F.col("day").alias("i_day"))
    o = outputs.select(*KEY, F.col("deployment").alias("o_dep"), F.col("day").alias("o_day"))
    both = i.join(o, KEY, "full")
    only_in = F.col("o_dep").isNull() & F.col("o_day").isNull()
    return both.where(
        (F.col("i_dep").isNull() & F.col("i_day").isNull()) | only_in
    ).select(
        *KEY,
        F.coalesce("i_dep", "o_dep").alias("deployment"),
        F.coalesce("i_day", "o_day").alias("day"),
        F.when(only_in, F.lit("input_only")).otherwise(F.lit("output_only")).alias("side"),
    )


def merge_new_rows(batch: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Rows of ``batch`` whose key is not yet in ``existing``.

    Captured rows never change once logged, so a merge on the key is an
    insert of unseen keys: replaying a batch or rerunning a job inserts
    nothing twice.  The partition columns join too, so only the batch's
    deployment/day partitions of the table are relevant."""
    fresh = batch.dropDuplicates(KEY)
    if existing is None:
        return fresh
    return fresh.join(existing.select(*KEY, "deployment", "day"), [*KEY, "deployment", "day"], "left_anti")


def capture_inference(scored: DataFrame, inputs_path: str, outputs_path: str) -> None:
    """Log scored request rows as two tables sharing the key
    ``(correlation_id, row_pos)``, both partitioned by deployment and day:
    every input row, and the output of every row that got a prediction (a
    failed call leaves an input without output).  Each folder is committed
    once, so writing the same batch again - a replay - adds nothing."""
    from loadwatch.sources.tables import commit_once

    spark = scored.sparkSession
    scored = scored.persist()
    try:
        commit_once(
            spark, inputs_path,
            lambda p: scored.select(*INPUT_COLUMNS).write.partitionBy("deployment", "day").parquet(p),
        )
        commit_once(
            spark, outputs_path,
            lambda p: scored.where(F.col("prediction").isNotNull())
            .select(*KEY, "request_time", "deployment", "day", "prediction")
            .write.partitionBy("deployment", "day")
            .parquet(p),
        )
    finally:
        scored.unpersist()

"""What the streams share: table sources, their places in the shared folder, and
written tables that later batches look up."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loadwatch.session import input_tag, work_path
from loadwatch.sources.tables import exists, read_table


def table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int = 1_000) -> DataFrame:
    """The Parquet files of table ``name`` - one file or a folder of part
    files - as a stream, oldest first."""
    schema = read_table(spark, tables_dir, name).schema
    # A pattern, as a plain path to a single file would be refused as a base folder.
    pattern = f"{tables_dir.rstrip('/')}/{name}.[p]arquet"
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(pattern)
    )


def stream_paths(spark: SparkSession, tables_dir: str, job: str) -> tuple[str, str]:
    """The checkpoint and the output folder of a job over one set of tables."""
    root = work_path(spark, "streams", input_tag(tables_dir), job)
    return f"{root}/checkpoint", f"{root}/out"


def run_stream(writer, checkpoint: str) -> None:
    """Process what has arrived, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def written(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """The table that earlier batches wrote at ``path``, empty before the first."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def partitions_of(table: DataFrame, batch: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The partitions of ``table`` whose values of ``columns`` occur in ``batch``.
    The values - days, deployments, buckets - are few and become literals, so
    that only the folders of these partitions are read."""
    found = batch.agg(*[F.collect_set(c).alias(c) for c in columns]).first()
    for column in columns:
        table = table.where(F.col(column).isin(found[column]))
    return table

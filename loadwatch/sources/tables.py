"""Named Parquet tables below one folder, and table snapshots."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadwatch.session import LOG


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """``<tables_dir>/<name>.parquet``; columns and filters are pruned and
    pushed into the scan by the optimizer."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work
    when the input arrives as fewer splits than cores (a small file, or one
    large row group).  Inputs with enough splits - every large table - are
    left as they are, so no shuffle is added at scale.

    Rows are hashed on their row id: that balances them without the sort a
    round-robin repartition performs to stay reproducible, and the id
    depends only on the input split and position, so a retried task sends
    every row to the same partition again."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, F.monotonically_increasing_id())


def fingerprint(df: DataFrame, *parts: str) -> str:
    """A name for ``df``'s current input: its files' paths, sizes and
    modification times (file-system metadata only, nothing is read), plus
    ``parts``.  Any change to the input gives another name.  Each folder is
    listed once, so a table of many files costs one call per folder, not
    one per file."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    by_folder: dict[str, set[str]] = {}
    for name in df.inputFiles():
        folder, _, leaf = name.rpartition("/")
        by_folder.setdefault(folder, set()).add(leaf)
    digest = hashlib.sha1("|".join(parts).encode("utf-8"))
    digest.update(";".join(sorted(df.inputFiles())).encode("utf-8"))
    for folder in sorted(by_folder):
        path = jvm.org.apache.hadoop.fs.Path(folder)
        statuses = path.getFileSystem(conf).listStatus(path)
        for status in sorted(statuses, key=lambda st: st.getPath().getName()):
            leaf = status.getPath().getName()
            if leaf in by_folder[folder]:
                digest.update(f"{folder}/{leaf}:{status.getLen()}:{status.getModificationTime()};".encode("utf-8"))
    return digest.hexdigest()[:16]


def stored(spark: SparkSession, path: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table at ``path``, built and committed first if it is not there yet
    (see :func:`commit_once`: a reader never sees a half-written table and two
    writers cannot mix).  It is written in as many files as its size needs."""
    if commit_once(spark, path, lambda staging: build().hint("rebalance").write.parquet(staging)):
        LOG.info("stored %s", path)
    return spark.read.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, target, _ = _fs(spark, path)
    return bool(fs.exists(target))


def write_snapshot(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), rebalance: Sequence[str] | None = None
) -> str:
    """Replace the table at ``path`` with ``df`` by adding a new version
    folder below it, and return that folder; the newest version is the
    table.  Nothing is deleted: older versions stay for the storage's
    retention rules, and readers of a version never see it change.

    ``rebalance`` asks adaptive execution to even out output files (by the
    given columns, or by none) instead of forcing one partition, so many
    small daily inputs become a few well-sized files at any scale."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    version = f"{path.rstrip('/')}/version={stamp}-{uuid.uuid4().hex[:8]}"
    out = df
    if rebalance is not None:
        out = out.hint("rebalance", *rebalance)
    if partition_by:
        _write_partitions(out, version, partition_by)
    else:
        out.write.parquet(version)
    LOG.info("wrote snapshot %s", version)
    return version


OPEN_FILES = 8
"""Files that a task may write at once."""


def _write_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` with a folder per value of ``partition_by``.

    With a few files open at once a task writes rows as they come.  Otherwise it
    would first sort all of them, which takes memory for each of its rows."""
    conf, key = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(key)
    conf.set(key, max(int(before), OPEN_FILES))
    try:
        df.write.partitionBy(*partition_by).parquet(path)
    finally:
        conf.set(key, before)


def commit_once(spark: SparkSession, path: str, write: Callable[[str], None]) -> bool:
    """Write a folder exactly once: ``write`` fills a fresh staging folder
    that is then renamed to ``path``.  When ``path`` is already there - a
    replayed micro-batch whose first attempt finished - nothing is written.
    A failed attempt leaves only its staging folder, never a partial
    ``path``.  Returns whether this call committed."""
    fs, target, jvm = _fs(spark, path)
    if fs.exists(target):
        return False
    # A leading underscore (and no "=") hides the staging folder from Spark's file
    # listing, so readers of the parent table never see a partial attempt.
    parent = path.rstrip("/").rpartition("/")[0]
    staging = f"{parent}/_tmp-{uuid.uuid4().hex}"
    write(staging)
    fs.mkdirs(target.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staging), target):
        fs.delete(jvm.org.apache.hadoop.fs.Path(staging), True)
        return False
    return True

"""Session settings and the shared folder that jobs write into.

Every job calls :func:`configure` first.  Times in all tables are UTC, so the
session time zone is pinned to UTC; written tables, checkpoints and saved
models live under the folder named by ``spark.checkpoint.dir``, which on a
cluster must be shared storage.  Only when a session has no such folder
(a local session, as in tests) is a fresh one created.
"""

from __future__ import annotations

import hashlib
import logging
import tempfile

from pyspark.sql import SparkSession

LOG = logging.getLogger("loadwatch")

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and make sure a shared folder exists."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    shared_dir(spark)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """Root of the shared folder: ``spark.checkpoint.dir`` when the cluster sets it."""
    root = spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    local = tempfile.mkdtemp(prefix="loadwatch-")
    LOG.warning("spark.checkpoint.dir is unset; using local folder %s", local)
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def input_tag(path: str) -> str:
    """Short stable name for an input folder, so outputs of different inputs never mix."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


LAYOUT = "v3"
"""Version of the layout of written state (snapshots, stored profiles,
stream checkpoints and outputs).  It changes whenever that layout changes,
so state written by an older layout is never read by newer code."""

RULES = "4"
"""Version of the rules that derive stored results from tables: parsing,
binning, training.  Raise it with every change of a result, so that profiles,
models and stream outputs made by older rules are never read."""


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared folder, inside the current state layout."""
    return "/".join([shared_dir(spark), "loadwatch", f"{LAYOUT}-{RULES}", *parts])


def model_store(spark: SparkSession, *parts: str) -> str:
    """A path in the model store.  Models are named by the version of their
    training input and parameters, so the store does not depend on the state
    layout."""
    return "/".join([shared_dir(spark), "loadwatch", f"models-{RULES}", *parts])

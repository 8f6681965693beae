"""Session helpers: a configured SparkSession and a shared working folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cohortlens",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Return a session with UTC wall time, AQE and Arrow enabled, cleaning its checkpoints.

    All stored times are UTC wall-clock values without a zone, so the session
    zone is pinned to UTC; the operators themselves avoid zone-dependent
    functions wherever they can.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        # Checkpoint files of intermediate steps go once nothing refers to them.
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder, setting a local one only if unset.

    On a cluster ``spark.checkpoint.dir`` names shared storage, and it must be
    set: a folder on one machine would be lost with that machine.  Only a
    local-mode session (a laptop or a test) without the setting gets a fresh
    local folder, registered so that ``DataFrame.checkpoint()`` and the jobs'
    state live in one place.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
        current = tempfile.mkdtemp(prefix="cohortlens-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(current)
    return current


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared checkpoint folder for job outputs and state."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "cohortlens", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder that no earlier run used."""
    return shared_path(spark, *parts[:-1], f"{parts[-1]}-{uuid.uuid4().hex[:12]}")

"""Spark session and shared-folder helpers."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "actionlog", cores: int | str = "*", partitions: int = 8) -> SparkSession:
    """A local session for runs on one machine (tests, benchmarks, the CLI).

    The web UI is off; adaptive execution is on so shuffle partitions coalesce
    and skewed partitions split at run time.
    """
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
        .getOrCreate()
    )


def shared_root(spark: SparkSession) -> str:
    """The folder for files that the driver and all executors share.

    It is the cluster's ``spark.checkpoint.dir``, whatever file system that names.
    A local session without it gets one new temporary folder for as long as it
    runs; a cluster session without it is an error, since other machines would
    not see a temporary folder.
    """
    context = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not base:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a shared folder for this cluster")
        base = tempfile.mkdtemp(prefix="actionlog-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(base)
    return base.rstrip("/")


def shared_dir(spark: SparkSession, name: str) -> str:
    """A path under the shared folder that nothing uses yet; whoever writes there first creates it."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """The rows, computed once and kept in the shared folder, so that a lost executor costs nothing before them."""
    shared_root(rows.sparkSession)
    return rows.checkpoint()

"""Spark session and shared-folder helpers."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(master: str | None = None, shuffle_partitions: int | None = None,
                  app_name: str = "tagtrail", initial_partitions: int | None = None,
                  file_partition_bytes: str | None = None) -> SparkSession:
    """Session with the settings the jobs rely on.

    AQE re-plans joins, coalesces shuffle partitions at run time, and splits
    skewed partitions of joins (guest orders, the crawler visitor). On a
    cluster (no local master) shuffles start from ``initial_partitions``
    (default 16384) and AQE coalesces them towards 256 MB each; input splits
    are ``file_partition_bytes`` (default 256 MB). Local runs use
    ``shuffle_partitions`` directly. The UI is off: the jobs run unattended.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (
        builder.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    local = master is not None and is_local(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if not local:
        builder = (builder
                   .config("spark.sql.adaptive.coalescePartitions.initialPartitionNum",
                           str(initial_partitions or 16384))
                   .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256m")
                   .config("spark.sql.files.maxPartitionBytes", file_partition_bytes or "256m"))
    return builder.getOrCreate()


def is_local(master: str) -> bool:
    """Whether ``master`` runs everything in one process; ``local-cluster`` doesn't."""
    return master == "local" or master.startswith("local[")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and staged tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). Only
    when neither is set and the session is local, a fresh private folder is
    created and registered as the checkpoint folder. On a cluster a folder of
    one machine would lose rows, so a missing setting is an error there.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    ctx_dir = spark.sparkContext.getCheckpointDir()
    if conf_dir:
        if not ctx_dir:
            spark.sparkContext.setCheckpointDir(conf_dir)
        return conf_dir.rstrip("/")
    if ctx_dir:
        return ctx_dir.rstrip("/")
    if not is_local(spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tagtrail-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df):
    """``df`` computed once and saved in the shared checkpoint folder.

    Used before range partitioning: its sampling pass and the main pass then
    read the saved rows instead of recomputing the whole upstream plan.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)

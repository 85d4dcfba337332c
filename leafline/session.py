"""Session construction and shared working folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def build_session(
    master: str = "local[*]",
    app_name: str = "leafline",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    UTC session time, adaptive execution with skew-join handling, Arrow for
    pandas exchange and modest Arrow batches (image rows are wide).  On a
    cluster pass the real master and a shuffle-partition count sized to the
    data; adaptive execution coalesces small partitions at run time.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job outputs.

    Read from ``SparkContext.getCheckpointDir()`` or the ``spark.checkpoint.dir``
    setting.  Jobs never fall back to a machine-local folder: on a cluster that
    folder would vanish with the executor that wrote it.
    """
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no checkpoint folder: set spark.checkpoint.dir to a shared path "
            "(for example on HDFS or an object store) before running this job"
        )
    return root


def job_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the checkpoint root for one run of ``job``."""
    return os.path.join(checkpoint_root(spark).rstrip("/"), "leafline", job, uuid.uuid4().hex)

"""Session helpers: building a local session and resolving the shared work folder.

Jobs that write tables, checkpoints or staging files put them under the folder the
cluster names in ``spark.checkpoint.dir``. On a cluster that setting must point at
shared storage (HDFS, S3, ABFS, ...). Only a local-mode session without the setting
gets a private temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "tidewater",
                  extra_conf: dict | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, adaptive execution, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and the session runs in local mode, a private
    temporary folder is created and registered as the checkpoint directory.
    On a cluster an absent setting is an error: machine-local folders are not
    visible to other executors and do not survive their loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    current = sc.getCheckpointDir()
    if configured or current:
        folder = configured or current
        if not current:
            sc.setCheckpointDir(folder)
        return folder.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set; point it at shared storage before running jobs that write"
        )
    folder = tempfile.mkdtemp(prefix="tidewater-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_CONF, folder)
    return folder


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a fresh, never-reused folder under the shared folder; its first write creates it."""
    return f"{shared_folder(spark)}/{purpose}/run-{uuid.uuid4().hex[:12]}"

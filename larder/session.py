"""Spark session settings the jobs rely on."""

from __future__ import annotations

import re
import tempfile

from pyspark.sql import SparkSession

# Settings every job needs: UTC wall-clock times and adaptive execution (runtime
# re-planning, skew splitting and broadcast only of sides measured small at run time).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


# Checkpoint folders of local sessions without `spark.checkpoint.dir`, by application.
_LOCAL_FOLDERS: dict[str, str] = {}


def configure(spark: SparkSession) -> SparkSession:
    for key, value in REQUIRED_CONF.items():
        spark.conf.set(key, value)
    return spark


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "larder") -> SparkSession:
    """A local session for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        # small topics come as one file that a scan can't split
        .config("spark.larder.messageTasks", str(cores))
    )
    for key, value in REQUIRED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job state: the cluster's `spark.checkpoint.dir`.

    Only a local session (one machine, one file system) may leave it unset: it gets a fresh
    local folder. On a cluster that folder would differ per executor, so there it is an error."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        master = spark.sparkContext.master
        if not re.fullmatch(r"local(\[[^]]*\])?", master):
            raise ValueError(f"spark.checkpoint.dir must name a folder that all executors of {master} share")
        # the setting can't be changed once a session runs
        application = spark.sparkContext.applicationId
        root = _LOCAL_FOLDERS.get(application) or _LOCAL_FOLDERS.setdefault(application, tempfile.mkdtemp(prefix="larder-ckpt-"))
    spark.sparkContext.setCheckpointDir(root)
    return root

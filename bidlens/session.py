"""Spark session helpers: a tuned local session for development and the
shared folders that jobs write to.

On a cluster the session comes from the launcher; jobs only read settings
from it. ``spark.checkpoint.dir`` names the shared folder used to cut
lineage and to keep intermediate and output tables. A folder is only made up
here when the session has none and runs in local mode.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.bidlens.outputDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8,
                  app_name: str = "bidlens") -> SparkSession:
    """Session for tests and single-machine runs."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir``; when it is unset and Spark runs locally,
    a fresh folder is created and registered. On a cluster an unset value is
    an error, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    folder = tempfile.mkdtemp(prefix="bidlens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    sc.setCheckpointDir(folder)
    return folder


def output_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs: ``spark.bidlens.outputDir`` when set,
    else ``bidlens-output`` inside the checkpoint folder."""
    root = spark.conf.get(OUTPUT_DIR_CONF, None)
    if root:
        return root
    return os.path.join(checkpoint_dir(spark), "bidlens-output")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return os.path.join(output_root(spark), job, uuid.uuid4().hex[:12])

"""Session settings the library relies on.

All times are UTC: the session zone is pinned so that date keys and epoch
conversions never shift with the machine's zone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "marketmood",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or reuse a session with the settings every job here expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def default_folder(spark: SparkSession) -> str:
    """A new folder name in the user's home on the file system that ``fs.defaultFS`` names."""
    context = spark.sparkContext
    home = context._jvm.org.apache.hadoop.fs.FileSystem.get(context._jsc.hadoopConfiguration()).getHomeDirectory()
    return f"{home.toString()}/.marketmood/{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting always wins.
    Only when it is unset (a laptop or a test) is ``fallback`` used, or else a
    fresh folder in the user's home on the default file system, which every
    executor of a cluster reaches.
    """
    configured = spark.conf.get(CHECKPOINT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return str(configured)
    path = fallback or default_folder(spark)
    spark.conf.set(CHECKPOINT_KEY, path)
    spark.sparkContext.setCheckpointDir(path)
    return path

"""Spark session defaults and shared work folders.

Jobs that persist intermediate tables (to cut lineage or to make a write
idempotent) put them under the folder the cluster names in
``spark.checkpoint.dir``.  That setting is read from the running session;
only when it is unset (local runs, tests) does :func:`work_root` create a
private folder and register it as the checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings that matter for every job in this library.  AQE re-plans joins
# and coalesces shuffle partitions at run time and splits skewed join
# partitions (one reader can hold a large share of all ratings).
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "shelfwise", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, creating a private one only if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Folder for tables written by jobs (same file system as checkpoints)."""
    return checkpoint_root(spark)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named (not yet existing) path under the work root."""
    root = work_root(spark)
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"

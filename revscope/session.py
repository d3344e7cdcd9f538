"""Session settings and the shared working folder.

Jobs that write tables (stores, indexes, streaming state) write below the
cluster's shared checkpoint folder, ``spark.checkpoint.dir``. The folder is
read from the session; callers set it only when the session has none (for
example in local tests).
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings a review job wants on any cluster: adaptive execution re-plans
# joins and partition counts from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


# Part of every job folder's name: raising it keeps new code from resuming
# streams or reusing tables written with an older layout.
OUTPUT_LAYOUT = "6"


def build_session(master: str | None = None, app_name: str = "revscope",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or return a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a
    machine-local folder that other executors cannot see.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs, below the shared folder.

    The same job over the same inputs always gets the same folder, so a rerun
    overwrites its earlier output instead of adding a second copy.
    """
    digest = hashlib.sha1("\x00".join((OUTPUT_LAYOUT, *inputs)).encode("utf-8")).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/revscope/{job}/{digest}"


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as the checkpoint folder only when none is set."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        os.makedirs(fallback, exist_ok=True)
        spark.sparkContext.setCheckpointDir(fallback)
        root = spark.sparkContext.getCheckpointDir()
    return root

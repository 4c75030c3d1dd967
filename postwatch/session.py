"""Session settings and shared storage for jobs that write state.

Streaming checkpoints, sink folders, saved models and iterative jobs that
cut lineage all need durable storage every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; it is read from the
session and never replaced.  Only a local-mode session that has no such
setting (a laptop or a test) gets a private scratch folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.forceDeleteTempCheckpointLocation": "true",
}


def build_session(master: str | None = None, app_name: str = "postwatch",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs assume.

    Times are UTC (all event times in the data are UTC instants) and AQE is
    on so shuffle partition counts and skewed joins adapt at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if master and master.startswith("local"):
        # one machine: listing many partition folders from the driver is
        # faster than a distributed listing job
        builder = builder.config("spark.sql.sources.parallelPartitionDiscovery.threshold", "100000")
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Pin the session time zone the jobs rely on."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and models.

    Uses ``spark.checkpoint.dir`` (or a checkpoint folder already set on the
    context).  A local-mode session without one gets a private scratch
    folder; a cluster session without one is an error, because a folder on
    one machine is invisible to the executors and lost with it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder; jobs keep "
                "checkpoints, sinks and models there")
        root = tempfile.mkdtemp(prefix="postwatch-")
        sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the storage root for one run of one job."""
    root = storage_root(spark)
    if "://" in root and not root.startswith("file:"):
        return f"{root.rstrip('/')}/postwatch/{name}-{uuid.uuid4().hex[:12]}"
    path = root[len("file:"):] if root.startswith("file:") else root
    folder = os.path.join(path, "postwatch", f"{name}-{uuid.uuid4().hex[:12]}")
    os.makedirs(folder, exist_ok=True)
    return folder

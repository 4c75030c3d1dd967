"""Starting streaming queries with checkpoints and draining them.

Every query keeps its offsets and state in its own checkpoint folder, so a
restart resumes after the last committed micro-batch; sinks are either
Spark's exactly-once file sink or ``foreachBatch`` writers that overwrite
what the batch owns.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from postwatch.session import job_folder

LIVE_TRIGGER = {"processingTime": "5 seconds"}
DRAIN_TRIGGER = {"availableNow": True}


@dataclass
class StreamFolders:
    """Where one streaming job keeps its checkpoints and outputs."""
    root: str

    def checkpoint(self, name: str = "main") -> str:
        return os.path.join(self.root, "checkpoints", name)

    def output(self, name: str = "out") -> str:
        return os.path.join(self.root, name)

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> StreamFolders:
        return cls(job_folder(spark, job))


def start(df: DataFrame, checkpoint: str, output_mode: str = "append",
          trigger: dict | None = None, path: str | None = None, fmt: str = "parquet",
          foreach_batch: Callable[[DataFrame, int], None] | None = None,
          name: str | None = None) -> StreamingQuery:
    """Start ``df`` as a streaming query to a file sink or a batch writer.

    A drain (``availableNow``) skips the empty micro-batches Spark would
    otherwise run only to advance the watermark: the drained queries emit
    in complete, update or row-level append mode, where those batches
    change nothing.
    """
    trigger = trigger or DRAIN_TRIGGER
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**trigger)
    if name:
        writer = writer.queryName(name)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(fmt).option("path", path)
    conf = df.sparkSession.conf
    key = "spark.sql.streaming.noDataMicroBatches.enabled"
    before = conf.get(key, "true")
    if trigger.get("availableNow"):
        conf.set(key, "false")
    try:
        return writer.start()
    finally:
        conf.set(key, before)


def drain(*queries: StreamingQuery) -> None:
    """Process everything available to the queries, then stop them."""
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()
    for q in queries:
        if q.exception() is not None:
            raise RuntimeError(f"streaming query failed: {q.exception()}")

"""Writers: message envelopes, per-batch snapshots and running results.

All writers are deterministic in their input and overwrite exactly the
partitions they own, so a micro-batch that is run again after a failure
leaves the same files behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.session import job_folder


def bounded_envelopes(items: DataFrame, item: Column, max_rows: int = 500) -> DataFrame:
    """Pack tagged messages into JSON arrays of at most ``max_rows`` items.

    Items meet by the partition and offset of their message, ``max_rows``
    offsets at a time, so a group is bounded by the number of tags a message
    can have, and the same items always give the same envelopes, whatever
    order they come in.  Returns ``value`` (the JSON array) and ``n_items``.
    """
    grouped = (items.groupBy("topic", "partition", F.floor(F.col("offset") / max_rows).alias("_run"))
                    .agg(F.array_sort(F.collect_list(F.struct("offset", item.alias("item")))).alias("_items")))
    starts = F.sequence(F.lit(1), F.size("_items"), F.lit(max_rows))
    cut = grouped.select(F.explode(F.transform(starts, lambda i: F.slice("_items", i, max_rows))).alias("_items"))
    return cut.select(F.to_json(F.col("_items.item")).alias("value"), F.size("_items").alias("n_items"))


def write_batch_partition(df: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write ``df`` as partition ``batch_id=<id>`` of ``path``, replacing
    only that partition, so re-running a batch is idempotent."""
    (df.withColumn("batch_id", F.lit(batch_id).cast("long"))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy("batch_id").format(fmt).save(path))


def write_running(df: DataFrame, path: str, batch_id: int) -> None:
    """Store the full running result after a micro-batch.

    Two folders take turns, so while one is replaced the other still holds
    the result before it.
    """
    df.withColumn("_batch", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{path}/turn={batch_id % 2}")


def read_running(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest running result; no rows before the first one is stored."""
    if not has_partitions(spark, path, "turn"):
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(f"{schema}, _batch long").parquet(path)
    return stored.where(F.col("_batch") == stored.agg(F.max("_batch")).scalar()).drop("_batch", "turn")


def fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def has_files(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder that holds stored files."""
    fs, hpath = fs_path(spark, path)
    return fs.exists(hpath) and any(not st.getPath().getName().startswith(("_", ".")) for st in fs.listStatus(hpath))


def has_partitions(spark: SparkSession, path: str, column: str) -> bool:
    """Whether ``path`` holds at least one ``column=<value>`` folder."""
    fs, hpath = fs_path(spark, path)
    if not fs.exists(hpath):
        return False
    return any(st.getPath().getName().startswith(column + "=") for st in fs.listStatus(hpath))


def store_table(df: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table and read it back.

    Without ``folder`` the table goes to a fresh one under the shared storage
    root, so no earlier run's table is overwritten.
    """
    path = f"{folder or job_folder(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

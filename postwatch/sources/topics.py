"""The message log: topics of UTF-8 messages with Kafka's columns.

Two transports share one shape (topic, partition, offset, timestamp, key,
value).  ``kafka`` subscribes to a broker through Spark's Kafka source;
``files`` reads landed copies of the log from Parquet, in batch or as a
file stream.  Landed copies may repeat a message, so every read keeps one
row per (topic, partition, offset).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.sources.tables import read_table, stream_table, table_path

MESSAGE_KEY = ["topic", "partition", "offset"]
MESSAGE_COLUMNS = ["topic", "partition", "offset", "timestamp", "key", "value"]


def dedupe_messages(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per message, however late it comes.

    A stream remembers the key of every message, three small values each.
    Only a caller who can bound how late messages are should pass a
    ``watermark``: it lets that state expire, and drops what comes later.
    """
    if df.isStreaming and watermark:
        return df.withWatermark("timestamp", watermark).dropDuplicates(MESSAGE_KEY + ["timestamp"])
    return df.dropDuplicates(MESSAGE_KEY)


def log_ends(spark: SparkSession, base: str, topics: list[str]) -> DataFrame:
    """The last landed offset of each partition, a row per partition."""
    return (read_table(spark, base, "feed_messages").where(F.col("topic").isin(topics))
            .groupBy("topic", "partition").agg(F.max("offset").alias("_end")))


def read_topic(spark: SparkSession, base: str, topic: str | list[str],
               starting_offsets: str = "earliest", streaming: bool = False,
               transport: str = "files", bootstrap_servers: str | None = None,
               watermark: str | None = None, dedupe: bool = True, ends: DataFrame | None = None) -> DataFrame:
    """Messages of one topic (or several), once each.

    ``starting_offsets`` is ``earliest`` (the whole log) or ``latest`` (only
    messages arriving after the subscription).  A streaming read resumes
    from its checkpoint after a restart, so nothing is lost or repeated; from
    landed files, ``latest`` then needs the ``ends`` (:func:`log_ends`) of the
    first start.
    """
    topics = [topic] if isinstance(topic, str) else list(topic)
    if transport == "kafka":
        reader = spark.readStream if streaming else spark.read
        df = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .load()
              .select(*MESSAGE_COLUMNS))
        return df
    if transport != "files":
        raise ValueError(f"unknown transport {transport!r}")
    df = stream_table(spark, base, "feed_messages") if streaming else read_table(spark, base, "feed_messages")
    df = df.where(F.col("topic").isin(topics)).select(*MESSAGE_COLUMNS)
    if starting_offsets == "latest":
        # Only messages after the current end of each partition.
        ends = log_ends(spark, base, topics) if ends is None else ends
        df = (df.join(F.broadcast(ends), ["topic", "partition"], "left")
                .where(F.col("_end").isNull() | (F.col("offset") > F.col("_end")))
                .drop("_end"))
    elif starting_offsets != "earliest":
        raise ValueError("starting_offsets is 'earliest' or 'latest'")
    return dedupe_messages(df, watermark) if dedupe else df


def write_topic(df: DataFrame, path: str | None = None, topic: str | None = None,
                transport: str = "files", bootstrap_servers: str | None = None,
                mode: str = "append") -> None:
    """Publish ``df``'s ``value`` (and optional ``key``) column as messages.

    With ``kafka`` the rows go to the broker from the executors.  With
    ``files`` they land as Parquet under ``path`` with the log's columns, so
    a reader sees the same shape either way.
    """
    if transport == "kafka":
        out = df.select(*[c for c in ("key", "value") if c in df.columns])
        out.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers) \
            .option("topic", topic).save()
        return
    cols = [F.col(c) for c in df.columns]
    if "key" not in df.columns:
        cols.append(F.lit(None).cast("binary").alias("key"))
    if "topic" not in df.columns:
        cols.append(F.lit(topic).alias("topic"))
    df.select(*cols).write.mode(mode).parquet(path)


@dataclass(frozen=True)
class FileLog:
    """A message log kept in files, a folder of landed messages per topic.

    Publishing only adds files.  A batch that is published again after a
    failure repeats its messages under the same partition and offset, and
    readers take each of those once.
    """
    root: str

    def folder(self, topic: str) -> str:
        """The folder to pass to readers of landed tables."""
        return f"{self.root}/{topic}"

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(self.folder(topic), "feed_messages"))
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(path)
        return read_topic(spark, self.folder(topic), topic, streaming=True)

    def publish(self, messages: DataFrame, topic: str) -> None:
        """Append messages (``partition``, ``offset``, ``timestamp``, ``key``, ``value``)."""
        write_topic(messages, table_path(self.folder(topic), "feed_messages"), topic)


@dataclass(frozen=True)
class KafkaLog:
    """The same log on a live broker, which gives its own offsets: there a
    message published twice is known by its key."""
    bootstrap_servers: str

    def subscribe(self, spark: SparkSession, topic: str) -> DataFrame:
        messages = read_topic(spark, "", topic, streaming=True, transport="kafka",
                              bootstrap_servers=self.bootstrap_servers)
        own = F.concat_ws(":", "partition", "offset").cast("binary")
        return messages.withColumn("_id", F.coalesce("key", own)).dropDuplicates(["topic", "_id"]).drop("_id")

    def publish(self, messages: DataFrame, topic: str) -> None:
        write_topic(messages, topic=topic, transport="kafka", bootstrap_servers=self.bootstrap_servers)

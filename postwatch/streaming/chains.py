"""Live jobs that feed each other through a message log.

A chain is a list of stages in the order in which messages pass them.  Each
stage is a function from a trigger to a started streaming query with its own
checkpoint, so any of them can stop and resume alone.  On a live broker all
run at once and without end:

    log = KafkaLog("broker:9092")
    lines = log.subscribe(spark, schemas.LINE_TOPIC)
    stages = mention_chain(spark, tables, lines, log, StreamFolders("/jobs/mentions"), model)
    queries = [stage(LIVE_TRIGGER) for stage in stages]
    spark.streams.awaitAnyTermination()

The ``run_*`` functions take landed messages instead, keep the log in files
and let each stage finish what is there before the next begins.

A published message is named after the message it was made from (partition,
offset and key), so one that is published again after a failure counts once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from postwatch import schemas
from postwatch.functions.messages import decode_value, parse_post, unpack_envelopes
from postwatch.functions.text import compose_line
from postwatch.operators import aggregates as agg
from postwatch.operators import sentiment as S
from postwatch.operators.posts import tag_array
from postwatch.plans import feeds, inputs
from postwatch.sources.sinks import read_running
from postwatch.sources.topics import FileLog, KafkaLog, read_topic
from postwatch.streaming.jobs import MENTIONS, post_envelope_elements, running_writer, saved_model_path
from postwatch.streaming.runner import StreamFolders, drain, start

Stage = Callable[[dict | None], StreamingQuery]

LABELS = "entity string, " + ", ".join(f"{s} long" for s in S.SENTIMENTS)


def _envelopes(tagged: DataFrame, item: Callable[[Column], Column]) -> DataFrame:
    """One message per tagged row: a JSON array of ``item(entity)``, never empty."""
    value = F.to_json(F.transform("entities", item))
    return tagged.where(F.size("entities") > 0).select(
        "partition", "offset", "timestamp", F.concat_ws(":", "topic", "partition", "offset").cast("binary").alias("key"),
        F.encode(value, "UTF-8").alias("value"))


def _publisher(messages: DataFrame, log: FileLog | KafkaLog, topic: str, checkpoint: str) -> Stage:
    return lambda trigger: start(messages, checkpoint, "append", trigger,
                                 foreach_batch=lambda batch, _: log.publish(batch, topic))


def _running(results: DataFrame, checkpoint: str, path: str,
             finish: Callable[[DataFrame], DataFrame] | None = None) -> Stage:
    return lambda trigger: start(results, checkpoint, "complete", trigger, foreach_batch=running_writer(path, finish))


def mention_chain(spark: SparkSession, base: str, lines: DataFrame, log: FileLog | KafkaLog, folders: StreamFolders,
                  model: PipelineModel) -> list[Stage]:
    """Tag ``lines``, publish the tagged ones, and keep running counts of
    mentions and of sentiment from the published messages."""
    entities, names = inputs.entities(spark, base), feeds.tracked_names(spark, base)
    tagged = _envelopes(tag_array(lines.withColumn("line", decode_value("value")), entities),
                        lambda e: F.struct(e.alias("ID"), F.col("line").alias("line")))

    def items() -> DataFrame:
        messages = log.subscribe(spark, schemas.LINE_ENVELOPE_TOPIC)
        return unpack_envelopes(messages.withColumn("text", decode_value("value")), schemas.LINE_ITEM)

    labels = S.predict(model, items().select(F.col("ID").alias("entity"), "line"), "line").groupBy("entity").agg(
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in S.SENTIMENTS])
    return [
        _publisher(tagged, log, schemas.LINE_ENVELOPE_TOPIC, folders.checkpoint("tagger")),
        _running(agg.mention_tallies(items(), names), folders.checkpoint("counter"), folders.output("mentions"),
                 lambda tallies: agg.finish_tallies(tallies, names)),
        _running(labels, folders.checkpoint("scorer"), folders.output("labels")),
    ]


def read_mentions(spark: SparkSession, base: str, folders: StreamFolders) -> DataFrame:
    """The chain's current counts, one row per tracked entity, zeros included."""
    counts = (agg.entity_names(inputs.entities(spark, base)).distinct()
              .join(read_running(spark, folders.output("mentions"), MENTIONS), "entity", "left")
              .join(read_running(spark, folders.output("labels"), LABELS), "entity", "left"))
    return counts.fillna(0)


def run_live_mention_chain(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Mentions and sentiment per tracked entity, through the whole chain."""
    folders = folders or StreamFolders.fresh(spark, "mention-chain")
    lines = read_topic(spark, base, schemas.LINE_TOPIC, streaming=True)
    model = S.load_model(saved_model_path(spark, base))
    for stage in mention_chain(spark, base, lines, FileLog(folders.output("log")), folders, model):
        drain(stage(trigger))
    return read_mentions(spark, base, folders)


def _snapshots(totals: DataFrame, item: Column, log: FileLog | KafkaLog, topic: str, checkpoint: str) -> Stage:
    """Publish all of ``totals`` as one message after each micro-batch: a JSON
    array of JSON strings.  The format asks for a single value, so it grows
    with the number of groups."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        value = F.to_json(F.array_sort(F.collect_list(F.to_json(item))))
        log.publish(batch.agg(F.encode(value, "UTF-8").alias("value")).select(
            F.lit(0).alias("partition"), F.lit(batch_id).cast("long").alias("offset"),
            F.current_timestamp().alias("timestamp"), F.lit(str(batch_id)).cast("binary").alias("key"), "value"), topic)
    return lambda trigger: start(totals, checkpoint, "complete", trigger, foreach_batch=publish)


def top_post_chain(spark: SparkSession, base: str, posts: DataFrame, log: FileLog | KafkaLog,
                   folders: StreamFolders) -> list[Stage]:
    """Parse and tag post messages, publish the tagged ones, and publish
    running engagement and domain snapshots made from them.

    Messages that cannot be parsed go to the ``quarantine`` folder as they came.
    """
    parsed = posts.withColumn("post", parse_post(decode_value("value")))
    good = parsed.where(~F.col("post.corrupt")).withColumn("line", compose_line("post.title", "post.text"))
    fields = [F.col(f"post.{f.name}").alias(f.name) for f in schemas.POST_MESSAGE.fields]
    tagged = _envelopes(tag_array(good, inputs.entities(spark, base)),
                        lambda e: F.struct(e.alias("ID"), F.struct(*fields).alias("post_data")))
    bad = parsed.where("post.corrupt").select("topic", "partition", "offset", "timestamp", "value")

    def elements() -> DataFrame:
        return post_envelope_elements(log.subscribe(spark, schemas.POST_ENVELOPE_TOPIC))

    engagement = F.struct(F.col("entity").alias("ID"), F.col("total_upvotes").alias("sum(upvotes)"),
                          F.col("total_comments").alias("sum(comments)"))
    domain = F.struct(F.col("entity").alias("ID"), "domain", F.col("n").alias("count"))
    return [
        lambda trigger: start(bad, folders.checkpoint("quarantine"), "append", trigger, folders.output("quarantine")),
        _publisher(tagged, log, schemas.POST_ENVELOPE_TOPIC, folders.checkpoint("tagger")),
        _snapshots(agg.engagement_totals(elements()), engagement, log, schemas.ENGAGEMENT_SNAPSHOT_TOPIC,
                   folders.checkpoint("engagement")),
        _snapshots(elements().groupBy("entity", "domain").agg(F.count(F.lit(1)).alias("n")), domain, log,
                   schemas.DOMAIN_SNAPSHOT_TOPIC, folders.checkpoint("domains")),
    ]


def read_last_snapshots(spark: SparkSession, log: FileLog) -> DataFrame:
    """The items of the last engagement and the last domain snapshot in ``log``."""
    def last(topic: str) -> DataFrame:
        messages = feeds.decoded(spark, log.folder(topic), topic)
        return messages.where(F.col("offset") == messages.agg(F.max("offset")).scalar())
    newest = last(schemas.ENGAGEMENT_SNAPSHOT_TOPIC).unionByName(last(schemas.DOMAIN_SNAPSHOT_TOPIC))
    return feeds.snapshot_items(newest).select("topic", "entity", "domain", "n", "upvotes", "comments")


def run_top_post_chain(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                       trigger: dict | None = None) -> DataFrame:
    """The charts' last snapshots, through the whole chain."""
    folders = folders or StreamFolders.fresh(spark, "top-post-chain")
    log = FileLog(folders.output("log"))
    posts = read_topic(spark, base, schemas.POST_TOPIC, streaming=True)
    for stage in top_post_chain(spark, base, posts, log, folders):
        drain(stage(trigger))
    return read_last_snapshots(spark, log)

"""Reports over the message log: decoding, parsing, envelopes, snapshots,
capture windows and audits.

Messages are read once each per (topic, partition, offset) and decoded as
UTF-8 with invalid sequences replaced, so one bad producer cannot stop a
consumer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch import schemas
from postwatch.functions.messages import (cast_count, decode_value, envelope_items, parse_post,
                                          unpack_envelopes as unpack, unpack_snapshots as unpack_snaps)
from postwatch.operators import audits, capture
from postwatch.operators.aggregates import finish_tallies, listed_names, mention_tallies
from postwatch.operators.common import ordered_index
from postwatch.operators.matching import tag_terms
from postwatch.operators.posts import relevant
from postwatch.plans import inputs
from postwatch.sources.sinks import store_table
from postwatch.sources.tables import read_table
from postwatch.sources.topics import read_topic as read_log_topic


def decoded(spark: SparkSession, base: str, topic: str | list[str]) -> DataFrame:
    """Messages of ``topic``, once each, with ``text`` decoded from ``value``."""
    return read_log_topic(spark, base, topic).withColumn("text", decode_value("value"))


def read_topic(spark: SparkSession, base: str, topic: str = schemas.LINE_TOPIC) -> DataFrame:
    """A topic from the earliest offset, one row per message."""
    return read_log_topic(spark, base, topic, "earliest").select(
        "topic", "partition", "offset", "timestamp", "key", "value")


def decode_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line messages as text, invalid UTF-8 repaired."""
    return decoded(spark, base, schemas.LINE_TOPIC).select("partition", "offset", "text")


def parse_posts(spark: SparkSession, base: str) -> DataFrame:
    """Post messages (JSON or Python dict literals) as five strings."""
    msgs = decoded(spark, base, schemas.POST_TOPIC)
    return msgs.select("partition", "offset", parse_post("text").alias("p")).select(
        "partition", "offset", "p.title", "p.text", "p.url", "p.upvotes", "p.comments", "p.corrupt")


def unpack_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Line envelopes as one row per tagged line."""
    msgs = decoded(spark, base, schemas.LINE_ENVELOPE_TOPIC)
    return (unpack(msgs, schemas.LINE_ITEM, keep=("partition", "offset"))
            .select("partition", "offset", "pos", F.col("ID").alias("entity"), "line"))


def post_envelope_items(spark: SparkSession, base: str) -> DataFrame:
    msgs = decoded(spark, base, schemas.POST_ENVELOPE_TOPIC)
    return (unpack(msgs, schemas.POST_ITEM)
            .select("topic", "partition", "offset", "pos", F.col("ID").alias("entity"),
                    "post_data.title", "post_data.text", "post_data.url",
                    "post_data.upvotes", "post_data.comments"))


def flatten_tagged(spark: SparkSession, base: str) -> DataFrame:
    """Post envelopes as one flat row per tagged post, fields as strings."""
    return post_envelope_items(spark, base)


def cast_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Envelope upvote and comment strings as 64-bit integers."""
    items = post_envelope_items(spark, base)
    return items.select("topic", "partition", "offset", "pos", "entity",
                        cast_count("upvotes").alias("upvotes"), cast_count("comments").alias("comments"))


def unpack_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Engagement and domain snapshots as one row per item."""
    return snapshot_items(decoded(spark, base, [schemas.ENGAGEMENT_SNAPSHOT_TOPIC, schemas.DOMAIN_SNAPSHOT_TOPIC]))


def snapshot_items(msgs: DataFrame) -> DataFrame:
    """The items of decoded snapshot messages, with the columns of their topic."""
    items = unpack_snaps(msgs)
    is_domain = F.col("topic") == schemas.DOMAIN_SNAPSHOT_TOPIC
    return items.select(
        "topic", "partition", "offset", "pos", "entity",
        F.when(is_domain, F.col("domain")).alias("domain"),
        F.when(is_domain, F.col("n")).alias("n"),
        F.when(~is_domain, F.col("upvotes")).alias("upvotes"),
        F.when(~is_domain, F.col("comments")).alias("comments"))


def _non_empty_snapshots(msgs: DataFrame) -> DataFrame:
    items = envelope_items("text", schemas.T.StringType())
    return msgs.where(F.coalesce(F.size(items), F.lit(0)) >= 1)


def snapshot_steps(spark: SparkSession, base: str, hours_per_step: int = 6) -> DataFrame:
    """Non-empty engagement snapshots numbered in log order, six hours apart."""
    snaps = _non_empty_snapshots(decoded(spark, base, schemas.ENGAGEMENT_SNAPSHOT_TOPIC))
    steps = ordered_index(snaps.select("partition", "offset", "timestamp"),
                          [F.col("timestamp"), F.col("partition"), F.col("offset")], "step")
    return steps.select("partition", "offset", "timestamp", "step",
                        (F.col("step") * hours_per_step).cast("int").alias("hours"))


def snapshot_growth(spark: SparkSession, base: str, hours_per_step: int = 6, folder: str | None = None) -> DataFrame:
    """Per snapshot step and entity, the running totals the snapshot holds,
    stored as a table for the growth charts."""
    steps = snapshot_steps(spark, base).select("partition", "offset", "step")
    items = unpack_snaps(decoded(spark, base, schemas.ENGAGEMENT_SNAPSHOT_TOPIC)).where(F.col("entity").isNotNull())
    last = (items.join(steps, ["partition", "offset"]).groupBy("step", "entity")
                 .agg(F.max_by(F.struct("upvotes", "comments"), "pos").alias("_last")))
    series = last.select(F.col("step").cast("int").alias("step"),
                         (F.col("step") * hours_per_step).cast("int").alias("hours"),
                         "entity", "_last.upvotes", "_last.comments")
    return store_table(series, "snapshot-growth", folder)


def domain_share(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Links per domain across entities, from the latest domain snapshot,
    stored as a table for charting.

    Snapshots are cumulative, so only the newest parseable, non-empty one
    counts; finding it is one partial max over (timestamp, partition,
    offset), and only its items are summed.
    """
    snaps = _non_empty_snapshots(decoded(spark, base, schemas.DOMAIN_SNAPSHOT_TOPIC))
    latest = snaps.agg(F.max_by(F.struct("topic", "partition", "offset", "text"),
                                F.struct("timestamp", "partition", "offset")).alias("m")).select("m.*")
    items = unpack_snaps(latest.where(F.col("text").isNotNull()))
    totals = items.groupBy("domain").agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"))
    return store_table(totals, "domain-share", folder)


def relevant_lines(spark: SparkSession, base: str) -> DataFrame:
    """Line messages containing a relevance keyword, each once.

    Landed copies of a message are identical, so the keyword filter runs
    before deduplication and only relevant lines are shuffled.
    """
    raw = read_log_topic(spark, base, schemas.LINE_TOPIC, dedupe=False)
    lines = raw.withColumn("line", decode_value("value"))
    kept = relevant(lines, inputs.keywords(spark, base))
    return kept.dropDuplicates(["topic", "partition", "offset"])


def captured_lines(spark: SparkSession, base: str, capture_s: int = 120, pause_s: int = 30) -> DataFrame:
    return capture.capture_windows(relevant_lines(spark, base), "timestamp", capture_s, pause_s)


def capture_windows(spark: SparkSession, base: str) -> DataFrame:
    """Relevant lines in 120-second windows, lines in 30-second pauses dropped."""
    return captured_lines(spark, base).select("partition", "offset", "window_start", "window_end", "line")


def window_corpus(spark: SparkSession, base: str) -> DataFrame:
    """Each capture window's lines, in arrival order, as one text."""
    return capture.window_corpus(captured_lines(spark, base))


def extractive_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Each capture window's three most representative lines."""
    return capture.extractive_summaries(captured_lines(spark, base))


def build_prompts(spark: SparkSession, base: str) -> DataFrame:
    """One summary prompt per (template with marker, capture window)."""
    return capture.build_prompts(window_corpus(spark, base), read_table(spark, base, "prompt_templates"))


def keyword_hit_counts(spark: SparkSession, base: str) -> DataFrame:
    """Lines each relevance keyword catches, and those only it catches."""
    lines = decoded(spark, base, schemas.LINE_TOPIC).select("topic", "partition", "offset", "text")
    kws = inputs.keywords(spark, base)
    pairs = kws.select(F.col("keyword").alias("label"), F.lower("keyword").alias("term"))
    per_msg = tag_terms(lines, F.lower(F.col("text")), pairs, "label", "term", "ks", as_array=True)
    counted = (per_msg.select(F.explode("ks").alias("keyword"), (F.size("ks") == 1).alias("alone"))
                      .groupBy("keyword")
                      .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("alone"), 1)).alias("only")))
    return (kws.select("keyword").join(counted, "keyword", "left")
               .select("keyword", F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                       F.coalesce("only", F.lit(0)).cast("long").alias("only")))


def late_message_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per topic partition: messages, late ones and the largest lag."""
    msgs = read_table(spark, base, "feed_messages").dropDuplicates(["topic", "partition", "offset"])
    return audits.late_messages(msgs)


def corrupt_message_quarantine(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Messages no consumer can read, with the reason; the stored quarantine
    table also holds their raw values."""
    msgs = read_table(spark, base, "feed_messages").dropDuplicates(["topic", "partition", "offset"])
    bad = audits.quarantine_reasons(msgs).select("topic", "partition", "offset", "reason", "value")
    return store_table(bad, "quarantine", folder).drop("value")


def tracked_names(spark: SparkSession, base: str) -> list[str]:
    return listed_names(inputs.entities(spark, base).select("entity"))


def line_envelope_elements(spark: SparkSession, base: str) -> DataFrame:
    msgs = decoded(spark, base, schemas.LINE_ENVELOPE_TOPIC)
    return unpack(msgs, schemas.LINE_ITEM)


def mention_counter(spark: SparkSession, base: str) -> DataFrame:
    """The live counter's figures from the line envelopes."""
    names = tracked_names(spark, base)
    return finish_tallies(mention_tallies(line_envelope_elements(spark, base), names), names)

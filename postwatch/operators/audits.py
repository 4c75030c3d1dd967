"""Data-quality audits of the message log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postwatch import schemas
from postwatch.functions.messages import decode_value, envelope_items, is_valid_utf8, parse_post

ARRAY_TOPICS = [schemas.LINE_ENVELOPE_TOPIC, schemas.POST_ENVELOPE_TOPIC,
                schemas.ENGAGEMENT_SNAPSHOT_TOPIC, schemas.DOMAIN_SNAPSHOT_TOPIC]


def quarantine_reasons(messages: DataFrame) -> DataFrame:
    """Messages no consumer can read, with the first reason that applies:
    invalid_utf8, empty, unparseable (post messages) or not_array
    (envelopes and snapshots).  Lines need only be valid UTF-8."""
    text = decode_value("value")
    array_ok = envelope_items(text, schemas.T.StringType()).isNotNull()
    reason = (F.when(F.col("value").isNotNull() & ~is_valid_utf8("value"), F.lit("invalid_utf8"))
               .when(F.col("value").isNull() | (F.length("value") == 0), F.lit("empty"))
               .when((F.col("topic") == schemas.POST_TOPIC) & parse_post(text)["corrupt"],
                     F.lit("unparseable"))
               .when(F.col("topic").isin(ARRAY_TOPICS) & ~array_ok, F.lit("not_array")))
    return messages.withColumn("reason", reason).where(F.col("reason").isNotNull())


def late_messages(messages: DataFrame, chunk: int = 1 << 16) -> DataFrame:
    """Per (topic, partition): messages, late messages and the largest lag.

    A message is late when its timestamp is behind the greatest timestamp
    of any lower offset in its partition.  That running maximum is computed
    in two levels so no topic partition has to sit in one task: offsets are
    cut into chunks, each chunk's maximum is carried forward over the (far
    fewer) chunk rows, and each message combines the carry with a running
    maximum inside its own chunk.
    """
    keyed = (messages.select("topic", "partition", "offset", "timestamp",
                             F.floor(F.col("offset") / chunk).alias("_chunk"))
                     .repartition("topic", "partition", "_chunk"))
    in_chunk = Window.partitionBy("topic", "partition", "_chunk")
    running = (keyed.withColumn("_inner", F.max("timestamp").over(
                        in_chunk.orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)))
                    .withColumn("_cmax", F.max("timestamp").over(in_chunk)))
    chunks = running.select("topic", "partition", "_chunk", "_cmax").dropDuplicates(
        ["topic", "partition", "_chunk"])
    carry_w = (Window.partitionBy("topic", "partition").orderBy("_chunk")
                     .rowsBetween(Window.unboundedPreceding, -1))
    carry = chunks.select("topic", "partition", "_chunk", F.max("_cmax").over(carry_w).alias("_carry"))
    prior = (running.join(carry, ["topic", "partition", "_chunk"])
                    .withColumn("_prior", F.greatest("_inner", "_carry")))
    lag_us = F.unix_micros("_prior") - F.unix_micros("timestamp")
    late = F.col("_prior").isNotNull() & (F.col("timestamp") < F.col("_prior"))
    return (prior.groupBy("topic", "partition")
                 .agg(F.count(F.lit(1)).alias("n_messages"),
                      F.count(F.when(late, 1)).alias("n_late"),
                      F.coalesce(F.max(F.when(late, F.floor(lag_us / F.lit(1_000_000)))), F.lit(0))
                      .cast("long").alias("max_lag_seconds")))

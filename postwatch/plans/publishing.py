"""Jobs that publish or store results: topics, envelopes, archives,
summaries and the current-posts table.

Each job writes under a fresh folder of the shared storage root and
returns what it wrote, read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch import schemas
from postwatch.functions.messages import encode_post
from postwatch.operators import capture
from postwatch.operators.clusters import repost_clusters as find_clusters
from postwatch.operators.common import top_k_per_group
from postwatch.operators.posts import FETCH_KEY, erase_withdrawn, latest_posts, listing_posts, tag, with_line
from postwatch.operators.summaries import summarize_windows as summarize
from postwatch.plans import feeds, inputs
from postwatch.session import job_folder
from postwatch.sources import archive, merged, sinks
from postwatch.sources.tables import read_table, rename_posts
from postwatch.sources.topics import write_topic as publish

LISTING_AS_OF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def publish_messages(df: DataFrame, path: str, topic: str) -> None:
    """Append rows with a ``value`` to the log at ``path``, a partition per
    Spark partition, with offsets that go on where the stored ones end."""
    spark = df.sparkSession
    end = spark.read.parquet(path).agg(F.max("offset")).first()[0] if sinks.has_files(spark, path) else None
    publish(df.select("*", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
                      (F.monotonically_increasing_id() + F.lit(0 if end is None else end + 1)).alias("offset"),
                      F.current_timestamp().alias("timestamp")), path, topic)


def write_topic(spark: SparkSession, base: str) -> DataFrame:
    """Publish each post's line as one UTF-8 message, then read them back."""
    posts = inputs.posts(spark, base).select("post_id", F.encode("line", "UTF-8").alias("value"))
    path = job_folder(spark, "line-topic")
    publish_messages(posts, path, schemas.LINE_TOPIC)
    return spark.read.parquet(path).select("post_id", "value")


def write_envelopes(spark: SparkSession, base: str, max_rows: int = 500) -> DataFrame:
    """Tagged lines of the line topic as bounded {ID, line} envelopes."""
    lines = feeds.decoded(spark, base, schemas.LINE_TOPIC).select("topic", "partition", "offset",
                                                                  F.col("text").alias("line"))
    tagged = tag(lines, inputs.entities(spark, base))
    env = sinks.bounded_envelopes(tagged, F.struct(F.col("entity").alias("ID"), "line"), max_rows)
    env = env.select(F.encode("value", "UTF-8").alias("value"), "n_items")
    path = job_folder(spark, "line-envelopes")
    publish_messages(env, path, schemas.LINE_ENVELOPE_TOPIC)
    return spark.read.parquet(path).select(F.decode("value", "UTF-8").alias("value"), "n_items")


def top_post_publish(spark: SparkSession, base: str, subreddit: str = "politics",
                     as_of: dt.datetime = LISTING_AS_OF, k: int = 10) -> DataFrame:
    """The day's k highest-scored posts of one subreddit, each published as
    a JSON post message; selection happens before any tagging."""
    listing = listing_posts(inputs.submissions(spark, base), subreddit, as_of, "1 day")
    top = listing.orderBy(F.col("upvotes").desc(), F.col("post_id").asc()).limit(k)
    ranked = top_k_per_group(top.withColumn("_all", F.lit(0)), ["_all"],
                             [F.col("upvotes").desc(), F.col("post_id").asc()], k)
    msgs = ranked.select("post_id", F.col("rank").cast("int").alias("rank"), encode_post().alias("value"))
    path = job_folder(spark, "post-topic")
    publish_messages(msgs, path, schemas.POST_TOPIC)
    return spark.read.parquet(path).select("post_id", "rank", "value")


def write_text_archive(spark: SparkSession, base: str) -> DataFrame:
    """Captured relevant lines written to one archive folder per window."""
    path = job_folder(spark, "text-archive")
    archive.write_text_archive(feeds.captured_lines(spark, base), path)
    return archive.read_text_archive_rows(spark, path).select(
        "window_start", "topic", "partition", "offset", "line")


def read_text_archive(spark: SparkSession, base: str) -> DataFrame:
    """The archive written by capture, read back whole per window."""
    path = job_folder(spark, "text-archive")
    archive.write_text_archive(feeds.captured_lines(spark, base), path)
    return archive.read_text_archive(spark, path)


def store_summaries(spark: SparkSession, base: str, path: str | None = None,
                    summarizer=None) -> DataFrame:
    """Summarise capture windows not yet stored and store text with summary.

    Windows already in the store are skipped, so a rerun (or a retried
    task) never asks the summarizer twice for the same window.
    """
    path = path or job_folder(spark, "summaries")
    captured = feeds.captured_lines(spark, base)
    done = archive.stored_windows(spark, path)
    if done is not None:
        captured = captured.join(done, "window_start", "left_anti")
    templates = read_table(spark, base, "prompt_templates") if summarizer else None
    records = summarize(captured, templates, summarizer)
    archive.write_summaries(records, path)
    return archive.read_summaries(spark, path)


def lead_lines(n: int = 2):
    """A stand-in summarizer: the first ``n`` post lines of a prompt.

    It takes the place of a chat model where none can be reached; any
    function from prompt text to summary text can be passed instead.
    """
    # Runs on the executors: it captures only plain values, so workers
    # need nothing from this package to run it.
    marker = capture.PROMPT_MARKER + "\n"

    def summarize_prompt(prompt: str) -> str:
        body = prompt.split(marker, 1)[-1]
        return "\n".join(body.splitlines()[:n])
    return summarize_prompt


def summarize_windows(spark: SparkSession, base: str) -> DataFrame:
    """One summary per capture window through a caller's summarizer."""
    return store_summaries(spark, base, summarizer=lead_lines())


def write_summaries(spark: SparkSession, base: str) -> DataFrame:
    """Stored (window_start, text, summary) records, non-ASCII kept."""
    return store_summaries(spark, base)


def interval_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Capture, prompt, summarise and store every capture window."""
    return store_summaries(spark, base, summarizer=lead_lines())


CURRENT_COLUMNS = ["post_id", "ts", "subreddit", "author", "title", "text", "url", "upvotes", "comments",
                   "retrieved_at"]


def merge_latest_posts(landed: DataFrame, path: str, buckets: int = 64) -> None:
    """Upsert landed fetches into the current-posts table under ``path``.

    Two tables, both bucketed by post_id: ``fetches`` holds each distinct
    (post_id, retrieved_at) once, and ``current`` holds per post its newest
    fetch, first_seen and n_fetches, recomputed with partial aggregates for
    the touched buckets only.  The newest fetch wins whatever order batches
    arrive in, and applying a batch twice changes nothing.
    """
    fetches_path, current_path = f"{path}/fetches", f"{path}/current"
    rows = rename_posts(landed).select(*CURRENT_COLUMNS)
    touched = merged.merge_into(rows, fetches_path, ["post_id", "retrieved_at"], [],
                                bucket_by=["post_id"], buckets=buckets)
    if not touched:
        return
    fetches = merged.read_merged(landed.sparkSession, fetches_path, touched)
    newest = F.max_by(F.struct(*CURRENT_COLUMNS), "retrieved_at")
    current = (fetches.groupBy("post_id")
                      .agg(newest.alias("_n"), F.min("retrieved_at").alias("first_seen"),
                           F.count(F.lit(1)).alias("n_fetches"))
                      .select("_n.*", "first_seen", "n_fetches"))
    merged.replace_buckets(current, current_path, touched, ["post_id"], buckets)


def read_latest_posts(spark: SparkSession, path: str) -> DataFrame:
    t = merged.read_merged(spark, f"{path}/current")
    return t.select(*CURRENT_COLUMNS[:-1], "retrieved_at", "first_seen",
                    F.col("n_fetches").cast("long").alias("n_fetches"))


def upsert_latest_posts(spark: SparkSession, base: str, buckets: int = 64) -> DataFrame:
    """Merge every landed fetch into a stored current-posts table.

    ``buckets`` fixes the table's hash layout at creation; pick about one
    bucket per gigabyte of current posts.
    """
    path = job_folder(spark, "latest-posts")
    merge_latest_posts(inputs.submissions(spark, base), path, buckets)
    return read_latest_posts(spark, path)


def purge_deletions(landed: DataFrame, path: str, buckets: int = 64) -> list[int]:
    """Add landed fetches to the stored ones at ``path`` without withdrawn values.

    Buckets that the fetches touch are written anew and their old files
    emptied, so no readable copy of a withdrawn text or author stays behind.
    Returns these buckets.
    """
    return merged.merge_into(landed, path, FETCH_KEY, [], bucket_by=["post_id"], buckets=buckets, finish=erase_withdrawn)


def deletion_purge(spark: SparkSession, base: str) -> DataFrame:
    """Every landed fetch, stored without what its post's newest fetch withdrew."""
    path = job_folder(spark, "purged-fetches")
    purge_deletions(inputs.submissions(spark, base), path)
    return merged.read_merged(spark, path).select("post_id", "retrieved_at", "author", "title", "selftext")


def repost_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Posts linked by a shared external link or the same normalised title."""
    posts = with_line(latest_posts(inputs.submissions(spark, base), extra=("is_self",)))
    return find_clusters(posts)

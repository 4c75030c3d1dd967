"""The live jobs, each as a streaming query with its own checkpoint.

Each ``run_*`` function starts its query on the landed files (as a file
stream), drains what is available, stops, and returns the sink's content
as a batch DataFrame.  In production the same builders run with the live
trigger on a Kafka source; only the source and trigger change.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch import schemas
from postwatch.functions.messages import cast_count, decode_value, parse_post, unpack_envelopes
from postwatch.functions.text import compose_line, extract_domain
from postwatch.operators import aggregates as agg
from postwatch.operators import capture
from postwatch.operators import sentiment as S
from postwatch.operators.common import top_k_per_group
from postwatch.operators.posts import distinct_fetches, relevant, tag, tag_array
from postwatch.plans import corpus, inputs
from postwatch.operators.aggregates import finish_tallies, mention_tallies
from postwatch.plans.feeds import tracked_names
from postwatch.sources import merged, sinks
from postwatch.sources.tables import rename_posts, stream_table
from postwatch.sources.topics import log_ends, read_topic
from postwatch.streaming.runner import LIVE_TRIGGER, StreamFolders, drain, start

# No job may drop a row for being late, so keys are remembered for good.
WATERMARK = None

MENTIONS = "entity string, posts long, occurrences long, wire_count long"
TOTALS = "entity string, total_upvotes long, total_comments long"


def _folders(spark, job, folders):
    return folders or StreamFolders.fresh(spark, job)


# ---- builders: streaming DataFrame in, streaming DataFrame out -------------

def tagged_fetches(submissions: DataFrame, entities: DataFrame) -> DataFrame:
    """(post_id, retrieved_at, entity) for each distinct landed fetch."""
    fetches = distinct_fetches(submissions, WATERMARK)
    lines = fetches.select("post_id", "retrieved_at", "created_utc",
                           compose_line("title", "selftext").alias("line"))
    return tag(lines, entities)


def decoded_lines(messages: DataFrame) -> DataFrame:
    return messages.withColumn("line", decode_value("value"))


def post_envelope_elements(messages: DataFrame) -> DataFrame:
    """Elements of post envelopes with an ID, counts cast to integers."""
    items = unpack_envelopes(messages.withColumn("text", decode_value("value")), schemas.POST_ITEM)
    return (items.where(F.col("ID").isNotNull())
                 .select(F.col("ID").alias("entity"),
                         cast_count("post_data.upvotes").alias("upvotes"),
                         cast_count("post_data.comments").alias("comments"),
                         extract_domain("post_data.url").alias("domain")))


# ---- runs -----------------------------------------------------------------

def run_stream_tagged(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                      trigger: dict | None = LIVE_TRIGGER) -> DataFrame:
    """Tag landed submissions as they arrive; append-only output."""
    f = _folders(spark, "stream-tagged", folders)
    stream = tagged_fetches(stream_table(spark, base, "submissions"), inputs.entities(spark, base))
    q = start(stream.select("post_id", "retrieved_at", "entity"), f.checkpoint(), "append",
              trigger, path=f.output())
    drain(q)
    return spark.read.parquet(f.output())


def running_writer(path: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """A batch writer that keeps the newest full result at ``path``.

    ``finish`` makes the stored result from the batch's rows, which are worked
    out whole first: a join reads no further than it finds matches, and Spark
    rejects a batch if any part of its running state was not read to the end.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        if finish is None:
            sinks.write_running(batch, path, batch_id)
            return
        batch = batch.persist()
        try:
            batch.count()
            sinks.write_running(finish(batch), path, batch_id)
        finally:
            batch.unpersist()
    return write


def run_stream_engagement(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                          trigger: dict | None = None) -> DataFrame:
    """All-time upvote and comment totals per entity, re-emitted in full."""
    f = _folders(spark, "stream-engagement", folders)
    msgs = read_topic(spark, base, schemas.POST_ENVELOPE_TOPIC, streaming=True, watermark=WATERMARK)
    totals = agg.engagement_totals(post_envelope_elements(msgs))
    q = start(totals, f.checkpoint("engagement"), "complete", trigger,
              foreach_batch=running_writer(f.output("engagement")))
    drain(q)
    return agg.rank_engagement(sinks.read_running(spark, f.output("engagement"), TOTALS))


def run_stream_domains(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                       trigger: dict | None = None, output_mode: str = "complete",
                       buckets: int = 64) -> DataFrame:
    """All-time link counts per entity and domain.

    ``complete`` re-emits the whole table after each trigger.  For large
    streams, where the number of linked domains keeps growing, ``update``
    emits only the counts a trigger changed and merges them into a table
    bucketed by (entity, domain), so each trigger writes what changed.
    """
    f = _folders(spark, "stream-domains", folders)
    msgs = read_topic(spark, base, schemas.POST_ENVELOPE_TOPIC, streaming=True, watermark=WATERMARK)
    counts = post_envelope_elements(msgs).groupBy("entity", "domain").agg(F.count(F.lit(1)).alias("n"))
    if output_mode == "update":
        out = f.output("domains-table")

        def merge(batch: DataFrame, batch_id: int) -> None:
            # the null domain is a group of its own; key on (is null, value)
            keyed = (batch.withColumn("_batch", F.lit(batch_id))
                          .withColumn("_no_domain", F.col("domain").isNull())
                          .withColumn("_domain_key", F.coalesce(F.col("domain"), F.lit(""))))
            merged.merge_into(keyed, out, ["entity", "_no_domain", "_domain_key"], [F.col("_batch")],
                              buckets=buckets)
        q = start(counts, f.checkpoint("domains-update"), "update", trigger, foreach_batch=merge)
        drain(q)
        return merged.read_merged(spark, out).select("entity", "domain", "n")
    q = start(counts, f.checkpoint("domains"), "complete", trigger,
              foreach_batch=running_writer(f.output("domains")))
    drain(q)
    return sinks.read_running(spark, f.output("domains"), "entity string, domain string, n long")


def run_engagement_domain_job(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                              trigger: dict | None = None) -> DataFrame:
    """Both aggregates over one envelope stream, each with its own
    checkpoint, joined per (entity, domain) for reading."""
    f = _folders(spark, "engagement-domains", folders)
    engagement = run_stream_engagement(spark, base, f, trigger)
    domains = run_stream_domains(spark, base, f, trigger)
    return (domains.join(engagement.select("entity", "total_upvotes", "total_comments"), "entity", "left")
                   .select("entity", "domain", "n",
                           F.coalesce("total_upvotes", F.lit(0)).cast("long").alias("total_upvotes"),
                           F.coalesce("total_comments", F.lit(0)).cast("long").alias("total_comments")))


def run_stream_mentions(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Running mention counts per entity over the raw line stream."""
    f = _folders(spark, "stream-mentions", folders)
    names = tracked_names(spark, base)
    msgs = decoded_lines(read_topic(spark, base, schemas.LINE_TOPIC, streaming=True, watermark=WATERMARK))
    tagged = tag(msgs.select("topic", "partition", "offset", "line"), inputs.entities(spark, base))
    tallies = mention_tallies(tagged.withColumnRenamed("entity", "ID"), names)
    write = running_writer(f.output(), lambda batch: finish_tallies(batch, names))
    drain(start(tallies, f.checkpoint(), "complete", trigger, foreach_batch=write))
    return sinks.read_running(spark, f.output(), MENTIONS)


_model_paths: dict[tuple, str] = {}


def saved_model_path(spark: SparkSession, base: str) -> str:
    """The classifier for ``base``, saved once per session to shared storage."""
    key = corpus.corpus_version(spark, base)
    if key not in _model_paths:
        path = StreamFolders.fresh(spark, "sentiment-model").output("model")
        S.save_model(corpus.sentiment_model(spark, base), path)
        _model_paths[key] = path
    return _model_paths[key]


def run_stream_sentiment(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                         trigger: dict | None = None) -> DataFrame:
    """Counts per entity and predicted sentiment of the raw line stream,
    scored by the saved model; each line is scored once."""
    f = _folders(spark, "stream-sentiment", folders)
    model = S.load_model(saved_model_path(spark, base))
    entities = inputs.entities(spark, base)
    msgs = decoded_lines(read_topic(spark, base, schemas.LINE_TOPIC, streaming=True, watermark=WATERMARK))
    lines = tag_array(msgs.select("topic", "partition", "offset", "line"), entities, out_col="_entities")
    scored = S.predict(model, lines.where(F.size("_entities") > 0), "line")
    counts = (scored.select(F.explode("_entities").alias("entity"), "sentiment")
                    .groupBy("entity", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    q = start(counts, f.checkpoint(), "complete", trigger, foreach_batch=running_writer(f.output()))
    drain(q)
    return sinks.read_running(spark, f.output(), "entity string, sentiment string, n long")


def run_live_sentiment_job(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Entity-by-sentiment grid of the line envelopes, zeros included,
    rewritten after each trigger."""
    f = _folders(spark, "live-sentiment", folders)
    model = S.load_model(saved_model_path(spark, base))
    entities = inputs.entities(spark, base)
    msgs = read_topic(spark, base, schemas.LINE_ENVELOPE_TOPIC, streaming=True, watermark=WATERMARK)
    items = unpack_envelopes(msgs.withColumn("text", decode_value("value")), schemas.LINE_ITEM)
    scored = S.predict(model, items.select(F.col("ID").alias("entity"), "line"), "line")
    counts = scored.groupBy("entity", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    write = running_writer(f.output(), lambda batch: corpus.full_grid(entities, batch).drop("position"))
    drain(start(counts, f.checkpoint(), "complete", trigger, foreach_batch=write))
    return sinks.read_running(spark, f.output(), "entity string, sentiment string, label string, n long")


def run_mention_counter_job(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                            trigger: dict | None = None) -> DataFrame:
    """The live mention counter over the line envelopes, kept across restarts."""
    f = _folders(spark, "mention-counter", folders)
    names = tracked_names(spark, base)
    msgs = read_topic(spark, base, schemas.LINE_ENVELOPE_TOPIC, streaming=True, watermark=WATERMARK)
    items = unpack_envelopes(msgs.withColumn("text", decode_value("value")), schemas.LINE_ITEM)
    tallies = mention_tallies(items, names)
    write = running_writer(f.output(), lambda batch: finish_tallies(batch, names))
    drain(start(tallies, f.checkpoint(), "complete", trigger, foreach_batch=write))
    return sinks.read_running(spark, f.output(), MENTIONS)


def run_capture_windows(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                        trigger: dict | None = None, capture_s: int = 120, pause_s: int = 30) -> DataFrame:
    """Relevant lines assigned to capture windows on a stream, appended."""
    f = _folders(spark, "capture-windows", folders)
    msgs = decoded_lines(read_topic(spark, base, schemas.LINE_TOPIC, streaming=True, watermark=WATERMARK))
    rel = relevant(msgs.select("topic", "partition", "offset", "timestamp", "line"), inputs.keywords(spark, base))
    cap = capture.capture_windows(rel, "timestamp", capture_s, pause_s)
    q = start(cap.select("partition", "offset", "window_start", "window_end", "line"),
              f.checkpoint(), "append", trigger, path=f.output())
    drain(q)
    return spark.read.parquet(f.output())


def run_hourly_mention_windows(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                               trigger: dict | None = None) -> DataFrame:
    """Distinct posts per entity and hour of creation, late fetches included.

    Each post counts once per (entity, hour) however often it is fetched:
    a deduplication keyed by (entity, post, creation time) feeds an hourly
    count.  Updated counts are merged into the output table after every
    trigger.  No watermark limits how late a fetch may land.
    """
    f = _folders(spark, "hourly-mentions", folders)
    sub = stream_table(spark, base, "submissions")
    lines = sub.select("post_id", "created_utc", compose_line("title", "selftext").alias("line"))
    tagged = tag(lines, inputs.entities(spark, base)).dropDuplicates(["entity", "post_id", "created_utc"])
    counts = (tagged.groupBy("entity", F.window("created_utc", "1 hour").start.alias("window_start"))
                    .agg(F.count(F.lit(1)).alias("n")))
    out = f.output()

    def write(batch: DataFrame, batch_id: int) -> None:
        # one row per entity and hour: a small table, a few buckets
        merged.merge_into(batch.withColumn("_batch", F.lit(batch_id)), out,
                         ["entity", "window_start"], [F.col("_batch")], buckets=16)
    q = start(counts, f.checkpoint(), "update", trigger, foreach_batch=write)
    drain(q)
    return merged.read_merged(spark, out).select("entity", "window_start", "n")


def run_engagement_leaderboard(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                               trigger: dict | None = None, k: int = 5, buckets: int = 64) -> DataFrame:
    """Each subreddit's current top posts by score on the landed stream.

    State keyed by post_id keeps each post's newest fetch and every
    subreddit it was seen in.  The posts table is stored by subreddit, so a
    trigger reads and writes only the subreddits it changes; a post that
    moved stays in its old subreddit as a row without a score, which takes
    it off that board.  Boards are stored whole, one row per subreddit.
    """
    f = _folders(spark, "leaderboard", folders)
    sub = distinct_fetches(stream_table(spark, base, "submissions"), WATERMARK)
    current = (sub.groupBy("post_id")
                  .agg(F.max_by(F.struct("retrieved_at", "subreddit", "score"), "retrieved_at").alias("now"),
                       F.collect_set("subreddit").alias("seen_in"))
                  .select("post_id", "now", "seen_in"))
    posts_path, boards_path = f.output("posts"), f.output("boards")

    def write(batch: DataFrame, batch_id: int) -> None:
        score = F.when(F.col("subreddit") == F.col("now.subreddit"), F.col("now.score"))
        rows = (batch.withColumn("subreddit", F.explode("seen_in"))
                     .select("subreddit", "post_id", F.col("now.retrieved_at").alias("retrieved_at"), score.alias("score")))
        touched = merged.merge_into(rows, posts_path, ["subreddit", "post_id"], [F.col("retrieved_at")],
                                    bucket_by=["subreddit"], buckets=buckets)
        if not touched:
            return
        changed = rows.select("subreddit").distinct()
        stored = merged.read_merged(spark, posts_path, touched).join(changed, "subreddit", "left_semi").where("score is not null")
        top = top_k_per_group(stored, ["subreddit"], [F.col("score").desc(), F.col("post_id").asc()], k)
        boards = changed.join(top.groupBy("subreddit").agg(F.collect_list(F.struct("rank", "post_id", "score")).alias("board")),
                              "subreddit", "left")
        merged.merge_into(boards.withColumn("_batch", F.lit(batch_id)), boards_path, ["subreddit"], [F.col("_batch")], buckets=8)
    q = start(current, f.checkpoint(), "update", trigger, foreach_batch=write)
    drain(q)
    return merged.read_merged(spark, boards_path).select("subreddit", F.inline("board")).select(
        "subreddit", F.col("rank").cast("int").alias("rank"), "post_id", "score")


def run_write_snapshots(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                        trigger: dict | None = None) -> DataFrame:
    """Full running engagement totals stored per micro-batch, stamped with
    batch id and time; a batch run twice replaces its own partition."""
    f = _folders(spark, "snapshots", folders)
    msgs = read_topic(spark, base, schemas.POST_ENVELOPE_TOPIC, streaming=True, watermark=WATERMARK)
    totals = agg.engagement_totals(post_envelope_elements(msgs))
    out = f.output()

    def write(batch: DataFrame, batch_id: int) -> None:
        stamped = batch.withColumn("emitted_at", F.lit(dt.datetime.now(dt.timezone.utc)).cast("timestamp"))
        sinks.write_batch_partition(stamped, out, batch_id)
    q = start(totals, f.checkpoint(), "complete", trigger, foreach_batch=write)
    drain(q)
    return spark.read.parquet(out).select(F.col("batch_id").cast("long").alias("batch_id"), "emitted_at",
                                          "entity", "total_upvotes", "total_comments")


def run_ingest_submissions(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                           trigger: dict | None = None) -> DataFrame:
    """Land raw submissions once per (post_id, retrieved_at) into the raw
    posts table; the file sink's log makes reruns and restarts exact."""
    f = _folders(spark, "ingest", folders)
    sub = distinct_fetches(stream_table(spark, base, "submissions"), WATERMARK)
    raw = rename_posts(sub).select("post_id", "retrieved_at", "ts", "subreddit", "author", "title", "text",
                                   "url", "is_self", "upvotes", "comments")
    q = start(raw, f.checkpoint(), "append", trigger, path=f.output())
    drain(q)
    return spark.read.parquet(f.output())


def run_live_line_tagging(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                          trigger: dict | None = LIVE_TRIGGER, max_rows: int = 500) -> DataFrame:
    """Decode and tag the raw line stream; publish tagged lines as bounded
    {ID, line} envelopes.  Each batch overwrites its own partitions."""
    f = _folders(spark, "live-line-tagging", folders)
    msgs = decoded_lines(read_topic(spark, base, schemas.LINE_TOPIC, streaming=True, watermark=WATERMARK))
    tagged = tag(msgs.select("topic", "partition", "offset", "line"), inputs.entities(spark, base))
    rows_path, env_path = f.output("tagged"), f.output("envelopes")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            sinks.write_batch_partition(batch, rows_path, batch_id)
            env = sinks.bounded_envelopes(batch, F.struct(F.col("entity").alias("ID"), "line"), max_rows)
            sinks.write_batch_partition(env, env_path, batch_id)
        finally:
            batch.unpersist()
    q = start(tagged.select("topic", "partition", "offset", "entity", "line"), f.checkpoint(), "append",
              trigger, foreach_batch=write)
    drain(q)
    return spark.read.parquet(rows_path).select("topic", "partition", "offset", "entity", "line")


def run_hot_post_tagging_job(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                             trigger: dict | None = LIVE_TRIGGER, max_rows: int = 500) -> DataFrame:
    """Parse post messages, quarantine corrupt ones, tag the rest and
    publish {ID, post_data} envelopes."""
    f = _folders(spark, "hot-post-tagging", folders)
    msgs = read_topic(spark, base, schemas.POST_TOPIC, streaming=True, watermark=WATERMARK)
    parsed = msgs.select("topic", "partition", "offset", "value",
                         parse_post(decode_value("value")).alias("p"))
    rows_path, env_path, bad_path = f.output("tagged"), f.output("envelopes"), f.output("quarantine")
    entities = inputs.entities(spark, base)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            bad = batch.where("p.corrupt").select("topic", "partition", "offset", "value",
                                                  F.lit("unparseable").alias("reason"))
            sinks.write_batch_partition(bad, bad_path, batch_id)
            good = batch.where(~F.col("p.corrupt")).select("topic", "partition", "offset", "p.title", "p.text",
                                                          "p.url", "p.upvotes", "p.comments")
            tagged = tag(good.withColumn("line", compose_line("title", "text")), entities).drop("line")
            tagged = tagged.persist()
            sinks.write_batch_partition(tagged, rows_path, batch_id)
            post = F.struct("title", "text", "url", "upvotes", "comments")
            env = sinks.bounded_envelopes(tagged, F.struct(F.col("entity").alias("ID"), post.alias("post_data")),
                                          max_rows)
            sinks.write_batch_partition(env, env_path, batch_id)
            tagged.unpersist()
        finally:
            batch.unpersist()
    q = start(parsed, f.checkpoint(), "append", trigger, foreach_batch=write)
    drain(q)
    return spark.read.parquet(rows_path).select("topic", "partition", "offset", "entity", "title", "text",
                                                "url", "upvotes", "comments")


def run_read_topic(spark: SparkSession, base: str, topic: str = schemas.LINE_TOPIC,
                   starting_offsets: str = "earliest", folders: StreamFolders | None = None,
                   trigger: dict | None = None) -> DataFrame:
    """Subscribe to one topic and land its messages once each.

    The checkpoint records the processed offsets, so a restarted run
    continues after them; ``latest`` skips what the log held at the first
    start, which is stored beside the checkpoint.
    """
    f = _folders(spark, "read-topic", folders)
    ends = None
    if starting_offsets == "latest":
        path = f.output("first-start")
        if not sinks.has_files(spark, path):
            log_ends(spark, base, [topic]).write.mode("append").parquet(path)
        ends = spark.read.parquet(path)
    msgs = read_topic(spark, base, topic, starting_offsets, streaming=True, watermark=WATERMARK, ends=ends)
    q = start(msgs.select("topic", "partition", "offset", "timestamp", "key", "value"), f.checkpoint(),
              "append", trigger, path=f.output())
    drain(q)
    return spark.read.parquet(f.output())


def run_read_posts(spark: SparkSession, base: str, since: dt.datetime | None = None,
                   folders: StreamFolders | None = None, trigger: dict | None = None) -> DataFrame:
    """The landed submission feed as a file stream, from ``since`` on."""
    from postwatch.sources.tables import read_posts
    f = _folders(spark, "read-posts", folders)
    q = start(read_posts(spark, base, since, streaming=True), f.checkpoint(), "append", trigger,
              path=f.output())
    drain(q)
    return spark.read.parquet(f.output())

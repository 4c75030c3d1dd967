"""Streaming jobs: the final result equals the batch result, and a restart
from the checkpoint counts nothing twice."""

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

import brute
from compare import normalise, spark_rows
from postwatch import schemas
from postwatch.functions.messages import decode_value
from postwatch.operators import aggregates as agg
from postwatch.operators import sentiment as S
from postwatch.operators.posts import latest_posts, tag
from postwatch.plans import corpus, feeds, inputs
from postwatch.sources.tables import read_table
from postwatch.streaming import jobs
from postwatch.streaming.runner import StreamFolders


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_stream_tagged_equals_batch(spark, base):
    got = jobs.run_stream_tagged(spark, base, trigger=None)
    batch = jobs.tagged_fetches(read_table(spark, base, "submissions"), inputs.entities(spark, base))
    assert spark_rows(got) == spark_rows(batch.select("post_id", "retrieved_at", "entity"))


def test_engagement_stream_restart_does_not_double_count(spark, base):
    folders = StreamFolders.fresh(spark, "engagement-restart")
    first = spark_rows(jobs.run_stream_engagement(spark, base, folders))
    again = spark_rows(jobs.run_stream_engagement(spark, base, folders))
    assert first == again
    items = feeds.cast_engagement(spark, base)
    batch = agg.rank_engagement(agg.engagement_totals(items))
    assert first == spark_rows(batch)


def test_domain_stream_equals_batch(spark, base):
    got = jobs.run_stream_domains(spark, base)
    items = feeds.post_envelope_items(spark, base).where(F.col("entity").isNotNull())
    batch = agg.domain_counts(items)
    assert spark_rows(got) == spark_rows(batch.select("entity", "domain", "n"))


def test_stream_mentions_equal_plain_python(spark, base):
    got = spark_rows(jobs.run_stream_mentions(spark, base))
    ents = brute.entities(base)
    names = sorted({e["entity"] for e in ents})
    rows = []
    for m in brute.messages(base, {"reddit_producer"}):
        if m["text"] is None:
            continue
        low = m["text"].lower()
        for n in names:
            if any(e["term"] in low for e in ents if e["entity"] == n):
                rows.append((n, m["text"]))
    want = []
    for n in names:
        own = [l for e, l in rows if e == n]
        want.append((n, len(own), sum(l.count(n) for l in own), len(own) + sum(l.count(n) for _, l in rows)))
    assert got == normalise(want)


def test_mention_counter_restart(spark, base):
    folders = StreamFolders.fresh(spark, "counter-restart")
    first = spark_rows(jobs.run_mention_counter_job(spark, base, folders))
    again = spark_rows(jobs.run_mention_counter_job(spark, base, folders))
    assert first == again == spark_rows(feeds.mention_counter(spark, base))


def test_a_large_mention_counter_keeps_its_counts(spark, base, large_joins):
    assert spark_rows(jobs.run_mention_counter_job(spark, base)) == spark_rows(feeds.mention_counter(spark, base))


def test_a_large_live_sentiment_grid_is_whole(spark, base, large_joins):
    items = feeds.unpack_envelopes(spark, base)
    counts = S.predict(corpus.sentiment_model(spark, base), items, "line").groupBy("entity", "sentiment").agg(F.count(F.lit(1)).alias("n"))
    want = corpus.full_grid(inputs.entities(spark, base), counts).drop("position")
    got = jobs.run_live_sentiment_job(spark, base)
    assert spark_rows(got) == spark_rows(want.select(got.columns))


def test_a_large_mention_stream_keeps_its_counts(spark, base, large_joins):
    lines = feeds.decoded(spark, base, schemas.LINE_TOPIC).withColumnRenamed("text", "line")
    counts = agg.mention_counts(tag(lines, inputs.entities(spark, base)), feeds.tracked_names(spark, base))
    assert spark_rows(jobs.run_stream_mentions(spark, base)) == spark_rows(counts)


def test_hourly_windows_equal_plain_python(spark, base):
    import pyarrow.parquet as pq
    subs = pq.read_table(os.path.join(base, "submissions.parquet")).to_pylist()
    ents = brute.entities(base)
    seen = set()
    for r in subs:
        line = (r["title"] or "") + " " + (r["selftext"] or "")
        for e in ents:
            if e["term"] in line.lower():
                c = r["created_utc"].astimezone(dt.timezone.utc).replace(tzinfo=None)
                seen.add((e["entity"], c.replace(minute=0, second=0, microsecond=0), r["post_id"]))
    want = collections.Counter((e, w) for e, w, _ in seen)
    got = spark_rows(jobs.run_hourly_mention_windows(spark, base))
    assert got == normalise([(e, w, n) for (e, w), n in want.items()])


def test_leaderboard_equals_batch(spark, base):
    got = spark_rows(jobs.run_engagement_leaderboard(spark, base))
    posts = latest_posts(read_table(spark, base, "submissions"))
    from postwatch.operators.common import top_k_per_group
    want = top_k_per_group(posts, ["subreddit"], [F.col("upvotes").desc(), F.col("post_id").asc()], 5)
    assert got == spark_rows(want.select("subreddit", F.col("rank").cast("int"), "post_id",
                                         F.col("upvotes").alias("score")))


def test_snapshots_last_batch_holds_totals(spark, base):
    rows = jobs.run_write_snapshots(spark, base)
    last = rows.agg(F.max("batch_id")).first()[0]
    final = rows.where(F.col("batch_id") == last).select("entity", "total_upvotes", "total_comments")
    batch = agg.engagement_totals(feeds.cast_engagement(spark, base))
    assert spark_rows(final) == spark_rows(batch)
    per_batch = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), F.countDistinct("entity").alias("d"))
    assert all(r.n == r.d for r in per_batch.collect())


def test_ingest_rerun_is_exact(spark, base):
    folders = StreamFolders.fresh(spark, "ingest-rerun")
    first = jobs.run_ingest_submissions(spark, base, folders)
    n_first = first.count()
    again = jobs.run_ingest_submissions(spark, base, folders)
    distinct = read_table(spark, base, "submissions").select("post_id", "retrieved_at").distinct().count()
    assert n_first == again.count() == distinct
    assert again.select("post_id", "retrieved_at").distinct().count() == distinct


def test_live_line_tagging_envelopes(spark, base):
    folders = StreamFolders.fresh(spark, "line-tagging")
    rows = jobs.run_live_line_tagging(spark, base, folders, trigger=None, max_rows=7)
    env = spark.read.parquet(folders.output("envelopes"))
    sizes = [r.n_items for r in env.collect()]
    assert sizes and all(1 <= s <= 7 for s in sizes)
    items = env.select(F.explode(F.from_json("value", "array<struct<ID:string,line:string>>")).alias("i"))
    assert spark_rows(items.select("i.ID", "i.line")) == spark_rows(rows.select("entity", "line"))
    lines = feeds.decoded(spark, base, schemas.LINE_TOPIC).select("topic", "partition", "offset",
                                                                  F.col("text").alias("line"))
    assert spark_rows(rows) == spark_rows(tag(lines, inputs.entities(spark, base))
                                          .select("topic", "partition", "offset", "entity", "line"))


def test_hot_post_tagging_quarantines_corrupt(spark, base):
    folders = StreamFolders.fresh(spark, "hot-posts")
    rows = jobs.run_hot_post_tagging_job(spark, base, folders, trigger=None)
    bad = spark.read.parquet(folders.output("quarantine"))
    parsed = feeds.parse_posts(spark, base)
    assert bad.count() == parsed.where("corrupt").count()
    good = parsed.where(~F.col("corrupt")).withColumn("line", F.concat(F.coalesce("title", F.lit("")), F.lit(" "),
                                                                       F.coalesce("text", F.lit(""))))
    want = tag(good, inputs.entities(spark, base))
    assert rows.count() == want.count()


def test_stream_sentiment_matches_batch_model(spark, base):
    got = spark_rows(jobs.run_stream_sentiment(spark, base))
    model = corpus.sentiment_model(spark, base)
    lines = (read_table(spark, base, "feed_messages").where(F.col("topic") == schemas.LINE_TOPIC)
             .dropDuplicates(["topic", "partition", "offset"]).select(decode_value("value").alias("line")))
    scored = S.predict(model, lines, "line")
    want = tag(scored, inputs.entities(spark, base)).groupBy("entity", "sentiment").count()
    assert got == spark_rows(want)


def test_capture_stream_equals_batch(spark, base):
    got = jobs.run_capture_windows(spark, base)
    assert spark_rows(got) == spark_rows(feeds.capture_windows(spark, base))


def test_topic_stream_resumes_after_a_stop(spark, base):
    folders = StreamFolders.fresh(spark, "topic-resume")
    first = jobs.run_read_topic(spark, base, folders=folders)
    again = jobs.run_read_topic(spark, base, folders=folders)
    batch = feeds.read_topic(spark, base)
    assert spark_rows(first) == spark_rows(again) == spark_rows(batch)


def test_latest_offsets_skip_the_existing_log(spark, base):
    assert jobs.run_read_topic(spark, base, starting_offsets="latest").count() == 0


def test_post_stream_equals_batch(spark, base):
    since = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
    from postwatch.plans import reports
    got = jobs.run_read_posts(spark, base, since)
    assert spark_rows(got) == spark_rows(reports.read_posts(spark, base, since))


def test_domain_stream_update_mode_equals_complete(spark, base):
    complete = spark_rows(jobs.run_stream_domains(spark, base))
    folders = StreamFolders.fresh(spark, "domains-update")
    update = spark_rows(jobs.run_stream_domains(spark, base, folders, output_mode="update", buckets=8))
    again = spark_rows(jobs.run_stream_domains(spark, base, folders, output_mode="update", buckets=8))
    assert update == complete == again

"""Chained live jobs: input in several parts and restarts change nothing."""

import pytest
from pyspark.sql import functions as F

from compare import spark_rows
from postwatch import schemas
from postwatch.functions.messages import cast_count
from postwatch.functions.text import compose_line
from postwatch.operators import aggregates as agg
from postwatch.operators import sentiment as S
from postwatch.operators.posts import tag
from postwatch.plans import feeds, inputs
from postwatch.session import job_folder
from postwatch.sources.topics import FileLog
from postwatch.streaming import chains, jobs
from postwatch.streaming.runner import StreamFolders

PARTS = 3


@pytest.fixture()
def growing(spark, odd):
    """A folder of tables whose message log grows part by part."""
    base = job_folder(spark, "growing-log")
    for name in ("tracked_entities", "sentiment_corpus"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    messages = spark.read.parquet(f"{odd}/feed_messages.parquet")

    def parts():
        for k in range(PARTS):
            part = messages.where(F.pmod(F.xxhash64("offset"), F.lit(PARTS)) == k)
            part.coalesce(1).write.mode("append").parquet(f"{base}/feed_messages.parquet")
            yield k
    return base, parts


def test_mentions_and_sentiment_through_messages(spark, growing):
    base, parts = growing
    folders = StreamFolders.fresh(spark, "mention-chain-case")
    for _ in parts():
        found = chains.run_live_mention_chain(spark, base, folders)
    rows = spark_rows(found)
    assert rows == spark_rows(chains.run_live_mention_chain(spark, base, folders))
    lines = feeds.decoded(spark, base, schemas.LINE_TOPIC).withColumnRenamed("text", "line")
    tagged = tag(lines, inputs.entities(spark, base))
    counts = agg.mention_counts(tagged, feeds.tracked_names(spark, base))
    assert spark_rows(found.select(counts.columns)) == spark_rows(counts)
    scored = S.predict(S.load_model(jobs.saved_model_path(spark, base)), tagged, "line")
    want = scored.groupBy("entity").pivot("sentiment", S.SENTIMENTS).count().fillna(0)
    assert spark_rows(found.where("posts > 0").select(want.columns)) == spark_rows(want)


def test_a_large_chain_keeps_its_counts(spark, odd, large_joins):
    found = chains.run_live_mention_chain(spark, odd)
    lines = feeds.decoded(spark, odd, schemas.LINE_TOPIC).withColumnRenamed("text", "line")
    counts = agg.mention_counts(tag(lines, inputs.entities(spark, odd)), feeds.tracked_names(spark, odd))
    assert spark_rows(found.select(counts.columns)) == spark_rows(counts)


def test_last_snapshots_of_top_posts(spark, growing):
    base, parts = growing
    folders = StreamFolders.fresh(spark, "top-post-chain-case")
    for _ in parts():
        found = chains.run_top_post_chain(spark, base, folders)
    rows = spark_rows(found)
    assert rows == spark_rows(chains.run_top_post_chain(spark, base, folders))
    posts = feeds.parse_posts(spark, base)
    tagged = tag(posts.where("not corrupt").withColumn("line", compose_line("title", "text")), inputs.entities(spark, base))
    tagged = tagged.withColumns({c: cast_count(c) for c in ("upvotes", "comments")})
    engagement = found.where(F.col("topic") == schemas.ENGAGEMENT_SNAPSHOT_TOPIC).select("entity", "upvotes", "comments")
    assert spark_rows(engagement) == spark_rows(agg.engagement_totals(tagged))
    domains = found.where(F.col("topic") == schemas.DOMAIN_SNAPSHOT_TOPIC).select("entity", "domain", "n")
    assert spark_rows(domains) == spark_rows(agg.domain_counts(tagged))
    assert spark.read.parquet(folders.output("quarantine")).count() == posts.where("corrupt").count()

    log = FileLog(folders.output("log"))
    assert feeds.snapshot_growth(spark, log.folder(schemas.ENGAGEMENT_SNAPSHOT_TOPIC)).count() > 0
    assert feeds.domain_share(spark, log.folder(schemas.DOMAIN_SNAPSHOT_TOPIC)).count() > 0


def test_a_message_published_twice_counts_once(spark, odd):
    log = FileLog(job_folder(spark, "log-case"))
    messages = feeds.read_topic(spark, odd).drop("topic")
    for _ in range(2):
        log.publish(messages, schemas.LINE_TOPIC)
    assert feeds.read_topic(spark, log.folder(schemas.LINE_TOPIC)).count() == messages.count()

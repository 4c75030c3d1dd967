"""Streams over tables of several files, with new files after a stop.

The odd tables are split so that rows come up to two weeks out of order, one
file per run, and each stream must end with the batch result.
"""

import pytest
from pyspark.sql import functions as F

from postwatch.plans import feeds, reports
from postwatch.session import job_folder
from postwatch.sources.topics import log_ends
from postwatch.streaming import jobs
from postwatch.streaming.runner import StreamFolders

FILES = 4


@pytest.fixture()
def growing(spark, odd):
    """A folder of tables and a function that lands the next file of each."""
    base = job_folder(spark, "growing")
    for name in ("tracked_entities", "relevance_keywords"):
        spark.read.parquet(f"{odd}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")

    def land(k):
        for name, key in (("submissions", "post_id"), ("feed_messages", "offset")):
            rows = spark.read.parquet(f"{odd}/{name}.parquet")
            part = F.pmod(F.xxhash64(key), F.lit(FILES)) == k
            rows.where(part).coalesce(1).write.mode("append").parquet(f"{base}/{name}.parquet")

    return base, land


def test_latest_continues_after_a_stop(spark, growing):
    base, land = growing
    land(0)
    before = feeds.read_topic(spark, base).count()
    folders = StreamFolders.fresh(spark, "latest")

    def run():
        return jobs.run_read_topic(spark, base, starting_offsets="latest", folders=folders)
    assert run().count() == 0
    ends = {r.partition: r._end for r in log_ends(spark, base, ["reddit_producer"]).collect()}
    for k in range(1, FILES):
        land(k)
    new = [r for r in feeds.read_topic(spark, base).collect() if r.offset > ends.get(r.partition, -1)]
    assert new and run().count() == len(new) < before + len(new)


def test_streams_lose_nothing(spark, growing):
    base, land = growing
    runs = {"tagged": jobs.run_stream_tagged, "ingest": jobs.run_ingest_submissions, "hours": jobs.run_hourly_mention_windows,
            "capture": jobs.run_capture_windows, "topic": jobs.run_read_topic}
    folders = {name: StreamFolders.fresh(spark, name) for name in runs}
    for k in range(FILES):
        land(k)
        found = {name: run(spark, base, folders=folders[name], trigger={"availableNow": True}) for name, run in runs.items()}
    sub = spark.read.parquet(f"{base}/submissions.parquet")
    assert found["ingest"].count() == sub.select("post_id", "retrieved_at").distinct().count()
    assert found["topic"].count() == feeds.read_topic(spark, base).count()
    assert found["capture"].count() == feeds.capture_windows(spark, base).count()
    tagged = jobs.tagged_fetches(sub, reports.inputs.entities(spark, base))
    assert found["tagged"].count() == tagged.count()
    posts = tagged.select("entity", "post_id", "created_utc").distinct().count()
    assert found["hours"].agg(F.sum("n")).first()[0] == posts

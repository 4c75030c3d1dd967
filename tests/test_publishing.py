"""Publishing, archives, summaries, the current-posts merge and clusters."""

import json
import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from postwatch.operators.clusters import connected_components
from postwatch.plans import feeds, inputs, publishing, publishing_sql
from postwatch.session import job_folder
from postwatch.sources import sinks
from postwatch.sources.tables import read_table


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


def test_write_topic_round_trip(spark, base):
    got = {r.post_id: bytes(r.value).decode("utf-8") for r in publishing.write_topic(spark, base).collect()}
    want = {r.post_id: r.line for r in inputs.posts(spark, base).select("post_id", "line").collect()}
    assert got == want


def test_envelopes_are_bounded_and_complete(spark, base):
    lines = feeds.decoded(spark, base, "reddit_producer").withColumnRenamed("text", "line")
    tagged = publishing.tag(lines, inputs.entities(spark, base)).repartition(5)
    item = F.struct(F.col("entity").alias("ID"), "line")
    env = sinks.bounded_envelopes(tagged, item, 13).collect()
    assert sorted(env) == sorted(sinks.bounded_envelopes(tagged.orderBy(F.desc("offset")), item, 13).collect())
    assert env and all(1 <= e.n_items <= 13 for e in env)
    items = sorted((i["ID"], i["line"]) for e in env for i in json.loads(e.value))
    assert items == sorted((r.entity, r.line) for r in tagged.collect())


def test_offsets_go_on_where_the_log_ends(spark, base):
    path = job_folder(spark, "offsets-case")
    lines = inputs.posts(spark, base).select(F.encode("line", "UTF-8").alias("value"))
    for _ in range(2):
        publishing.publish_messages(lines, path, "lines")
    assert spark.read.parquet(path).select("partition", "offset").distinct().count() == 2 * lines.count()


def test_write_envelopes_default_bound(spark, base):
    rows = publishing.write_envelopes(spark, base).collect()
    assert all(1 <= r.n_items <= 500 and len(json.loads(r.value)) == r.n_items for r in rows)


def test_top_post_messages_parse_back(spark, base):
    rows = publishing.top_post_publish(spark, base).collect()
    assert [r.rank for r in sorted(rows, key=lambda r: r.rank)] == list(range(1, len(rows) + 1))
    posts = {r.post_id: r for r in inputs.posts(spark, base).collect()}
    for r in rows:
        v, p = json.loads(r.value), posts[r.post_id]
        assert (v["title"], v["text"], v["url"], v["upvotes"], v["comments"]) == \
               (p.title, p.text, p.url, p.upvotes, p.comments)


def test_summaries_skip_stored_windows(spark, base):
    path = job_folder(spark, "summary-case")
    first = spark_rows(publishing.store_summaries(spark, base, path))

    def never(prompt):
        raise AssertionError("a stored window was summarised again")
    again = spark_rows(publishing.store_summaries(spark, base, path, summarizer=never))
    assert first == again


def test_upsert_order_and_repeats_do_not_matter(spark, base):
    landed = read_table(spark, base, "submissions")
    once = job_folder(spark, "upsert-once")
    publishing.merge_latest_posts(landed, once)
    parts = landed.randomSplit([1.0, 1.0, 1.0], seed=7)
    several = job_folder(spark, "upsert-several")
    for part in [parts[2], parts[0], parts[1], parts[0]]:
        publishing.merge_latest_posts(part, several)
    a = spark_rows(publishing.read_latest_posts(spark, once))
    b = spark_rows(publishing.read_latest_posts(spark, several))
    assert a == b
    n = landed.select("post_id").distinct().count()
    assert len(a) == n


def test_components_equal_union_find(spark, base):
    posts = publishing.with_line(publishing.latest_posts(read_table(spark, base, "submissions"),
                                                         extra=("is_self",)))
    from postwatch.operators.clusters import repost_keys
    edges = repost_keys(posts).collect()
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    by_key = {}
    for e in edges:
        if e.key in by_key:
            a, b = find(e.post_id), find(by_key[e.key])
            parent[max(a, b)] = min(a, b)
        else:
            by_key[e.key] = e.post_id
            find(e.post_id)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    want = sorted((p, min(g), len(g)) for g in groups.values() if len(g) >= 2 for p in g)
    got = sorted(tuple(r) for r in publishing.repost_clusters(spark, base).collect())
    assert got == want


def test_components_on_a_chain(spark):
    # a chain 1-2-3-4-5 joined through keys, plus a separate pair
    edges = spark.createDataFrame([(1, "a"), (2, "a"), (2, "b"), (3, "b"), (3, "c"), (4, "c"), (4, "d"),
                                   (5, "d"), (10, "z"), (11, "z"), (12, "lonely")], "post_id long, key string")
    got = dict(connected_components(edges).collect())
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 12}


def test_upsert_with_a_hot_post(spark, scratch):
    import datetime as dt
    # made-up fetches: one post landed 600 times over 50 distinct fetch times, one other post once
    base = dt.datetime(2026, 3, 1)
    rows = [(7, base, "politics", "a", "t", "x", "u", False, i % 50, 1, base + dt.timedelta(minutes=i % 50))
            for i in range(600)]
    rows.append((8, base, "news", "b", "t2", "", "u2", True, 3, 0, base))
    schema = ("post_id long, created_utc timestamp, subreddit string, author string, title string, "
              "selftext string, url string, is_self boolean, score long, num_comments long, retrieved_at timestamp")
    landed = spark.createDataFrame(rows, schema).repartition(6)
    path = job_folder(spark, "upsert-hot")
    publishing.merge_latest_posts(landed, path)
    publishing.merge_latest_posts(landed.where("score < 10"), path)
    got = {r.post_id: (r.upvotes, r.n_fetches, r.first_seen, r.retrieved_at)
           for r in publishing.read_latest_posts(spark, path).collect()}
    assert got == {7: (49, 50, base, base + dt.timedelta(minutes=49)), 8: (3, 1, base, base)}


def test_components_on_a_long_chain(spark):
    # a made-up chain of 200 posts, each linked to the next through its own key
    rows = [(i, f"k{i}") for i in range(200)] + [(i + 1, f"k{i}") for i in range(199)]
    edges = spark.createDataFrame(rows, "post_id long, key string")
    got = {r.post_id: r.component for r in connected_components(edges).collect()}
    assert set(got.values()) == {0} and len(got) == 200


def test_stand_in_summarizer_is_self_contained():
    # functions run in mapInPandas must not need this package on the workers
    fn = publishing.lead_lines(2)
    assert not set(fn.__code__.co_names) & {"capture", "postwatch", "publishing"}
    assert fn("intro\nParagraphs to summarise\na\nb\nc\n") == "a\nb"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_purge_leaves_no_withdrawn_value(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    assert_same(publishing.deletion_purge(spark, folder), folder, publishing_sql.DELETION_PURGE)

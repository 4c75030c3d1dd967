"""Hand-built posts with known answers, including odd rows.

The posts, people and links below are made up for the test.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from postwatch import schemas
from postwatch.functions.messages import cast_count, decode_value, parse_post, unpack_envelopes, unpack_snapshots
from postwatch.functions.text import count_literal, extract_domain
from postwatch.operators import aggregates as agg
from postwatch.operators.common import ordered_index
from postwatch.operators.matching import tag_terms
from postwatch.operators.posts import latest_posts, relevant, tag, tag_whole_words, with_line

T0 = dt.datetime(2024, 1, 1)


def at(h, m=0):
    return T0 + dt.timedelta(hours=h, minutes=m)


@pytest.fixture(scope="module")
def entities(spark):
    return spark.createDataFrame([("Ada", "ada"), ("Bob", "bob")], "entity string, term string")


@pytest.fixture(scope="module")
def posts(spark):
    rows = [
        (1, at(0, 10), "politics", "Ada wins", "", "https://www.news.example/a", 10, 1),
        (2, at(1), "politics", "Ada and Bob debate", "Bob says Bob won", "https://news.example/b", 20, 2),
        (3, at(6), "politics", "Canada trip", "", "/r/self/3", 20, 3),
        (4, at(7), "politics", "BOB speaks", None, "http://blog.example:8080/x", -5, 4),
        (5, at(13), "other", "Weather", "mild", "https://w.example/", 99, 5),
        (6, at(13, 30), "politics", "Ada wins", "", "https://www.news.example/a", 10, 1),
    ]
    schema = ("post_id long, created_utc timestamp, subreddit string, title string, selftext string, "
              "url string, score long, num_comments long")
    sub = spark.createDataFrame(rows, schema).withColumn("retrieved_at", F.col("created_utc"))
    # a refetch of post 4 that landed earlier in the file but is older
    old = spark.createDataFrame([(4, at(7), "politics", "BOB speaks", None, "http://blog.example:8080/x", -9, 0)],
                                schema).withColumn("retrieved_at", F.lit(at(6, 59)))
    return with_line(latest_posts(old.unionByName(sub).unionByName(sub)))


def test_tags(posts, entities):
    got = sorted((r.entity, r.post_id) for r in tag(posts, entities).collect())
    assert got == [("Ada", 1), ("Ada", 2), ("Ada", 3), ("Ada", 6), ("Bob", 2), ("Bob", 4)]
    whole = sorted((r.entity, r.post_id) for r in tag_whole_words(posts, entities).collect())
    assert ("Ada", 3) not in whole and len(whole) == 5


def test_mentions(posts, entities):
    tagged = tag(posts, entities).select("post_id", "entity", "line")
    names = agg.listed_names(entities.select("entity"))
    got = {r.entity: (r.posts, r.occurrences, r.wire_count)
           for r in agg.mention_counts(tagged, names).collect()}
    assert got == {"Ada": (4, 3, 8), "Bob": (2, 3, 8)}


def test_engagement_and_domains(posts, entities):
    tagged = tag(posts, entities)
    got = {r.entity: (r.total_upvotes, r.total_comments) for r in agg.engagement_totals(tagged).collect()}
    assert got == {"Ada": (60, 7), "Bob": (15, 6)}
    ranked = [(r.entity, r.domain, r.n) for r in
              sorted(agg.rank_domains(agg.domain_counts(tagged)).collect(), key=lambda r: r.position)]
    assert ranked == [("Bob", "blog.example:8080", 1), ("Bob", "news.example", 1),
                      ("Ada", "news.example", 3), ("Ada", None, 1)]
    totals = {r.domain: r.n for r in agg.domain_totals(agg.domain_counts(tagged)).collect()}
    assert totals == {"news.example": 4, "blog.example:8080": 1, None: 1}


def test_series(posts, entities):
    tagged = tag(posts, entities)
    up = {(r.entity, r.hours): r.total for r in agg.cumulative_series(tagged, "upvotes").collect()}
    assert [up[("Ada", h)] for h in (6, 12, 18)] == [30, 50, 60]
    assert [up[("Bob", h)] for h in (6, 12, 18)] == [20, 15, 15]
    cm = {(r.entity, r.hours): r.total for r in agg.cumulative_series(tagged, "comments").collect()}
    assert [cm[("Ada", h)] for h in (6, 12, 18)] == [3, 6, 7]
    assert [cm[("Bob", h)] for h in (6, 12, 18)] == [2, 6, 6]


def test_relevance_keeps_each_post_once(spark, posts):
    kws = spark.createDataFrame([("Ada",), ("ADA and",), ("Bob",)], "keyword string")
    assert sorted(r.post_id for r in relevant(posts, kws).collect()) == [1, 2, 3, 4, 6]


def test_domains_edge_cases(spark):
    urls = ["https://www.a.example/x", "http://B.example:80/x", "https://a.example?q=1",
            "HTTP://a.example", "/r/x", "", None]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    assert [r[0] for r in df.select(extract_domain("u")).collect()] == \
        ["a.example", "B.example:80", "a.example?q=1", None, None, None, None]


def test_literal_count_without_overlap(spark):
    df = spark.createDataFrame([("aaaa", "aa"), ("Penn PENN Penny penny", "Penn"), (None, "x")], "t string, l string")
    assert [r[0] for r in df.select(count_literal(F.col("t"), F.col("l"))).collect()] == [2, 2, 0]


def test_long_name_lists_count_alike(spark, monkeypatch):
    import postwatch.operators.matching as m
    rows = spark.createDataFrame([(1, "the penny and ada"), (2, "nobody"), (3, "aaaa ada")], "id long, t string")
    for limit in (64, 0):
        monkeypatch.setattr(m, "INLINE_TERMS_LIMIT", limit)
        counts = agg.name_counts(F.col("t"), ["aa", "ada"])
        assert sorted((r.id, *r.n) for r in rows.select("id", counts.alias("n")).collect()) == [(1, 0, 1), (2, 0, 0), (3, 2, 1)]


def test_streams_take_long_term_lists(spark, scratch):
    rows = spark.createDataFrame([(1, "name7 and name69"), (2, "nobody"), (3, None), (4, "name70, other70")], "id long, t string")
    rows.write.parquet(f"{scratch}/rows")
    terms = spark.createDataFrame([(f"N{i:02}", f"{word}{i}") for i in range(80) for word in ("name", "other")],
                                  "entity string, term string")
    live = tag_terms(spark.readStream.schema(rows.schema).parquet(f"{scratch}/rows"), F.col("t"), terms)
    query = (live.writeStream.format("parquet").option("checkpointLocation", f"{scratch}/state")
             .trigger(availableNow=True).start(f"{scratch}/out"))
    query.awaitTermination()
    got = sorted((r.id, r.entity) for r in spark.read.parquet(f"{scratch}/out").collect())
    assert got == sorted((r.id, r.entity) for r in tag_terms(rows, F.col("t"), terms).collect())
    assert got == [(1, "N06"), (1, "N07"), (1, "N69"), (4, "N07"), (4, "N70")]


def test_casts(spark):
    vals = ["12", "-4", "3000000000", "12.7", "x", "", " 7 ", None, "99999999999999999999"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    assert [r[0] for r in df.select(cast_count("v")).collect()] == \
        [12, -4, 3000000000, None, None, None, 7, None, None]


def test_post_messages(spark):
    # made-up messages in the formats producers send, plus junk
    vals = ["{'title': 'a', 'upvotes': 12}", "{'title': 'a\\xa0b', 'text': None}",
            "{'title': 'a\\U000e0067'}", "junk", "", '{"title": "x", "comments": "n/a"}',
            "{'title': \"it's None\", 'text': 'None'}"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [tuple(r[0]) for r in df.select(parse_post("v")).collect()]
    assert got[0] == ("a", None, None, "12", None, False)
    assert got[1] == ("a\xa0b", None, None, None, None, False)
    assert got[2][-1] and got[3][-1] and got[4][-1]
    assert got[5] == ("x", None, None, None, "n/a", False)
    assert got[6] == ("it's None", "None", None, None, None, False)


def test_decode_repairs_utf8(spark):
    vals = [b"ok \xe2\x82", b"a\xff\xfeb", "é€".encode(), b"", None]
    df = spark.createDataFrame([(v,) for v in vals], "v binary")
    assert [r[0] for r in df.select(decode_value("v")).collect()] == \
        [v.decode("utf-8", "replace") if v is not None else None for v in vals]


def test_ordered_index_spans_partitions(spark):
    df = spark.range(0, 1000).repartition(7).withColumn("k", (F.col("id") * 7919) % 1000)
    got = [(r.k, r.position) for r in ordered_index(df, [F.col("k")]).collect()]
    assert sorted(got) == [(k, k + 1) for k in range(1000)]


def test_hot_post_copies_count_once(spark, entities):
    # made-up landings: post 1 landed 900 times (300 fetch times, each three
    # copies); its newest fetch no longer names Bob
    schema = ("post_id long, created_utc timestamp, subreddit string, title string, selftext string, "
              "url string, score long, num_comments long, retrieved_at timestamp")
    rows = []
    for i in range(300):
        body = "Bob too" if i < 299 else "[removed]"
        for _ in range(3):
            rows.append((1, at(0), "politics", "Ada news", body, "https://a.example/x", i, i // 2,
                         at(1) + dt.timedelta(minutes=i)))
    rows.append((2, at(2), "other", "Bob only", "", None, 5, 1, at(3)))
    landed = spark.createDataFrame(rows, schema).repartition(7)
    posts = with_line(latest_posts(landed))
    tagged = tag(posts, entities)
    assert sorted((r.entity, r.post_id) for r in tagged.collect()) == [("Ada", 1), ("Bob", 2)]
    totals = {r.entity: (r.total_upvotes, r.total_comments) for r in agg.engagement_totals(tagged).collect()}
    assert totals == {"Ada": (299, 149), "Bob": (5, 1)}


def test_posts_keep_written_numbers_and_end_where_they_end(spark):
    # made-up messages, some damaged on purpose
    values = ["{'title': 'a -5 1.0', 'upvotes': 12.50, 'comments': -3}", '{"title": "b", "upvotes": 1e2, "comments": null}',
              "{'title': 'a'} junk", "{'title': 'a'}, {'title': 'b'}", "{'title': 'a'}]", "{'upvotes': 1-2}", "{'upvotes': 012}"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = [(r.p.title, r.p.upvotes, r.p.comments, r.p.corrupt) for r in df.select("i", parse_post("v").alias("p")).orderBy("i").collect()]
    assert got == [("a -5 1.0", "12.50", "-3", False), ("b", "1e2", None, False)] + [(None, None, None, True)] * 5


def test_one_bad_element_leaves_its_neighbours(spark):
    # made-up envelopes, some damaged on purpose
    values = ['[{"ID": "a", "line": "x"}, 5, "{\\"ID\\": \\"s\\"}", null, {"ID": "b"}]', '[{"ID": "a"}] junk', '[{"ID": "a"}]]', '[]', '{"ID": "a"}']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, text string")
    got = sorted(tuple(r) for r in unpack_envelopes(df, schemas.LINE_ITEM, keep=("i",)).collect())
    assert got == [(0, 0, "a", "x"), (0, 1, None, None), (0, 2, None, None), (0, 3, None, None), (0, 4, "b", None)]


def test_snapshot_items_are_strict(spark):
    # made-up snapshots, some damaged on purpose
    items = ['{"ID": "a", "count": 3}', '{"ID": "b"} junk', "{'ID': 'c'}", "7", '{"ID": "d", "sum(upvotes)": -4}']
    df = spark.createDataFrame([(1, json.dumps(items))], "i int, text string")
    got = sorted((r.pos, r.entity, r.n, r.upvotes) for r in unpack_snapshots(df, keep=("i",)).collect())
    assert got == [(0, "a", 3, None), (4, "d", None, -4)]

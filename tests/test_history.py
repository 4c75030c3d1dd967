"""Post versions: the SQL statement, batches in any order, late fetches, deletions."""

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from postwatch.plans import history, inputs, publishing, publishing_sql
from postwatch.session import job_folder

FETCH = ("post_id long, retrieved_at timestamp, subreddit string, author string, title string, selftext string, url string, "
         "score long, num_comments long")


def fetch(post, day, text, score=1, author="writer"):
    """A made-up fetch of a post."""
    return post, dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=day), "s", author, "t", text, None, score, 0


def stored(spark, *batches):
    path = job_folder(spark, "history-case")
    for batch in batches:
        history.merge_history(batch if hasattr(batch, "columns") else spark.createDataFrame(batch, FETCH), path, buckets=2)
    return sorted(tuple(r) for r in history.read_history(spark, path)
                  .select("post_id", "version", F.dayofyear("valid_from") - 60, F.dayofyear("valid_to") - 60, "n_fetches", "selftext").collect())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_matches_reference(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    assert_same(history.post_history(spark, base), base, publishing_sql.POST_HISTORY)


def test_versions_in_any_order(spark):
    rows = [fetch(1, 0, "a"), fetch(1, 1, "a"), fetch(1, 9, "a"), fetch(1, 20, None), fetch(1, 21, None), fetch(1, 29, "a"), fetch(2, 3, "b")]
    want = [(1, 1, 0, 20, 3, "a"), (1, 2, 20, 29, 2, None), (1, 3, 29, None, 1, "a"), (2, 1, 3, None, 1, "b")]
    mixed = rows + rows[:3]
    random.Random(2).shuffle(mixed)
    assert stored(spark, rows) == stored(spark, mixed[:4], mixed[4:], rows) == want


def test_a_late_fetch_splits_a_version_and_a_deletion_reaches_all(spark):
    first, late, gone = [fetch(1, 0, "a"), fetch(1, 8, "a")], [fetch(1, 4, "b")], [fetch(1, 30, "[removed]")]
    assert stored(spark, first, late) == [(1, 1, 0, 4, 1, "a"), (1, 2, 4, 8, 1, "b"), (1, 3, 8, None, 1, "a")]
    assert stored(spark, first, gone, late) == [(1, 1, 0, None, 4, "[removed]")]


def test_current_versions_are_the_latest_posts(spark, sf0001):
    now = history.post_history(spark, sf0001).where("valid_to is null")
    latest = publishing.upsert_latest_posts(spark, sf0001)
    columns = ["post_id", "subreddit", "title", "url"]
    assert sorted(now.select(*columns, "score", "num_comments").collect(), key=str) == sorted(
        latest.select(*columns, "upvotes", "comments").collect(), key=str)
    assert now.count() == inputs.submissions(spark, sf0001).select("post_id").distinct().count()

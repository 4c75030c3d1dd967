"""Merged tables: stops between any two steps, emptied buckets, no old copies."""

import datetime as dt
import os

import pytest
from postwatch.streaming import jobs

FETCH = ("post_id long, retrieved_at timestamp, subreddit string, author string, created_utc timestamp, title string, "
         "selftext string, url string, is_self boolean, score long, num_comments long, name string")


def fetch(post, hour, subreddit="politics", text="", score=1):
    """A made-up fetch of a post."""
    at = dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
    return post, at, subreddit, "writer", at, f"post {post}", text, None, True, score, 0, f"t3_{post}"


def rows(df):
    return sorted(tuple(r) for r in df.select("id", "version").collect())


def test_a_moved_post_leaves_its_old_board(spark, scratch):
    base, folders = f"{scratch}/landed", jobs.StreamFolders(f"{scratch}/job")
    parts = [[fetch(1, 1, "cats", score=9), fetch(2, 1, "cats", score=5), fetch(3, 1, "dogs", score=7)],
             [fetch(1, 2, "dogs", score=10)], [fetch(4, 3, "cats", score=6), fetch(3, 4, "birds", score=1)]]
    boards = []
    for part in parts:
        spark.createDataFrame(part, FETCH).coalesce(1).write.mode("append").parquet(f"{base}/submissions.parquet")
        found = jobs.run_engagement_leaderboard(spark, base, folders, buckets=4)
        boards.append(sorted((r.subreddit, r["rank"], r.post_id) for r in found.collect()))
    assert boards == [[("cats", 1, 1), ("cats", 2, 2), ("dogs", 1, 3)],
                      [("cats", 1, 2), ("dogs", 1, 1), ("dogs", 2, 3)],
                      [("birds", 1, 3), ("cats", 1, 4), ("cats", 2, 2), ("dogs", 1, 1)]]

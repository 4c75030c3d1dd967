"""Drained streams and publishing jobs equal their SQL statements."""

import os

import pytest

from compare import assert_same
from postwatch.plans import publishing, publishing_sql
from postwatch.streaming import jobs, stream_sql

CASES = [
    (jobs.run_stream_tagged, stream_sql.STREAM_TAGGED),
    (jobs.run_ingest_submissions, stream_sql.INGEST_SUBMISSIONS),
    (jobs.run_hourly_mention_windows, stream_sql.HOURLY_MENTION_WINDOWS),
    (jobs.run_engagement_leaderboard, stream_sql.ENGAGEMENT_LEADERBOARD),
    (jobs.run_stream_engagement, stream_sql.STREAM_ENGAGEMENT),
    (jobs.run_stream_domains, stream_sql.STREAM_DOMAINS),
    (jobs.run_engagement_domain_job, stream_sql.ENGAGEMENT_DOMAIN_JOB),
    (jobs.run_read_topic, stream_sql.READ_TOPIC),
    (publishing.write_topic, publishing_sql.WRITE_TOPIC),
    (publishing.upsert_latest_posts, publishing_sql.UPSERT_LATEST_POSTS),
]


@pytest.mark.parametrize("report,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, data_root, report, statement):
    base = os.path.join(data_root, "odd")
    assert_same(report(spark, base), base, statement)

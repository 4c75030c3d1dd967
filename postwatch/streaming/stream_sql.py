"""Expected final results of the streaming jobs stated in SQL (DuckDB
dialect): a drained stream must equal these batch statements."""

from postwatch.plans.feed_sql import _count, _elements
from postwatch.plans.report_sql import DOMAIN, utc_wall_time

FETCHES = """
WITH fetches AS (SELECT DISTINCT ON (post_id, retrieved_at) * FROM submissions)
"""

STREAM_TAGGED = FETCHES + """
SELECT DISTINCT f.post_id, f.retrieved_at, e.entity FROM fetches f JOIN tracked_entities e
  ON contains(lower(coalesce(f.title, '') || ' ' || coalesce(f.selftext, '')), e.term)
"""

INGEST_SUBMISSIONS = FETCHES + """
SELECT post_id, retrieved_at, created_utc AS ts, subreddit, author, title, selftext AS text, url, is_self,
       score AS upvotes, num_comments AS comments
FROM fetches
"""

HOURLY_MENTION_WINDOWS = """
WITH hits AS (
  SELECT DISTINCT e.entity, s.post_id, time_bucket(INTERVAL 1 HOUR, s.created_utc,
                                                   TIMESTAMPTZ '1970-01-01 00:00:00+00') AS window_start
  FROM submissions s JOIN tracked_entities e
    ON contains(lower(coalesce(s.title, '') || ' ' || coalesce(s.selftext, '')), e.term)
)
SELECT entity, window_start, count(*) AS n FROM hits GROUP BY ALL
"""

ENGAGEMENT_LEADERBOARD = """
WITH current AS (
  SELECT post_id, subreddit, score FROM (
    SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) AS rn FROM submissions)
  WHERE rn = 1
)
SELECT subreddit, CAST(rank AS INTEGER) AS rank, post_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY subreddit ORDER BY score DESC, post_id) AS rank FROM current)
WHERE rank <= 5
"""

_POST_ELEMENTS = _elements("hot_posts_filtered_data_producer") + f""",
items AS (
  SELECT json_extract_string(e, '$.ID') AS entity,
         {_count("json_extract_string(e, '$.post_data.upvotes')")} AS upvotes,
         {_count("json_extract_string(e, '$.post_data.comments')")} AS comments,
         json_extract_string(e, '$.post_data.url') AS url
  FROM elements WHERE json_extract_string(e, '$.ID') IS NOT NULL
)"""

STREAM_ENGAGEMENT = _POST_ELEMENTS + """
SELECT CAST(row_number() OVER (ORDER BY entity COLLATE "C") AS INTEGER) AS position, entity,
       total_upvotes, total_comments
FROM (SELECT entity, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS total_upvotes,
             CAST(coalesce(sum(comments), 0) AS BIGINT) AS total_comments
      FROM items GROUP BY entity)
"""

STREAM_DOMAINS = _POST_ELEMENTS + f"""
SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM items GROUP BY ALL
"""

ENGAGEMENT_DOMAIN_JOB = _POST_ELEMENTS + f"""
, totals AS (SELECT entity, CAST(coalesce(sum(upvotes), 0) AS BIGINT) AS total_upvotes,
                    CAST(coalesce(sum(comments), 0) AS BIGINT) AS total_comments FROM items GROUP BY entity),
domains AS (SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM items GROUP BY ALL)
SELECT d.entity, d.domain, d.n, t.total_upvotes, t.total_comments FROM domains d JOIN totals t USING (entity)
"""

READ_TOPIC = """
SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp, key, value
FROM feed_messages WHERE topic = 'reddit_producer'
"""

# Timestamps come back as plain UTC values, as Spark returns them.
HOURLY_MENTION_WINDOWS = utc_wall_time(HOURLY_MENTION_WINDOWS, ["window_start"])
INGEST_SUBMISSIONS = utc_wall_time(INGEST_SUBMISSIONS, ["retrieved_at", "ts"])
READ_TOPIC = utc_wall_time(READ_TOPIC, ["timestamp"])
STREAM_TAGGED = utc_wall_time(STREAM_TAGGED, ["retrieved_at"])

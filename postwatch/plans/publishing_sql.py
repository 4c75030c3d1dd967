"""Expected results of the publishing jobs stated in SQL (DuckDB dialect)."""

from postwatch.plans.report_sql import POSTS_AND_TAGS, utc_wall_time

WRITE_TOPIC = POSTS_AND_TAGS + "SELECT post_id, encode(line) AS value FROM posts"

UPSERT_LATEST_POSTS = """
WITH fetches AS (SELECT DISTINCT ON (post_id, retrieved_at) * FROM submissions),
ranked AS (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) AS rn,
                  min(retrieved_at) OVER (PARTITION BY post_id) AS first_seen,
                  count(*) OVER (PARTITION BY post_id) AS n_fetches
           FROM fetches)
SELECT post_id, created_utc AS ts, subreddit, author, title, selftext AS text, url, score AS upvotes,
       num_comments AS comments, retrieved_at, first_seen, n_fetches
FROM ranked WHERE rn = 1
"""

# Timestamps come back as plain UTC values, as Spark returns them.
UPSERT_LATEST_POSTS = utc_wall_time(UPSERT_LATEST_POSTS, ["ts", "retrieved_at", "first_seen"])

DELETION_PURGE = """
WITH fetches AS (SELECT DISTINCT post_id, retrieved_at, author, title, selftext FROM submissions),
newest AS (SELECT * FROM fetches QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) = 1)
SELECT f.post_id, timezone('UTC', f.retrieved_at) AS retrieved_at,
       CASE WHEN n.author = '[deleted]' THEN n.author ELSE f.author END AS author, f.title,
       CASE WHEN n.selftext IN ('[deleted]', '[removed]') THEN n.selftext ELSE f.selftext END AS selftext
FROM fetches f JOIN newest n USING (post_id)
"""

POST_HISTORY = utc_wall_time("""
WITH fetches AS (SELECT DISTINCT ON (post_id, retrieved_at) * FROM submissions),
newest AS (SELECT post_id, author, selftext FROM fetches QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) = 1),
purged AS (
  SELECT f.* REPLACE (CASE WHEN n.author = '[deleted]' THEN n.author ELSE f.author END AS author,
                      CASE WHEN n.selftext IN ('[deleted]', '[removed]') THEN n.selftext ELSE f.selftext END AS selftext)
  FROM fetches f JOIN newest n USING (post_id)),
said AS (SELECT *, {'a': subreddit, 'b': author, 'c': title, 'd': selftext, 'e': url, 'f': score, 'g': num_comments} AS said FROM purged),
marked AS (
  SELECT *, CASE WHEN said IS NOT DISTINCT FROM lag(said) OVER w THEN 0 ELSE 1 END AS changed FROM said
  WINDOW w AS (PARTITION BY post_id ORDER BY retrieved_at)),
numbered AS (SELECT *, CAST(sum(changed) OVER (PARTITION BY post_id ORDER BY retrieved_at) AS INTEGER) AS version FROM marked),
found AS (
  SELECT post_id, version, min(retrieved_at) AS valid_from, count(*) AS n_fetches, any_value(said) AS said
  FROM numbered GROUP BY post_id, version)
SELECT post_id, version, valid_from, lead(valid_from) OVER (PARTITION BY post_id ORDER BY version) AS valid_to, n_fetches,
       said.a AS subreddit, said.b AS author, said.c AS title, said.d AS selftext, said.e AS url, said.f AS score, said.g AS num_comments
FROM found
""", ["valid_from", "valid_to"])

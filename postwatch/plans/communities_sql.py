"""Expected results of the community reports stated in SQL (DuckDB's dialect)."""

from postwatch.plans.report_sql import POSTS_AND_TAGS, TOKENS, utc_wall_time

_AUTHORED = POSTS_AND_TAGS + """,
authored AS (SELECT DISTINCT post_id, ts, subreddit, author FROM tagged WHERE author <> '[deleted]')
"""

AUTHOR_BURSTS = utc_wall_time(_AUTHORED + """,
days AS (SELECT date_diff('day', CAST(min(ts) AS DATE), CAST(max(ts) AS DATE)) + 1 AS days FROM posts),
totals AS (SELECT author, count(*) AS total FROM authored GROUP BY author)
SELECT author, hour, n, total / days AS daily_mean
FROM (SELECT author, date_trunc('hour', ts) AS hour, count(*) AS n FROM authored GROUP BY ALL)
JOIN totals USING (author), days
WHERE n >= 2 AND n * days >= 3 * total
""", ["hour"])

LINK_SPREAD = utc_wall_time(POSTS_AND_TAGS + """,
places AS (
  SELECT url, subreddit, arg_min(post_id, (ts, post_id)) AS first_post_id, min(ts) AS first_ts,
         count(*) AS posts, CAST(sum(upvotes) AS BIGINT) AS upvotes
  FROM posts WHERE NOT is_self AND url <> '' GROUP BY ALL)
SELECT url, subreddit,
       CAST(row_number() OVER (PARTITION BY url ORDER BY first_ts, first_post_id) AS INTEGER) AS step,
       first_post_id, first_ts,
       (epoch_us(first_ts) - min(epoch_us(first_ts)) OVER (PARTITION BY url)) // 1000000 AS lag_seconds,
       posts, upvotes
FROM places QUALIFY count(*) OVER (PARTITION BY url) >= 2
""", ["first_ts"])

TRENDING_TERMS = POSTS_AND_TAGS + """,
words AS (SELECT entity, CAST(ts AS DATE) AS day, post_id, unnest(list_distinct(""" + TOKENS.format(t="line") + """)) AS token
          FROM tagged),
days AS (SELECT entity, CAST(ts AS DATE) AS day, count(*) AS posts FROM tagged GROUP BY ALL),
earlier AS (SELECT d.entity, d.day, any_value(d.posts) AS posts, sum(e.posts) AS earlier
            FROM days d JOIN days e ON e.entity = d.entity AND e.day < d.day GROUP BY ALL),
found AS (SELECT entity, token, day, count(*) AS n FROM words GROUP BY ALL),
rises AS (
  SELECT f.entity, f.day, f.token, f.n, x.posts, x.earlier,
         coalesce((SELECT sum(g.n) FROM found g
                   WHERE g.entity = f.entity AND g.token = f.token AND g.day < f.day), 0) AS seen
  FROM found f JOIN earlier x ON x.entity = f.entity AND x.day = f.day)
SELECT entity, day,
       CAST(row_number() OVER (PARTITION BY entity, day
                               ORDER BY n * earlier - seen * posts DESC, token COLLATE "C") AS INTEGER) AS rank,
       token, n / posts AS share, seen / earlier AS earlier_share
FROM rises WHERE n * earlier > seen * posts QUALIFY rank <= 10
"""

AUTHOR_OVERLAP = _AUTHORED + """,
places AS (SELECT DISTINCT subreddit, author FROM authored),
sizes AS (SELECT subreddit, count(*) AS authors FROM places GROUP BY subreddit)
SELECT subreddit_a, subreddit_b, shared, a.authors AS authors_a, b.authors AS authors_b,
       shared / (a.authors + b.authors - shared) AS similarity
FROM (SELECT p.subreddit AS subreddit_a, q.subreddit AS subreddit_b, count(*) AS shared
      FROM places p JOIN places q ON p.author = q.author AND p.subreddit < q.subreddit GROUP BY ALL)
JOIN sizes a ON a.subreddit = subreddit_a JOIN sizes b ON b.subreddit = subreddit_b
"""

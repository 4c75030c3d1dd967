"""Expected results of the post reports stated in SQL, for checking them on another engine.

Each constant states what one report returns in plain SQL over the landed
tables registered as views under their own names (submissions,
tracked_entities, relevance_keywords, sentiment_corpus).  The statements
use DuckDB's dialect; the tests run them and compare rows with Spark's.
"""

POSTS_AND_TAGS = r"""
WITH posts AS (
  SELECT post_id, created_utc AS ts, subreddit, author, title, selftext AS text, url, is_self,
         score AS upvotes, num_comments AS comments, retrieved_at,
         coalesce(title, '') || ' ' || coalesce(selftext, '') AS line
  FROM (SELECT *, row_number() OVER (PARTITION BY post_id ORDER BY retrieved_at DESC) AS rn
        FROM submissions)
  WHERE rn = 1
),
tagged AS (
  SELECT DISTINCT e.entity, p.post_id, p.ts, p.subreddit, p.author, p.title, p.text, p.url,
         p.upvotes, p.comments, p.line
  FROM posts p JOIN tracked_entities e ON contains(lower(p.line), e.term)
),
names AS (SELECT DISTINCT entity FROM tracked_entities)
"""

DOMAIN = r"nullif(regexp_extract(url, 'https?://(?:www\.)?([^/]+)', 1), '')"


def utc_wall_time(sql: str, columns: list[str]) -> str:
    """Return ``columns`` as plain UTC timestamps, the form Spark returns."""
    replaced = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"


def _count(text: str, lit: str) -> str:
    return (f"CASE WHEN length({lit}) > 0 THEN (length(coalesce({text}, '')) - "
            f"length(replace(coalesce({text}, ''), {lit}, ''))) // length({lit}) ELSE 0 END")


MENTION_COUNTS = POSTS_AND_TAGS + f"""
SELECT n.entity,
       CAST(coalesce(o.posts, 0) AS BIGINT) AS posts,
       CAST(coalesce(o.occ, 0) AS BIGINT) AS occurrences,
       CAST(coalesce(o.posts, 0) + coalesce(s.scanned, 0) AS BIGINT) AS wire_count
FROM names n
LEFT JOIN (SELECT entity, count(*) AS posts, sum({_count('line', 'entity')}) AS occ
           FROM tagged GROUP BY entity) o ON o.entity = n.entity
LEFT JOIN (SELECT n2.entity, sum({_count('t.line', 'n2.entity')}) AS scanned
           FROM tagged t, names n2 GROUP BY n2.entity) s ON s.entity = n.entity
"""

ENGAGEMENT_TOTALS = POSTS_AND_TAGS + """
SELECT entity, CAST(sum(upvotes) AS BIGINT) AS total_upvotes,
       CAST(sum(comments) AS BIGINT) AS total_comments
FROM tagged GROUP BY entity
"""

DOMAIN_COUNTS = POSTS_AND_TAGS + f"""
SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM tagged GROUP BY ALL
"""

DOMAIN_TOTALS = POSTS_AND_TAGS + f"""
SELECT {DOMAIN} AS domain, count(*) AS n FROM tagged GROUP BY ALL
"""

RANK_ENGAGEMENT = POSTS_AND_TAGS + """
SELECT CAST(row_number() OVER (ORDER BY entity COLLATE "C") AS INTEGER) AS position, entity,
       CAST(total_upvotes AS BIGINT) AS total_upvotes, CAST(total_comments AS BIGINT) AS total_comments
FROM (SELECT entity, sum(upvotes) AS total_upvotes, sum(comments) AS total_comments
      FROM tagged GROUP BY entity)
"""

RANK_DOMAINS = POSTS_AND_TAGS + f"""
SELECT CAST(row_number() OVER (ORDER BY entity COLLATE "C" DESC, n DESC,
                                        domain COLLATE "C" ASC NULLS LAST) AS INTEGER) AS position,
       entity, domain, n
FROM (SELECT entity, {DOMAIN} AS domain, count(*) AS n FROM tagged GROUP BY ALL)
"""


def _series(metric: str) -> str:
    return POSTS_AND_TAGS + f"""
, b AS (SELECT entity, time_bucket(INTERVAL 6 HOUR, ts, TIMESTAMPTZ '1970-01-01 00:00:00+00') AS bucket_start,
               {metric} AS v FROM tagged),
steps AS (SELECT bucket_start, CAST(row_number() OVER (ORDER BY bucket_start) AS INTEGER) AS step
          FROM (SELECT DISTINCT bucket_start FROM b)),
sums AS (SELECT entity, step, sum(v) AS s FROM b JOIN steps USING (bucket_start) GROUP BY ALL),
grid AS (SELECT f.entity, st.step, st.bucket_start
         FROM (SELECT entity, min(step) AS first FROM sums GROUP BY entity) f
         JOIN steps st ON st.step >= f.first)
SELECT g.entity, g.step, g.bucket_start, g.step * 6 AS hours,
       CAST(sum(coalesce(s.s, 0)) OVER (PARTITION BY g.entity ORDER BY g.step) AS BIGINT) AS total
FROM grid g LEFT JOIN sums s ON s.entity = g.entity AND s.step = g.step
"""


UPVOTE_SERIES = _series("upvotes")
COMMENT_SERIES = _series("comments")

COUNT_OCCURRENCES = POSTS_AND_TAGS + f"""
SELECT post_id, entity, n FROM (
  SELECT p.post_id, n.entity, CAST({_count('p.line', 'n.entity')} AS BIGINT) AS n
  FROM posts p, names n) WHERE n > 0
"""

COMPOSE_LINE = POSTS_AND_TAGS + "SELECT post_id, line FROM posts"

PROJECT_POSTS = POSTS_AND_TAGS + """
SELECT post_id, ts, subreddit, title, text, url, upvotes, comments FROM posts
"""

FILTER_LISTING = POSTS_AND_TAGS + """
SELECT post_id, ts, subreddit, title, text, url, upvotes, comments FROM posts
WHERE subreddit = 'politics'
  AND ts > TIMESTAMPTZ '2026-03-07 00:00:00+00' AND ts <= TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""

FILTER_RELEVANT = POSTS_AND_TAGS + """
SELECT post_id, line FROM posts p
WHERE EXISTS (SELECT 1 FROM relevance_keywords k WHERE contains(lower(p.line), lower(k.keyword)))
"""

MERGE_FEEDS = POSTS_AND_TAGS + """
SELECT post_id, 'raw' AS feed, line FROM posts
UNION ALL
SELECT post_id, 'relevant' AS feed, line FROM posts p
WHERE EXISTS (SELECT 1 FROM relevance_keywords k WHERE contains(lower(p.line), lower(k.keyword)))
"""

TAG_LINES = POSTS_AND_TAGS + "SELECT post_id, entity FROM tagged"

TAG_POSTS = POSTS_AND_TAGS + """
SELECT entity, post_id, ts, subreddit, title, text, url, upvotes, comments, line FROM tagged
"""

WHOLE_WORD_TAGGING = POSTS_AND_TAGS + r"""
SELECT DISTINCT p.post_id, e.entity FROM posts p JOIN tracked_entities e
  ON regexp_matches(lower(p.line), '(^|[^\pL\pN_])' || e.term || '([^\pL\pN_]|$)')
"""

TOP_POSTS = POSTS_AND_TAGS + """
SELECT post_id, CAST(rank AS INTEGER) AS rank, upvotes, subreddit, title FROM (
  SELECT *, row_number() OVER (ORDER BY upvotes DESC, post_id ASC) AS rank FROM posts)
WHERE rank <= 10
"""

EXTRACT_DOMAIN = POSTS_AND_TAGS + f"SELECT post_id, url, {DOMAIN} AS domain FROM posts"

DISTINCT_LINK_DOMAINS = f"SELECT url, {DOMAIN} AS domain FROM (SELECT DISTINCT url FROM submissions)"

EXTRACT_ENTITIES = POSTS_AND_TAGS + r"""
SELECT post_id, CAST(pos - 1 AS INTEGER) AS pos, lower(name) AS name FROM (
  SELECT post_id, unnest(regexp_extract_all(line, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*')) AS name,
         generate_subscripts(regexp_extract_all(line, '\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)*'), 1) AS pos
  FROM posts)
"""

READ_POSTS = """
SELECT post_id, created_utc AS ts, retrieved_at, subreddit, title, selftext AS text, url,
       score AS upvotes, num_comments AS comments
FROM submissions WHERE created_utc >= TIMESTAMPTZ '2026-03-08 00:00:00+00'
"""

DAILY_ENTITY_ENGAGEMENT = POSTS_AND_TAGS + """
SELECT entity, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS posts,
       CAST(sum(upvotes) AS BIGINT) AS upvotes, CAST(sum(comments) AS BIGINT) AS comments
FROM tagged GROUP BY ALL
"""

TOP_POSTS_PER_ENTITY = POSTS_AND_TAGS + """
SELECT entity, CAST(rank AS INTEGER) AS rank, post_id, upvotes, title FROM (
  SELECT *, row_number() OVER (PARTITION BY entity ORDER BY upvotes DESC, post_id) AS rank FROM tagged)
WHERE rank <= 3
"""

TOP_POSTS_PER_SUBREDDIT_DAY = POSTS_AND_TAGS + """
SELECT subreddit, day, CAST(rank AS INTEGER) AS rank, post_id, upvotes FROM (
  SELECT subreddit, CAST(timezone('UTC', ts) AS DATE) AS day, post_id, upvotes,
         row_number() OVER (PARTITION BY subreddit, CAST(timezone('UTC', ts) AS DATE)
                            ORDER BY upvotes DESC, post_id) AS rank FROM posts)
WHERE rank <= 10
"""

ENTITY_COOCCURRENCE = POSTS_AND_TAGS + """
SELECT a.entity AS entity_a, b.entity AS entity_b, count(*) AS n
FROM tagged a JOIN tagged b ON a.post_id = b.post_id AND a.entity COLLATE "C" < b.entity COLLATE "C"
GROUP BY ALL
"""

SUBREDDIT_ENTITY_SHARE = POSTS_AND_TAGS + """
SELECT t.subreddit, t.entity, t.n, s.subreddit_posts, t.n / s.subreddit_posts AS share
FROM (SELECT subreddit, entity, count(*) AS n FROM tagged GROUP BY ALL) t
JOIN (SELECT subreddit, count(*) AS subreddit_posts FROM posts GROUP BY ALL) s USING (subreddit)
"""

LATE_ROW_AUDIT = """
SELECT post_id, retrieved_at, created_utc, subreddit,
       CAST(floor((epoch_us(retrieved_at) - epoch_us(created_utc)) / 1000000) AS BIGINT) AS lag_seconds
FROM (SELECT DISTINCT ON (post_id, retrieved_at) * FROM submissions)
WHERE floor((epoch_us(retrieved_at) - epoch_us(created_utc)) / 1000000) > 3600
"""

DUPLICATE_POST_REPORT = """
SELECT post_id, count(*) AS n_rows, count(DISTINCT retrieved_at) AS n_fetches,
       count(*) - count(DISTINCT retrieved_at) AS exact_repeats,
       min(retrieved_at) AS first_retrieved, max(retrieved_at) AS last_retrieved,
       arg_max(score, retrieved_at) - arg_min(score, retrieved_at) AS score_change
FROM submissions GROUP BY post_id HAVING count(*) >= 2
"""

DOMAIN_BY_SUBREDDIT = POSTS_AND_TAGS + f"""
SELECT subreddit, {DOMAIN} AS domain, count(*) AS n FROM posts GROUP BY ALL
"""

AUTHOR_ACTIVITY = POSTS_AND_TAGS + """
SELECT entity, CAST(rank AS INTEGER) AS rank, author, n FROM (
  SELECT entity, author, n,
         row_number() OVER (PARTITION BY entity ORDER BY n DESC, author COLLATE "C") AS rank
  FROM (SELECT entity, author, count(*) AS n FROM tagged
        WHERE author IS NOT NULL AND author <> '[deleted]' GROUP BY ALL))
WHERE rank <= 5
"""

CLEANED = r"""regexp_replace(regexp_replace({t},
  '(?:https?|ftp)://[\pL\pN_-]+(?:\.[\pL\pN_-]+)+(?:[\pL\pN_.,@?^=%&:/+#-]*[\pL\pN_@?^=%&/+#-])?', ' ', 'g'),
  '[\x21-\x2f\x3a-\x40\x5b\x5d-\x60\x7b-\x7e]', ' ', 'g')"""

TOKENS = r"regexp_extract_all(lower(" + CLEANED + r"), '[\pL\pN_]{{2,}}')"

ENTITY_TERM_FREQUENCIES = POSTS_AND_TAGS + """
SELECT entity, CAST(rank AS INTEGER) AS rank, token, n FROM (
  SELECT entity, token, n,
         row_number() OVER (PARTITION BY entity ORDER BY n DESC, token COLLATE "C") AS rank
  FROM (SELECT entity, token, count(*) AS n
        FROM (SELECT entity, unnest(""" + TOKENS.format(t="line") + """) AS token FROM tagged)
        GROUP BY ALL))
WHERE rank <= 20
"""

DOMAIN_ENGAGEMENT = POSTS_AND_TAGS + f"""
SELECT {DOMAIN} AS domain, count(*) AS posts, CAST(sum(upvotes) AS BIGINT) AS upvotes,
       CAST(sum(comments) AS BIGINT) AS comments
FROM tagged GROUP BY ALL
"""

SUBREDDIT_MENTION_TREND = POSTS_AND_TAGS + """
, daily AS (SELECT subreddit, entity, CAST(timezone('UTC', ts) AS DATE) AS day, count(*) AS posts
            FROM tagged GROUP BY ALL),
bounds AS (SELECT subreddit, entity, min(day) AS first, max(day) AS last FROM daily GROUP BY ALL),
span AS (SELECT subreddit, entity, CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day
         FROM bounds),
filled AS (SELECT s.subreddit, s.entity, s.day, coalesce(d.posts, 0) AS posts
           FROM span s LEFT JOIN daily d USING (subreddit, entity, day))
SELECT subreddit, entity, day, CAST(posts AS BIGINT) AS posts,
       avg(posts) OVER (PARTITION BY subreddit, entity ORDER BY day
                        RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS avg_7d
FROM filled
"""

APPROX_TOP_DOMAINS = POSTS_AND_TAGS + f"""
, d AS (SELECT {DOMAIN} AS domain FROM tagged),
c AS (SELECT domain, count(*) AS n FROM d WHERE domain IS NOT NULL GROUP BY domain)
SELECT domain, n / (SELECT sum(n) FROM c) AS share FROM c
WHERE n / (SELECT sum(n) FROM c) >= 0.01
"""

# Timestamps come back as plain UTC values, as Spark returns them.
UPVOTE_SERIES = utc_wall_time(UPVOTE_SERIES, ["bucket_start"])
COMMENT_SERIES = utc_wall_time(COMMENT_SERIES, ["bucket_start"])
DUPLICATE_POST_REPORT = utc_wall_time(DUPLICATE_POST_REPORT, ["first_retrieved", "last_retrieved"])
FILTER_LISTING = utc_wall_time(FILTER_LISTING, ["ts"])
LATE_ROW_AUDIT = utc_wall_time(LATE_ROW_AUDIT, ["retrieved_at", "created_utc"])
PROJECT_POSTS = utc_wall_time(PROJECT_POSTS, ["ts"])
READ_POSTS = utc_wall_time(READ_POSTS, ["ts", "retrieved_at"])
TAG_POSTS = utc_wall_time(TAG_POSTS, ["ts"])

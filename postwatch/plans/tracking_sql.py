"""SQL that states what the tracking reports return."""

TAGGED_TITLES = """
SELECT DISTINCT title, entity FROM submissions JOIN tracked_entities ON contains(lower(title), term)
"""

REMOVAL_BY_ENTITY = """
WITH fetches AS (SELECT DISTINCT post_id, retrieved_at, title, selftext FROM submissions),
posts AS (
  SELECT post_id, arg_min(coalesce(title, '') || ' ' || coalesce(selftext, ''), retrieved_at) AS line,
         arg_min(coalesce(selftext, ''), retrieved_at) AS first_text, arg_max(coalesce(selftext, ''), retrieved_at) AS text
  FROM fetches GROUP BY post_id HAVING count(*) > 1),
counted AS (SELECT * FROM posts WHERE first_text NOT IN ('', '[removed]', '[deleted]')),
tagged AS (
  SELECT DISTINCT post_id, text, entity FROM counted LEFT JOIN tracked_entities ON contains(lower(line), term))
SELECT entity, count(*) AS posts, count(*) FILTER (text = '[removed]') AS removed, count(*) FILTER (text = '[deleted]') AS deleted,
       count(*) FILTER (text IN ('[removed]', '[deleted]')) / count(*) AS share
FROM tagged GROUP BY entity
"""

"""Expected results of message-log reports stated in SQL (DuckDB dialect).

Covers the topics whose payloads are JSON (envelopes and snapshots) and
the offset audit; the raw line topic needs UTF-8 repair that plain SQL
does not offer, so its reports are checked by other means.
"""

from postwatch.plans.report_sql import utc_wall_time


def _messages(topic: str) -> str:
    return f"""
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp,
         decode(value) AS text
  FROM feed_messages WHERE topic = '{topic}'
)"""


def _elements(topic: str) -> str:
    return _messages(topic) + """,
arrays AS (
  SELECT topic, partition, "offset", timestamp, json_extract(text, '$[*]') AS l FROM m
  WHERE json_valid(text) AND json_type(text) = 'ARRAY'
),
elements AS (
  SELECT topic, partition, "offset", timestamp, unnest(l) AS e, generate_subscripts(l, 1) - 1 AS pos
  FROM arrays
)"""


def _count(expr: str) -> str:
    return (f"CASE WHEN regexp_matches(trim({expr}), '^[+-]?[0-9]+$') "
            f"THEN TRY_CAST(trim({expr}) AS BIGINT) END")


UNPACK_ENVELOPES = _elements("filtered_data_producer") + """
SELECT partition, "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.ID') AS entity,
       json_extract_string(e, '$.line') AS line
FROM elements
"""

FLATTEN_TAGGED = _elements("hot_posts_filtered_data_producer") + """
SELECT topic, partition, "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.ID') AS entity,
       json_extract_string(e, '$.post_data.title') AS title, json_extract_string(e, '$.post_data.text') AS text,
       json_extract_string(e, '$.post_data.url') AS url, json_extract_string(e, '$.post_data.upvotes') AS upvotes,
       json_extract_string(e, '$.post_data.comments') AS comments
FROM elements
"""

CAST_ENGAGEMENT = _elements("hot_posts_filtered_data_producer") + f"""
SELECT topic, partition, "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(e, '$.ID') AS entity,
       {_count("json_extract_string(e, '$.post_data.upvotes')")} AS upvotes,
       {_count("json_extract_string(e, '$.post_data.comments')")} AS comments
FROM elements
"""


def _snapshot_items(topic_filter: str) -> str:
    return f"""
WITH m AS (
  SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp,
         decode(value) AS text
  FROM feed_messages WHERE {topic_filter}
),
arrays AS (
  SELECT *, json_extract_string(text, '$[*]') AS l FROM m
  WHERE json_valid(text) AND json_type(text) = 'ARRAY' AND json_array_length(text) >= 1
),
items AS (
  SELECT topic, partition, "offset", timestamp, unnest(l) AS raw, generate_subscripts(l, 1) - 1 AS pos
  FROM arrays
),
objects AS (
  SELECT * FROM items WHERE raw IS NOT NULL AND json_valid(raw) AND json_type(raw) = 'OBJECT'
)"""


UNPACK_SNAPSHOTS = _snapshot_items(
    "topic IN ('user_engagement_analysis_producer', 'url_analysis_producer')") + f"""
SELECT topic, partition, "offset", CAST(pos AS INTEGER) AS pos, json_extract_string(raw, '$.ID') AS entity,
       CASE WHEN topic = 'url_analysis_producer' THEN json_extract_string(raw, '$.domain') END AS domain,
       CASE WHEN topic = 'url_analysis_producer' THEN {_count("json_extract_string(raw, '$.count')")} END AS n,
       CASE WHEN topic <> 'url_analysis_producer'
            THEN {_count('json_extract_string(raw, \'$."sum(upvotes)"\')')} END AS upvotes,
       CASE WHEN topic <> 'url_analysis_producer'
            THEN {_count('json_extract_string(raw, \'$."sum(comments)"\')')} END AS comments
FROM objects
"""

SNAPSHOT_STEPS = _snapshot_items("topic = 'user_engagement_analysis_producer'") + """
SELECT partition, "offset", timestamp, CAST(step AS INTEGER) AS step, CAST(6 * step AS INTEGER) AS hours
FROM (SELECT *, row_number() OVER (ORDER BY timestamp, partition, "offset") AS step FROM arrays)
"""

SNAPSHOT_GROWTH = _snapshot_items("topic = 'user_engagement_analysis_producer'") + f""",
steps AS (SELECT partition, "offset", row_number() OVER (ORDER BY timestamp, partition, "offset") AS step
          FROM arrays),
named AS (
  SELECT s.step, json_extract_string(o.raw, '$.ID') AS entity, o.pos,
         {_count('json_extract_string(o.raw, \'$."sum(upvotes)"\')')} AS upvotes,
         {_count('json_extract_string(o.raw, \'$."sum(comments)"\')')} AS comments
  FROM objects o JOIN steps s USING (partition, "offset")
)
SELECT CAST(step AS INTEGER) AS step, CAST(6 * step AS INTEGER) AS hours, entity,
       arg_max(upvotes, pos) AS upvotes, arg_max(comments, pos) AS comments
FROM named WHERE entity IS NOT NULL GROUP BY step, entity
"""

DOMAIN_SHARE = _snapshot_items("topic = 'url_analysis_producer'") + f""",
latest AS (SELECT partition, "offset" FROM arrays ORDER BY timestamp DESC, partition DESC, "offset" DESC LIMIT 1)
SELECT json_extract_string(raw, '$.domain') AS domain,
       CAST(coalesce(sum({_count("json_extract_string(raw, '$.count')")}), 0) AS BIGINT) AS n
FROM objects JOIN latest USING (partition, "offset") GROUP BY ALL
"""

LATE_MESSAGE_AUDIT = """
WITH m AS (SELECT DISTINCT ON (topic, partition, "offset") topic, partition, "offset", timestamp FROM feed_messages),
p AS (SELECT *, max(timestamp) OVER (PARTITION BY topic, partition ORDER BY "offset"
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM m)
SELECT topic, partition, count(*) AS n_messages,
       count(*) FILTER (WHERE timestamp < prior) AS n_late,
       CAST(coalesce(max(floor((epoch_us(prior) - epoch_us(timestamp)) / 1000000))
                     FILTER (WHERE timestamp < prior), 0) AS BIGINT) AS max_lag_seconds
FROM p GROUP BY ALL
"""


def _literal_count(text: str, lit: str) -> str:
    return (f"(length(coalesce({text}, '')) - length(replace(coalesce({text}, ''), {lit}, ''))) "
            f"// length({lit})")


MENTION_COUNTER = _elements("filtered_data_producer") + f""",
items AS (SELECT json_extract_string(e, '$.ID') AS id, coalesce(json_extract_string(e, '$.line'), '') AS line
          FROM elements),
names AS (SELECT DISTINCT entity FROM tracked_entities)
SELECT n.entity,
       CAST(count(i.id) FILTER (WHERE i.id = n.entity) AS BIGINT) AS posts,
       CAST(coalesce(sum({_literal_count('i.line', 'n.entity')}) FILTER (WHERE i.id = n.entity), 0) AS BIGINT)
         AS occurrences,
       CAST(count(i.id) FILTER (WHERE i.id = n.entity)
            + coalesce(sum({_literal_count('i.line', 'n.entity')}), 0) AS BIGINT) AS wire_count
FROM names n LEFT JOIN items i ON true GROUP BY n.entity
"""

# Timestamps come back as plain UTC values, as Spark returns them.
SNAPSHOT_STEPS = utc_wall_time(SNAPSHOT_STEPS, ["timestamp"])

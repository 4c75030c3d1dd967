"""Expected results of the corpus reports stated in SQL (DuckDB dialect), over the landed
tables registered as views under their own names."""

from postwatch.plans.report_sql import CLEANED

TRAINING = """
WITH training AS (
  SELECT * FROM sentiment_corpus
  WHERE clean_text IS NOT NULL
    AND NOT coalesce(clean_text = 'clean_text' AND sentiment = 'sentiment', false)
)
"""

CLEAN = CLEANED.format(t="clean_text")
TOKENS = r"regexp_extract_all(lower(" + CLEAN + r"), '[\pL\pN_]{2,}')"

TOKENIZE = f"""
SELECT row_id, CAST(generate_subscripts(t, 1) - 1 AS INTEGER) AS pos, unnest(t) AS token
FROM (SELECT row_id, {TOKENS} AS t FROM sentiment_corpus WHERE clean_text IS NOT NULL)
"""

CLEAN_TEXT = f"SELECT row_id, {CLEAN} AS cleaned FROM sentiment_corpus"

ENCODE_SENTIMENT = """
SELECT row_id, CASE WHEN sentiment = 'positive' THEN 1.0 WHEN sentiment = 'neutral' THEN 0.0
                    ELSE -1.0 END AS label_value
FROM sentiment_corpus
"""

BUILD_VOCABULARY = TRAINING + f"""
, toks AS (SELECT row_id, unnest({TOKENS}) AS term FROM training)
SELECT term, CAST(row_number() OVER (ORDER BY term COLLATE "C") - 1 AS INTEGER) AS term_index, n, docs
FROM (SELECT term, count(*) AS n, count(DISTINCT row_id) AS docs FROM toks GROUP BY term)
"""

VECTORIZE = TRAINING + f"""
SELECT row_id, term, count(*) AS n
FROM (SELECT row_id, unnest({TOKENS}) AS term FROM training) GROUP BY ALL
"""

SENTIMENT_GRID = """
WITH names AS (SELECT DISTINCT entity FROM tracked_entities),
classes AS (SELECT * FROM (VALUES ('negative', 1), ('neutral', 2), ('positive', 3)) c(sentiment, o)),
tagged AS (
  SELECT DISTINCT c.row_id, e.entity, c.sentiment FROM sentiment_corpus c
  JOIN tracked_entities e ON contains(lower(coalesce(c.clean_text, '')), e.term)
),
counts AS (SELECT entity, sentiment, count(*) AS n FROM tagged
           WHERE sentiment IN ('negative', 'neutral', 'positive') GROUP BY ALL)
SELECT n.entity, k.sentiment, n.entity || '_' || k.sentiment AS label,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n,
       CAST(row_number() OVER (ORDER BY n.entity COLLATE "C", k.o) AS INTEGER) AS position
FROM names n CROSS JOIN classes k
LEFT JOIN counts c ON c.entity = n.entity AND c.sentiment = k.sentiment
"""

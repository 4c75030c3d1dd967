"""Fixed schemas of the landed tables and of the records the jobs exchange.

Nothing is inferred: every reader declares its schema, so a malformed file
fails loudly instead of silently changing column types.
"""

from pyspark.sql import types as T

SUBMISSIONS = T.StructType([
    T.StructField("post_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("subreddit", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("created_utc", T.TimestampType()),
    T.StructField("retrieved_at", T.TimestampType()),
    T.StructField("title", T.StringType()),
    T.StructField("selftext", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("is_self", T.BooleanType()),
    T.StructField("score", T.LongType()),
    T.StructField("num_comments", T.LongType()),
])

# The message log: the columns a Kafka source produces.
MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

SENTIMENT_CORPUS = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("clean_text", T.StringType()),
    T.StructField("sentiment", T.StringType()),
])

ENTITIES = T.StructType([
    T.StructField("entity", T.StringType()),
    T.StructField("term", T.StringType()),
])

KEYWORDS = T.StructType([T.StructField("keyword", T.StringType())])

PROMPT_TEMPLATES = T.StructType([
    T.StructField("template_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("template", T.StringType()),
])

# A post as carried in post messages: five nullable strings.
POST_MESSAGE = T.StructType([
    T.StructField("title", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("upvotes", T.StringType()),
    T.StructField("comments", T.StringType()),
])

# Elements of a line envelope and of a post envelope.
LINE_ITEM = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("line", T.StringType()),
])

POST_ITEM = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("post_data", POST_MESSAGE),
])

# Items of the doubly encoded snapshots.
SNAPSHOT_ITEM = T.StructType([
    T.StructField("ID", T.StringType()),
    T.StructField("domain", T.StringType()),
    T.StructField("count", T.StringType()),
    T.StructField("sum(upvotes)", T.StringType()),
    T.StructField("sum(comments)", T.StringType()),
])

SENTIMENTS = ("negative", "neutral", "positive")

# Topic names of the message log.
LINE_TOPIC = "reddit_producer"
POST_TOPIC = "reddit_hot_posts_producer"
LINE_ENVELOPE_TOPIC = "filtered_data_producer"
POST_ENVELOPE_TOPIC = "hot_posts_filtered_data_producer"
ENGAGEMENT_SNAPSHOT_TOPIC = "user_engagement_analysis_producer"
DOMAIN_SNAPSHOT_TOPIC = "url_analysis_producer"

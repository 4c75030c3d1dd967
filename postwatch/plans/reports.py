"""Batch reports over the landed posts.

Each function reads the tables it needs from ``base`` and returns a
DataFrame; nothing is collected.  Posts are the newest fetch of each
post_id; an entity tags a post when one of its terms is a substring of the
lower-cased line (title, one space, body).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.functions.messages import encode_post
from postwatch.functions.text import clean_tokens, extract_domain, utc_day
from postwatch.operators import aggregates as agg
from postwatch.operators.common import top_k_per_group
from postwatch.operators.names import extract_names
from postwatch.operators.posts import (POST_COLUMNS, distinct_fetches, known_author,
                                       listing_posts, merge_feeds as union_feeds, relevant)
from postwatch.plans import inputs
from postwatch.sources.tables import read_posts as read_landed_posts

LISTING_AS_OF = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)
FEED_START = dt.datetime(2026, 3, 8, tzinfo=dt.timezone.utc)


def _names(spark, base):
    return agg.entity_names(inputs.entities(spark, base))


def mention_counts(spark: SparkSession, base: str) -> DataFrame:
    """Per entity: tagged posts, case-sensitive name occurrences in them,
    and the live counter's wire figure."""
    names = agg.listed_names(_names(spark, base))
    tagged = inputs.tagged_posts(spark, base, counts=agg.name_counts(F.col("line"), names))
    return agg.mention_counts(tagged, names, "counts")


def engagement_totals(spark: SparkSession, base: str) -> DataFrame:
    """Upvotes and comments summed over each entity's tagged posts."""
    return agg.engagement_totals(inputs.tagged_posts(spark, base))


def domain_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tagged posts per entity and linked domain (null domain included)."""
    return agg.domain_counts(inputs.tagged_posts(spark, base))


def domain_totals(spark: SparkSession, base: str) -> DataFrame:
    """Tagged (post, entity) rows per linked domain across entities."""
    return agg.domain_totals(agg.domain_counts(inputs.tagged_posts(spark, base)))


def rank_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Engagement totals numbered by entity name."""
    return agg.rank_engagement(engagement_totals(spark, base))


def rank_domains(spark: SparkSession, base: str) -> DataFrame:
    """Entity and domain counts numbered by entity and count, descending."""
    return agg.rank_domains(domain_counts(spark, base))


def upvote_series(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative upvotes per entity at each non-empty six-hour step."""
    return agg.cumulative_series(inputs.tagged_posts(spark, base), "upvotes")


def comment_series(spark: SparkSession, base: str) -> DataFrame:
    """Cumulative comments per entity at each non-empty six-hour step."""
    return agg.cumulative_series(inputs.tagged_posts(spark, base), "comments")


def count_occurrences(spark: SparkSession, base: str) -> DataFrame:
    """Case-sensitive, non-overlapping count of each entity name per post."""
    names = agg.listed_names(_names(spark, base))
    posts = inputs.posts_with(spark, base, counts=agg.name_counts(F.col("line"), names))
    name = F.get(F.array(*map(F.lit, names)).cast("array<string>"), F.col("i"))
    return (posts.select("post_id", F.posexplode("counts").alias("i", "n")).where(F.col("n") > 0)
                 .select("post_id", name.alias("entity"), "n"))


def compose_line(spark: SparkSession, base: str) -> DataFrame:
    """The line each post is tagged, counted and scored on."""
    return inputs.posts(spark, base).select("post_id", "line")


def project_posts(spark: SparkSession, base: str) -> DataFrame:
    """The eight post fields of each post's newest fetch."""
    return inputs.posts(spark, base).select(*POST_COLUMNS)


def filter_listing(spark: SparkSession, base: str, subreddit: str = "politics",
                   as_of: dt.datetime = LISTING_AS_OF, period: str = "1 day") -> DataFrame:
    """Posts of one subreddit from the day before ``as_of``."""
    return listing_posts(inputs.submissions(spark, base), subreddit, as_of, period).select(*POST_COLUMNS)


def filter_relevant(spark: SparkSession, base: str) -> DataFrame:
    """Posts whose line contains a relevance keyword, ignoring case."""
    posts = inputs.posts(spark, base).select("post_id", "line")
    return relevant(posts, inputs.keywords(spark, base))


def merge_feeds(spark: SparkSession, base: str) -> DataFrame:
    """The raw line feed and the keyword-filtered feed as one feed."""
    posts = inputs.posts(spark, base).select("post_id", "line")
    raw = posts.select("post_id", F.lit("raw").alias("feed"), "line")
    rel = relevant(posts, inputs.keywords(spark, base)).select(
        "post_id", F.lit("relevant").alias("feed"), "line")
    return union_feeds(raw, rel)


def tag_lines(spark: SparkSession, base: str) -> DataFrame:
    """(post, entity) for every entity a post's line names."""
    return inputs.tagged_posts(spark, base).select("post_id", "entity")


def tag_posts(spark: SparkSession, base: str) -> DataFrame:
    """Tagged posts with every post field and the line."""
    return inputs.tagged_posts(spark, base).select("entity", *POST_COLUMNS, "line")


def whole_word_tagging(spark: SparkSession, base: str) -> DataFrame:
    """Tags where the term stands as a whole word ('penny' is not Penn)."""
    return inputs.tagged_posts(spark, base, whole_word=True).select("post_id", "entity")


def top_posts(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k highest-scored posts, ties by post id."""
    posts = inputs.posts(spark, base)
    top = posts.orderBy(F.col("upvotes").desc(), F.col("post_id").asc()).limit(k)
    # k rows: numbering them in one task is bounded by k
    w = Window.orderBy(F.col("upvotes").desc(), F.col("post_id").asc())
    return top.select("post_id", F.row_number().over(w).alias("rank"), "upvotes", "subreddit", "title")


def extract_domain_report(spark: SparkSession, base: str) -> DataFrame:
    """Each post's linked site."""
    return inputs.posts(spark, base).select("post_id", "url", extract_domain("url").alias("domain"))


def extract_entities(spark: SparkSession, base: str) -> DataFrame:
    """Capitalised names in each post's line, lower-cased, in order."""
    return extract_names(inputs.posts(spark, base).select("post_id", "line"), "post_id", "line")


def encode_posts(spark: SparkSession, base: str) -> DataFrame:
    """Each post as a post message: a JSON object of its five fields."""
    return inputs.posts(spark, base).select("post_id", encode_post().alias("value"))


def read_posts(spark: SparkSession, base: str, since: dt.datetime = FEED_START) -> DataFrame:
    """Every landed row from ``since`` on, under the project's names."""
    return read_landed_posts(spark, base, since)


def daily_entity_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Each entity's daily tagged posts, upvotes and comments."""
    return agg.daily_engagement(inputs.tagged_posts(spark, base))


def top_posts_per_entity(spark: SparkSession, base: str, k: int = 3) -> DataFrame:
    """Each entity's k highest-scored tagged posts."""
    tagged = inputs.tagged_posts(spark, base)
    top = top_k_per_group(tagged, ["entity"], [F.col("upvotes").desc(), F.col("post_id").asc()], k)
    return top.select("entity", F.col("rank").cast("int"), "post_id", "upvotes", "title")


def top_posts_per_subreddit_day(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The day's top-k listing of every subreddit."""
    posts = inputs.posts(spark, base).withColumn("day", utc_day("ts"))
    top = top_k_per_group(posts, ["subreddit", "day"],
                          [F.col("upvotes").desc(), F.col("post_id").asc()], k)
    return top.select("subreddit", "day", F.col("rank").cast("int"), "post_id", "upvotes")


def entity_cooccurrence(spark: SparkSession, base: str) -> DataFrame:
    """Posts tagged with both entities of a pair."""
    return agg.cooccurrence(inputs.posts_with(spark, base))


def subreddit_entity_share(spark: SparkSession, base: str) -> DataFrame:
    """Where each entity is discussed, and its share of each subreddit."""
    return agg.subreddit_share(inputs.posts_with(spark, base))


def late_row_audit(spark: SparkSession, base: str, max_lag_seconds: int = 3600) -> DataFrame:
    """Fetches landed more than ``max_lag_seconds`` after the post was made."""
    fetches = distinct_fetches(inputs.submissions(spark, base))
    lag = F.floor((F.unix_micros("retrieved_at") - F.unix_micros("created_utc")) / F.lit(1_000_000))
    return (fetches.select("post_id", "retrieved_at", "created_utc", "subreddit",
                           lag.cast("long").alias("lag_seconds"))
                   .where(F.col("lag_seconds") > max_lag_seconds))


def duplicate_post_report(spark: SparkSession, base: str) -> DataFrame:
    """Posts landed more than once: exact re-landings versus refetches."""
    sub = inputs.submissions(spark, base)
    per = (sub.groupBy("post_id")
              .agg(F.count(F.lit(1)).alias("n_rows"),
                   F.count_distinct("retrieved_at").alias("n_fetches"),
                   F.min("retrieved_at").alias("first_retrieved"),
                   F.max("retrieved_at").alias("last_retrieved"),
                   (F.max_by("score", "retrieved_at") - F.min_by("score", "retrieved_at"))
                   .alias("score_change")))
    return (per.where(F.col("n_rows") >= 2)
               .select("post_id", "n_rows", "n_fetches",
                       (F.col("n_rows") - F.col("n_fetches")).alias("exact_repeats"),
                       "first_retrieved", "last_retrieved", "score_change"))


def entity_term_frequencies(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k words used most in each entity's tagged posts."""
    tagged = inputs.tagged_posts(spark, base).select("entity", "line")
    counts = (tagged.select("entity", F.explode(clean_tokens("line")).alias("token"))
                    .groupBy("entity", "token").agg(F.count(F.lit(1)).alias("n")))
    top = top_k_per_group(counts, ["entity"], [F.col("n").desc(), F.col("token").asc()], k)
    return top.select("entity", F.col("rank").cast("int"), "token", "n")


def domain_by_subreddit(spark: SparkSession, base: str) -> DataFrame:
    """Linked sites per subreddit over all posts."""
    posts = inputs.posts(spark, base)
    return (posts.withColumn("domain", extract_domain("url"))
                 .groupBy("subreddit", "domain").agg(F.count(F.lit(1)).alias("n")))


def author_activity(spark: SparkSession, base: str, k: int = 5) -> DataFrame:
    """The k authors with most tagged posts per entity."""
    tagged = inputs.tagged_posts(spark, base, extra=("author",)).where(known_author())
    counts = tagged.groupBy("entity", "author").agg(F.count(F.lit(1)).alias("n"))
    top = top_k_per_group(counts, ["entity"], [F.col("n").desc(), F.col("author").asc()], k)
    return top.select("entity", F.col("rank").cast("int"), "author", "n")


def approx_distinct_authors(spark: SparkSession, base: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct authors per entity and day (HyperLogLog++)."""
    tagged = inputs.tagged_posts(spark, base, extra=("author",))
    author = F.when(known_author(), F.col("author"))
    return (tagged.groupBy("entity", utc_day("ts").alias("day"))
                  .agg(F.approx_count_distinct(author, rsd).cast("double").alias("authors")))


def approx_top_domains(spark: SparkSession, base: str, min_share: float = 0.01, tracked: int = 10000) -> DataFrame:
    """Domains taking at least ``min_share`` of tagged links.

    One pass with a sketch of at most ``tracked`` domains per task; a count
    may be off by a few ``tracked``-ths of all links.
    """
    tagged = agg.with_domain(inputs.tagged_posts(spark, base)).where(F.col("domain").isNotNull())
    most = round(2 / min_share)  # more than can reach the share
    found = tagged.agg(F.expr(f"approx_top_k(domain, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("_all"))
    return (found.select("_all", F.inline("top"))
                 .select(F.col("item").alias("domain"), (F.col("count") / F.col("_all")).alias("share"))
                 .where(F.col("share") >= min_share))


def engagement_quantiles(spark: SparkSession, base: str, accuracy: int = 10000) -> DataFrame:
    """Median and 90th-percentile upvotes per entity, rank error 1/accuracy."""
    tagged = inputs.tagged_posts(spark, base)
    q = F.percentile_approx("upvotes", [0.5, 0.9], accuracy)
    return (tagged.groupBy("entity").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
                  .select("entity", "n", F.col("_q")[0].cast("long").alias("p50"),
                          F.col("_q")[1].cast("long").alias("p90")))


DOMAIN_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION extract_domain(url STRING) RETURNS STRING "
    "RETURN nullif(regexp_extract(url, 'https?://(?:www\\\\.)?([^/]+)', 1), '')")


def register_functions(spark: SparkSession) -> None:
    """Make ``extract_domain(url)`` callable from SQL in this session.

    It is a SQL function, so it is inlined into the plan and runs in the
    JVM like the column function it mirrors.
    """
    spark.sql(DOMAIN_FUNCTION_SQL)


def distinct_link_domains(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct post link with its site, through the SQL function."""
    register_functions(spark)
    view = "postwatch_submission_urls"
    inputs.submissions(spark, base).select("url").createOrReplaceTempView(view)
    return spark.sql(f"SELECT url, extract_domain(url) AS domain FROM (SELECT DISTINCT url FROM {view})")


def domain_engagement(spark: SparkSession, base: str) -> DataFrame:
    """Per linked domain of tagged posts: tagged rows, upvotes and comments.

    Ranks sites by the attention their links draw in posts about the
    tracked people, not only by how often they are linked.  A post tagged
    with two entities counts for each tag; the null domain is a group.
    """
    tagged = agg.with_domain(inputs.tagged_posts(spark, base))
    return (tagged.groupBy("domain")
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.coalesce(F.sum("upvotes"), F.lit(0)).cast("long").alias("upvotes"),
                       F.coalesce(F.sum("comments"), F.lit(0)).cast("long").alias("comments")))


def subreddit_mention_trend(spark: SparkSession, base: str, days: int = 7) -> DataFrame:
    """Daily tagged posts per (subreddit, entity) with a trailing average.

    Every calendar day from the pair's first to its last tagged day is
    listed (quiet days count 0); ``avg_7d`` averages the day and those of
    the six before it that lie in that span, so a pair's first days are not
    averaged with days before it began.  Counts are aggregated per day
    first, so the window sees one row per pair and day.
    """
    tagged = inputs.tagged_posts(spark, base)
    daily = (tagged.groupBy("subreddit", "entity", utc_day("ts").alias("day"))
                   .agg(F.count(F.lit(1)).alias("posts")))
    span = (daily.groupBy("subreddit", "entity").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
                 .select("subreddit", "entity",
                         F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 DAY"))).alias("day")))
    filled = (span.join(daily, ["subreddit", "entity", "day"], "left")
                  .withColumn("posts", F.coalesce("posts", F.lit(0)).cast("long")))
    w = (Window.partitionBy("subreddit", "entity").orderBy(F.unix_date("day"))
               .rangeBetween(-(days - 1), 0))
    return filled.select("subreddit", "entity", "day", "posts",
                         F.avg("posts").over(w).alias("avg_7d"))

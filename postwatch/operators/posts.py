"""Posts: the newest fetch of each landed submission and its derived line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.functions.text import compose_line
from postwatch.operators.matching import tag_terms
from postwatch.sources.tables import rename_posts

POST_COLUMNS = ["post_id", "ts", "subreddit", "title", "text", "url", "upvotes", "comments"]
FETCH_KEY = ["post_id", "retrieved_at"]


def distinct_fetches(submissions: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per landed fetch: exact re-landings of (post_id, retrieved_at)
    collapse; refetches stay.  A stream remembers every key, so fetches count
    however late they land; a ``watermark`` on retrieved_at lets that state
    expire where lateness is known to be bounded."""
    if submissions.isStreaming and watermark:
        submissions = submissions.withWatermark("retrieved_at", watermark)
    return submissions.dropDuplicates(FETCH_KEY)


def newest_fetches(submissions: DataFrame) -> DataFrame:
    """One row per post_id: its fetch with the greatest retrieved_at.

    ``row_number() == 1`` over post_id lets Catalyst prune unused columns
    and apply a partial per-key limit before the shuffle on post_id, so
    repeated fetches are dropped map-side.  Fetches equal in
    (post_id, retrieved_at) are copies, so the choice among them is free.
    """
    w = Window.partitionBy("post_id").orderBy(F.col("retrieved_at").desc())
    return (submissions.withColumn("_rn", F.row_number().over(w))
                       .where(F.col("_rn") == 1).drop("_rn"))


def erase_withdrawn(fetches: DataFrame) -> DataFrame:
    """All fetches, without texts and authors that their post's newest fetch withdrew.

    A text reading exactly '[deleted]' or '[removed]', or the author
    '[deleted]', in the newest fetch replaces that field in all fetches of
    the post.  Null and empty values withdraw nothing.  Only the marks of such
    posts are joined to the fetches, so a post fetched very often is spread
    over tasks like any other rows.
    """
    text = F.when(F.col("selftext").isin("[deleted]", "[removed]"), F.col("selftext"))
    author = F.when(F.col("author") == "[deleted]", F.col("author"))
    marks = (fetches.groupBy("post_id").agg(F.max_by(F.struct(text.alias("_text"), author.alias("_author")),
                                                     "retrieved_at").alias("_newest"))
                    .select("post_id", "_newest.*").where("_text is not null or _author is not null"))
    return (fetches.join(marks, "post_id", "left")
                   .withColumns({"selftext": F.coalesce("_text", "selftext"), "author": F.coalesce("_author", "author")})
                   .select(fetches.columns))


def latest_posts(submissions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Posts under the project's names, one per post_id, from the newest fetch."""
    return rename_posts(newest_fetches(submissions)).select(*POST_COLUMNS, *extra)


def listing_posts(submissions: DataFrame, subreddit: str = "all",
                  as_of: dt.datetime | str | None = None, period: str = "1 day") -> DataFrame:
    """Posts whose newest fetch is in a day listing, with the listing's
    filter pushed into the scan.

    The listing tests the newest fetch's values, so it cannot simply run
    before deduplication.  Instead the pushed-down filter picks candidate
    posts (any fetch in the listing); all fetches of those posts are kept
    by a semi-join, reduced to the newest, and tested again.  A post whose
    newest fetch matches always has a matching fetch, so nothing is lost,
    and the deduplication only touches candidates.
    """
    raw = rename_posts(submissions)
    candidates = filter_listing(raw, subreddit, as_of, period).select("post_id")
    fetches = submissions.join(candidates, "post_id", "left_semi")
    return filter_listing(latest_posts(fetches), subreddit, as_of, period)


def with_line(posts: DataFrame) -> DataFrame:
    """Adds ``line``: title and body joined by one space."""
    return posts.withColumn("line", compose_line("title", "text"))


def filter_listing(posts: DataFrame, subreddit: str = "all",
                   as_of: dt.datetime | str | None = None,
                   period: str = "1 day") -> DataFrame:
    """The posts a day listing shows: one subreddit ('all' keeps every one,
    exact case otherwise) and ``as_of - period < ts <= as_of``."""
    out = posts
    if subreddit != "all":
        out = out.where(F.col("subreddit") == F.lit(subreddit))
    if as_of is not None:
        end = F.lit(as_of).cast("timestamp")
        out = out.where((F.col("ts") > end - F.expr(f"INTERVAL {period}")) & (F.col("ts") <= end))
    return out


def known_author(author: str = "author") -> Column:
    """Whether the author is named: neither null nor withdrawn."""
    return F.col(author).isNotNull() & (F.col(author) != "[deleted]")


def tag(df: DataFrame, entities: DataFrame, line: str = "line") -> DataFrame:
    """One row per (row, entity) whose term is a substring of lower(line).

    Matching is by substring on purpose, so 'harrowing' tags Harrow; rows
    that name nobody give no row; a row gets each entity at most once.
    """
    return tag_terms(df, F.lower(F.col(line)), entities, "entity", "term", "entity")


def tag_array(df: DataFrame, entities: DataFrame, line: str = "line",
              out_col: str = "entities", whole_word: bool = False) -> DataFrame:
    """Every row once, with the sorted array of entities its line names."""
    return tag_terms(df, F.lower(F.col(line)), entities, "entity", "term", out_col, whole_word, as_array=True)


def tag_whole_words(df: DataFrame, entities: DataFrame, line: str = "line") -> DataFrame:
    """Like :func:`tag`, but a term must not touch a letter, digit or '_'."""
    return tag_terms(df, F.lower(F.col(line)), entities, "entity", "term", "entity",
                     whole_word=True)


def relevant(df: DataFrame, keywords: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose lower-cased line contains any lower-cased keyword, once each."""
    kw = keywords.select(F.lit("hit").alias("label"), F.lower("keyword").alias("term"))
    return tag_terms(df, F.lower(F.col(line)), kw, "label", "term", "_hit").drop("_hit")


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union by column name keeping every row, as one shared topic does."""
    out = feeds[0]
    for f in feeds[1:]:
        out = out.unionByName(f)
    return out

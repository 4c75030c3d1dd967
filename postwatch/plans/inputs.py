"""The shared inputs of the reports: posts, tagged posts and parameter tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import compose_line
from postwatch.operators.posts import latest_posts, tag_array, with_line
from postwatch.sources.tables import read_table


def submissions(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "submissions")


def entities(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "tracked_entities")


def keywords(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "relevance_keywords")


def posts(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per post, from its newest fetch, with ``line``."""
    return with_line(latest_posts(submissions(spark, base), extra))


def posts_with(spark: SparkSession, base: str, extra: tuple[str, ...] = (), whole_word: bool = False,
               **found: Column) -> DataFrame:
    """:func:`posts` with ``entities``, the sorted tags of each post, and with
    the columns ``found``, which may read ``line``.

    All of these are worked out for every landed fetch, where it is read.
    Picking the newest fetch then moves these small values; titles and bodies
    move only for reports that return them.
    """
    landed = submissions(spark, base).withColumn("line", compose_line("title", "selftext"))
    for name, column in found.items():
        landed = landed.withColumn(name, column)
    landed = tag_array(landed, entities(spark, base), whole_word=whole_word)
    return with_line(latest_posts(landed, (*extra, "entities", *found)))


def tagged_posts(spark: SparkSession, base: str, extra: tuple[str, ...] = (), whole_word: bool = False,
                 **found: Column) -> DataFrame:
    """One row per (post, tracked entity) the post's line mentions."""
    posts = posts_with(spark, base, extra, whole_word, **found)
    return posts.withColumn("entity", F.explode("entities")).drop("entities")

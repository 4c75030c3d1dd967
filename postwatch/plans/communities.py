"""Reports on who posts about the tracked people, where, and what is new.

Posts are the newest fetch of each post_id, tagged where they are read, as in
the other reports.  Days and hours are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.functions.text import clean_tokens, utc_day
from postwatch.operators.common import top_k_per_group
from postwatch.operators.posts import known_author, latest_posts
from postwatch.plans import inputs
from postwatch.session import storage_root

_EXACT = "decimal(18,0)"  # products of two counts fit decimal(38,0)


def author_burst_detection(spark: SparkSession, base: str, min_posts: int = 2, factor: int = 3) -> DataFrame:
    """Hours in which an author posts far more about tracked people than usual.

    ``daily_mean`` spreads the author's tagged posts over every day that the
    posts of all authors span.  An hour counts as a burst from ``min_posts``
    posts and ``factor`` times that mean on, compared in whole numbers.
    """
    posts = inputs.posts_with(spark, base, extra=("author",))
    hourly = (posts.where((F.size("entities") > 0) & known_author())
                   .groupBy("author", F.window("ts", "1 hour").start.alias("hour"))
                   .agg(F.count(F.lit(1)).alias("n")))
    span = posts.agg((F.datediff(utc_day(F.max("ts")), utc_day(F.min("ts"))) + 1).cast("long")).scalar()
    total = F.sum("n").over(Window.partitionBy("author"))
    return (hourly.withColumn("_total", total).withColumn("_days", span)
                  .where((F.col("n") >= min_posts) & (F.col("n") * F.col("_days") >= F.col("_total") * factor))
                  .select("author", "hour", "n", (F.col("_total") / F.col("_days")).alias("daily_mean")))


def link_spread(spark: SparkSession, base: str) -> DataFrame:
    """The way of each shared link from subreddit to subreddit.

    Posts are first reduced to one row per (url, subreddit), so the windows
    over a link hold as many rows as it has subreddits, however often it is
    posted.
    """
    posts = latest_posts(inputs.submissions(spark, base), extra=("is_self",))
    places = (posts.where(~F.col("is_self") & (F.col("url") != ""))
                   .groupBy("url", "subreddit")
                   .agg(F.min(F.struct("ts", "post_id")).alias("_first"), F.count(F.lit(1)).alias("posts"),
                        F.sum("upvotes").alias("upvotes")))
    link = Window.partitionBy("url")
    lag = F.unix_micros("_first.ts") - F.unix_micros(F.min("_first.ts").over(link))
    return (places.withColumn("step", F.row_number().over(link.orderBy("_first")))
                  .withColumn("lag_seconds", F.floor(lag / F.lit(1_000_000)).cast("long"))
                  .withColumn("_places", F.count(F.lit(1)).over(link)).where(F.col("_places") >= 2)
                  .select("url", "subreddit", "step", F.col("_first.post_id").alias("first_post_id"),
                          F.col("_first.ts").alias("first_ts"), "lag_seconds", "posts", "upvotes"))


def trending_terms(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k words whose share of an entity's posts rises most on each day.

    ``share`` is the part of the day's tagged posts that contain the word,
    ``earlier_share`` the same over all earlier days together.  Within an
    entity's day both have fixed divisors, so the rise is ranked exactly by
    n x earlier posts - earlier n x posts.
    """
    posts = inputs.tagged_posts(spark, base).select("entity", utc_day("ts").alias("day"), "line")
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    words = (posts.select("entity", "day", F.explode(F.array_distinct(clean_tokens("line"))).alias("token"))
                  .groupBy("entity", "token", "day").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("_seen", F.coalesce(F.sum("n").over(before.partitionBy("entity", "token")), F.lit(0))))
    days = (posts.groupBy("entity", "day").agg(F.count(F.lit(1)).alias("_posts"))
                 .withColumn("_earlier", F.sum("_posts").over(before.partitionBy("entity"))))
    rise = (F.col("n").cast(_EXACT) * F.col("_earlier").cast(_EXACT)
            - F.col("_seen").cast(_EXACT) * F.col("_posts").cast(_EXACT))
    rising = (words.join(days.where(F.col("_earlier") > 0), ["entity", "day"])
                   .withColumn("_rise", rise).where(F.col("_rise") > 0))
    top = top_k_per_group(rising, ["entity", "day"], [F.col("_rise").desc(), F.col("token").asc()], k)
    return top.select("entity", "day", F.col("rank").cast("int"), "token", (F.col("n") / F.col("_posts")).alias("share"),
                      (F.col("_seen") / F.col("_earlier")).alias("earlier_share"))


def subreddit_author_overlap(spark: SparkSession, base: str) -> DataFrame:
    """How far pairs of subreddits share the authors of tagged posts.

    Authors who post in the same set of subreddits are counted together
    first, so pairs are formed once per different set and not per author.
    """
    posts = inputs.posts_with(spark, base, extra=("author",)).where((F.size("entities") > 0) & known_author())
    places = (posts.groupBy("author").agg(F.array_sort(F.collect_set("subreddit")).alias("places"))
                   .groupBy("places").agg(F.count(F.lit(1)).alias("n")))
    one = places.select("n", "places", F.posexplode("places").alias("_i", "subreddit_a"))
    authors = one.groupBy("subreddit_a").agg(F.sum("n").alias("authors_a"))
    shared = (one.select("n", "subreddit_a", F.explode(F.expr("slice(places, _i + 2, size(places))")).alias("subreddit_b"))
                 .groupBy("subreddit_a", "subreddit_b").agg(F.sum("n").alias("shared")))
    other = authors.select(F.col("subreddit_a").alias("subreddit_b"), F.col("authors_a").alias("authors_b"))
    return (shared.join(authors, "subreddit_a").join(other, "subreddit_b")
                  .select("subreddit_a", "subreddit_b", "shared", "authors_a", "authors_b",
                          (F.col("shared") / (F.col("authors_a") + F.col("authors_b") - F.col("shared")))
                          .alias("similarity")))


def subreddit_influence(spark: SparkSession, base: str, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """Subreddits by how far others take over links first posted there.

    Each subreddit passes its influence on to those it took links over from,
    by their share of these links; one that took none over passes it on to
    all.  Steps are repeated, each from a checkpoint, until no influence can be
    further than ``tolerance`` (relative) from the solution.
    """
    storage_root(spark)
    leader = F.min_by("subreddit", "step").over(Window.partitionBy("url"))
    pairs = (link_spread(spark, base).select("subreddit", leader.alias("leader")).groupBy("subreddit", "leader")
             .agg(F.count(F.lit(1)).alias("n")).checkpoint())
    own = F.col("subreddit").eqNullSafe(F.col("leader"))
    ranks = pairs.groupBy("subreddit").agg(*[F.coalesce(F.sum(F.when(which, F.col("n"))), F.lit(0)).alias(name)
                                             for name, which in (("started", own), ("taken", ~own))])
    total = max(1, ranks.count())
    least = (1 - damping) / total  # no influence is smaller
    ranks, loose = ranks.withColumn("influence", F.lit(1 / total)).checkpoint(), F.sum(F.when(F.col("taken") == 0, F.col("influence")))
    moved, idle = 1.0, ranks.agg(loose).first()[0] or 0.0
    while moved * damping / (1 - damping) > tolerance * least:
        passed = (pairs.where(~own).join(ranks.select(F.col("subreddit").alias("_by"), "taken", "influence"), F.col("subreddit").eqNullSafe(F.col("_by")))
                  .groupBy(F.col("leader").alias("_to")).agg(F.sum(F.col("influence") * F.col("n") / F.col("taken")).alias("_passed")))
        now = least + damping * (F.coalesce("_passed", F.lit(0.0)) + idle / total)
        ranks = (ranks.drop("_before").withColumnRenamed("influence", "_before").join(passed, F.col("subreddit").eqNullSafe(F.col("_to")), "left")
                 .select("subreddit", "started", "taken", "_before", now.alias("influence")).checkpoint())
        moved, idle = (x or 0.0 for x in ranks.agg(F.sum(F.abs(F.col("influence") - F.col("_before"))), loose).first())
    return ranks.select("subreddit", "started", "taken", "influence")

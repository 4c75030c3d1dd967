"""How engagement with posts about tracked people grew, as fetches came in.

Time runs in periods of six hours.  A post stands, at the end of a period, as
its newest fetch until then shows it.  The job stores how each period changed
these standings, summed per bucket of posts, so a fetch that lands late only
works its own bucket out anew, and the series is the running sum of changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.functions.text import compose_line
from postwatch.operators.common import bounded_index
from postwatch.operators.posts import tag_array
from postwatch.plans import inputs
from postwatch.sources import merged
from postwatch.sources.tables import stream_table
from postwatch.streaming.runner import StreamFolders, drain, start

PERIOD_HOURS = 6
SERIES = "entity string, step int, period_start timestamp, hours int, posts long, upvotes long, comments long"


def standings(submissions: DataFrame, entities: DataFrame) -> DataFrame:
    """Each fetch with its period's start and the people its line names."""
    lines = submissions.withColumn("line", compose_line("title", "selftext"))
    seconds = PERIOD_HOURS * 3600
    start_of = F.timestamp_seconds(F.floor(F.unix_seconds("retrieved_at") / seconds) * seconds)
    return tag_array(lines, entities).select("post_id", "retrieved_at", start_of.alias("period_start"), "entities", "score", "num_comments")


def changes(stands: DataFrame, buckets: int) -> DataFrame:
    """What each period changed, per bucket of posts and entity.

    A row with a null entity tells that the period had fetches at all.  The
    least post_id of a bucket stands for it.
    """
    before = F.lag(F.struct("entities", "score", "num_comments")).over(Window.partitionBy("post_id").orderBy("period_start"))
    moves = F.array(F.struct(F.lit(1).alias("sign"), "entities", "score", "num_comments"),
                    F.struct(F.lit(-1).alias("sign"), "before.entities", "before.score", "before.num_comments"))
    moved = (stands.withColumn("before", before).select("post_id", "period_start", F.explode(moves).alias("m"))
                   .select("post_id", "period_start", "m.*").where("entities is not null")
                   .withColumn("entity", F.explode(F.concat("entities", F.array(F.lit(None).cast("string"))))))
    return (moved.groupBy(merged.bucket(["post_id"], buckets), "entity", "period_start")
                 .agg(F.min("post_id").alias("post_id"), F.sum("sign").alias("posts"),
                      F.sum(F.col("sign") * F.col("score")).alias("upvotes"), F.sum(F.col("sign") * F.col("num_comments")).alias("comments"))
                 .select("post_id", "entity", "period_start", "posts", "upvotes", "comments"))


def series(changed: DataFrame) -> DataFrame:
    """Totals at the end of each step, a step being a period with fetches.

    Windows here run over periods and entities, not over posts.
    """
    steps = bounded_index(changed.select("period_start").distinct(), [F.col("period_start")], "step")
    order = Window.partitionBy("entity").orderBy("step")
    until = F.coalesce(F.lead("step").over(order), F.lit(steps.count() + 1))
    figures = ("posts", "upvotes", "comments")
    summed = (changed.where("entity is not null").join(steps, "period_start")
                     .groupBy("entity", "step").agg(*[F.sum(c).alias(c) for c in figures]))
    running = summed.select("entity", "step", until.alias("until"), *[F.sum(c).over(order).alias(c) for c in figures])
    every = running.where("posts > 0").withColumn("step", F.explode(F.expr("sequence(step, until - 1)")))
    return every.join(steps, "step").select("entity", F.col("step").cast("int").alias("step"), "period_start",
                                            (F.col("step") * PERIOD_HOURS).cast("int").alias("hours"), "posts", "upvotes", "comments")


def run_engagement_growth(spark: SparkSession, base: str, folders: StreamFolders | None = None,
                          trigger: dict | None = None, buckets: int = 64) -> DataFrame:
    """Posts, upvotes and comments per tracked entity at each six-hour step.

    Fetches are merged by (post, period), so copies, late landings and
    batches that run again leave the same series.
    """
    f = folders or StreamFolders.fresh(spark, "engagement-growth")
    stands_path, changes_path = f.output("standings"), f.output("changes")

    def write(batch: DataFrame, batch_id: int) -> None:
        touched = merged.merge_into(batch, stands_path, ["post_id", "period_start"], [F.col("retrieved_at")],
                                    bucket_by=["post_id"], buckets=buckets)
        if touched:
            stands = merged.read_merged(spark, stands_path, touched)
            merged.replace_buckets(changes(stands, buckets), changes_path, touched, ["post_id"], buckets)

    fetches = standings(stream_table(spark, base, "submissions"), inputs.entities(spark, base))
    drain(start(fetches, f.checkpoint(), "append", trigger, foreach_batch=write))
    if not merged.exists(spark, changes_path):
        return spark.createDataFrame([], SERIES)
    return series(merged.read_merged(spark, changes_path))

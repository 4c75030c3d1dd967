"""Reports on the list of tracked people: what it finds, what it misses, and
how posts about them fare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import compose_line
from postwatch.operators.matching import register_tagger
from postwatch.operators.names import discover_names
from postwatch.operators.posts import newest_fetches, tag_array
from postwatch.plans import inputs


def tagged_titles(spark: SparkSession, base: str) -> DataFrame:
    """The people named in each distinct title, through the SQL function
    ``tag_line``, which stays registered for the session."""
    register_tagger(spark, inputs.entities(spark, base))
    view = "postwatch_titles"
    inputs.submissions(spark, base).select("title").createOrReplaceTempView(view)
    return spark.sql(f"SELECT t.title, found.entity FROM (SELECT DISTINCT title FROM {view}) t, LATERAL tag_line(t.title) found")


def name_discovery(spark: SparkSession, base: str) -> DataFrame:
    """Names that posts mention in any case, and whether they are tracked."""
    posts = newest_fetches(inputs.submissions(spark, base).select("post_id", "retrieved_at", "title", "selftext"))
    parts = F.array(F.struct(F.lit(0).alias("part"), F.col("title").alias("text")), F.struct(F.lit(1).alias("part"), F.col("selftext").alias("text")))
    names = discover_names(posts.select("post_id", F.inline(parts)).where("text is not null"))
    return (tag_array(names, inputs.entities(spark, base), line="name")
            .select("name", "mentions", "posts", (F.size("entities") > 0).alias("tracked")))


def removal_by_entity(spark: SparkSession, base: str) -> DataFrame:
    """How often texts about each tracked person are withdrawn after posting.

    Posts that name nobody form the row with a null entity.  Tags and marks
    are worked out where fetches are read, so texts are not shuffled.
    """
    landed = inputs.submissions(spark, base).withColumn("line", compose_line("title", "selftext"))
    gone = F.when(F.col("selftext").isin("[removed]", "[deleted]"), F.col("selftext"))
    fetches = (tag_array(landed, inputs.entities(spark, base))
               .select("post_id", "retrieved_at", "entities", gone.alias("gone"), (F.coalesce("selftext", F.lit("")) != "").alias("filled")))
    posts = (fetches.groupBy("post_id")
             .agg(F.min_by(F.struct("entities", (F.col("filled") & F.col("gone").isNull()).alias("whole")), "retrieved_at").alias("first"),
                  F.max_by(F.struct("gone"), "retrieved_at").alias("now"),
                  (F.min("retrieved_at") < F.max("retrieved_at")).alias("again"))
             .where("again and first.whole").select("first.entities", "now.gone"))
    nobody = F.array(F.lit(None).cast("string"))
    counts = (posts.select("gone", F.explode(F.when(F.size("entities") > 0, F.col("entities")).otherwise(nobody)).alias("entity"))
              .groupBy("entity").agg(F.count(F.lit(1)).alias("posts"), F.count(F.when(F.col("gone") == "[removed]", 1)).alias("removed"),
                                     F.count(F.when(F.col("gone") == "[deleted]", 1)).alias("deleted")))
    return counts.withColumn("share", (F.col("removed") + F.col("deleted")) / F.col("posts"))

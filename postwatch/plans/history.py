"""What each post said and scored at any past moment, as versions with their
periods of validity, kept up to date as fetches land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.plans import inputs
from postwatch.plans.publishing import purge_deletions
from postwatch.session import job_folder
from postwatch.sources import merged

VALUES = ["subreddit", "author", "title", "selftext", "url", "score", "num_comments"]
CHUNK_SECONDS = 7 * 24 * 3600


def _runs(rows: DataFrame, group: list[str]) -> DataFrame:
    """Join neighbouring rows of a group, by ``valid_from``, that hold equal
    values; ``version`` numbers the joined rows from 1."""
    order = Window.partitionBy(*group).orderBy("valid_from")
    values = F.struct(*VALUES)
    changed = ~values.eqNullSafe(F.lag(values).over(order))
    return (rows.withColumn("_changed", changed.cast("int")).withColumn("version", F.sum("_changed").over(order).cast("int"))
            .groupBy(*group, "version")
            .agg(F.min(F.struct("valid_from", *VALUES)).alias("_first"), F.sum("n_fetches").alias("n_fetches"))
            .select(*group, "version", "_first.*", "n_fetches"))


def versions(fetches: DataFrame) -> DataFrame:
    """Every version of each post: one row for neighbouring fetches that agree.

    A value that returns after a change opens a new version.  Fetches are
    first joined week by week, so a post that is fetched very often sends one
    task its changes and not its fetches.
    """
    week = F.floor(F.unix_seconds("retrieved_at") / CHUNK_SECONDS)
    weekly = _runs(fetches.select("post_id", week.alias("_week"), F.col("retrieved_at").alias("valid_from"), *VALUES, F.lit(1).alias("n_fetches")),
                   ["post_id", "_week"])
    until = F.lead("valid_from").over(Window.partitionBy("post_id").orderBy("version"))
    return (_runs(weekly.drop("_week", "version"), ["post_id"]).withColumn("valid_to", until)
            .select("post_id", "version", "valid_from", "valid_to", "n_fetches", *VALUES))


def merge_history(landed: DataFrame, path: str, buckets: int = 64) -> None:
    """Add landed fetches to the history stored at ``path``.

    ``path`` holds two tables bucketed by post: the fetches without withdrawn
    texts and authors, and the versions made from them.  Only buckets that
    the fetches touch are written anew, and their old files are emptied, so a
    late fetch can split or shift versions, a deletion reaches all of them,
    and a batch that is applied again changes nothing.
    """
    touched = purge_deletions(landed, f"{path}/fetches", buckets)
    if touched:
        fetches = merged.read_merged(landed.sparkSession, f"{path}/fetches", touched)
        merged.replace_buckets(versions(fetches), f"{path}/versions", touched, ["post_id"], buckets)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    return merged.read_merged(spark, f"{path}/versions")


def post_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored history of every landed post."""
    path = job_folder(spark, "post-history")
    merge_history(inputs.submissions(spark, base), path)
    return read_history(spark, path)

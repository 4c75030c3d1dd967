"""Reading landed tables and cutting lineage in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.session import job_folder, storage_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def kept(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it where every executor can read it."""
    storage_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """Like :func:`kept`, as compressed Parquet for wide or large rows."""
    path = f"{job_folder(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """(node, component) for links (a, b): the smallest node each one reaches.

    Every round gives each node the least label among its neighbours and
    then that label's own label, so chains shorten geometrically.  Rounds
    are checkpointed; the loop ends when no label moved.
    """
    edges = kept(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = kept(edges.groupBy(F.col("a").alias("node"))
                  .agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("label")))
    while True:
        near = (edges.join(labels, edges.b == labels.node).groupBy(F.col("a").alias("node"))
                .agg(F.min("label").alias("near")))
        stepped = labels.join(near, "node").select("node", "label", F.least("label", "near").alias("step"))
        onward = labels.select(F.col("node").alias("step"), F.col("label").alias("far"))
        moved = kept(stepped.join(onward, "step", "left")
                     .select("node", F.coalesce(F.least("step", "far"), "step").alias("new"), "label"))
        labels = moved.select("node", F.col("new").alias("label"))
        if moved.where("new <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")

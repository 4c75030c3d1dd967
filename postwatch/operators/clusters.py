"""Repost clusters: connected components of posts linked by shared keys.

Posts and their keys (an external link, a normalised title) form a
bipartite graph.  Components are found by min-label propagation written as
DataFrame joins and aggregates: each key takes the least label of its
posts, each post the least label of its keys, until nothing changes.
Aggregates are partial (a key shared by a third of all posts is reduced
map-side), the join on keys is balanced by AQE's skew handling, and every
round is checkpointed to the shared folder so lineage stays short and a
lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalised_title(title="title"):
    """Lower case, runs of white space as one space, trimmed."""
    c = F.col(title) if isinstance(title, str) else title
    return F.trim(F.regexp_replace(F.lower(c), r"(?U)\s+", " "))


def repost_keys(posts: DataFrame) -> DataFrame:
    """(post_id, key) edges: a non-self link or a non-empty title."""
    link = (posts.where(F.col("url").isNotNull() & (F.col("url") != "") & ~F.coalesce("is_self", F.lit(False)))
                 .select("post_id", F.concat(F.lit("u:"), "url").alias("key")))
    title = (posts.select("post_id", normalised_title("title").alias("_t"))
                  .where(F.col("_t").isNotNull() & (F.col("_t") != ""))
                  .select("post_id", F.concat(F.lit("t:"), "_t").alias("key")))
    return link.unionByName(title)


def repost_links(posts: DataFrame) -> DataFrame:
    """(post_id, key) edges of the posts that share a link or title, with the
    least post that has it as ``key``.

    Links and titles are compared once, here.  Those of a single post go, and
    the rest are named by a post id: keys that get the same name both belong to
    that post, so they lie in one component anyway.
    """
    texts = repost_keys(posts)
    shared = (texts.groupBy("key").agg(F.min("post_id").alias("_least"), F.max("post_id").alias("_greatest"))
                   .where(F.col("_least") < F.col("_greatest")))
    return texts.join(shared, "key").select("post_id", F.col("_least").alias("key"))


def connected_components(edges: DataFrame, node: str = "post_id", key: str = "key") -> DataFrame:
    """(node, component) with component = least node of its component.

    Each round moves labels across one key (node -> key -> node) and then
    jumps each label to its own label's label, which lies in the same
    component and is never larger; the jump shortens long chains of links
    geometrically instead of one link per round.
    """
    edges = edges.select(F.col(node).alias("n"), F.col(key).alias("k")).distinct().checkpoint()
    labels = edges.select("n").distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        key_label = edges.join(labels, "n").groupBy("k").agg(F.min("label").alias("kl"))
        proposed = edges.join(key_label, "k").groupBy("n").agg(F.min("kl").alias("pl"))
        stepped = labels.join(proposed, "n", "left").select(
            "n", F.col("label").alias("_old"), F.least("label", F.coalesce("pl", "label")).alias("label"))
        parents = stepped.select(F.col("n").alias("label"), F.col("label").alias("_jump"))
        new = (stepped.join(parents, "label", "left")
                      .select("n", F.least("label", F.coalesce("_jump", "label")).alias("label"), "_old")
                      .withColumn("_moved", F.col("label") < F.col("_old"))
                      .drop("_old")
                      .checkpoint())
        moved = new.where(F.col("_moved")).limit(1).count()
        labels = new.drop("_moved")
        if moved == 0:
            return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def repost_clusters(posts: DataFrame) -> DataFrame:
    """Posts in clusters of two or more: post_id, cluster_id, size."""
    comp = connected_components(repost_links(posts))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return (comp.join(sizes.where(F.col("size") >= 2), "component")
                .select("post_id", F.col("component").alias("cluster_id"), "size"))

"""Aggregations over tagged posts: mentions, engagement, domains, series.

Every aggregate groups on a few low-cardinality keys (entity, domain, day),
so Spark's partial aggregation collapses each map task to a handful of rows
before the shuffle; a hot entity holding a third of the posts costs no
more than a cold one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from postwatch.functions.text import count_literal, extract_domain, utc_day
from postwatch.operators.common import bounded_index, ordered_index
from postwatch.operators.matching import for_each


def entity_names(entities: DataFrame) -> DataFrame:
    """Display names of the tracked entities (a name repeats once per term)."""
    return entities.select("entity").where(F.col("entity").isNotNull())


def listed_names(names: DataFrame) -> list[str]:
    """The distinct names of the tracked entities, a list kept by hand."""
    return sorted(r.entity for r in names.distinct().collect() if r.entity)


def name_counts(line: Column, names: list[str]) -> Column:
    """Array of the non-overlapping, case-sensitive counts of ``names``."""
    return for_each(names, lambda n: count_literal(line, n)).cast("array<bigint>")


def mention_counts(tagged: DataFrame, names: list[str], counts: str | None = None,
                   line: str = "line") -> DataFrame:
    """Per entity: tagged rows, occurrences of its name and the wire count.

    ``posts`` counts the entity's tagged rows; ``occurrences`` is the
    non-overlapping, case-sensitive count of its name in those rows' lines;
    ``wire_count`` is ``posts`` plus the count of its name in the lines of
    all tagged rows of any entity (a line tagged twice is scanned twice),
    which is the figure the live counter reports.  Entities never tagged get
    zeros.  ``counts`` names a column of :func:`name_counts` to be used
    instead of ``line``.
    """
    return finish_tallies(mention_tallies(tagged.withColumnRenamed("entity", "ID"), names, line, counts), names,
                          tagged.sparkSession)


def mention_tallies(elements: DataFrame, names: list[str], line: str = "line",
                    counts: str | None = None) -> DataFrame:
    """Per name: rows whose ``ID`` is the name, the name's occurrences in
    those rows' lines, and its occurrences in all lines.

    One aggregation without a join, so it also runs on a stream.  A row adds
    only to the names that its line holds and to its own.
    """
    found = F.col(counts) if counts else name_counts(F.col(line), names)
    listed = F.array(*map(F.lit, names)).cast("array<string>")
    told = F.filter(F.arrays_zip(listed.alias("entity"), found.alias("_n")), lambda x: (x["_n"] > 0) | (x["entity"] == F.col("ID")))
    own = F.col("ID") == F.col("entity")
    return (elements.select("ID", F.inline(told))
                    .groupBy("entity")
                    .agg(F.count(F.when(own, 1)).alias("posts"),
                         F.coalesce(F.sum(F.when(own, F.col("_n"))), F.lit(0)).alias("occurrences"),
                         F.coalesce(F.sum("_n"), F.lit(0)).alias("scanned")))


def finish_tallies(tallies: DataFrame, names: list[str], spark=None) -> DataFrame:
    """Tallies as (entity, posts, occurrences, wire_count), zeros for names
    without rows."""
    spark = spark or tallies.sparkSession
    all_names = spark.createDataFrame([(n,) for n in names], "entity string")
    return (all_names.join(tallies, "entity", "left")
                     .select("entity",
                             F.coalesce("posts", F.lit(0)).cast("long").alias("posts"),
                             F.coalesce("occurrences", F.lit(0)).cast("long").alias("occurrences"),
                             (F.coalesce("posts", F.lit(0)) + F.coalesce("scanned", F.lit(0)))
                             .cast("long").alias("wire_count")))


def engagement_totals(tagged: DataFrame, upvotes: str = "upvotes",
                      comments: str = "comments") -> DataFrame:
    """Upvotes and comments summed per entity; nulls ignored, 0 if none."""
    return (tagged.groupBy("entity")
                  .agg(F.coalesce(F.sum(upvotes), F.lit(0)).cast("long").alias("total_upvotes"),
                       F.coalesce(F.sum(comments), F.lit(0)).cast("long").alias("total_comments")))


def with_domain(df: DataFrame, url: str = "url") -> DataFrame:
    return df.withColumn("domain", extract_domain(url))


def domain_counts(tagged: DataFrame) -> DataFrame:
    """Tagged rows per (entity, domain); the null domain is its own group."""
    return (with_domain(tagged).groupBy("entity", "domain")
            .agg(F.count(F.lit(1)).alias("n")))


def domain_totals(counts: DataFrame) -> DataFrame:
    """Domain counts added across entities."""
    return counts.groupBy("domain").agg(F.sum("n").cast("long").alias("n"))


def rank_engagement(totals: DataFrame) -> DataFrame:
    """Totals numbered by entity name, ascending (code-point order).
    One row per tracked entity, so a single window numbers them."""
    ranked = bounded_index(totals, [F.col("entity").asc()], "position")
    return ranked.select("position", "entity", "total_upvotes", "total_comments")


def rank_domains(counts: DataFrame) -> DataFrame:
    """(entity, domain) counts numbered by entity and count, both
    descending, ties by domain ascending with null last."""
    ranked = ordered_index(counts, [F.col("entity").desc(), F.col("n").desc(),
                                    F.col("domain").asc_nulls_last()], "position")
    return ranked.select("position", "entity", "domain", "n")


def number_buckets(starts: DataFrame) -> DataFrame:
    """Distinct bucket starts numbered 1.. in time order.  There is one row
    per bucket of the covered period, so a single window numbers them."""
    return bounded_index(starts.distinct(), [F.col("bucket_start").asc()], "step")


def cumulative_series(tagged: DataFrame, metric: str, ts: str = "ts",
                      bucket: str = "6 hours", hours_per_step: int = 6) -> DataFrame:
    """Running total of ``metric`` per entity over the non-empty buckets.

    Rows are first summed per (entity, bucket), so the window that carries
    totals forward sees one row per entity and step, never raw posts.  Each
    entity starts at its first step and is carried through steps where it
    has no posts.
    """
    # per (entity, bucket) sums are small; materialise them once for the
    # three uses below
    per_bucket = (tagged.groupBy("entity", F.window(ts, bucket).start.alias("bucket_start"))
                        .agg(F.coalesce(F.sum(metric), F.lit(0)).alias("_sum"))
                        .checkpoint())
    steps = number_buckets(per_bucket.select("bucket_start"))
    sums = per_bucket.join(steps, "bucket_start")
    last_step = steps.count()  # steps are numbered 1..count
    firsts = (sums.groupBy("entity").agg(F.min("step").alias("_first"))
                  .select("entity", F.explode(F.sequence("_first", F.lit(last_step))).alias("step")))
    grid = firsts.join(sums.drop("bucket_start"), ["entity", "step"], "left").join(steps, "step")
    w = (Window.partitionBy("entity").orderBy("step")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return grid.select(
        "entity",
        F.col("step").cast("int").alias("step"),
        "bucket_start",
        (F.col("step") * hours_per_step).cast("int").alias("hours"),
        F.sum(F.coalesce("_sum", F.lit(0))).over(w).cast("long").alias("total"))


def daily_engagement(tagged: DataFrame) -> DataFrame:
    """Per (entity, UTC day): tagged posts, upvotes and comments."""
    return (tagged.groupBy("entity", utc_day("ts").alias("day"))
                  .agg(F.count(F.lit(1)).alias("posts"),
                       F.coalesce(F.sum("upvotes"), F.lit(0)).cast("long").alias("upvotes"),
                       F.coalesce(F.sum("comments"), F.lit(0)).cast("long").alias("comments")))


def cooccurrence(tag_arrays: DataFrame, tags: str = "entities") -> DataFrame:
    """Posts tagged with both entities of each unordered pair.

    Each post carries the sorted array of its own tags; pairs are formed
    inside that array, which is bounded by the tracked-entity list, so no
    join and no pairing across posts is needed.
    """
    pairs = F.expr(
        f"flatten(transform(sequence(0, size({tags}) - 1), "
        f"i -> transform(slice({tags}, i + 2, size({tags})), "
        f"b -> named_struct('entity_a', {tags}[i], 'entity_b', b))))")
    return (tag_arrays.where(F.size(tags) >= 2)
                      .select(F.explode(pairs).alias("_p"))
                      .groupBy("_p.entity_a", "_p.entity_b").agg(F.count(F.lit(1)).alias("n")))


def subreddit_share(tag_arrays: DataFrame, tags: str = "entities") -> DataFrame:
    """Tagged posts per (subreddit, entity) and their share of the subreddit.

    One pass over the posts: each post is exploded into its tags (an
    untagged post into one null tag), counted per (subreddit, tag) with its
    first row marking the post, and the per-subreddit post count is then a
    sum over those few aggregated rows.
    """
    exploded = tag_arrays.select("subreddit", F.posexplode_outer(tags).alias("_pos", "entity"))
    counts = (exploded.groupBy("subreddit", "entity")
                      .agg(F.count(F.lit(1)).alias("n"),
                           F.count(F.when(F.coalesce(F.col("_pos"), F.lit(0)) == 0, 1)).alias("_posts")))
    per_sub = Window.partitionBy("subreddit")
    return (counts.withColumn("subreddit_posts", F.sum("_posts").over(per_sub))
                  .where(F.col("entity").isNotNull())
                  .select("subreddit", "entity", "n", "subreddit_posts",
                          (F.col("n") / F.col("subreddit_posts")).alias("share")))


def position_label(entity: Column, sentiment: Column) -> Column:
    return F.concat(entity, F.lit("_"), sentiment)

"""Mix documents so that each source holds its share of the words.

Among all ways to give each document a rate (how often it is taken on
average) that meet every source's target, entropy balancing picks the one
closest to taking each document once: sum of size * rate * ln(rate) is
least.  The dual of that problem is convex with one multiplier per source;
rates are its exponentials.  Newton's steps need only the sum of rates times
sizes of each source, which Spark adds up map-side, so no source has to fit
into one task.  Rates are then rounded to whole copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.llm.storage import kept, table

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
GROUP_ROWS = 4096  # documents numbered together when copies are dealt
TOP_UPS = 4  # times that the words still missing are dealt again


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MOST_COPIES) -> DataFrame:
    """(source, source_size, target) with targets that share all words by weight.

    ``sizes`` has one row per source.  Sources in order of their code
    points, null last, weigh as ``weights`` says, again and again.  No
    target exceeds ``most`` times its source's size; what is cut off goes to
    the others by weight.  Sources fill up in order of size per weight, so
    one pass over the sorted sources finds the level at which none is above.
    """
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.pmod(number - 1, F.lit(len(weights))) + 1).cast("int"))
    filled = (sizes.withColumn("weight", weight).withColumn("top", F.col("source_size") * float(most)))
    order = Window.orderBy(F.col("top") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("top").over(earlier), F.lit(0.0))
    level = left / F.sum("weight").over(rest)
    # the level rises as long as sources are full and falls after, so the highest one holds
    final = F.max("level").over(Window.partitionBy())
    return (filled.withColumn("level", level)
            .select("source", "source_size", F.least("top", F.col("weight") * final).alias("target")))


def tilts(totals: DataFrame, steps: int = 60) -> DataFrame:
    """Add ``rate``, the exponential of each source's multiplier.

    Gradient and curvature of the dual are sums over the source's documents
    of size * exp(multiplier); all of them share one multiplier, so the sums
    follow from the source's total and each Newton step is one expression
    per source.  Steps are held to 1, which keeps them from overshooting.
    """
    step = "greatest(-1D, least(1D, (target - source_size * exp(m)) / (source_size * exp(m))))"
    newton = F.expr(f"exp(aggregate(sequence(1, {steps}), 0D, (m, i) -> m + {step}))")
    return totals.withColumn("rate", F.when((F.col("source_size") > 0) & (F.col("target") > 0), newton).otherwise(0.0))


def mix(docs: DataFrame, size: Column | None = None, weights: tuple[float, ...] = WEIGHTS,
        most: int = MOST_COPIES, carried: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, source, size, source_size, target, copies) for every document.

    Columns named in ``carried`` follow, to tell apart rows that share an id.

    Each document first gets the whole part of its rate in copies.  The
    words still missing are dealt as one more copy to documents in an order
    drawn from their ids, and again among documents small enough for the
    remainder.  Last, a source takes one copy too much if that brings it
    nearer to its target.  Reruns agree.  Null or empty texts have size 0 and no
    copies; a null source is a source of its own; an empty table gives none.
    """
    size = word_count() if size is None else size
    rows = kept(docs.select("doc_id", F.col("source").cast("string").alias("source"), size.alias("size"), *carried))
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n"))
    plan = kept(tilts(source_targets(totals.drop("n"), weights, most))
                .join(totals.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
                .withColumn("groups", F.ceil(F.col("n") / GROUP_ROWS)))
    whole = F.when(F.col("size") > 0, F.least(F.floor(F.col("rate") + 1e-9), F.lit(most))).otherwise(0).cast("long")
    mixed = (rows.withColumnRenamed("source", "s").join(plan, F.col("s").eqNullSafe(F.col("source"))).drop("s", "n")
             .withColumn("copies", whole))
    for turn in range(TOP_UPS):
        mixed = _top_up(kept(mixed), most, turn)
    mixed = _overshoot(kept(mixed.withColumn("at", F.monotonically_increasing_id())), most)
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", *carried)


def _top_up(mixed: DataFrame, most: int, turn: int) -> DataFrame:
    """Give one more copy to documents as long as their source lacks words."""
    order = F.xxhash64("doc_id", F.lit(turn))
    queue = (mixed.join(_lacking(mixed), F.col("s").eqNullSafe(F.col("source"))).drop("s")
             .withColumn("open", (F.col("size") > 0) & (F.col("copies") < most) & (F.col("size") <= F.col("lacking")))
             .withColumn("order", order).withColumn("group", F.pmod(F.shiftright(order, 20), F.col("groups"))))
    asked = F.when(F.col("open"), F.col("size")).otherwise(0)
    ahead = (queue.groupBy(F.col("source").alias("s"), F.col("group").alias("g")).agg(F.sum(asked).alias("words"))
             .withColumn("ahead", F.sum("words").over(Window.partitionBy("s").orderBy("g")) - F.col("words")))
    own = F.sum(asked).over(Window.partitionBy("source", "group").orderBy("order", "doc_id")
                            .rowsBetween(Window.unboundedPreceding, 0))
    return (queue.withColumn("own", own)
            .join(ahead.drop("words"), F.col("s").eqNullSafe(F.col("source")) & (F.col("g") == F.col("group")))
            .withColumn("copies", F.col("copies") + F.when(
                F.col("open") & (F.col("ahead") + F.col("own") <= F.col("lacking")), 1).otherwise(0))
            .drop("s", "g", "ahead", "own", "open", "order", "group", "lacking"))


def _lacking(mixed: DataFrame) -> DataFrame:
    """Words that each source (``s``) still lacks."""
    return (mixed.groupBy(F.col("source").alias("s"))
            .agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("lacking")))


def _overshoot(mixed: DataFrame, most: int) -> DataFrame:
    """Give one more copy to the document that leaves its source nearest to
    the target, if any leaves it nearer than now."""
    missed = F.abs(F.col("size") - F.col("lacking"))
    best = (mixed.join(_lacking(mixed), F.col("s").eqNullSafe(F.col("source")))
            .where((F.col("size") > 0) & (F.col("copies") < most) & (missed < F.col("lacking")))
            .groupBy("s").agg(F.min(F.struct(missed, F.xxhash64("doc_id"), "doc_id", "at")).alias("best")).select("best.at", F.lit(1).alias("more")))
    return mixed.join(best, "at", "left").withColumn("copies", F.col("copies") + F.coalesce("more", F.lit(0))).drop("at", "more")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document."""
    return (mix(table(spark, folder, "documents"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies"))

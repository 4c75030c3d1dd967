"""Helpers shared by the operators: bounded collection and ordered numbering."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Largest parameter table (tracked terms, keywords, names) that is turned
# into an inline expression.  Longer lists take a distributed join instead.
INLINE_TERMS_LIMIT = 64

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in 33 bits


def collect_bounded(df: DataFrame, limit: int) -> list | None:
    """Rows of ``df`` when there are at most ``limit`` of them, else None.

    Only ``limit + 1`` rows ever reach the driver, so the check itself is
    bounded whatever the table's size.
    """
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def ordered_index(df: DataFrame, order: list[Column], name: str = "position",
                  start: int = 1, kind: str = "int") -> DataFrame:
    """Number the rows of ``df`` consecutively in ``order`` without one task.

    A global ``row_number()`` moves every row into a single partition.  Here
    the rows are range-partitioned and sorted by a distributed sort, each
    row keeps its partition and local position from
    ``monotonically_increasing_id``, and only one count per partition goes
    through a small aggregate to turn local positions into global ones.
    The sorted rows are checkpointed to the shared checkpoint folder, so
    both uses read the same partitions even when an executor is lost;
    ``order`` should be a total order (no ties) for a repeatable result.
    """
    sorted_rows = (df.orderBy(*order)
                     .withColumn("_mid", F.monotonically_increasing_id())
                     .checkpoint(eager=True))
    part = F.shiftright(F.col("_mid"), _ROW_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    counts = (sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n")))
    # one row per partition: a bounded table, numbered in a single task
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"))
    offsets = offsets.fillna(0, ["_offset"])
    numbered = (sorted_rows.withColumn("_part", part).withColumn("_local", local)
                .join(F.broadcast(offsets), "_part")
                .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast(kind))
                .drop("_part", "_local", "_offset", "_mid"))
    return numbered


def bounded_index(df: DataFrame, order: list[Column], name: str = "position",
                  start: int = 1) -> DataFrame:
    """Number rows in ``order`` with one window over all rows.

    Only for inputs whose size is bounded by a parameter table or by the
    time axis (tracked entities x classes, six-hour buckets of the covered
    period), never by the volume of posts or messages; everything else
    uses :func:`ordered_index`.
    """
    w = Window.orderBy(*order)
    return df.withColumn(name, (F.row_number().over(w) + F.lit(start - 1)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by a total ``order``.

    ``row_number() <= k`` lets Spark insert a partial window-group limit
    before the shuffle, so even a group holding a third of the rows sends
    only ``k`` rows per map task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) <= k))

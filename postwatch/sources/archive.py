"""The text archive of captured lines and the summary store.

Both are folders partitioned by capture window (``window_id`` = the
window's start in Unix seconds), written with dynamic partition overwrite:
rewriting a window replaces exactly its folder and leaves the others.
Files are UTF-8 JSON lines, so a line holding newlines stays one entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch.operators.capture import ARRIVAL

ARCHIVE_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("line", T.StringType()),
    T.StructField("window_id", T.LongType()),
])

SUMMARY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("window_id", T.LongType()),
])

_JSON = {"encoding": "UTF-8", "ignoreNullFields": "false",
         "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def window_id(start: str = "window_start"):
    return F.unix_seconds(F.col(start))


def _by_window(df: DataFrame) -> DataFrame:
    """One writer per window (a window's rows land in one file), spread
    over several tasks per core: a task that writes hundreds of window
    folders one after another is the slow part of these writes."""
    n = df.sparkSession.sparkContext.defaultParallelism * 4
    return df.repartition(n, "window_id")


def write_text_archive(captured: DataFrame, path: str) -> None:
    """Append each captured line to its window's folder; a window written
    again is replaced as a whole."""
    rows = captured.select("window_start", "topic", "partition", "offset", "timestamp", "line",
                           window_id().alias("window_id"))
    (_by_window(rows).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**_JSON).partitionBy("window_id").json(path))


def read_text_archive_rows(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(ARCHIVE_SCHEMA).options(**_JSON).json(path)


def read_text_archive(spark: SparkSession, path: str) -> DataFrame:
    """Each window's archived lines back as one text, in arrival order,
    each line followed by a newline."""
    rows = read_text_archive_rows(spark, path)
    ordered = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in ARRIVAL], F.col("line").alias("l"))))
    return (rows.groupBy("window_start").agg(ordered.alias("_l"))
                .select("window_start",
                        F.array_join(F.transform("_l", lambda s: F.concat(s["l"], F.lit("\n"))), "")
                        .alias("text")))


def stored_windows(spark: SparkSession, path: str) -> DataFrame | None:
    """Windows already in the summary store, or None when it is empty."""
    from postwatch.sources.sinks import has_partitions
    if not has_partitions(spark, path, "window_id"):
        return None
    return spark.read.schema(SUMMARY_SCHEMA).options(**_JSON).json(path).select("window_start").distinct()


def write_summaries(records: DataFrame, path: str) -> None:
    """Store (window_start, text, summary) records, one folder per window."""
    (_by_window(records.select("window_start", "text", "summary", window_id().alias("window_id")))
            .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
            .options(**_JSON).partitionBy("window_id").json(path))


def read_summaries(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SUMMARY_SCHEMA).options(**_JSON).json(path)
                 .select("window_start", "text", "summary"))

"""Landed tables, read by name from a folder of Parquet files.

Each table lives in ``<base>/<name>.parquet``.  Batch reads go straight to
Parquet, so Catalyst pushes filters and column pruning into the scan.
Streaming reads watch the folder with a file-name filter and the fixed
schema, as a file stream cannot point at a single file.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postwatch import schemas

TABLE_SCHEMAS: dict[str, T.StructType] = {
    "submissions": schemas.SUBMISSIONS,
    "feed_messages": schemas.MESSAGES,
    "sentiment_corpus": schemas.SENTIMENT_CORPUS,
    "tracked_entities": schemas.ENTITIES,
    "relevance_keywords": schemas.KEYWORDS,
    "prompt_templates": schemas.PROMPT_TEMPLATES,
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A landed table as a batch DataFrame with its fixed columns."""
    df = spark.read.parquet(table_path(base, name))
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def _status(spark: SparkSession, base: str, name: str):
    """The file system's entry for a landed table, or None if it is missing."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(base, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(path) if fs.exists(path) else None


def last_change(spark: SparkSession, base: str, name: str) -> int:
    """When a landed table last changed, in milliseconds since 1970."""
    status = _status(spark, base, name)
    return status.getModificationTime() if status else 0


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed table as a file stream: each new file is new input.

    A table stored as a folder of part files is watched itself; a table that
    is one file is picked by name from the folder it lies in.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    status = _status(spark, base, name)
    if status and status.isDirectory():
        return reader.parquet(table_path(base, name))
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def read_submissions(spark: SparkSession, base: str, streaming: bool = False) -> DataFrame:
    return stream_table(spark, base, "submissions") if streaming else read_table(spark, base, "submissions")


def rename_posts(df: DataFrame) -> DataFrame:
    """Landed field names to the project's: created_utc, selftext, score and
    num_comments become ts, text, upvotes and comments."""
    return (df.withColumnRenamed("created_utc", "ts")
              .withColumnRenamed("selftext", "text")
              .withColumnRenamed("score", "upvotes")
              .withColumnRenamed("num_comments", "comments"))


def read_posts(spark: SparkSession, base: str, since: dt.datetime | str | None = None,
               streaming: bool = False) -> DataFrame:
    """The landed submission feed, from ``since`` on, under the project's names.

    Every landed row is kept (repeats and refetches included); ``since``
    stands for skipping posts that existed before the feed started and is
    pushed into the Parquet scan.
    """
    df = read_submissions(spark, base, streaming)
    if since is not None:
        df = df.where(F.col("created_utc") >= F.lit(since).cast("timestamp"))
    return rename_posts(df).select(
        "post_id", "ts", "retrieved_at", "subreddit", "title", "text", "url", "upvotes", "comments")

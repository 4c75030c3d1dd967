"""Labelled training text from CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_labelled_csv(spark: SparkSession, path: str, text_col: str = "clean_text",
                      label_col: str = "sentiment") -> DataFrame:
    """``text`` and ``label`` from a CSV file, columns picked by header name.

    Fields may be quoted and hold commas, doubled quotes and newlines;
    white space is kept as written.  CSV cannot tell an empty field from a
    missing one, so both come back as null.  Lines that repeat the header
    (concatenated files often do) are dropped; other repeated rows stay.
    All columns are read as strings, nothing is inferred.
    """
    raw = (spark.read.option("header", "true").option("multiLine", "true")
           .option("quote", '"').option("escape", '"').option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
           .csv(path))
    rows = raw.select(F.nullif(F.col(f"`{text_col}`"), F.lit("")).alias("text"),
                      F.nullif(F.col(f"`{label_col}`"), F.lit("")).alias("label"))
    header = (F.col("text") == text_col) & (F.col("label") == label_col)
    return rows.where(~F.coalesce(header, F.lit(False)))

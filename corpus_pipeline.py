"""Turn raw documents into a training corpus, stage by stage.

Each stage reads what the one before it wrote and keeps the columns of
``documents``; the last adds ``copies``, how often the mix takes a document.

    python -c "import corpus_pipeline as p; p.run(spark, '/data/landed').show()"
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.contamination import mark_contamination, without_passages
from postwatch.llm.near_duplicates import near_duplicates
from postwatch.llm.personal_data import personal_data
from postwatch.llm.source_mix import mix
from postwatch.llm.storage import stored, table
from postwatch.llm.toxicity import toxicity, train_chain


def unused(docs: DataFrame, name: str) -> str:
    """A column name like ``name`` that ``docs`` doesn't have."""
    while name.lower() in (c.lower() for c in docs.columns):
        name += "_"
    return name


def numbered(docs: DataFrame, name: str, row: str) -> DataFrame:
    """Store ``docs`` with a unique number ``row``, by which a stage finds
    its rows again: ids may be null or repeated."""
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), name)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Reject toxic documents, as judged by models of the labelled ones."""
    judged = unused(docs, "judged")
    marked = docs.withColumn(judged, toxicity(train_chain(docs, table(spark, folder, "labels"))))
    return marked.where(~F.col(f"{judged}.toxic.yes")).drop(judged)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    row = unused(docs, "row")
    rows = numbered(docs, "numbered_documents", row)
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text")).select(F.col("doc_id").alias(row), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))
    keep = rows.select(row, "doc_id").join(groups, row).groupBy("component_id").agg(first.alias("first")).select(f"first.{row}")
    return rows.join(keep, row, "left_semi").select(docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut benchmark passages out of texts; documents left without a word go."""
    found = unused(docs, "found")
    marked = mark_contamination(docs, table(spark, folder, "benchmark"), name=found)
    hit = F.col(f"{found}.n_hit")
    cut = F.when(hit > 0, without_passages("text", f"{found}.spans")).otherwise(F.col("text"))
    return (marked.where((hit == 0) | (hit < F.col(f"{found}.n_words")))
            .withColumn("text", cut).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind in angle brackets."""
    found = unused(docs, "found")
    return (docs.withColumn(found, personal_data()).withColumn("text", F.coalesce(f"{found}.masked", "text"))
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as their source's share of the words asks for.

    The number of copies takes the place of a column ``copies`` that the
    documents may already have."""
    docs = docs.drop("copies")
    row = unused(docs, "row")
    rows = numbered(docs, "documents_to_mix", row)
    drawn = rows.withColumn("doc_id", F.xxhash64("doc_id", "text"))  # ids alone may not tell documents apart
    copies = mix(drawn, carried=(row,)).where("copies > 0").select(row, "copies")
    return rows.join(copies, row).select(*docs.columns, "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_passages", cut_benchmark_passages),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs

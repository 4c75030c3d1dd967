"""Reports over the labelled corpus and the sentiment classifier.

The classifier is fitted once per session and corpus and reused by every
report that scores text, so a run of reports pays for one fit.
"""

from __future__ import annotations

import threading
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from postwatch.functions.text import clean_text as clean, clean_tokens, compose_line, utc_day
from postwatch.operators import sentiment as S
from postwatch.operators.kernel_sentiment import fit_kernel, predict_kernel, save_kernel
from postwatch.operators.common import bounded_index
from postwatch.operators.matching import tag_terms
from postwatch.operators.posts import known_author, latest_posts, tag_array
from postwatch.plans import inputs
from postwatch.session import job_folder
from postwatch.sources.tables import last_change, read_table

_models: dict[tuple, PipelineModel] = {}
_lock = threading.Lock()


def corpus(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sentiment_corpus")


def training(spark: SparkSession, base: str) -> DataFrame:
    return S.training_rows(corpus(spark, base))


def corpus_version(spark: SparkSession, base: str) -> tuple:
    """Names the corpus as it is now, so a changed one gets a new model."""
    return spark.sparkContext.applicationId, base.rstrip("/"), last_change(spark, base, "sentiment_corpus")


def sentiment_model(spark: SparkSession, base: str, holdout: bool = False) -> PipelineModel:
    """The classifier fitted on ``base``'s corpus, fitted once per session.

    With ``holdout`` rows whose row_id is divisible by 5 are left out.
    """
    key = (*corpus_version(spark, base), holdout)
    with _lock:
        model = _models.get(key)
        if model is None:
            rows = training(spark, base)
            if holdout:
                rows = rows.where(F.col("row_id") % 5 != 0)
            model = S.fit_sentiment(rows)
            _models[key] = model
        return model


def tokenize(spark: SparkSession, base: str) -> DataFrame:
    """Word tokens of each cleaned training text, in order."""
    rows = corpus(spark, base).where(F.col("clean_text").isNotNull())
    return rows.select("row_id", F.posexplode(clean_tokens("clean_text")).alias("pos", "token"))


def clean_text(spark: SparkSession, base: str) -> DataFrame:
    """Training text with links and ASCII punctuation blanked out."""
    return corpus(spark, base).select("row_id", clean("clean_text").alias("cleaned"))


def encode_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Sentiment words as the numeric labels the classifier trains on."""
    return corpus(spark, base).select("row_id", S.label_value("sentiment").alias("label_value"))


def build_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Distinct tokens of the training rows, indexed alphabetically."""
    return S.build_vocabulary(training(spark, base))


def vectorize(spark: SparkSession, base: str) -> DataFrame:
    """Term counts per training row, whose own terms are the vocabulary."""
    return S.vectorize(training(spark, base), "row_id", "clean_text")


def sentiment_grid(spark: SparkSession, base: str) -> DataFrame:
    """Every (entity, sentiment) with the count of corpus rows naming the
    entity under that label, zeros included, in a fixed order."""
    rows = corpus(spark, base).select("row_id", F.coalesce("clean_text", F.lit("")).alias("t"), "sentiment")
    tagged = tag_terms(rows, F.lower(F.col("t")), inputs.entities(spark, base))
    counts = (tagged.where(F.col("sentiment").isin(S.SENTIMENTS))
                    .groupBy("entity", "sentiment").agg(F.count(F.lit(1)).alias("n")))
    return full_grid(inputs.entities(spark, base), counts)


def full_grid(entities: DataFrame, counts: DataFrame) -> DataFrame:
    """Each distinct entity x the three sentiments, with counts or 0,
    ``<entity>_<sentiment>`` labels and positions by entity then class."""
    names = entities.select("entity").where(F.col("entity").isNotNull()).distinct()
    grid = names.select("entity", F.posexplode(F.array(*[F.lit(s) for s in S.SENTIMENTS]))
                        .alias("_order", "sentiment"))
    filled = (grid.join(counts, ["entity", "sentiment"], "left")
                  .withColumn("n", F.coalesce("n", F.lit(0)).cast("long")))
    # tracked entities x three classes: bounded by the parameter table
    ranked = bounded_index(filled, [F.col("entity").asc(), F.col("_order").asc()], "position")
    return ranked.select("entity", "sentiment",
                         F.concat("entity", F.lit("_"), "sentiment").alias("label"), "n", "position")


def train_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """The fitted classifier's predictions on its own training rows."""
    model = sentiment_model(spark, base)
    rows = training(spark, base).select("row_id", "clean_text")
    return S.predict(model, rows, "clean_text", "predicted").select("row_id", "predicted")


def predict_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """The predicted sentiment of every post's line."""
    model = sentiment_model(spark, base)
    posts = inputs.posts(spark, base).select("post_id", "line")
    return S.predict(model, posts, "line").select("post_id", "sentiment")


def save_load_model(spark: SparkSession, base: str) -> DataFrame:
    """Predictions before saving and after reloading in a fresh session."""
    model = sentiment_model(spark, base)
    path = job_folder(spark, "sentiment-model") + "/model"
    S.save_model(model, path)
    fresh = spark.newSession()
    loaded = S.load_model(path, fresh)
    rows = training(spark, base).select("row_id", "clean_text")
    before = S.predict(model, rows, "clean_text", "before").select("row_id", "before")
    after = S.predict(loaded, rows, "clean_text", "after").select("row_id", "after")
    return before.join(after, "row_id")


def evaluate_sentiment_model(spark: SparkSession, base: str) -> DataFrame:
    """Per-class recall on held-out rows (row_id divisible by 5)."""
    model = sentiment_model(spark, base, holdout=True)
    held = (training(spark, base).where((F.col("row_id") % 5 == 0) & F.col("sentiment").isin(S.SENTIMENTS))
            .select("row_id", "clean_text", "sentiment"))
    scored = S.predict(model, held, "clean_text", "predicted")
    per = scored.groupBy("sentiment").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("predicted") == F.col("sentiment"), 1)).alias("correct"))
    return per.select("sentiment", "n", "correct", (F.col("correct") / F.col("n")).alias("recall"))


def scored_tagged_posts(spark: SparkSession, base: str, extra: tuple[str, ...] = ()) -> DataFrame:
    """Tagged posts with the sentiment of their line, the same for all its tags.

    Landed fetches are tagged and scored where they are read, untagged ones
    as empty texts, so picking the newest fetch moves labels and no texts.
    """
    model = sentiment_model(spark, base)
    landed = inputs.submissions(spark, base).withColumn("line", compose_line("title", "selftext"))
    tagged = tag_array(landed, inputs.entities(spark, base))
    scored = S.predict(model, tagged.withColumn("line", F.when(F.size("entities") > 0, F.col("line"))), "line")
    posts = latest_posts(scored, (*extra, "entities", "sentiment"))
    return posts.withColumn("entity", F.explode("entities"))


def sentiment_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tagged posts per entity and predicted sentiment."""
    return (scored_tagged_posts(spark, base).groupBy("entity", "sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def sentiment_by_entity_day(spark: SparkSession, base: str) -> DataFrame:
    """Tagged posts per entity, UTC day and predicted sentiment."""
    return (scored_tagged_posts(spark, base)
            .groupBy("entity", utc_day("ts").alias("day"), "sentiment")
            .agg(F.count(F.lit(1)).alias("n")))


def engagement_by_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Upvotes and comments that each entity's posts draw, by their sentiment."""
    return (scored_tagged_posts(spark, base).groupBy("entity", "sentiment")
            .agg(F.count(F.lit(1)).alias("posts"), F.sum("upvotes").alias("upvotes"),
                 F.sum("comments").alias("comments"))
            .withColumn("mean_upvotes", F.col("upvotes") / F.col("posts"))
            .withColumn("mean_comments", F.col("comments") / F.col("posts")))


def author_entity_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """Each author's posts about each entity by sentiment, to spot one-sided
    posters; ``author_posts`` counts a post that names several entities once."""
    posts = scored_tagged_posts(spark, base, extra=("author",)).where(known_author())
    first = F.col("entity") == F.get("entities", F.lit(0))
    counts = posts.groupBy("author", "entity").agg(
        F.count(F.lit(1)).alias("posts"),
        *[F.count(F.when(F.col("sentiment") == s, 1)).alias(s) for s in S.SENTIMENTS],
        F.count(F.when(first, 1)).alias("_once"))
    return (counts.withColumn("author_posts", F.sum("_once").over(Window.partitionBy("author")))
                  .drop("_once"))


def sentiment_training_job(labelled: DataFrame, model_path: str) -> DataFrame:
    """Train on labelled rows (``text``, ``label``), save the model with its
    vocabulary to ``model_path``, and report the fit.

    Rows without text or repeating the header are dropped; the rest train,
    repeats included.  Returns n_rows, n_terms (vocabulary size) and
    train_accuracy (share of rows whose prediction equals their label).
    """
    rows = S.training_rows(labelled, "text", "label").persist()
    try:
        model = S.fit_sentiment(rows, "text", "label")
        S.save_model(model, model_path)
        model = S.load_model(model_path)
        scored = S.predict(model, rows.select("text", "label"), "text", "predicted")
        truth = S.label_name(S.label_value("label") + 1)
        n_terms = len(S.vocabulary_of(model))
        return scored.agg(F.count(F.lit(1)).alias("n_rows"),
                          F.lit(n_terms).cast("long").alias("n_terms"),
                          F.avg((F.col("predicted") == truth).cast("double")).alias("train_accuracy"))
    finally:
        rows.unpersist()


# Settings compared by cross-validation: strengths of the L2 penalty.
PENALTIES = (0.01, 0.05, 0.2)


def select_sentiment_model(rows: DataFrame, model_path: str, penalties: tuple[float, ...] = PENALTIES,
                           parts: int = 5) -> DataFrame:
    """Compare settings by cross-validation, then fit and save the best.

    Rows with the same text fall in the same part, and each part is predicted
    by a model, vocabulary included, of all other parts.  Accuracy counts the
    rows labelled exactly with one of the three sentiments.  The first of
    equally accurate settings is chosen, fitted on all rows and saved to
    ``model_path``.
    """
    rows = rows.withColumn("_part", F.pmod(F.xxhash64("clean_text"), F.lit(parts))).persist()
    found = []
    try:
        for penalty in penalties:
            scored = [S.predict(S.fit_sentiment(rows.where(F.col("_part") != k), reg_param=penalty),
                                rows.where((F.col("_part") == k) & F.col("sentiment").isin(S.SENTIMENTS)),
                                "clean_text", "predicted").select("sentiment", "predicted") for k in range(parts)]
            n, right = reduce(DataFrame.unionByName, scored).agg(
                F.count(F.lit(1)), F.count(F.when(F.col("predicted") == F.col("sentiment"), 1))).first()
            found.append((f"L2 penalty {penalty}", n, right / n if n else 0.0))
        best = max(range(len(found)), key=lambda i: found[i][2])
        S.save_model(S.fit_sentiment(rows, reg_param=penalties[best]), model_path)
    finally:
        rows.unpersist()
    return rows.sparkSession.createDataFrame([(*row, i == best) for i, row in enumerate(found)],
                                             "setting string, n long, accuracy double, chosen boolean")


def sentiment_model_selection(spark: SparkSession, base: str) -> DataFrame:
    """Held-out accuracy of each setting of the classifier, and which is kept."""
    return select_sentiment_model(training(spark, base), job_folder(spark, "selected-model") + "/model")


def compare_kernel_model(rows: DataFrame, path: str, parts: int = 5) -> DataFrame:
    """(row_id, kernel, linear): labels of unseen texts by both classifiers.

    Rows with the same text fall in the same part, and each part is labelled
    by classifiers fitted on all other parts.  Under ``path`` are stored:
    ``labels``, these rows with their true sentiment; ``shares``, the share of
    right labels of each classifier among rows labelled exactly with one of
    the three sentiments; and ``model``, the kernel classifier of all rows.
    """
    spark = rows.sparkSession
    rows = rows.select("row_id", "clean_text", "sentiment", F.pmod(F.xxhash64("clean_text"), F.lit(parts)).alias("_part"))
    # the corpus is small on disk, so it comes in few pieces; each core gets as many as the others
    cores = spark.sparkContext.defaultParallelism
    rows = rows.repartition(-(-rows.rdd.getNumPartitions() // cores) * cores).persist()

    def label(part: int) -> DataFrame:
        others, unseen = rows.where(F.col("_part") != part), rows.where(F.col("_part") == part)
        both = predict_kernel(fit_kernel(others), unseen, "clean_text", "kernel")
        return S.predict(S.fit_sentiment(others), both, "clean_text", "linear").select("row_id", "sentiment", "kernel", "linear")

    try:
        save_kernel(fit_kernel(rows), spark, f"{path}/model")
        with ThreadPoolExecutor(2) as pool:  # each fit keeps data of its own
            labelled = [f.result() for f in [pool.submit(inheritable_thread_target(spark)(label), k) for k in range(parts)]]
        reduce(DataFrame.unionByName, labelled).write.parquet(f"{path}/labels")
    finally:
        rows.unpersist()
    labels = spark.read.parquet(f"{path}/labels")
    right = [F.avg((F.col(c) == F.col("sentiment")).cast("double")).alias(c) for c in ("kernel", "linear")]
    labels.where(F.col("sentiment").isin(S.SENTIMENTS)).agg(*right).write.parquet(f"{path}/shares")
    return labels.select("row_id", "kernel", "linear")


def kernel_sentiment(spark: SparkSession, base: str) -> DataFrame:
    """The kernel classifier next to the linear one, on texts unseen by both."""
    return compare_kernel_model(training(spark, base), job_folder(spark, "kernel-model"))

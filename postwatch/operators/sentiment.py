"""The three-class sentiment classifier: corpus, vocabulary, fit and scoring.

Training text is cleaned (links, then ASCII punctuation but backslash,
become spaces), lower-cased and split into runs of two or more letters,
digits or underscores.  Features are counts of vocabulary tokens; the
model is a multinomial logistic regression, a linear three-class
classifier that Spark fits with distributed L-BFGS.  Cleaning and
tokenizing are part of the saved pipeline, so the saved folder holds the
model and its vocabulary together, and the same pipeline scores batches
and streams.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.functions.text import PUNCT_PATTERN, TOKEN_PATTERN, URL_PATTERN, clean_tokens
from postwatch.operators.common import ordered_index

SENTIMENTS = ["negative", "neutral", "positive"]
HEADER = ("clean_text", "sentiment")

# The vocabulary keeps every token: this is the most that a vector can hold.
MAX_VOCABULARY = (1 << 31) - 1


def training_rows(corpus: DataFrame, text: str = "clean_text", label: str = "sentiment") -> DataFrame:
    """Rows fit for training: text present and not a repeated CSV header.
    Repeated rows stay."""
    header = (F.col(text) == HEADER[0]) & (F.col(label) == HEADER[1])
    return corpus.where(F.col(text).isNotNull() & ~F.coalesce(header, F.lit(False)))


def label_value(label) -> Column:
    """1.0 for exactly 'positive', 0.0 for exactly 'neutral', -1.0 otherwise."""
    c = F.col(label) if isinstance(label, str) else label
    return (F.when(c == "positive", F.lit(1.0)).when(c == "neutral", F.lit(0.0))
             .otherwise(F.lit(-1.0)))


def label_name(index: Column) -> Column:
    """Class index 0, 1, 2 as negative, neutral, positive."""
    return F.element_at(F.array(*[F.lit(s) for s in SENTIMENTS]), index.cast("int") + 1)


def term_stats(rows: DataFrame, text: str = "clean_text") -> DataFrame:
    """Per distinct token: occurrences and rows containing it."""
    words = rows.select(F.array_sort(clean_tokens(text)).alias("_t"))
    first = F.transform("_t", lambda t, i: F.struct(
        t.alias("term"), ((i == 0) | (F.get("_t", i - 1) != t)).cast("long").alias("first")))
    return (words.select(F.inline(first)).groupBy("term")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("first").alias("docs")))


def build_vocabulary(rows: DataFrame, text: str = "clean_text") -> DataFrame:
    """Every distinct token with its 0-based index in code-point order."""
    stats = term_stats(rows, text)
    indexed = ordered_index(stats, [F.col("term").asc()], "term_index", start=0)
    return indexed.select("term", "term_index", "n", "docs")


def vectorize(rows: DataFrame, key: str, text: str, vocabulary: DataFrame | None = None) -> DataFrame:
    """(key, term, n) for every vocabulary term a text contains.

    Tokens outside ``vocabulary`` are ignored; without a vocabulary every
    token counts.  The vocabulary join is an equi-join that Spark
    broadcasts only when its measured size allows.
    """
    toks = rows.select(key, F.explode(clean_tokens(text)).alias("term"))
    if vocabulary is not None:
        toks = toks.join(vocabulary.select("term"), "term", "left_semi")
    return toks.groupBy(key, "term").agg(F.count(F.lit(1)).alias("n"))


def _prepare_sql(text_col: str) -> str:
    def raw(p: str) -> str:
        return "r'" + p + "'"
    cleaned = (f"regexp_replace(regexp_replace({text_col}, {raw(URL_PATTERN)}, ' '), "
               f"{raw(PUNCT_PATTERN)}, ' ')")
    return (f"SELECT *, regexp_extract_all(lower({cleaned}), {raw(TOKEN_PATTERN)}, 0) AS _tokens "
            "FROM __THIS__")


SCORE_TEXT = "_score_text"


def sentiment_pipeline(text_col: str = SCORE_TEXT, max_iter: int = 50, reg_param: float = 0.05) -> Pipeline:
    """Clean + tokenize (SQL), count vocabulary terms, multinomial logistic
    regression; prediction 0, 1, 2 is negative, neutral, positive."""
    return Pipeline(stages=[
        SQLTransformer(statement=_prepare_sql(text_col)),
        CountVectorizer(inputCol="_tokens", outputCol="_features", minDF=1.0, minTF=1.0,
                        vocabSize=MAX_VOCABULARY),
        LogisticRegression(featuresCol="_features", labelCol="_label", predictionCol="_prediction",
                           rawPredictionCol="_raw", probabilityCol="_probability",
                           family="multinomial", maxIter=max_iter, regParam=reg_param),
    ])


def fit_sentiment(rows: DataFrame, text: str = "clean_text", label: str = "sentiment",
                  max_iter: int = 50, reg_param: float = 0.05) -> PipelineModel:
    """Fit on every given row (no hold-out); labels as :func:`label_value`."""
    data = rows.select(F.col(text).alias(SCORE_TEXT), (label_value(label) + 1).alias("_label"))
    data = data.persist()
    try:
        return sentiment_pipeline(SCORE_TEXT, max_iter, reg_param).fit(data)
    finally:
        data.unpersist()


def predict(model: PipelineModel, df: DataFrame, text: str = "text", out: str = "sentiment") -> DataFrame:
    """``df`` with ``out``: the predicted sentiment of ``text`` (null as '').

    Works on batch and streaming DataFrames alike.
    """
    cols = df.columns
    scored = model.transform(df.withColumn(SCORE_TEXT, F.coalesce(F.col(text), F.lit(""))))
    return scored.select(*cols, label_name(F.col("_prediction")).alias(out))


def save_model(model: PipelineModel, path: str, overwrite: bool = False) -> None:
    """Model, preprocessing and vocabulary into one folder.

    An existing folder is only replaced when ``overwrite`` is asked for.
    """
    writer = model.write()
    if overwrite:
        writer = writer.overwrite()
    writer.save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    if spark is not None:
        reader = reader.session(spark)
    return reader.load(path)


def vocabulary_of(model: PipelineModel) -> list[str]:
    return list(model.stages[1].vocabulary)

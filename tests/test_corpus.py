"""Corpus reports against their SQL statements; classifier laws and quality bars."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same, spark_rows
from postwatch.functions.text import clean_text, clean_tokens
from postwatch.operators import sentiment as S
from postwatch.plans import corpus, corpus_sql as sql, inputs
from postwatch.session import job_folder

CASES = [
    (corpus.tokenize, sql.TOKENIZE),
    (corpus.clean_text, sql.CLEAN_TEXT),
    (corpus.encode_sentiment, sql.ENCODE_SENTIMENT),
    (corpus.build_vocabulary, sql.BUILD_VOCABULARY),
    (corpus.vectorize, sql.VECTORIZE),
    (corpus.sentiment_grid, sql.SENTIMENT_GRID),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_corpus_report_matches_reference(spark, data_root, scale, report, reference):
    base = os.path.join(data_root, scale)
    assert_same(report(spark, base), base, reference)


def test_cleaning_cases(spark):
    rows = [("see https://a.example/x?y=1, ok", ["see", "ok"]),
            ("go http://localhost/x", ["go", "http", "localhost"]),
            ("#tag @user it's a_b", ["tag", "user", "it"]),
            ("“Café” — OK!", ["café", "ok"]),
            ("a\\b", [])]
    df = spark.createDataFrame([(t,) for t, _ in rows], "t string")
    got = [r[0] for r in df.select(clean_tokens("t")).collect()]
    assert got == [w for _, w in rows]
    assert df.select(clean_text("t")).collect()[4][0] == "a\\b"


def test_label_values(spark):
    df = spark.createDataFrame([("positive",), ("neutral",), ("negative",), ("Positive",), (" negative",),
                                ("",), (None,)], "s string")
    assert [r[0] for r in df.select(S.label_value("s")).collect()] == [1.0, 0.0, -1.0, -1.0, -1.0, -1.0, -1.0]


def test_training_fit_is_good_enough(spark, sf001):
    rows = spark_rows(corpus.train_sentiment(spark, sf001).join(corpus.training(spark, sf001), "row_id")
                      .select("predicted", S.label_name(S.label_value("sentiment") + 1)))
    agree = sum(1 for p, l in rows if p == l)
    assert agree / len(rows) >= 0.80


def test_held_out_accuracy(spark, sf001):
    per = corpus.evaluate_sentiment_model(spark, sf001).collect()
    assert sum(r.correct for r in per) / sum(r.n for r in per) >= 0.70


def test_save_and_reload_keep_predictions(spark, sf001):
    rows = corpus.save_load_model(spark, sf001).collect()
    assert rows and all(r.before == r.after and r.before in S.SENTIMENTS for r in rows)


def test_sentiment_counts_laws(spark, sf001):
    counts = corpus.sentiment_counts(spark, sf001).collect()
    tagged = inputs.tagged_posts(spark, sf001).groupBy("entity").count().collect()
    per = {}
    for r in counts:
        assert r.n >= 1 and r.sentiment in S.SENTIMENTS
        per[r.entity] = per.get(r.entity, 0) + r.n
    assert per == {r.entity: r["count"] for r in tagged}
    # the same labels as scoring each post on its own
    post_labels = dict(corpus.predict_sentiment(spark, sf001).collect())
    one_by_one = {}
    for r in inputs.tagged_posts(spark, sf001).select("post_id", "entity").collect():
        k = (r.entity, post_labels[r.post_id])
        one_by_one[k] = one_by_one.get(k, 0) + 1
    assert one_by_one == {(r.entity, r.sentiment): r.n for r in counts}


def test_predictions_cover_every_post(spark, sf001):
    preds = corpus.predict_sentiment(spark, sf001)
    posts = inputs.posts(spark, sf001)
    assert preds.count() == posts.count() == preds.select("post_id").distinct().count()
    assert preds.where(~F.col("sentiment").isin(S.SENTIMENTS)).count() == 0


def test_chosen_setting_is_the_most_accurate_and_saved(spark, sf001):
    path = job_folder(spark, "selection-case") + "/model"
    rows = corpus.select_sentiment_model(corpus.training(spark, sf001), path).collect()
    labelled = corpus.training(spark, sf001).where(F.col("sentiment").isin(S.SENTIMENTS)).count()
    chosen = [r for r in rows if r.chosen]
    assert len(rows) == 3 and len(chosen) == 1 and all(r.n == labelled for r in rows)
    assert chosen[0].accuracy == max(r.accuracy for r in rows) and chosen[0].accuracy >= 0.70
    assert len(S.vocabulary_of(S.load_model(path))) == corpus.build_vocabulary(spark, sf001).count()


def test_a_changed_corpus_gets_a_new_model(spark, sf0001):
    base = job_folder(spark, "changing-corpus")
    rows = spark.read.parquet(f"{sf0001}/sentiment_corpus.parquet")
    rows.write.parquet(f"{base}/sentiment_corpus.parquet")
    first = corpus.sentiment_model(spark, base)
    assert corpus.sentiment_model(spark, base) is first
    more = rows.limit(1).withColumn("clean_text", F.lit("unheardof"))
    more.write.mode("append").parquet(f"{base}/sentiment_corpus.parquet")
    assert "unheardof" in S.vocabulary_of(corpus.sentiment_model(spark, base))

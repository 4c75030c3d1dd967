"""The kernel classifier: an exact kernel on few texts, held-out labels, storage."""

import numpy as np
from pyspark.sql import functions as F

from postwatch.operators import kernel_sentiment as K
from postwatch.operators import sentiment as S
from postwatch.plans import corpus

SCHEMA = "row_id long, clean_text string, sentiment string"


def test_few_texts_span_the_exact_kernel(spark):
    texts = ["good good day", "bad day", "so so", "good", "bad bad bad weather today", "x"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").coalesce(1)
    words = [[w for w in t.split() if len(w) > 1] for t in texts]
    known = sorted({w for t in words for w in t})
    counts = np.array([[t.count(w) for w in known] for t in words], float)
    gamma = 1 / (len(known) * counts.var())
    assert np.isclose(K.kernel_width(rows, "t"), gamma)
    centres = K.choose_centres(rows, "t")
    found = np.array([r[0] for r in rows.select(K._compare(gamma, centres, K._span(gamma, centres))(K._cells("t"))).collect()])
    want = np.exp(-gamma * ((counts[:, None] - counts[None]) ** 2).sum(axis=2))
    assert np.allclose((found @ found.T)[:5, :5], want[:5, :5], atol=1e-5)


def test_a_ring_that_no_line_separates(spark):
    """Made-up texts: two of the words together mean the opposite of either."""
    kinds = [("sun", "positive"), ("rain", "positive"), ("sun rain", "negative"), ("", "negative")]
    rows = [(i, f"{kinds[i % 4][0]} day", kinds[i % 4][1]) for i in range(80)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert {(r.p, r.sentiment) for r in K.predict_kernel(K.fit_kernel(df, cost=100.0), df, "clean_text", "p").collect()} == {
        ("positive", "positive"), ("negative", "negative")}


def test_held_out_labels_shares_and_reload(spark, sf001, scratch):
    rows = corpus.training(spark, sf001)
    labels = corpus.compare_kernel_model(rows, scratch).collect()
    assert sorted(r.row_id for r in labels) == sorted(r.row_id for r in rows.select("row_id").collect())
    assert {x for r in labels for x in (r.kernel, r.linear)} <= set(S.SENTIMENTS)
    shares = spark.read.parquet(f"{scratch}/shares").first()
    assert shares.kernel >= 0.7 and shares.linear >= 0.7
    model = K.load_kernel(spark, f"{scratch}/model")
    K.save_kernel(model, spark, f"{scratch}/again")
    again = K.load_kernel(spark, f"{scratch}/again")
    both = K.predict_kernel(again, K.predict_kernel(model, rows, "clean_text", "one"), "clean_text", "two")
    assert both.where("one <> two").isEmpty()
    right = F.avg((F.col("one") == F.col("sentiment")).cast("double"))
    assert both.where(F.col("sentiment").isin(S.SENTIMENTS)).agg(right).first()[0] >= 0.9


def test_one_class_no_rows_and_null_texts(spark):
    one = spark.createDataFrame([(1, "fine day", "neutral"), (2, "", "neutral")], SCHEMA)
    asked = spark.createDataFrame([(1, None, None), (2, "fine", None)], SCHEMA)
    assert {r.p for r in K.predict_kernel(K.fit_kernel(one), asked, "clean_text", "p").collect()} == {"neutral"}
    assert {r.p for r in K.predict_kernel(K.fit_kernel(one.limit(0)), asked, "clean_text", "p").collect()} == {"negative"}


def test_one_pass_serves_all_sentiments(spark, monkeypatch):
    rng = np.random.default_rng(5)
    places, classes = rng.normal(size=(50, 4)).astype(np.float32), rng.integers(0, 3, 50)
    data = spark.createDataFrame([(p.tobytes(), int(c)) for p, c in zip(places, classes)], "place binary, class int")
    planes = rng.normal(size=(5, 3))
    side = np.where(classes[:, None] == np.arange(3), 1.0, -1.0)
    short = 1 - side * (places @ planes[:-1] + planes[-1])
    pull = np.where(short > 0, -side, 0)
    want = [*np.vstack([places.T @ pull, pull.sum(axis=0)]).ravel(), short[short > 0].sum()]
    assert np.allclose(K._slopes(data, planes), want, atol=1e-4)

    passes, once = [], K._slopes
    monkeypatch.setattr(K, "_slopes", lambda *args: passes.append(1) or once(*args))
    words = {"negative": "bad", "neutral": "plain", "positive": "good"}
    rows = spark.createDataFrame([(i, f"{words[s]} day", s) for i, s in enumerate(S.SENTIMENTS * 9)], SCHEMA)
    assert K.predict_kernel(K.fit_kernel(rows), rows, "clean_text", "p").where("p <> sentiment").isEmpty()
    assert 1 < len(passes) <= K.PASSES

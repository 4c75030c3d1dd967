"""Accuracy of the classifier chain on rows that it was not trained on."""

import random

from pyspark.sql import functions as F

from postwatch.llm.toxicity import toxicity, train_chain


def made_up(n, seed):
    """Texts invented for the test; toxic ones hold one or two made-up insults."""
    r = random.Random(seed)
    words = ["".join(r.choice("abcdefgh") for _ in range(4)) for _ in range(300)]
    insults = ["zorgling", "zorglings", "quabbert", "quabberts"]
    out = []
    for i in range(n):
        text = [r.choice(words) for _ in range(r.choice([20, 200]))]
        toxic = r.random() < 0.2
        for _ in range(r.randint(1, 2) if toxic else 0):
            text.insert(r.randrange(len(text)), r.choice(insults))
        out.append((seed * 10000 + i, " ".join(text), int(r.random() < 0.5), int(toxic)))
    return out


SCHEMA = "doc_id long, text string, quality int, toxic int"


def split(labelled):
    return labelled.select("doc_id", "text"), labelled.drop("text")


def test_unseen_toxic_texts_are_found(spark):
    odd = [(1, None, None, None), (2, "", 1, 0), (3, "x " * 50000, 1, None)]
    chain = train_chain(*split(spark.createDataFrame(made_up(800, 1) + odd, SCHEMA)))
    unseen = spark.createDataFrame(made_up(300, 2) + odd, SCHEMA)
    rows = unseen.withColumn("t", toxicity(chain)).select("doc_id", "toxic", "t.toxic.yes", F.col("t.toxic.p").alias("p")).collect()
    assert len(rows) == 303 and all(0 <= r.p <= 1 for r in rows)
    right = sum(r.yes == (r.toxic == 1) for r in rows if r.doc_id > 10)
    assert right >= 295
    assert not any(r.yes for r in rows if r.doc_id < 10)


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame(made_up(20, 3), SCHEMA)
    for labelled in (docs.limit(0), docs.withColumn("toxic", F.lit(None).cast("int"))):
        chain = train_chain(*split(labelled))
        assert not any(r.t.toxic.yes for r in docs.withColumn("t", toxicity(chain)).collect())
    assert docs.limit(0).withColumn("t", toxicity(chain)).collect() == []

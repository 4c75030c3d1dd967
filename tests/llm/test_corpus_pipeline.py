"""Stages on documents whose ids are missing or repeated."""

import random
from collections import Counter

import corpus_pipeline

KIND = "doc_id long, text string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, "web", len(text or "")) for i, text in rows], KIND)


def test_one_of_each_group_stays_whatever_its_id(spark):
    same, other = "one text that several rows repeat word by word", "a text of its own that has no id at all"
    docs = documents(spark, [(7, same), (7, same), (3, same), (None, same), (None, other), (None, None), (9, "short"), (9, "different")])
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert got.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(3, same), (None, other), (None, None), (9, "short"), (9, "different")])


def test_the_mix_takes_each_row_once(spark):
    rows = [(None, "three words here"), (None, "three other words"), (4, "twice the same"), (4, "twice the same"), (5, "and another one")]
    got = corpus_pipeline.mix_sources(spark, documents(spark, rows), "")
    assert got.columns == [*KIND.replace(" long", "").replace(" string", "").split(", "), "copies"]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(rows)


def test_all_stages_with_clashing_names(spark, scratch):
    """Made-up documents: clean, toxic, copied, leaked and with personal data."""
    r = random.Random(8)
    clean = lambda: " ".join(r.choice("river stone garden window morning letter winter paper".split()) + str(r.randrange(99)) for _ in range(40))
    foul = lambda: " ".join(r.choice("grolk snarf blurgh vexx".split()) for _ in range(40))
    texts = [clean() for _ in range(60)] + [foul() for _ in range(60)]
    leaked = " ".join(f"question{i}" for i in range(12))
    texts += [texts[0], f"{clean()} {leaked} {clean()}", leaked, f"{clean()} write to someone@example.org now", None, ""]
    kind = KIND + ", copies int, row string, found string, judged string, _row string"
    rows = [(i, t, "web" if i % 2 else None, len(t or ""), 7, "r", "f", "j", "_") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, kind).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 60)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([("b1", leaked)], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    got = corpus_pipeline.run(spark, scratch)
    assert sorted(got.columns) == sorted(kind.replace(",", "").split()[::2])
    found = {x.doc_id: x for x in got.collect()}
    assert not set(found) & {*range(60, 120), 120, 122} and len(set(found) & set(range(60))) > 30
    assert all(x.row == "r" and x.found == "f" and 1 <= x.copies <= 3 for x in found.values())
    everything = " ".join(x.text for x in found.values() if x.text)
    assert "question5" not in everything and "someone@example.org" not in everything

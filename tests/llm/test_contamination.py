"""Benchmark passages against a plain search of every window."""

import hashlib
import random
import re

import numpy as np

from postwatch.llm import contamination
from postwatch.llm.contamination import contamination_report, mark_contamination, without_passages
from postwatch.llm.phrase_index import PhraseIndex

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def split(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def plain(docs, items, size=10):
    out = {}
    for doc_id, text in docs:
        w = split(text)
        hit, held = [0] * len(w), set()
        for item_id, item in items:
            v = split(item)
            n = min(size, len(v))
            for i in range(len(v) - n + 1 if n else 0):
                for j in range(len(w) - n + 1):
                    if w[j:j + n] == v[i:i + n]:
                        hit[j:j + n] = [1] * n
                        held.add(str(item_id))
        out[doc_id] = (len(w), sum(hit), len(held), hashlib.sha256(",".join(sorted(held)).encode()).hexdigest())
    return out


def made_up_rows():
    """Texts invented for the test: some hold items whole, in part, or twice."""
    r = random.Random(4)
    words = ["alpha", "Beta", "gamma", "delta", "été", "zwölf", "7", "x"]
    say = lambda n: " ".join(r.choice(words) for _ in range(n))
    items = [(i, say(r.randint(11, 20))) for i in range(8)] + [(20, "only three words"), (21, ""), (22, None), (3, "a second text of item three")]
    docs = [(0, None), (1, ""), (2, "..."), (3, "Only, THREE words! only three"), (4, items[0][1] + " " + items[0][1])]
    docs += [(10 + i, f"{say(30)}. {items[i % 8][1]}; {say(5)}\n{items[(i + 1) % 8][1][:40]}") for i in range(20)]
    docs += [(50, say(20000))]
    return docs, items


def test_report_equals_a_plain_search(spark, monkeypatch):
    docs, items = made_up_rows()
    table = spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, n_hit int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    want = plain(docs, items)
    for block in (1 << 20, 40):  # in one pass, and in several
        monkeypatch.setattr(contamination, "BLOCK_WORDS", block)
        rows = contamination_report(table, benchmark).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r.n_items, r.items_sha256) for r in rows} == want
        assert all(r.contaminated == (r.n_hit > 0) for r in rows)


def test_cut_texts_hold_no_passage(spark):
    docs, items = made_up_rows()
    benchmark = spark.createDataFrame(items[:8], "item_id long, text string")
    marked = mark_contamination(spark.createDataFrame(docs[5:25], "doc_id long, text string"), benchmark)
    cut = {r.doc_id: r.text for r in marked.select("doc_id", without_passages().alias("text")).collect()}
    spans = {r.doc_id: r.found.spans for r in marked.collect()}
    for doc_id, text in docs[5:25]:
        parts, at = [], 0
        for s in spans[doc_id]:
            parts.append(text[at:s.start])
            at = s.end
        assert cut[doc_id] == " ".join([*parts, text[at:]])
        assert spans[doc_id]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    row = contamination_report(docs, none).collect()[0]
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (2, 0, 0, False)
    assert contamination_report(docs.limit(0), none).collect() == []


def test_index_finds_every_occurrence():
    r = np.random.default_rng(1)
    for size, words in ((1, 1), (50, 2), (400, 3), (2000, 9)):
        seq = r.integers(1, words + 1, size)
        phrases = r.integers(1, words + 2, (30, 3))
        which, where = PhraseIndex(seq).find(phrases)
        want = {(k, i) for k, p in enumerate(phrases) for i in range(size - 2) if (seq[i:i + 3] == p).all()}
        assert set(zip(which.tolist(), where.tolist())) == want and len(which) == len(want)

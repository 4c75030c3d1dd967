"""Phrases against a plain count over made-up sentences."""

import random
import re
from collections import Counter, defaultdict

import pytest

from postwatch.llm import collocations as module
from postwatch.llm.collocations import collocations

SCHEMA = "doc_id bigint, text string, lang string, size int"


def plain(docs, support, top):
    f, n = Counter(), Counter()
    for _, text, lang, _ in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lower):
            w = re.findall("[^ \t]+", piece)
            n[lang or "und"] += len(w)
            for k in range(1, 5):
                f.update((lang or "und", tuple(w[i : i + k])) for i in range(len(w) - k + 1))
    frequent = {k: a for k, a in f.items() if a >= support and len(k[1]) > 1}
    longer = Counter()
    for (lang, w), a in frequent.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                longer[lang, w[i : i + k]] = max(longer[lang, w[i : i + k]], a)
    found = defaultdict(list)
    for (lang, w), a in frequent.items():
        if 100 * longer[lang, w] < 80 * a:
            score, k = min((2_000_000 * a // (f[lang, w[:k]] + f[lang, w[k:]]), k) for k in range(1, len(w)))
            found[lang].append((-score, -a, " ".join(w).encode(), f[lang, w[:k]], f[lang, w[k:]]))
    return sorted((lang, i, p.decode(), -a, left, right, n[lang], -score) for lang, rows in found.items()
                  for i, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1))


def sentences():
    r = random.Random(3)
    words = "the cat sat on a mat été Ünder \x1c 猫 New York".split(" ")
    docs = [(i, "".join(r.choice(words) + r.choice([" ", " ", "\t ", ", ", "\n"]) for _ in range(r.randrange(60))),
             r.choice(["en", "de", None]), 0) for i in range(120)]
    return docs + [(200, None, "en", 0), (201, "", None, 0), (202, "...", "xx", 0), (203, "new york city hall " * 50, "en", 0), docs[0]]


@pytest.mark.parametrize("shard", [1 << 22, 200])
def test_same_as_plain_count(spark, monkeypatch, shard):
    monkeypatch.setattr(module, "SHARD_BYTES", shard)
    docs = sentences()
    found = collocations(spark.createDataFrame(docs, SCHEMA).repartition(3), support=8, top=25)
    assert sorted(tuple(r) for r in found.collect()) == plain(docs, 8, 25)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []

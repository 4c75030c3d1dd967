"""Groups of near duplicates against a comparison of all pairs."""

import random

import pytest

from postwatch.llm import near_duplicates as module
from postwatch.llm.near_duplicates import near_duplicates


def runs(text, size):
    words = (text or "").lower().split()
    if len(words) >= size:
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}
    return {tuple(words)} if words else set()


def all_pairs(docs, size):
    sets = {i: runs(t, size) for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {i: (len(sets[i]), top(i), top(i) == i) for i in sets}


def made_up():
    """Invented texts: copies, edited copies at every distance, short texts."""
    r = random.Random(6)
    say = lambda n: [r.choice("ab bc cd de ef fg gh hi ij jk kl lm mn".split()) + str(r.randrange(30)) for _ in range(n)]
    base, long = say(120), say(3000)
    docs = []
    for _ in range(90):
        text = list(base)
        for _ in range(r.randrange(14)):
            text[r.randrange(len(text))] = say(1)[0]
        docs.append(" ".join(text))
    docs += [" ".join(base)] * 5 + [" ".join(long), " ".join(long[:2900]), " ".join(long[:1500])]
    docs += ["Two WORDS", "two words", "two\n words ", "one", "ONE", "", None, " \t", "one two three", "one two three four"]
    docs += [" ".join(say(r.randint(3, 200))) for _ in range(40)]
    r.shuffle(docs)
    return list(enumerate(docs))


@pytest.mark.parametrize("size, block", [(2, 1024), (2, 16), (5, 1024)])
def test_groups_equal_all_pairs(spark, monkeypatch, size, block):
    monkeypatch.setattr(module, "BLOCK_DOCS", block)  # small blocks split the large group
    docs = made_up()
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table, size).collect()}
    assert got == all_pairs(docs, size)


def test_partitions_of_very_few_words(spark):
    docs = [(1, "two words"), (2, "now three words"), (3, "two  Words")]
    table = spark.createDataFrame(spark.sparkContext.parallelize(docs, 3), "doc_id long, text string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(table, 5).collect()}
    assert got == all_pairs(docs, 5)


def test_no_rows(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).collect() == []

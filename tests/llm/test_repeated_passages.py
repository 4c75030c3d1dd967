"""Removed passages against a search for every string, and the suffix sorter alone."""

import random

import numpy as np
import pytest

from postwatch.llm import suffix_blocks
from postwatch.llm.repeated_passages import without_repeats

SCHEMA = "doc_id bigint, text string, mark int, owner int"


def plain(docs, length):
    first = {}
    order = [float("inf") if i is None else i for i, *_ in docs]
    texts = [(text or "").encode() for _, text, *_ in docs]
    for i, text in zip(order, texts):
        for at in range(len(text) - length + 1):
            first[text[at : at + length]] = min(i, first.get(text[at : at + length], i))
    found = []
    for (doc_id, *_), i, text in zip(docs, order, texts):
        gone = bytearray(len(text))
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[at : at + length] = b"\1" * length
        edges = np.flatnonzero(np.diff(np.frombuffer(b"\0" + gone + b"\0", np.int8))).reshape(-1, 2).tolist()
        found.append((str(doc_id), len(text), edges, bytes(c for c, x in zip(text, gone) if not x)))
    return sorted(found)


def texts():
    """Invented texts that share passages of every length."""
    r = random.Random(5)
    say = lambda n: "".join(r.choice("ab é猫\n") for _ in range(n))
    shared = say(300)
    docs = [(i, say(r.randrange(80)) + shared[r.randrange(200):][: r.randrange(120)] + say(9), 0, 0) for i in range(60)]
    return docs + [(70, None, 0, 0), (71, "", 0, 0), (72, shared, 0, 0), (72, shared, 0, 0), (None, shared, 0, 0), (None, say(50), 0, 0),
                   (73, "x" * 400, 0, 0), (74, "x" * 90, 0, 0), (73, "y" + shared, 0, 0), (2, "z" * 49, 0, 0), (3, "z" * 49, 0, 0)]


@pytest.mark.parametrize("length", [16, 50])
def test_same_as_plain_search(spark, length):
    docs = texts()
    found = without_repeats(spark.createDataFrame(docs, SCHEMA).repartition(3), length).collect()
    assert sorted((str(r["doc_id"]), r["n_bytes"], [list(s) for s in r["spans"]], bytes(r["kept"])) for r in found) == plain(docs, length)


def test_empty_table_and_short_length(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert without_repeats(empty).collect() == []
    with pytest.raises(ValueError):
        without_repeats(empty, 8)


@pytest.mark.parametrize("length", [16, 17, 23, 50, 100])
def test_least_owner_of_equal_strings(monkeypatch, length):
    r = np.random.default_rng(length)
    monkeypatch.setattr(suffix_blocks, "BLOCK", 50)
    base = r.integers(97, 99, 300).astype(np.uint8)
    data = np.concatenate([base[r.integers(0, 100) :][:180] for _ in range(8)])
    starts = np.sort(r.choice(len(data) - length + 1, 400, replace=False))
    owners = np.sort(r.integers(0, 50, 400))[::-1].copy()
    strings, least = [data[i : i + length].tobytes() for i in starts], {}
    for string, owner in zip(strings, owners):
        least[string] = min(owner, least.get(string, owner))
    assert suffix_blocks.least_owners(data, starts, owners, length).tolist() == [least[x] for x in strings]
    once = ~suffix_blocks.maybe_repeated(data, starts, length)
    assert all(strings.count(strings[i]) == 1 for i in np.flatnonzero(once))

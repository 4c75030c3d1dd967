"""Targets against step-by-step sharing, and how near the mix comes to them."""

import random

import pytest

from postwatch.llm.source_mix import mix


def shared(sizes, weights=(5, 2, 1), most=3):
    """Targets by sharing the excess again until no source is above its limit."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, free, left = {}, set(names), float(sum(sizes.values()))
    while free:
        level = left / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level >= most * sizes[s]}
        if not full:
            return target | {s: weight[s] * level for s in free}
        target |= {s: most * sizes[s] for s in full}
        left -= sum(most * sizes[s] for s in full)
        free -= full
    return target


def rows():
    """Invented documents of one large, several middling and two tiny sources."""
    r = random.Random(2)
    out = [(i, " ".join(["w"] * r.randint(1, 60)), "big") for i in range(900)]
    out += [(1000 + i, " ".join(["w"] * r.randint(1, 60)), r.choice(["a", "b", "é", "z", None])) for i in range(600)]
    return out + [(5000, "just four words here", "tiny"), (5001, None, "big"), (5002, "", "nothing"), (5003, " \n\t", "a")]


def test_sources_reach_their_targets(spark):
    docs = spark.createDataFrame([(*x, "extra") for x in rows()], "doc_id long, text string, source string, size string")
    got = mix(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(x[0] for x in rows())
    sizes, taken, target = {}, {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
        assert 0 <= r.copies <= 3
    want = shared(sizes)
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source in sizes:
        assert target[source] == pytest.approx(want[source])
        assert abs(taken[source] - target[source]) <= max(2, 0.005 * target[source])
    assert sorted(map(tuple, mix(docs.repartition(3)).collect()), key=str) == sorted(map(tuple, got), key=str)


def test_a_document_larger_than_the_target_is_taken_if_that_is_nearer(spark):
    rows = [(1, "w " * 5000, "a"), (2, "w " * 300, "b"), (3, "w " * 300, "b"), (4, "w " * 3500, "c"), (4, "w " * 3500, "c")]
    taken, target = {}, {}
    for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), weights=(1, 1, 8)).collect():
        taken[r.source] = taken.get(r.source, 0) + r.copies * r.size
        target[r.source] = r.target
    assert target["a"] < 5000 and taken["a"] == (5000 if target["a"] > 2500 else 0)
    assert abs(taken["c"] - target["c"]) <= 1750


def test_no_rows(spark):
    assert mix(spark.createDataFrame([], "doc_id long, text string, source string")).collect() == []
    only_empty = spark.createDataFrame([(1, None, None), (2, "", "a")], "doc_id long, text string, source string")
    assert {(r.target, r.copies) for r in mix(only_empty).collect()} == {(0.0, 0)}

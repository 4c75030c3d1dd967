"""Influence of subreddits against the exact solution of its equations."""

import os

import numpy as np
import pytest

from postwatch.plans import communities


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_influence_solves_its_equations(spark, data_root, scale):
    base = os.path.join(data_root, scale)
    spread = communities.link_spread(spark, base).select("url", "subreddit", "step").collect()
    names = sorted({r.subreddit for r in spread}, key=str)
    first = {r.url: r.subreddit for r in spread if r.step == 1}
    taken, n = np.zeros((len(names), len(names))), len(names)
    for r in spread:
        if r.step > 1:
            taken[names.index(r.subreddit), names.index(first[r.url])] += 1
    all_taken = taken.sum(axis=1, keepdims=True)
    share = np.where(all_taken > 0, taken / np.maximum(all_taken, 1), 1 / max(n, 1))
    want = np.linalg.solve(np.eye(n) - 0.85 * share.T, np.full(n, 0.15 / max(n, 1)))
    got = {r.subreddit: r for r in communities.subreddit_influence(spark, base).collect()}
    assert sorted(got, key=str) == names
    assert np.allclose([got[x].influence for x in names], want, rtol=1e-4, atol=0)
    assert [got[x].taken for x in names] == all_taken[:, 0].tolist()
    assert [got[x].started for x in names] == [list(first.values()).count(x) for x in names]

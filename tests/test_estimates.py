"""Approximate reports stay within their stated error of the exact answer."""

import collections
import os

import pytest
from pyspark.sql import functions as F

from postwatch.operators.aggregates import with_domain
from postwatch.plans import inputs, reports


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_authors_within_five_percent(spark, base):
    tagged = inputs.tagged_posts(spark, base, extra=("author",))
    exact = collections.defaultdict(set)
    keys = set()
    for r in tagged.select("entity", F.to_date("ts").alias("day"), "author").collect():
        keys.add((r.entity, r.day))
        if r.author is not None and r.author != "[deleted]":
            exact[(r.entity, r.day)].add(r.author)
    got = {(r.entity, r.day): r.authors for r in reports.approx_distinct_authors(spark, base).collect()}
    assert set(got) == keys
    for k, est in got.items():
        n = len(exact[k])
        assert (est == 0) if n == 0 else abs(est - n) <= 0.05 * n


def test_top_domains_within_bounds(spark, base):
    rows = with_domain(inputs.tagged_posts(spark, base)).where(F.col("domain").isNotNull()) \
        .select("domain").collect()
    counts = collections.Counter(r.domain for r in rows)
    total = sum(counts.values())
    exact = {d: c / total for d, c in counts.items()}
    got = {r.domain: r.share for r in reports.approx_top_domains(spark, base).collect()}
    for d, share in exact.items():
        if share >= 0.015:
            assert d in got
    for d, share in got.items():
        assert exact[d] >= 0.005 and abs(share - exact[d]) <= 0.005


def test_quantiles_within_rank_error(spark, base):
    tagged = inputs.tagged_posts(spark, base)
    values = collections.defaultdict(list)
    for r in tagged.select("entity", "upvotes").collect():
        values[r.entity].append(r.upvotes)
    for r in reports.engagement_quantiles(spark, base).collect():
        vs = sorted(values[r.entity])
        n = len(vs)
        assert r.n == n
        for q, est in ((0.5, r.p50), (0.9, r.p90)):
            lo = vs.index(est)
            hi = n - 1 - vs[::-1].index(est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1

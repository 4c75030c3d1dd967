"""Community reports agree with their SQL statements on sf0.01 and the odd tables."""

import os
from collections import Counter

import pytest

from compare import assert_same
from postwatch.plans import communities, communities_sql as sql, corpus, inputs

CASES = [
    (communities.author_burst_detection, sql.AUTHOR_BURSTS),
    (communities.link_spread, sql.LINK_SPREAD),
    (communities.trending_terms, sql.TRENDING_TERMS),
    (communities.subreddit_author_overlap, sql.AUTHOR_OVERLAP),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, data_root, scale, report, reference):
    base = os.path.join(data_root, scale)
    found = report(spark, base)
    assert not found.isEmpty()
    assert_same(found, base, reference)


def test_sentiment_reports_agree_with_the_scored_posts(spark, odd):
    labels = {r.post_id: r.sentiment for r in corpus.predict_sentiment(spark, odd).collect()}
    tagged = [(r.post_id, r.author, r.entity, r.upvotes, r.comments, labels[r.post_id])
              for r in inputs.tagged_posts(spark, odd, extra=("author",)).collect()]
    drawn = {(r.entity, r.sentiment): (r.posts, r.upvotes, r.comments, r.mean_upvotes * r.posts)
             for r in corpus.engagement_by_sentiment(spark, odd).collect()}
    for (entity, sentiment), found in drawn.items():
        own = [t for t in tagged if (t[2], t[5]) == (entity, sentiment)]
        assert found == (len(own), sum(t[3] for t in own), sum(t[4] for t in own), pytest.approx(found[1]))
    assert sum(d[0] for d in drawn.values()) == len(tagged)
    named = [t for t in tagged if t[1] not in (None, "[deleted]")]
    rows = corpus.author_entity_sentiment(spark, odd).collect()
    assert {(r.author, r.entity) for r in rows} == {(t[1], t[2]) for t in named}
    for r in rows[:200]:
        own = Counter(t[5] for t in named if (t[1], t[2]) == (r.author, r.entity))
        assert (r.negative, r.neutral, r.positive) == (own["negative"], own["neutral"], own["positive"])
        assert r.posts == own.total() and r.author_posts == len({t[0] for t in named if t[1] == r.author})

"""Default report plans stay in the JVM: no Python evaluation, pruned scans."""

import re

import pytest

from postwatch.operators.names import extract_names
from postwatch.plans import corpus, feeds, reports

PLAIN_REPORTS = [
    reports.mention_counts, reports.engagement_totals, reports.domain_counts, reports.domain_totals,
    reports.rank_domains, reports.upvote_series, reports.count_occurrences, reports.tag_posts,
    reports.whole_word_tagging, reports.top_posts, reports.extract_entities, reports.entity_cooccurrence,
    reports.subreddit_entity_share, reports.entity_term_frequencies, reports.author_activity,
    feeds.parse_posts, feeds.unpack_envelopes, feeds.snapshot_steps, feeds.window_corpus,
    feeds.extractive_summaries, feeds.keyword_hit_counts, feeds.late_message_audit,
    feeds.corrupt_message_quarantine, corpus.tokenize, corpus.build_vocabulary, corpus.sentiment_grid,
    corpus.sentiment_counts,
]

TEXT_FREE_REPORTS = [
    reports.mention_counts, reports.engagement_totals, reports.domain_counts, reports.domain_totals,
    reports.rank_engagement, reports.count_occurrences, reports.tag_lines, reports.whole_word_tagging,
    reports.daily_entity_engagement, reports.entity_cooccurrence, reports.subreddit_entity_share,
    reports.author_activity,
]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("report", PLAIN_REPORTS, ids=[r.__name__ for r in PLAIN_REPORTS])
def test_no_python_in_default_plans(spark, sf0001, report):
    plan = plan_of(report(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "MapInPandas" not in plan


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = plan_of(reports.engagement_totals(spark, sf0001))
    scan = plan[plan.index("ReadSchema: struct<"):]
    assert scan.startswith("ReadSchema: struct<post_id:bigint,retrieved_at:timestamp,title:string,selftext:string")
    for unused in ("author:", "url:", "subreddit:", "is_self:", "created_utc:"):
        assert unused not in scan


@pytest.mark.parametrize("report", TEXT_FREE_REPORTS, ids=[r.__name__ for r in TEXT_FREE_REPORTS])
def test_texts_stay_where_they_are_read(spark, sf0001, capsys, report):
    report(spark, sf0001).explain("formatted")
    moved = re.findall(r"\) Exchange\nInput[^:]*: \[(.*)\]", capsys.readouterr().out)
    assert moved and not any(name in columns for columns in moved for name in ("title#", "selftext#", "text#", "line#"))


def test_listing_filter_reaches_the_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    plan = plan_of(reports.filter_listing(spark, sf0001))
    assert "EqualTo(subreddit,politics)" in plan and "LessThanOrEqual(created_utc" in plan


def test_a_caller_name_model_runs_on_executors(spark):
    df = spark.createDataFrame([(1, "Orla Penn met Dace"), (2, None)], "id long, line string")
    got = extract_names(df, "id", "line", backend=lambda t: t.split()[::2]).collect()
    assert sorted((r.id, r.pos, r.name) for r in got) == [(1, 0, "orla"), (1, 1, "met")]

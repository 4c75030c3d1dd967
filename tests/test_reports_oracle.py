"""Post reports agree with their SQL statements on sf0.01 and the odd tables."""

import os

import pytest

from compare import assert_same
from postwatch.plans import report_sql as sql
from postwatch.plans import reports

CASES = [
    (reports.mention_counts, sql.MENTION_COUNTS),
    (reports.engagement_totals, sql.ENGAGEMENT_TOTALS),
    (reports.domain_counts, sql.DOMAIN_COUNTS),
    (reports.domain_totals, sql.DOMAIN_TOTALS),
    (reports.rank_engagement, sql.RANK_ENGAGEMENT),
    (reports.rank_domains, sql.RANK_DOMAINS),
    (reports.upvote_series, sql.UPVOTE_SERIES),
    (reports.comment_series, sql.COMMENT_SERIES),
    (reports.count_occurrences, sql.COUNT_OCCURRENCES),
    (reports.compose_line, sql.COMPOSE_LINE),
    (reports.project_posts, sql.PROJECT_POSTS),
    (reports.filter_listing, sql.FILTER_LISTING),
    (reports.filter_relevant, sql.FILTER_RELEVANT),
    (reports.merge_feeds, sql.MERGE_FEEDS),
    (reports.tag_lines, sql.TAG_LINES),
    (reports.tag_posts, sql.TAG_POSTS),
    (reports.whole_word_tagging, sql.WHOLE_WORD_TAGGING),
    (reports.top_posts, sql.TOP_POSTS),
    (reports.extract_domain_report, sql.EXTRACT_DOMAIN),
    (reports.distinct_link_domains, sql.DISTINCT_LINK_DOMAINS),
    (reports.extract_entities, sql.EXTRACT_ENTITIES),
    (reports.read_posts, sql.READ_POSTS),
    (reports.daily_entity_engagement, sql.DAILY_ENTITY_ENGAGEMENT),
    (reports.top_posts_per_entity, sql.TOP_POSTS_PER_ENTITY),
    (reports.top_posts_per_subreddit_day, sql.TOP_POSTS_PER_SUBREDDIT_DAY),
    (reports.entity_cooccurrence, sql.ENTITY_COOCCURRENCE),
    (reports.subreddit_entity_share, sql.SUBREDDIT_ENTITY_SHARE),
    (reports.late_row_audit, sql.LATE_ROW_AUDIT),
    (reports.duplicate_post_report, sql.DUPLICATE_POST_REPORT),
    (reports.domain_by_subreddit, sql.DOMAIN_BY_SUBREDDIT),
    (reports.author_activity, sql.AUTHOR_ACTIVITY),
    (reports.entity_term_frequencies, sql.ENTITY_TERM_FREQUENCIES),
    (reports.domain_engagement, sql.DOMAIN_ENGAGEMENT),
    (reports.subreddit_mention_trend, sql.SUBREDDIT_MENTION_TREND),
    (reports.approx_top_domains, sql.APPROX_TOP_DOMAINS),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_reference(spark, data_root, scale, report, reference):
    base = os.path.join(data_root, scale)
    assert_same(report(spark, base), base, reference)

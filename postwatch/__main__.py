"""Run one report or job over a folder of landed tables and store the result.

    python -m postwatch engagement_totals /data/landed /data/out/engagement
    python -m postwatch --list

The output folder must not exist yet; results are written as Parquet (or
JSON / CSV with ``--format``).  The session comes from ``spark-submit`` or
the environment; state-keeping jobs use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from postwatch.plans import communities, corpus, feeds, publishing, reports
from postwatch.session import build_session
from postwatch.streaming import chains, jobs

RUNNABLE = {
    "mention_counts": reports.mention_counts,
    "engagement_totals": reports.engagement_totals,
    "rank_engagement": reports.rank_engagement,
    "domain_counts": reports.domain_counts,
    "domain_totals": reports.domain_totals,
    "rank_domains": reports.rank_domains,
    "domain_engagement": reports.domain_engagement,
    "upvote_series": reports.upvote_series,
    "comment_series": reports.comment_series,
    "daily_entity_engagement": reports.daily_entity_engagement,
    "subreddit_mention_trend": reports.subreddit_mention_trend,
    "top_posts": reports.top_posts,
    "top_posts_per_entity": reports.top_posts_per_entity,
    "top_posts_per_subreddit_day": reports.top_posts_per_subreddit_day,
    "entity_cooccurrence": reports.entity_cooccurrence,
    "subreddit_entity_share": reports.subreddit_entity_share,
    "entity_term_frequencies": reports.entity_term_frequencies,
    "author_activity": reports.author_activity,
    "domain_by_subreddit": reports.domain_by_subreddit,
    "approx_distinct_authors": reports.approx_distinct_authors,
    "approx_top_domains": reports.approx_top_domains,
    "engagement_quantiles": reports.engagement_quantiles,
    "late_row_audit": reports.late_row_audit,
    "duplicate_post_report": reports.duplicate_post_report,
    "window_corpus": feeds.window_corpus,
    "extractive_summaries": feeds.extractive_summaries,
    "domain_share": feeds.domain_share,
    "snapshot_growth": feeds.snapshot_growth,
    "keyword_hit_counts": feeds.keyword_hit_counts,
    "late_message_audit": feeds.late_message_audit,
    "corrupt_message_quarantine": feeds.corrupt_message_quarantine,
    "mention_counter": feeds.mention_counter,
    "author_burst_detection": communities.author_burst_detection,
    "link_spread": communities.link_spread,
    "trending_terms": communities.trending_terms,
    "subreddit_author_overlap": communities.subreddit_author_overlap,
    "author_entity_sentiment": corpus.author_entity_sentiment,
    "engagement_by_sentiment": corpus.engagement_by_sentiment,
    "sentiment_counts": corpus.sentiment_counts,
    "sentiment_by_entity_day": corpus.sentiment_by_entity_day,
    "predict_sentiment": corpus.predict_sentiment,
    "evaluate_sentiment_model": corpus.evaluate_sentiment_model,
    "repost_clusters": publishing.repost_clusters,
    "upsert_latest_posts": publishing.upsert_latest_posts,
    "deletion_purge": publishing.deletion_purge,
    "sentiment_model_selection": corpus.sentiment_model_selection,
    "interval_summaries": publishing.write_summaries,
    "mention_chain": chains.run_live_mention_chain,
    "top_post_chain": chains.run_top_post_chain,
    "stream_tagged": jobs.run_stream_tagged,
    "stream_engagement": jobs.run_stream_engagement,
    "stream_domains": jobs.run_stream_domains,
    "stream_mentions": jobs.run_stream_mentions,
    "stream_sentiment": jobs.run_stream_sentiment,
    "hourly_mention_windows": jobs.run_hourly_mention_windows,
    "engagement_leaderboard": jobs.run_engagement_leaderboard,
    "live_line_tagging": jobs.run_live_line_tagging,
    "hot_post_tagging": jobs.run_hot_post_tagging_job,
}


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="postwatch", description=__doc__.splitlines()[0])
    parser.add_argument("report", nargs="?", help="report or job name (see --list)")
    parser.add_argument("base", nargs="?", help="folder holding the landed tables")
    parser.add_argument("out", nargs="?", help="new folder for the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--list", action="store_true", help="list the runnable reports")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(RUNNABLE)))
        return 0
    if not (args.report and args.base and args.out):
        parser.error("report, base and out are required")
    if args.report not in RUNNABLE:
        parser.error(f"unknown report {args.report!r}; see --list")
    spark = spark or build_session()
    result = RUNNABLE[args.report](spark, args.base)
    writer = result.write.mode("errorifexists").format(args.format)
    if args.format == "csv":
        writer = writer.option("header", "true")
    writer.save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())

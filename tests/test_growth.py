"""The growth series against a replay of all fetches in plain Python."""

import os

from postwatch.plans import reports
from postwatch.sources.tables import read_table
from postwatch.streaming.growth import run_engagement_growth
from postwatch.streaming.runner import StreamFolders


def plain(spark, base):
    terms = [(r.entity, r.term) for r in read_table(spark, base, "tracked_entities").collect()]
    fetches = {(r.retrieved_at, r.post_id): r for r in read_table(spark, base, "submissions").collect()}
    periods, newest, out = {}, {}, []
    for (at, _), r in sorted(fetches.items()):
        periods.setdefault(int(at.timestamp() // 21600), []).append(r)
    for step, (period, landed) in enumerate(periods.items(), 1):
        for r in landed:
            line = f"{r.title or ''} {r.selftext or ''}".lower()
            newest[r.post_id] = ({e for e, t in terms if t in line}, r.score, r.num_comments)
        for entity in {e for e, _ in terms}:
            held = [x for x in newest.values() if entity in x[0]]
            if held:
                out.append((entity, step, period * 21600, 6 * step, len(held), sum(x[1] for x in held), sum(x[2] for x in held)))
    return sorted(out)


def rows(df):
    return sorted((r.entity, r.step, int(r.period_start.timestamp()), r.hours, r.posts, r.upvotes, r.comments) for r in df.collect())


def test_parts_late_fetches_and_restarts(spark, data_root, scratch):
    source, base = os.path.join(data_root, "sf0.001"), f"{scratch}/landed"
    read_table(spark, source, "tracked_entities").write.parquet(f"{base}/tracked_entities.parquet")
    parts = read_table(spark, source, "submissions").randomSplit([1.0, 1.0], 3)
    for part in (*parts, parts[0].limit(20)):
        part.coalesce(1).write.mode("append").parquet(f"{base}/submissions.parquet")
        assert rows(run_engagement_growth(spark, base, StreamFolders(f"{scratch}/job"), buckets=8)) == plain(spark, base)


def test_last_step_equals_the_totals(spark, odd):
    found = rows(run_engagement_growth(spark, odd))
    assert found == plain(spark, odd)
    last = {r[0]: (r[5], r[6]) for r in found}
    assert last == {r.entity: (r.total_upvotes, r.total_comments) for r in reports.engagement_totals(spark, odd).collect()}

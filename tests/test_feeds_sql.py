"""Message-log reports over JSON payloads agree with their SQL statements."""

import os

import pytest

from compare import assert_same
from postwatch.plans import feed_sql as sql
from postwatch.plans import feeds

CASES = [
    (feeds.unpack_envelopes, sql.UNPACK_ENVELOPES),
    (feeds.flatten_tagged, sql.FLATTEN_TAGGED),
    (feeds.cast_engagement, sql.CAST_ENGAGEMENT),
    (feeds.unpack_snapshots, sql.UNPACK_SNAPSHOTS),
    (feeds.snapshot_steps, sql.SNAPSHOT_STEPS),
    (feeds.snapshot_growth, sql.SNAPSHOT_GROWTH),
    (feeds.domain_share, sql.DOMAIN_SHARE),
    (feeds.late_message_audit, sql.LATE_MESSAGE_AUDIT),
    (feeds.mention_counter, sql.MENTION_COUNTER),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_feed_report_matches_sql(spark, data_root, scale, report, statement):
    base = os.path.join(data_root, scale)
    assert_same(report(spark, base), base, statement)

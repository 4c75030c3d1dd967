"""Message-log reports agree with plain-Python statements of their results."""

import collections
import datetime as dt
import os

import pytest

import brute
from compare import normalise, spark_rows
from postwatch.plans import feeds

SCALES = ["sf0.01", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_decode_lines(spark, base):
    want = [(m["partition"], m["offset"], m["text"]) for m in brute.messages(base, {"reddit_producer"})]
    assert spark_rows(feeds.decode_lines(spark, base)) == normalise(want)


def test_parse_posts(spark, base):
    want = [(m["partition"], m["offset"]) + brute.parse_post(m["text"])
            for m in brute.messages(base, {"reddit_hot_posts_producer"})]
    assert spark_rows(feeds.parse_posts(spark, base)) == normalise(want)


def test_unpack_envelopes(spark, base):
    want = []
    for m in brute.messages(base, {"filtered_data_producer"}):
        for i, e in enumerate(brute.json_array(m["text"]) or []):
            want.append((m["partition"], m["offset"], i, e.get("ID"), e.get("line")))
    assert spark_rows(feeds.unpack_envelopes(spark, base)) == normalise(want)


def test_cast_engagement(spark, base):
    def cast(v):
        if v is None:
            return None
        s = v.strip()
        body = s[1:] if s[:1] in "+-" else s
        if not body or not all("0" <= c <= "9" for c in body):
            return None
        n = int(s)
        return n if -2**63 <= n < 2**63 else None
    want = []
    for m in brute.messages(base, {"hot_posts_filtered_data_producer"}):
        for i, e in enumerate(brute.json_array(m["text"]) or []):
            pd_ = e.get("post_data") or {}
            want.append((m["topic"], m["partition"], m["offset"], i, e.get("ID"),
                         cast(pd_.get("upvotes")), cast(pd_.get("comments"))))
    assert spark_rows(feeds.cast_engagement(spark, base)) == normalise(want)


def _snapshots(base, topic):
    out = []
    for m in sorted(brute.messages(base, {topic}), key=lambda m: (m["timestamp"], m["partition"], m["offset"])):
        arr = brute.json_array(m["text"])
        if arr:
            out.append((m, arr))
    return out


def test_snapshot_steps(spark, base):
    snaps = _snapshots(base, "user_engagement_analysis_producer")
    want = [(m["partition"], m["offset"], m["timestamp"], i + 1, 6 * (i + 1)) for i, (m, _) in enumerate(snaps)]
    assert spark_rows(feeds.snapshot_steps(spark, base)) == normalise(want)


def test_domain_share(spark, base):
    snaps = _snapshots(base, "url_analysis_producer")
    totals = collections.Counter()
    if snaps:
        for item in snaps[-1][1]:
            o = __import__("json").loads(item)
            totals[o.get("domain")] += int(o.get("count") or 0)
    assert spark_rows(feeds.domain_share(spark, base)) == normalise(list(totals.items()))


def test_capture_windows_and_corpus(spark, base):
    cap = brute.captured(base)
    want = [(m["partition"], m["offset"], m["window_start"], m["window_start"] + dt.timedelta(seconds=120),
             m["text"]) for m in cap]
    assert spark_rows(feeds.capture_windows(spark, base)) == normalise(want)
    per = collections.defaultdict(list)
    for m in cap:
        per[m["window_start"]].append(m)
    corpus = [(w, len(ms), "".join(x["text"] + "\n" for x in sorted(
        ms, key=lambda x: (x["timestamp"], x["partition"], x["offset"])))) for w, ms in per.items()]
    assert spark_rows(feeds.window_corpus(spark, base)) == normalise(corpus)


def test_keyword_hit_counts(spark, base):
    kws = brute.keywords(base)
    lines = [m["text"].lower() for m in brute.messages(base, {"reddit_producer"}) if m["text"] is not None]
    want = []
    for k in kws:
        hit = [l for l in lines if k.lower() in l]
        only = [l for l in hit if sum(k2.lower() in l for k2 in kws) == 1]
        want.append((k, len(hit), len(only)))
    assert spark_rows(feeds.keyword_hit_counts(spark, base)) == normalise(want)


def test_late_message_audit(spark, base):
    per = collections.defaultdict(list)
    for m in brute.messages(base):
        per[(m["topic"], m["partition"])].append(m)
    want = []
    for (t, p), ms in per.items():
        ms.sort(key=lambda m: m["offset"])
        best, late, lag = None, 0, 0
        for m in ms:
            if best is not None and m["timestamp"] < best:
                late += 1
                lag = max(lag, int((best - m["timestamp"]).total_seconds() // 1))
            best = m["timestamp"] if best is None else max(best, m["timestamp"])
        want.append((t, p, len(ms), late, lag))
    assert spark_rows(feeds.late_message_audit(spark, base)) == normalise(want)


def test_corrupt_message_quarantine(spark, base):
    arrays = {"filtered_data_producer", "hot_posts_filtered_data_producer",
              "user_engagement_analysis_producer", "url_analysis_producer"}
    want = []
    for m in brute.messages(base):
        v = m["value"]
        reason = None
        if v is not None:
            try:
                bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                reason = "invalid_utf8"
        if reason is None and (v is None or len(v) == 0):
            reason = "empty"
        if reason is None and m["topic"] == "reddit_hot_posts_producer" and brute.parse_post(m["text"])[-1]:
            reason = "unparseable"
        if reason is None and m["topic"] in arrays and brute.json_array(m["text"]) is None:
            reason = "not_array"
        if reason:
            want.append((m["topic"], m["partition"], m["offset"], reason))
    assert spark_rows(feeds.corrupt_message_quarantine(spark, base)) == normalise(want)


def test_mention_counter(spark, base):
    names = sorted({e["entity"] for e in brute.entities(base)})
    elems = []
    for m in brute.messages(base, {"filtered_data_producer"}):
        for e in brute.json_array(m["text"]) or []:
            elems.append((e.get("ID"), e.get("line") or ""))
    want = []
    for n in names:
        own = [l for i, l in elems if i == n]
        occ = sum(brute.count(l, n) for l in own)
        wire = len(own) + sum(brute.count(l, n) for _, l in elems)
        want.append((n, len(own), occ, wire))
    assert spark_rows(feeds.mention_counter(spark, base)) == normalise(want)


def test_unpack_snapshots(spark, base):
    import json
    want = []
    for m in brute.messages(base, {"user_engagement_analysis_producer", "url_analysis_producer"}):
        for i, raw in enumerate(brute.json_array(m["text"]) or []):
            try:
                o = json.loads(raw) if isinstance(raw, str) else None
            except ValueError:
                o = None
            if not isinstance(o, dict):
                continue
            dom = m["topic"] == "url_analysis_producer"

            def num(k):
                v = o.get(k)
                return None if v is None else int(v)
            want.append((m["topic"], m["partition"], m["offset"], i, o.get("ID"),
                         o.get("domain") if dom else None, num("count") if dom else None,
                         None if dom else num("sum(upvotes)"), None if dom else num("sum(comments)")))
    assert spark_rows(feeds.unpack_snapshots(spark, base)) == normalise(want)


def test_snapshot_growth(spark, base):
    import json
    want = {}
    for step, (m, arr) in enumerate(_snapshots(base, "user_engagement_analysis_producer"), start=1):
        for raw in arr:
            o = json.loads(raw)
            if o.get("ID") is None:
                continue
            want[(step, o["ID"])] = (step, 6 * step, o["ID"], o.get("sum(upvotes)"), o.get("sum(comments)"))
    assert spark_rows(feeds.snapshot_growth(spark, base)) == normalise(list(want.values()))


def test_extractive_summaries(spark, base):
    import regex
    tok = regex.compile(r"[\p{L}\p{N}_]{2,}")
    per = collections.defaultdict(list)
    for m in brute.captured(base):
        per[m["window_start"]].append(m)
    want = []
    for w, ms in per.items():
        ms.sort(key=lambda x: (x["timestamp"], x["partition"], x["offset"]))
        toks = [tok.findall(x["text"].lower()) for x in ms]
        tf = collections.Counter(t for ts in toks for t in ts)
        scored = [(-(sum(tf[t] for t in ts) / len(ts) if ts else 0.0), i) for i, ts in enumerate(toks)]
        picked = sorted(i for _, i in sorted(scored)[:3])
        want.append((w, len(ms), "\n".join(ms[i]["text"] for i in picked)))
    assert spark_rows(feeds.extractive_summaries(spark, base)) == normalise(want)


def test_jobs_store_their_tables(spark, odd, scratch):
    got = feeds.corrupt_message_quarantine(spark, odd, f"{scratch}/quarantine")
    kept = spark.read.parquet(f"{scratch}/quarantine/table")
    raw = spark.read.parquet(f"{odd}/feed_messages.parquet")
    key = ["topic", "partition", "offset"]
    assert got.count() == kept.count() > 0
    assert kept.join(raw, key).where(~kept.value.eqNullSafe(raw.value)).count() == 0
    for job, name in ((feeds.domain_share, "share"), (feeds.snapshot_growth, "growth")):
        want = job(spark, odd, folder=f"{scratch}/{name}")
        assert spark_rows(spark.read.parquet(f"{scratch}/{name}/table")) == spark_rows(want) != []

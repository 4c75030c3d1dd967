"""Reports on the tracked list against SQL and a plain reading of the texts."""

import os
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from compare import assert_same
from postwatch.plans import tracking, tracking_sql
from postwatch.sources.tables import read_table


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("report,statement", [(tracking.tagged_titles, tracking_sql.TAGGED_TITLES),
                                              (tracking.removal_by_entity, tracking_sql.REMOVAL_BY_ENTITY)])
def test_report_matches_sql(spark, data_root, scale, report, statement):
    base = os.path.join(data_root, scale)
    assert_same(report(spark, base), base, statement)


def test_the_function_tags_any_table(spark, odd):
    tracking.tagged_titles(spark, odd)
    found = spark.sql("SELECT x.id, t.entity FROM VALUES (1, 'PENNY wise'), (2, NULL), (3, 'nobody') x(id, note), LATERAL tag_line(x.note) t")
    assert [tuple(r) for r in found.collect()] == [(1, "Penn")]


def letters(text):
    """(start, end) of each run of letters."""
    marks = "".join("L" if unicodedata.category(c)[0] == "L" else "-" for c in text)
    return [m.span() for m in re.finditer("L+", marks)]


def test_names_against_plain_python(spark, odd):
    terms = [r.term for r in read_table(spark, odd, "tracked_entities").collect()]
    newest = {}
    for r in read_table(spark, odd, "submissions").collect():
        if r.post_id not in newest or r.retrieved_at > newest[r.post_id].retrieved_at:
            newest[r.post_id] = r
    texts = [(r.post_id, re.sub(r"(?i)(?:https?|ftp)://[^ \t\r\n]*", " ", t)) for r in newest.values() for t in (r.title, r.selftext) if t is not None]
    case = defaultdict(Counter)
    for _, text in texts:
        spans = letters(text)
        for (_, before), (a, b) in zip(spans, spans[1:]):
            if not re.search(r"[.?!\n]", text[before:a]):
                kinds = [unicodedata.category(c) for c in text[a:b]]
                case[text[a:b].lower()]["name"] += b - a > 1 and kinds[0] == "Lu" and set(kinds[1:]) == {"Ll"}
                case[text[a:b].lower()]["word"] += set(kinds) == {"Ll"}
    words = {w for w, n in case.items() if n["name"] > n["word"]}
    mentions, posts = Counter(), defaultdict(set)
    for post, text in texts:
        run, end = [], None
        for a, b in [*letters(text), (None, None)]:
            word = text[a:b].lower() if a is not None else None
            if run and (word not in words or text[end:a] != " "):
                mentions[" ".join(run)] += 1
                posts[" ".join(run)].add(post)
                run = []
            if word in words:
                run.append(word)
            end = b
    want = sorted((n, k, len(posts[n]), any(t in n for t in terms)) for n, k in mentions.items())
    assert want and sorted(map(tuple, tracking.name_discovery(spark, odd).collect())) == want

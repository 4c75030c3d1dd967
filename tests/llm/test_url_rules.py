"""Rules on hosts and paths, and verdicts carried over links."""

from pyspark.sql import functions as F

from postwatch.llm.url_rules import judge, resolved


def verdicts(spark, pages, redirects=None):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, verdict string")
    if redirects is not None:
        redirects = spark.createDataFrame(redirects, "source string, target string")
    return {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge(table, redirects).collect()}


def test_longest_rule_decides(spark):
    urls = ["http://a.NET/x?q", "https://www.example.net/en/1#t", "https://example.net/de/", "http://notnet/", "http://example.com/de/1",
            "http://m.example.com/en/", "http://site.org/fr/", "http://xexample.com/de/", None, "no scheme/de/", "http://a.net", "http://b.net?x=/y",
            "http://a.NET/x?q"]
    got = verdicts(spark, [(u, None) for u in urls])
    assert [got[i] for i in range(len(urls))] == [
        ("a.net", "/x", "net/", "block"), ("www.example.net", "/en/1", "example.net/en/", "allow"), ("example.net", "/de/", "net/", "block"),
        ("notnet", "/", None, "allow"), ("example.com", "/de/1", "example.com/de/", "block"), ("m.example.com", "/en/", None, "allow"),
        ("site.org", "/fr/", "org/fr/", "allow"), ("xexample.com", "/de/", None, "allow"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("a.net", "", None, "allow"), ("b.net", "", None, "allow"), ("a.net", "/x", "net/", "block")]


def test_aliases_of_blocked_pages_are_blocked(spark):
    link = lambda to: f'<html><head><link rel="canonical" href="{to}"></head></html>'
    pages = [("http://one.com/a", link("http://bad.net/a")), ("http://two.com/b", f"<META http-equiv='refresh' content='0; url=http://one.com/a'>"),
             ("http://three.com/c", link("/d")), ("http://four.com/", link("http://five.com/?a=1&amp;b=2")), ("http://six.com/", "<p>canonical</p>")]
    redirects = [("http://five.com/?a=1&b=2", "http://worse.net/"), ("http://four.com/", "http://good.org/fr/x"), ("http://six.com/", None)]
    got = verdicts(spark, pages, redirects)
    assert [got[i][3] for i in range(5)] == ["block", "block", "allow", "allow", "allow"]  # the fourth group holds an allowed page
    assert [verdicts(spark, pages, redirects[:1])[i][3] for i in range(5)] == ["block", "block", "allow", "block", "allow"]


def test_links_are_resolved_against_their_page(spark):
    page = "http://a.com/x/y.html?q=1#top"
    want = {"index.html": "http://a.com/x/index.html", "?id=3": "http://a.com/x/y.html?id=3", "../z?u=http://b.com/": "http://a.com/z?u=http://b.com/",
            "./": "http://a.com/x/", "..": "http://a.com/", "../../../z": "http://a.com/z", "/b/./c": "http://a.com/b/c", "//b.com/c": "http://b.com/c",
            "https://b.com/c?d": "https://b.com/c?d", "#part": page, "mailto:me": None, "é.html": "http://a.com/x/é.html"}
    rows = spark.createDataFrame([(link, page) for link in want], "link string, url string")
    assert {r.link: r.full for r in rows.select("link", resolved(F.col("link"), F.col("url")).alias("full")).collect()} == want
    bare = spark.createDataFrame([("index.html", "http://a.com"), ("?id=3", "http://a.com")], "link string, url string")
    assert {r[0] for r in bare.select(resolved(F.col("link"), F.col("url"))).collect()} == {"http://a.com/index.html", "http://a.com/?id=3"}


def test_relative_links_lead_to_blocked_pages(spark):
    refresh = "<meta http-equiv='refresh' content='0; url=index.html'>"
    pages = [("http://one.com/a/old.html", refresh), ("http://two.com/b?x=1", "<link rel='canonical' href='?id=3'>"), ("http://three.com/a/old.html", refresh)]
    redirects = [("http://one.com/a/index.html", "http://bad.net/"), ("http://two.com/b?id=3", "http://bad.net/")]
    got = verdicts(spark, pages, redirects)
    assert [got[i][3] for i in range(3)] == ["block", "block", "allow"]


def test_no_pages(spark):
    assert verdicts(spark, []) == {}

"""Allow or block pages by URL rules, carried over to their aliases.

A page that no rule fits may still be a blocked page under another address:
it redirects there or names it as its canonical address.  Such links join
addresses into groups.  A group that holds a blocked address is blocked,
unless it also holds one that a rule expressly allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postwatch.llm.storage import components, kept, table

# (verdict, host, start of the path); a host covers its subdomains.
RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)

_LINK = r"(?is)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>"
_REFRESH = r"(?is)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>"


def _ascii_lower(c: Column) -> Column:
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def ruling(host: Column, path: Column, rules=RULES) -> Column:
    """The longest fitting rule as struct<rule, verdict>, or null.

    Longest is by characters of host and path together; of two that are
    equal, the one that allows goes first.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), r[0]))
    fits = [F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
                   F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
            for verdict, name, start in ordered]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def address(url: Column) -> Column:
    """Host and path with query, without scheme and fragment: one page's name."""
    rest = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^#]*)", 1)
    return F.when(url.contains("://"), F.concat(host_of(url), F.when(rest == "", "/").otherwise(rest)))


def _without_dots(path: Column) -> Column:
    """``path`` with its ``.`` and ``..`` steps taken."""
    steps = F.split(F.regexp_replace(path, r"/(\.\.?)\z", "/$1/"), "/")
    taken = F.aggregate(F.slice(steps, 2, F.size(steps)), F.array().cast("array<string>"), lambda done, step: F.when(
        step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0)))).when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return F.when(path.contains("/."), F.concat(F.lit("/"), F.array_join(taken, "/"))).otherwise(path)


def resolved(link: Column, url: Column) -> Column:
    """The full URL that ``link`` names on the page at ``url``."""
    site = r"(?s)\A(.*?://[^/?#]*)"
    scheme, host, path = F.regexp_extract(url, r"\A([^:/?#]*:)//", 1), F.regexp_extract(url, site, 1), path_of(url)
    path = F.when(path == "", "/").otherwise(path)
    full = (F.when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*:"), link).when(link.startswith("//"), F.concat(scheme, link))
            .when(link.startswith("/"), F.concat(host, link)).when(link.startswith("#"), url)
            .when(link.startswith("?"), F.concat(host, path, link))
            .otherwise(F.concat(host, F.regexp_extract(path, r"(?s)\A(.*/)", 1), link)))
    return F.when(full.contains("://"), F.concat(
        F.regexp_extract(full, site, 1), _without_dots(path_of(full)), F.regexp_extract(full, r"(?s)\A[^?#]*(.*)", 1)))


def page_links(pages: DataFrame) -> DataFrame:
    """(a, b) addresses that pages connect by a canonical link or a refresh."""
    def target(tag: str, value: str) -> Column:
        found = F.trim(F.regexp_extract(F.regexp_extract("html", tag, 0), value, 1))
        return F.when(found != "", F.replace(found, F.lit("&amp;"), F.lit("&")))

    linked = F.array(target(_LINK, r"(?is)\bhref\s*=\s*[\"']?([^\"'\s>]+)"),
                     target(_REFRESH, r"(?is)\burl\s*=\s*[\"']?([^\"'\s>]+)"))
    return (pages.select("url", F.explode(linked).alias("link")).where("link is not null")
            .select(address(F.col("url")).alias("a"), address(resolved(F.col("link"), F.col("url"))).alias("b")).where("a <> b"))


def judge(pages: DataFrame, redirects: DataFrame | None = None, rules=RULES) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every page.

    ``redirects`` may add known redirects as (source, target) URLs to the
    links found in the pages.  A page's own rule decides first; without one,
    its group of aliases does; pages in no blocked group are allowed.  A
    null URL, or one without ``://``, has an empty host and path, fits no
    rule and has no aliases.  Repeated pages are judged each.
    """
    url = F.col("url")
    judged = (pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), address(url).alias("address"))
              .withColumn("own", ruling(F.col("host"), F.col("path"), rules)))
    links = page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select(address(F.col("source")), address(F.col("target"))).where("source <> target"))
    groups = components(links)
    full = F.concat(F.lit("http://"), "node")
    decided = (groups.withColumn("own", ruling(host_of(full), path_of(full), rules)).groupBy("component")
               .agg(F.max(F.col("own.verdict") == "allow").alias("allowed"), F.max(F.col("own.verdict") == "block").alias("blocked")))
    carried = kept(groups.join(decided.where("blocked and not coalesce(allowed, false)"), "component")
                   .select(F.col("node").alias("address"), F.lit("block").alias("carried")))
    return (judged.join(carried, "address", "left")
            .select("page_id", "host", "path", "own.rule",
                    F.coalesce("own.verdict", "carried", F.lit("allow")).alias("verdict")))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL."""
    return judge(table(spark, folder, "pages"))

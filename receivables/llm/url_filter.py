"""URL rules whose decisions reach every alias of a page.

Redirects and canonical links connect URLs that lead to the same page. A blocked URL
blocks its aliases that no rule names, unless one of them is allowed by a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from receivables.llm.components import connected_components
from receivables.llm.storage import stored

ALLOW, BLOCK = "allow", "block"
_CANONICAL = r"""(?is)<link\s(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*?\bhref\s*=\s*["']?([^"'\s>]+)"""
_REFRESH = r"""(?is)<meta\s(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*?\burl\s*=\s*["']?([^"'\s>]+)"""


def host_of(url: Column) -> Column:
    """The part between the first :// and the next /, ? or #, with A-Z in lower case; empty without ://."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")),
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """The part between the host and the next ? or #; empty without ://."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def resolved(link: Column, page: Column) -> Column:
    """The URL that a link in a page leads to, relative ones resolved; null for links of
    other kinds, such as mailto:."""
    site = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*((?:[^?#]*/)?)", 1)
    path = F.when(link.startswith("/"), link).when(link.startswith("?"), F.concat(path_of(page), link)).otherwise(
        F.concat(F.when(folder == "", "/").otherwise(folder), link))
    own, rest = F.regexp_extract(path, r"(?s)^[^?#]*", 0), F.regexp_extract(path, r"(?s)[?#].*$", 0)
    step = lambda done, x: (F.when(x == ".", done).when(x == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
                            .otherwise(F.concat(done, F.array(x))))
    parts = F.aggregate(F.split(own, "/"), F.array().cast("array<string>"), step)
    ends = F.when(own.rlike(r"/\.\.?$"), "/").otherwise("")
    return (F.when(link.rlike("(?i)^[a-z][a-z0-9+.-]*://"), link)
            .when(link.startswith("//"), F.concat(F.regexp_extract(site, "^[^:]*:", 0), link))
            .when(~link.rlike("(?i)^[a-z][a-z0-9+.-]*:"), F.concat(site, F.array_join(parts, "/"), ends, rest)))


def page_links(pages: DataFrame) -> DataFrame:
    """Edges (source, target) from pages (url, html) to all canonical URLs they name and those they refresh to."""
    page = F.col("url")
    found = F.concat(*(F.regexp_extract_all("html", F.lit(p), 1) for p in (_CANONICAL, _REFRESH)))
    targets = F.transform(found, lambda x: resolved(F.replace(x, F.lit("&amp;"), F.lit("&")), page))
    marked = F.lower("html").contains("canonical") | F.lower("html").contains("http-equiv")
    return pages.where(marked & page.contains("://")).select(page.alias("source"), F.explode(targets).alias("target"))


def _address(url: Column) -> Column:
    """What aliases are joined on: the URL without scheme and fragment."""
    return F.concat(host_of(url), F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^#]*)", 1))


def _rule(url: Column, rules: list[tuple[str, str, str]]) -> Column:
    host, path = host_of(url), path_of(url)
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p), F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], redirects: DataFrame | None = None) -> DataFrame:
    """One row per page: page_id, url, host, path, rule and verdict.

    rules are (allow or block, host, path). A rule fits its host and all subdomains
    for paths that start with its own; the longest one wins. Pages without a rule
    take the verdict of their aliases: block if a rule blocks one and none is allowed
    by a rule, else allow. Aliases come from links in the pages' html, relative
    ones included, and from `redirects` (source, target). A null url or one without :// has an empty host and
    path, fits no rule and has no alias. Repeated rows are judged alike.
    """
    page = pages.select("page_id", F.col("url").cast("string").alias("url"), F.col("html").cast("string").alias("html"))
    links = page_links(page)
    if redirects is not None:
        links = links.unionByName(redirects.select("source", "target"))
    links = stored(links.where(F.col("source").contains("://") & F.col("target").contains("://")), "links")
    groups = connected_components(links.select(_address(F.col("source")).alias("a"), _address(F.col("target")).alias("b")))
    groups = groups.unionByName(groups.select(F.col("component").alias("node"), "component").distinct())
    ends = links.select(F.explode(F.array("source", "target")).alias("url")).select(
        _address(F.col("url")).alias("node"), _rule(F.col("url"), rules).verdict.alias("ruled")).where("ruled IS NOT NULL").distinct()
    passed = ends.join(groups, "node").groupBy("component").agg(F.min("ruled").alias("alias_verdict"))  # allow comes before block
    aliases = stored(groups.join(passed, "component").select("node", "alias_verdict"), "aliases")
    own = page.select("page_id", "url", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"),
                      _rule(F.col("url"), rules).alias("own"), _address(F.col("url")).alias("node"))
    return own.join(aliases, "node", "left").select(
        "page_id", "url", "host", "path", F.col("own.rule").alias("rule"), F.coalesce("own.verdict", "alias_verdict", F.lit(ALLOW)).alias("verdict"))

"""Block and allow decisions for URLs, carried over to their aliases.

A page's address is an alias of its canonical link, of where it redirects to,
and of every address that differs just in scheme, www or mobile host, tracking
parameters or fragment.  Connected components over these edges gather the
aliases of a page.  A page without a rule of its own takes the decision of its
aliases: an explicit allow first, then a block.  All steps are DataFrame
operations.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.components import connected_components

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
CANONICAL = (r"""(?is)<link\b(?=[^>]*\brel\s*=\s*["']?canonical\b)[^>]*\bhref\s*=\s*["']?([^"'\s>]+)""")
REFRESH = (r"""(?is)<meta\b(?=[^>]*\bhttp-equiv\s*=\s*["']?refresh\b)[^>]*\burl\s*=\s*["']?([^"'\s>]+)""")


class Rule(NamedTuple):
    """A decision for a host, its subdomains and all paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """Host after the first ``://``, A-Z lower-cased; empty without one."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), CAPITALS, SMALL)


def path_of(url: Column) -> Column:
    """Path between the host and ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def normal_form(url: Column) -> Column:
    """One spelling for addresses that lead to the same page; null if there is no host."""
    host = F.regexp_replace(host_of(url), r"^(?:www|m)\.", "")
    path = F.regexp_replace(path_of(url), r"(?:/index)?(?:\.html?)?/*$", "")
    query = F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1)
    kept = F.array_sort(F.filter(F.split(query, "&"), lambda x: (x != "") & ~x.rlike(r"^(?:utm_\w+|ref|fbclid|gclid)(?:=|$)")))
    return F.when(host != "", F.concat(host, path, F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(kept, "&"))).otherwise("")))


def _without_dots(path: Column) -> Column:
    """A path from the root with its ``.`` and ``..`` steps taken."""
    def step(taken: Column, name: Column) -> Column:
        return F.when(name == ".", taken).when(name == "..", F.slice(taken, F.lit(1), F.greatest(F.size(taken) - 1, F.lit(1)))).otherwise(
            F.concat(taken, F.array(name)))

    names = F.slice(F.split(path, "/"), F.lit(2), F.greatest(F.size(F.split(path, "/")) - 1, F.lit(0)))
    return F.when(path.contains("/."), F.array_join(F.aggregate(names, F.array(F.lit("")), step), "/")).otherwise(path)


def resolve(link: Column, page: Column) -> Column:
    """Address that a link in the HTML of ``page`` leads to; null for schemes without a host, such as mailto."""
    link = F.regexp_replace(link, r"(?i)&(?:amp|#0*38|#x0*26);", "&")
    site, path = F.concat(F.lit("http://"), host_of(page)), path_of(page)
    folder = F.concat(F.regexp_extract(path, r"(?s)^(.*)/", 1), F.lit("/"))
    own, rest = F.regexp_extract(link, r"(?s)^[^?#]*", 0), F.regexp_extract(link, r"(?s)[?#].*$", 0)
    return (
        F.when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(F.lit("http:"), link))
        .when(link.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), F.lit(None))
        .when(link.startswith("#"), page)
        .when(link.startswith("?"), F.concat(site, path, link))
        .otherwise(F.concat(site, _without_dots(F.when(link.startswith("/"), own).otherwise(F.concat(folder, own))), rest))
    )


def alias_edges(pages: DataFrame) -> DataFrame:
    """(a, b) pairs of normal forms from each page (url, html) to its canonical link and redirect target."""
    target = lambda word, pattern: F.when(F.contains(F.lower("html"), F.lit(word)), F.regexp_extract("html", pattern, 1))
    links = pages.select("url", F.explode(F.array(target("canonical", CANONICAL), target("refresh", REFRESH))).alias("to"))
    return links.where("to != ''").select(
        normal_form(F.col("url")).alias("a"), normal_form(resolve(F.col("to"), F.col("url"))).alias("b")).where("a != b")


def judge(pages: DataFrame, rules: Sequence[Rule], edges: DataFrame | None = None) -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of ``pages`` (page_id, url, html).

    The longest fitting rule decides.  Without one, the aliases' rules do, and
    a page with no ruled alias is allowed, as is one whose url is null or has
    no host.  ``edges`` (a, b) of further redirects, as URLs, may be given.
    """
    host, path = F.col("host"), F.col("path")
    ordered = sorted(rules, key=lambda r: -len(r.host + r.path))
    fits = [((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path) for r in ordered]
    rule = F.coalesce(F.lit(None).cast("string"), *[F.when(fit, F.lit(r.host + r.path)) for fit, r in zip(fits, ordered)])
    own = F.coalesce(F.lit(None).cast("string"), *[F.when(fit, F.lit(r.verdict)) for fit, r in zip(fits, ordered)])
    judged = (
        pages.select("page_id", F.col("url"), host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
        .select("page_id", "host", "path", rule.alias("rule"), own.alias("own"), normal_form(F.col("url")).alias("alias"))
    )
    links = alias_edges(pages)
    if edges is not None:
        links = links.unionByName(edges.select(normal_form(F.col("a")).alias("a"), normal_form(F.col("b")).alias("b")))
    components = connected_components(links).withColumnRenamed("node", "alias")

    grouped = judged.join(components, "alias", "left").withColumn("component", F.coalesce("component", "alias"))
    decided = grouped.where("own is not null and component is not null").groupBy("component").agg(
        F.when(F.max((F.col("own") == "allow").cast("int")) == 1, "allow").otherwise("block").alias("inherited"))
    return grouped.join(decided, "component", "left").select(
        "page_id", "host", "path", "rule", F.coalesce("own", "inherited", F.lit("allow")).alias("verdict"))

"""Allow and block decisions for URLs that follow redirects.

Explicit rules decide the URLs they fit.  Redirects and canonical links say that several URLs are
one page, so a decision on one of them holds for its aliases: connected components over these
links carry it on, and an explicit allow in a component outweighs a block.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, functions as F

from tickwright.operators.graph import component_labels
from tickwright.operators.sequence import materialize

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_TAG_VALUE = r"""\s*=\s*["']?([^"'\s>]+)"""


class Rule(NamedTuple):
    """A verdict on a host with its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def page_address(url: Column) -> Column:
    """The address that a URL's usual aliases share: no scheme, fragment, closing slash or leading
    ``www.`` or ``m.``; null for text that is no URL.  The query stays, since it often names the page."""
    host = F.regexp_replace(url_host(url), r"^(www|m)\.", "")
    path = F.regexp_replace(url_path(url), r"(/index\.html?|/+)$", "")
    query = F.regexp_extract(url, r"(?s)^.*?://[^?#]*(\?[^#]+)", 1)
    return F.when(url_host(url) != "", F.concat(host, path, query))


def resolved_url(target: Column, page: Column) -> Column:
    """A link's target as a full URL, seen from the page's own; null for other schemes and no target."""
    origin = F.regexp_extract(page, r"(?s)^.*?://[^/?#]*", 0)
    folder = F.regexp_extract(url_path(page), r"(?s)^.*/", 0)
    path, rest = F.regexp_extract(target, r"(?s)^[^?#]*", 0), F.regexp_extract(target, r"(?s)[?#].*$", 0)
    full = (F.when(path == "", url_path(page)).when(path.startswith("/"), path)
            .otherwise(F.concat(F.when(folder == "", "/").otherwise(folder), path)))
    steps = F.aggregate(
        F.split(full, "/"), F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done).otherwise(F.concat(done, F.array(step))))
    return (F.when(target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*://"), target)
            .when((target == "") | (origin == "") | target.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*:"), None)
            .when(target.startswith("//"), F.concat(F.regexp_extract(page, r"(?s)^.*?:(?=//)", 0), target))
            .otherwise(F.concat(origin, F.array_join(steps, "/"), rest)))


def declared_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``src`` and ``dst`` URLs of the canonical links and refresh redirects in the pages' heads."""
    canonical = F.regexp_extract(
        F.regexp_extract(html, r"(?i)<link\b[^>]*\brel\s*=\s*[\"']?canonical\b[^>]*>", 0),
        r"(?i)\bhref" + _TAG_VALUE, 1)
    refresh = F.regexp_extract(
        F.regexp_extract(html, r"(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*[\"']?refresh\b[^>]*>", 0),
        r"(?i)\burl" + _TAG_VALUE, 1)
    found = (pages.select(F.col(url).alias("src"), F.explode(F.array(canonical, refresh)).alias("target"))
             .where(F.col("src").isNotNull() & (F.col("target") != "")))
    return (found.select("src", resolved_url(F.col("target"), F.col("src")).alias("dst"))
            .where(F.col("dst").isNotNull()))


def _best_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """The longest rule that fits, as a struct of its length, text and verdict; null without one."""
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.host + r.path)).alias("length"),
                            F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in rules]
    return F.array_max(F.array(*fits))


def filter_urls(pages: DataFrame, links: DataFrame, rules: Sequence[Rule], url: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``links`` has the ``src`` and ``dst`` URLs of redirects and canonical links; their ends need not be
    pages of the table.  A page that no rule fits is allowed if a rule allows one of its aliases,
    else blocked if a rule blocks one, else allowed.  Null URLs and text without ``://`` have no host and no alias and are allowed.
    ``rules`` are part of the query plan, so keep them to a few thousand.
    """
    judged = (pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url)),
                                 "_address": page_address(F.col(url))})
              .withColumn("_best", _best_rule(F.col("host"), F.col("path"), rules)))
    edges = links.select(page_address(F.col("src")).alias("src"), page_address(F.col("dst")).alias("dst"))
    groups = component_labels(edges)
    ends = links.select(F.explode(F.array("src", "dst")).alias("end"))
    linked_urls = ends.select(page_address(F.col("end")).alias("_address"),
                              _best_rule(url_host(F.col("end")), url_path(F.col("end")), rules).alias("_best"))
    votes = (judged.select("_address", "_best").unionByName(linked_urls)
             .where(F.col("_best").isNotNull()).groupBy("_address")
             .agg(F.min(F.col("_best.verdict")).alias("_vote")))  # allow comes before block
    placed = (votes.join(groups, votes["_address"] == groups["node"], "left")
              .select("_address", "_vote", "component"))
    by_group = (placed.where(F.col("component").isNotNull()).groupBy("component")
                .agg(F.min("_vote").alias("_vote")))
    linked = groups.join(by_group, "component").select(F.col("node").alias("_address"), "_vote")
    decided = materialize(placed.where(F.col("component").isNull()).select("_address", "_vote")
                          .unionByName(linked).withColumnRenamed("_address", "_of"))
    return (judged.join(decided, F.col("_address") == F.col("_of"), "left")
            .withColumns({"rule": F.col("_best.rule"),
                          "verdict": F.coalesce("_best.verdict", "_vote", F.lit("allow"))})
            .select(*[c for c in pages.columns if c not in ("host", "path", "rule", "verdict")],
                    "host", "path", "rule", "verdict"))

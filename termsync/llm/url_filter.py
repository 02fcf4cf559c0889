"""Block or allow web pages by url rules, and carry block decisions over to aliases.

A page is often reachable under several addresses that redirect to one another: with or
without ``https`` or ``www``, with a tracking parameter, with a slash at the end, or by a
canonical link in its markup.  Pages joined by such links, directly or through others, are
one page to a reader, so a page that no rule names is blocked if one of its aliases is.  An
explicit allow comes first: it always decides for the pages it names, and where any alias
is explicitly allowed, pages without a rule stay allowed.

All steps are DataFrame operations on the JVM.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from termsync.operators.components import connected_components
from termsync.sources.workspace import materialize


class Rule(NamedTuple):
    """A verdict for the pages of ``host`` and its subdomains whose path starts with ``path``."""

    host: str
    path: str
    allow: bool


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of an absolute url; both empty for other values."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    path = F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def address(url: Column) -> Column:
    """The address that usual redirects lead to: no scheme, ``www.`` or ``m.``, fragment,
    tracking parameters, final slash or ``.html``; NULL if ``url`` is not absolute."""
    host, path = url_parts(url)
    query = F.regexp_extract(url, r"(?s)\A[^?#]*\?([^#]*)", 1)
    kept = F.filter(F.split(query, "&"), lambda p: ~p.rlike(r"\A(utm_[a-z]+|ref|fbclid|gclid)(=|\z)") & (p != ""))
    return F.when(
        host != "",
        F.concat(
            F.regexp_replace(host, r"\A(www|m)\.", ""),
            F.regexp_replace(path, r"(/|/index\.html?|\.html?)\z", ""),
            F.when(F.size(kept) > 0, F.concat(F.lit("?"), F.array_join(F.array_sort(kept), "&"))).otherwise(F.lit("")),
        ),
    )


def _absolute(target: Column, page_url: Column) -> Column:
    """``target`` as seen from the page; NULL if it is no web address or only a fragment."""
    host, path = url_parts(page_url)
    target_path = F.regexp_extract(target, r"(?s)\A([^?#]*)", 1)
    rest = F.substring(target, F.length(target_path) + 1, F.length(target))
    folder = F.concat(F.lit("/"), F.regexp_extract(path, r"(?s)\A/(.*/)", 1))
    full = F.when(target_path == "", path).when(target_path.startswith("/"), target_path).otherwise(F.concat(folder, target_path))
    steps = F.aggregate(
        F.split(full, "/"),
        F.array().cast("array<string>"),
        lambda done, step: F.when(step == "..", F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(1))))
        .when(step == ".", done)
        .otherwise(F.concat(done, F.array(step))),
    )
    return (
        F.when(target.rlike(r"(?i)\Ahttps?://"), target)
        .when(target.startswith("//"), F.concat(F.lit("http:"), target))
        .when((target == "") | target.startswith("#") | target.rlike(r"(?i)\A[a-z][a-z0-9+.-]*:"), F.lit(None).cast("string"))
        .otherwise(F.concat(F.lit("http://"), host, F.array_join(steps, "/"), rest))
    )


def _linked_addresses(html: Column, page_url: Column) -> Column:
    """Addresses that the markup names as canonical or refreshes to."""
    tags = F.regexp_extract_all(html, F.lit(r"(?i)(<(?:link|meta)\b[^>]*>)"), F.lit(1))
    redirects = F.filter(tags, lambda tag: tag.rlike(r"(?i)rel\s*=\s*[\"']?canonical\b|http-equiv\s*=\s*[\"']?refresh\b"))

    def target(tag: Column) -> Column:
        named = F.regexp_extract(tag, r"(?i)[\s;\"'](?:href|url)\s*=\s*[\"']?\s*([^\"'\s>]+)", 1)
        return F.when(named != "", named).otherwise(F.regexp_extract(tag, r"(?i)((?:https?:)//[^\"'\s>]+)", 1))

    targets = F.transform(redirects, lambda tag: address(_absolute(target(tag), page_url)))
    return F.filter(targets, lambda target: target.isNotNull())


def _fitting_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """Number of the longest rule that fits, or NULL."""
    order = sorted(range(len(rules)), key=lambda i: -len(rules[i].host + rules[i].path))
    fits = [
        F.when(
            ((host == rules[i].host) | host.endswith("." + rules[i].host)) & path.startswith(rules[i].path), F.lit(i)
        )
        for i in order
    ]
    return F.coalesce(*fits, F.lit(None).cast("int"))


def filter_urls(pages: DataFrame, rules: list[Rule], url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Judge every page.  Returns for each row of ``pages``: ``page`` (a struct of all its
    columns), ``host``, ``path``, ``rule`` (``host`` and ``path`` of the longest rule that
    fits, else NULL) and ``verdict`` (``allow`` or ``block``).

    A NULL or relative url has an empty host and path, fits no rule, has no aliases and is
    allowed.  NULL markup has no links.  Repeated pages get the same verdict.
    """
    packed = pages.select(F.struct("*").alias("page"))
    url = F.col(f"page.`{url_col}`")
    host, path = url_parts(url)
    own = address(url)
    judged = packed.select("page", host.alias("host"), path.alias("path"), F.xxhash64(own).alias("node"), own.isNull().alias("relative"))
    judged = judged.select("page", "host", "path", F.when(~F.col("relative"), F.col("node")).alias("node"), _fitting_rule(rules, F.col("host"), F.col("path")).alias("number"))
    names = F.array(*[F.lit(rule.host + rule.path) for rule in rules]).cast("array<string>")
    allows = F.array(*[F.lit(rule.allow) for rule in rules]).cast("array<boolean>")
    judged = judged.withColumn("allowed", F.get(allows, F.col("number")))

    links = packed.select(F.xxhash64(own).alias("a"), F.explode(_linked_addresses(F.col(f"page.`{html_col}`"), url)).alias("to")).where(own.isNotNull())
    components = materialize(connected_components(links.select("a", F.xxhash64("to").alias("b")), "a", "b"), "page_aliases")
    explicit = judged.where(F.col("node").isNotNull() & F.col("allowed").isNotNull()).groupBy("node").agg(F.max("allowed").alias("any_allowed"))
    # an address with no link to another one is a group of its own
    explicit = materialize(explicit, "judged_addresses")
    group = F.coalesce("component", "node")
    decided = (
        explicit.join(components, "node", "left").groupBy(group.alias("component")).agg(F.max("any_allowed").alias("any_allowed"))
    )
    blocked = materialize(decided.where(~F.col("any_allowed")).select("component"), "blocked_groups")
    members = components.join(blocked, "component", "left_semi").select("node").union(blocked.select("component")).distinct()
    members = materialize(members.withColumn("alias_blocked", F.lit(True)), "blocked_addresses")
    allowed = F.coalesce("allowed", ~F.coalesce("alias_blocked", F.lit(False)))
    return judged.join(members, "node", "left").select(
        "page",
        "host",
        "path",
        F.get(names, F.col("number")).alias("rule"),
        F.when(allowed, F.lit("allow")).otherwise(F.lit("block")).alias("verdict"),
    )

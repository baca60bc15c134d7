"""Judging web addresses by rules, through redirects and canonical links.

A rule names a host and a path and holds for all subdomains and all longer paths. The same
page is often reachable under addresses that no rule names: a mirror, an old domain, a
shortened link. Such aliases are found as connected components of redirects and of the links
by which pages name their canonical address. A decision about one address of a component
holds for all the others, and an explicit permission there goes before a block.

Everything here is made of DataFrame functions. Addresses are compared as text, not as
hashes, and no component is gathered in one row, so an alias may have any number of others.
"""

from __future__ import annotations

import dataclasses
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordpairs.llm.components import components
from wordpairs.llm.stored import stored
from wordpairs.operators.joins import skew_safe_lookup


@dataclasses.dataclass(frozen=True)
class Rule:
    """Allows or blocks a host with its subdomains, from a path on: ``example.net/en/``."""

    place: str
    allow: bool

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.place.partition("/")
        return ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + rest)


RULES = (
    Rule("net/", allow=False),
    Rule("example.net/en/", allow=True),
    Rule("example.com/de/", allow=False),
    Rule("org/fr/", allow=True),
)


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, A-Z in lower case; '' without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def path_of(url: Column) -> Column:
    """From the end of the host up to the query or fragment; '' without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def rule_for(host: Column, path: Column, rules: Sequence[Rule] = RULES) -> Column:
    """The longest rule that fits, as text, or null; of equally long ones, one that allows."""
    ordered = sorted(rules, key=lambda r: (-len(r.place), not r.allow, r.place))
    return F.coalesce(F.lit(None).cast("string"), *[F.when(r.fits(host, path), F.lit(r.place)) for r in ordered])


def plain_address(url: Column) -> Column:
    """An address without what makes no other page of it; null without a host.

    Left out are the scheme, ``www.``, slashes at the end of the path, ``utm_`` parameters
    and the fragment.
    """
    query = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A[^?#]*(\?[^#]*)", 1)
    kept = F.regexp_replace(F.regexp_replace(query, r"(?<=[?&])utm_[^&]*(&|\z)", ""), r"[?&]+\z", "")
    address = F.concat(F.regexp_replace(host_of(url), r"\Awww\.", ""), F.rtrim(path_of(url), F.lit("/")), kept)
    return F.when(host_of(url) != "", address)


def _absolute(link: Column, url: Column) -> Column:
    """``link`` as it is meant on the page at ``url``; null for an empty one."""
    scheme = F.regexp_extract(url, r"(?s)\A(.*?)://", 1)
    site = F.concat(scheme, F.lit("://"), host_of(url))
    folder = F.regexp_replace(path_of(url), r"[^/]*\z", "")
    return (
        F.when(link == "", None)
        .when(link.rlike(r"\A[A-Za-z][A-Za-z0-9+.-]*://"), link)
        .when(link.startswith("//"), F.concat(scheme, F.lit(":"), link))
        .when(link.startswith("/"), F.concat(site, link))
        .when(link.rlike(r"\A[?#]"), F.concat(site, path_of(url), link))
        .otherwise(F.concat(site, F.when(folder == "", "/").otherwise(folder), link))
    )


def _attribute(tag: Column, name: str) -> Column:
    value = F.regexp_extract(tag, rf"""(?i)\b{name}\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", 1)
    return F.trim(F.replace(F.btrim(value, F.lit("\"'")), F.lit("&amp;"), F.lit("&")))


def page_links(url: Column, html: Column) -> Column:
    """Array of the addresses that a page says it moved to or is a copy of."""
    canonical = F.regexp_extract(html, r"""(?i)<link\b[^>]*\brel\s*=\s*["']?canonical\b[^>]*>""", 0)
    refresh = F.regexp_extract(html, r"""(?i)<meta\b[^>]*\bhttp-equiv\s*=\s*["']?refresh\b[^>]*>""", 0)
    links = F.array(_absolute(_attribute(canonical, "href"), url), _absolute(_attribute(refresh, "url"), url))
    return F.filter(links, lambda link: link.isNotNull())


def _allowed(rule: Column, rules: Sequence[Rule]) -> Column:
    """Whether a rule allows; null without a rule."""
    return F.when(rule.isNotNull(), rule.isin([r.place for r in rules if r.allow]))


def judge(
    pages: DataFrame,
    id_column: str,
    url_column: str,
    html_column: str | None = None,
    redirects: DataFrame | None = None,
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """(id, host, path, rule, verdict) of every page: ``allow`` or ``block``.

    ``redirects`` holds observed redirects in the columns from_url and to_url; pages add
    those that their own HTML names. A page gets the verdict of its longest rule. Without one
    it takes over that of its aliases: ``allow`` if any of them is allowed by a rule, else
    ``block`` if any is blocked. All others are allowed, among them null addresses and those
    without ``://``, which have no aliases. Repeated rows each get their verdict; null HTML
    names no links; an empty table gives no rows.
    """
    url = F.col(url_column)
    parts = []
    if html_column:
        moved = pages.select(url.alias("a"), F.explode(page_links(url, F.col(html_column))).alias("b"))
        parts.append(moved)
    if redirects is not None:
        parts.append(redirects.select(F.col("from_url").alias("a"), F.col("to_url").alias("b")))

    judged = pages.select(F.col(id_column).alias("id"), host_of(url).alias("host"), path_of(url).alias("path"), plain_address(url).alias("address"))
    judged = judged.withColumn("rule", rule_for(F.col("host"), F.col("path"), rules))
    decided = judged.select("address", _allowed(F.col("rule"), rules).alias("allowed"))
    classes = None
    if parts:
        links = parts[0] if len(parts) == 1 else parts[0].union(parts[1])
        links = stored(links.where(plain_address(F.col("a")).isNotNull() & plain_address(F.col("b")).isNotNull()).distinct(), "address-links")
        # The ends of a link count even where the table holds no page for them.
        ends = links.select(F.explode(F.array("a", "b")).alias("u"))
        decided = decided.union(
            ends.select(plain_address(F.col("u")), _allowed(rule_for(host_of(F.col("u")), path_of(F.col("u")), rules), rules))
        )
        classes = components(links.select(plain_address(F.col("a")).alias("a"), plain_address(F.col("b")).alias("b")))
    # True goes before false, so max() lets a permission win.
    decided = decided.where("address is not null and allowed is not null").groupBy("address").agg(F.max("allowed").alias("allowed"))
    if classes is not None:
        members = classes.select(F.col("id").alias("address"), "component")
        by_class = (
            decided.join(members, "address").groupBy("component").agg(F.max("allowed").alias("for_all"))
        )
        inherited = skew_safe_lookup(
            members, by_class.withColumnRenamed("component", "_component"), ["component"], ["_component"], ["address"]
        ).select("address", F.col("for_all").alias("allowed"))
        decided = decided.join(members, "address", "left_anti").select("address", "allowed").union(inherited)
    found = skew_safe_lookup(
        judged, decided.select(F.col("address").alias("_address"), F.col("allowed").alias("aliases")),
        ["address"], ["_address"], ["id"], how="left",
    )
    allowed = F.coalesce(_allowed(F.col("rule"), rules), F.col("aliases"), F.lit(True))
    return found.select(
        F.col("id").alias(id_column), "host", "path", "rule", F.when(allowed, "allow").otherwise("block").alias("verdict")
    )

"""Verdicts on web addresses against a plain version, with aliases of every kind."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from wordpairs.llm import addresses

SCHEMA = "page_id long, url string, html string, host string, address string"


def verdicts(spark, pages, redirects=None) -> dict:
    # Other columns carry names that the operator uses itself.
    table = spark.createDataFrame([(i, url, html, "h", "a") for i, (url, html) in enumerate(pages)], SCHEMA)
    moved = spark.createDataFrame(redirects, "from_url string, to_url string") if redirects else None
    rows = addresses.judge(table, "page_id", "url", "html", moved).collect()
    assert len(rows) == len(pages)
    return {r.page_id: r for r in rows}


def plain_rule(url):
    host, path = "", ""
    if "://" in (url or ""):
        rest = url.split("://", 1)[1]
        host = re.split("[/?#]", rest)[0]
        path = re.split("[?#]", rest[len(host) :])[0]
        host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [
        r for r in addresses.RULES
        if f".{host}".endswith("." + r.place.split("/")[0]) and path.startswith("/" + r.place.split("/", 1)[1])
    ]
    return host, path, max(fits, key=lambda r: len(r.place)) if fits else None


def test_rules_match_plain_version(spark):
    urls = [
        "https://a.example.net/en/5", "https://a.example.net/EN/5", "http://NET/x", "https://net", "https://x.net?q=/en/",
        "https://example.com/de/", "https://m.example.com/de", "https://notexample.com/de/1", "http://b.org/fr/1#top",
        "http://b.org/es/1", "ftp://u.example.net/en/?a=http://b.com/de/", "no scheme.net/en/", "", None, "://net/z", "http://",
        "http://İ.NET/\n/x", "x\n://planet/", "https://a.example.com/de/1?utm_source=feed",
    ]
    found = verdicts(spark, [(url, None) for url in urls + urls])
    for i, url in enumerate(urls + urls):
        host, path, rule = plain_rule(url)
        assert (found[i].host, found[i].path, found[i].rule) == (host, path, rule and rule.place), url
        assert found[i].verdict == ("block" if rule and not rule.allow else "allow"), url


def test_aliases_take_over_decisions(spark):
    def canonical(link):
        return f'<html><head><link href="{link}" rel="canonical"></head></html>'

    pages = [
        ("https://mirror.org/es/1", canonical("https://old.net/es/1")),  # blocked by the address it names
        ("https://short.io/x", None),  # blocked over the redirects below
        ("https://www.short.io/x/?utm_source=a#top", None),  # the same page as the one before
        ("https://short.io/x?id=1", None),  # another page
        ("https://free.io/a", "<META content='0; URL=https://bad.net/q' http-equiv=refresh>"),  # blocked and allowed
        ("https://free.io/b", canonical("/a")),
        ("https://bad.net/q", None),  # its own rule stays
        ("https://shop.com/de/1", canonical("../x")),
        ("https://alone.com/", canonical("")),
    ]
    redirects = [
        ("https://short.io/x", "https://hop1.io/"), ("https://hop1.io/", "https://hop2.io/"), ("https://hop2.io", "https://z.net/"),
        ("https://free.io/b", "https://example.org/fr/b"), (None, "https://z.net/"), ("nowhere", "https://z.net/"),
    ]
    got = verdicts(spark, pages, redirects)
    assert [got[i].verdict for i in range(len(pages))] == [
        "block", "block", "block", "allow", "allow", "allow", "block", "allow", "allow",
    ]


@pytest.mark.parametrize("many", [300])
def test_many_aliases_of_one_address(spark, many):
    pages = [(f"https://copy{i}.io/", None) for i in range(many)] + [("https://apart.io/", None)]
    redirects = [(f"https://copy{i}.io/", "https://hub.net/") for i in range(many)]
    got = verdicts(spark, pages, redirects)
    assert {r.verdict for i, r in got.items() if i < many} == {"block"}
    assert got[many].verdict == "allow"


def test_links_are_resolved_as_browsers_do(spark):
    cases = {
        "https://b.io/c": "https://b.io/c", "//b.io/c": "http://b.io/c", "/c": "http://a.io/c", "c": "http://a.io/x/c",
        "?q=1": "http://a.io/x/y?q=1", "": None,
    }
    rows = spark.createDataFrame([(link,) for link in cases], "link string")
    got = rows.select("link", addresses._absolute(F.col("link"), F.lit("http://A.io/x/y?z")).alias("to")).collect()
    assert {r.link: r.to for r in got} == cases


def test_empty_table(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert addresses.judge(empty, "page_id", "url", "html").count() == 0

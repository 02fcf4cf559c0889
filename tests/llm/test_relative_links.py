"""Canonical and refresh links that are relative to their page.  All pages are made up for the tests."""

from __future__ import annotations

from termsync.llm import url_filter


def test_block_decisions_follow_relative_links(spark):
    pages = [
        (1, "http://a.net/bad/1", None),
        (2, "http://a.net/x", '<meta http-equiv="refresh" content="0; url=/bad/1">'),
        (3, "http://b.net/y", '<link rel="canonical" href="//a.net/bad/1">'),
        (4, "http://a.net/en/z?q", "<link rel=canonical href=../bad/1>"),
        (5, "http://a.net/w", '<link rel="canonical" href="x">'),
        (6, "http://a.net/v", '<link rel="canonical" href="#top"><link rel="canonical" href="/v">'),
        (7, "http://c.net/bad/2", '<link rel="canonical" href="/bad/1">'),
    ]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = url_filter.filter_urls(docs, [url_filter.Rule("a.net", "/bad/", False)]).where("verdict = 'block'")
    assert {r["page"]["page_id"] for r in found.collect()} == {1, 2, 3, 4, 5}

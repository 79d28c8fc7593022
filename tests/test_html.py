"""Icon-name extraction from listing pages."""

from __future__ import annotations

import datetime as dt

from lexirank.sources import html, tables

T = dt.datetime(2031, 3, 1)


def pages(spark, bodies, status=200):
    rows = [(i + 1, f"https://listing.invalid/{i}", T, status, b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, tables.LISTING_PAGES)


def names_of(spark, body):
    rows = html.listing_names(pages(spark, [body])).orderBy("ordinal").collect()
    return [r.name for r in rows]


def test_quoting_case_and_order(spark):
    body = ('<img src="a.png" width="16" alt=" School 1 ">'
            "<IMG ALT='A &amp; M' WIDTH=16 SRC=b.PNG>"
            '<img\nwidth="16"\nsrc="c.png">'
            '<img alt="x &lt;y&gt; &quot;z&quot; &#39;q&#39; &amp;lt;" src="d.png" width="16"/>')
    assert names_of(spark, body) == ["School 1", "A & M", "", "x <y> \"z\" 'q' &lt;"]


def test_decoys_are_skipped(spark):
    body = ('<img src="d.gif" width="16" alt="gif">'
            '<img src="e.png" width="160" alt="wide">'
            '<img src="e.png" width="16px" alt="px">'
            '<img src="e.png?v=2" width="16" alt="query">'
            '<img src="logo.png" width="120" alt="logo">'
            '<!-- <img src="f.png" width="16" alt="comment"> -->'
            '<script>var s = \'<img src="g.png" width="16" alt="script">\';</script>'
            '<style>/* <img src="h.png" width="16" alt="style"> */</style>'
            '<img data-src="i.png" src="j.png" width="16" alt="kept">'
            '<imgx src="k.png" width="16" alt="not an img">')
    assert names_of(spark, body) == ["kept"]


def test_greater_than_inside_quotes(spark):
    assert names_of(spark, '<img alt="a > b" src="x.png" width="16">') == ["a > b"]


def test_failed_fetches_and_scanned_pages_partition_all(spark):
    df = spark.createDataFrame(
        [(1, "u1", T, 200, '<img src="a.png" width="16" alt="A">'), (2, "u2", T, 404, None),
         (3, "u3", T, 503, "error"), (4, "u4", T, 200, None)], tables.LISTING_PAGES)
    failed = {r.page_id: (r.http_status, r.has_body) for r in html.failed_fetches(df).collect()}
    assert failed == {2: (404, False), 3: (503, True), 4: (200, False)}
    assert [r.page_id for r in html.listing_names(df).collect()] == [1]


def test_very_long_tag(spark):
    body = '<img src="a.png" width="16"' + " " * 200_000 + 'alt="far">'
    assert names_of(spark, body) == ["far"]

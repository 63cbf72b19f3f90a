"""Sitemap reading, closure order and caps on made-up sitemaps."""

import gzip


from crawlframe.functions.sitemap_xml import inflate, parse_sitemap
from crawlframe.operators import sitemaps as S
from crawlframe.plans.directory import DirectoryPipeline
from crawlframe.plans.runs import DirectoryQuery, query_runs
from tests.helpers import fetch_rows, site_rows

B = "https://www.directory.example"
NS = "http://www.sitemaps.org/schemas/sitemap/0.9"


def index(*locs):
    body = "".join(f"<sitemap><loc> {u} </loc></sitemap>" for u in locs)
    return f'<?xml version="1.0"?><sitemapindex xmlns="{NS}">{body}</sitemapindex>'


def urlset(*locs, prefix=None):
    if prefix:
        body = "".join(f"<{prefix}:url><{prefix}:loc>{u}</{prefix}:loc></{prefix}:url>" for u in locs)
        return f'<{prefix}:urlset xmlns:{prefix}="{NS}">{body}</{prefix}:urlset>'
    body = "".join(f"<url><loc>{u}</loc></url>" for u in locs)
    return f'<urlset xmlns="{NS}">{body}</urlset>'


def test_gzip_failures_become_errors():
    data = gzip.compress(b"<urlset/>")
    assert inflate("x.xml.gz", data) == {"content": b"<urlset/>", "error": None}
    assert inflate("x.xml.gz", b"plain")["error"] == "gzip"
    assert inflate("x.xml.gz", data[:-6])["error"] == "gzip"
    assert inflate("x.xml", b"plain") == {"content": b"plain", "error": None}


def test_parse_namespaces_and_malformed():
    assert parse_sitemap(urlset("a", " b ", "  ", prefix="sm").encode()) == {"kind": "urlset", "locs": ["a", "b"]}
    assert parse_sitemap(b"<urlset><url><loc>a</loc></url></urlset>") == {"kind": "urlset", "locs": []}
    assert parse_sitemap(b"<urlset><url><loc>a") == {"kind": "malformed", "locs": []}
    assert parse_sitemap(b"<feed/>") == {"kind": "other", "locs": []}


def _pipeline(spark, docs, query):
    rows = [(i, url, 1, 200, body) for i, (url, body) in enumerate(docs)]
    return DirectoryPipeline(fetch_rows(spark, rows), site_rows(spark), query_runs(spark, [query]))


def test_closure_is_breadth_first_and_ends_on_cycles(spark):
    root = B + "/sitemaps/sitemap_index.xml"
    det = B + "/sitemaps/fr/detail/index.xml"
    docs = [
        (root, index(det, B + "/sitemaps/fr/detail/y.xml", "https://other.example/detail/z.xml", B + "/sitemaps/fr/static/s.xml")),
        (det, index(B + "/sitemaps/fr/detail/x.xml", det, root)),
        (B + "/sitemaps/fr/detail/x.xml", urlset(B + "/fr/d/a/x-1")),
        (B + "/sitemaps/fr/detail/y.xml", urlset(B + "/fr/d/a/y-1", B + "/fr/d/a/y-1", B + "/fr/d/a/y-2")),
    ]
    q = DirectoryQuery(1, "", "fr", None, 3, None, 1)
    p = _pipeline(spark, docs, q)
    closure = [(r.url, r.depth, list(r.path), r.rank) for r in p.closure.orderBy("rank").collect()]
    assert closure == [
        (root, 0, [], 1), (det, 1, [0], 2), (B + "/sitemaps/fr/detail/y.xml", 1, [1], 3), (B + "/sitemaps/fr/detail/x.xml", 2, [0, 0], 4)]
    # The shallower URL set comes first: a cap of 1 keeps y-1.
    assert [r.url for r in p.discovered.collect()] == [B + "/fr/d/a/y-1"]


def test_caps_are_prefixes(spark):
    urls = [B + f"/fr/d/a/c-{i}" for i in range(7)]
    docs = [
        (B + "/sitemaps/sitemap_index.xml", index(B + "/sitemaps/fr/detail/p1.xml", B + "/sitemaps/fr/detail/p2.xml")),
        (B + "/sitemaps/fr/detail/p1.xml", urlset(urls[2], urls[2], urls[0], urls[1])),
        (B + "/sitemaps/fr/detail/p2.xml", urlset(urls[0], *urls[3:])),
    ]
    ranked = []
    for cap in [None, 0, 2, 3, 6]:
        p = _pipeline(spark, docs, DirectoryQuery(1, "", "fr", None, 3, None, cap))
        ranked.append([r.url for r in p.discovered.orderBy("rank").collect()])
    full = ranked[0]
    assert full == [urls[2], urls[0], urls[1], *urls[3:]]
    assert ranked[1] == []
    for got, cap in zip(ranked[2:], [2, 3, 6]):
        assert got == full[:cap]

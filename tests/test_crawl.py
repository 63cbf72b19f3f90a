"""Fetch-log resolution, decoding and URL predicates on made-up rows."""

from pyspark.sql import functions as F

from crawlframe.operators import url_filters as UF
from crawlframe.sources import crawl as C
from tests.helpers import fetch_rows

B = "https://www.directory.example"


def _outcomes(spark, rows, retries=3):
    log = fetch_rows(spark, rows)
    return {r.url: (r.outcome, r.decided_attempt, r.status_code) for r in C.resolve_responses(log, retries).collect()}


def test_first_decisive_attempt_within_limit(spark):
    rows = [
        (1, "u404", 1, 404, "x"), (2, "u404", 2, 200, "page"),
        (3, "late", 1, 500, "e"), (4, "late", 2, None, None), (5, "late", 3, 500, "e"), (6, "late", 4, 200, "p"),
        (7, "retry", 1, 503, "e"), (8, "retry", 2, 200, "p"), (8, "retry", 2, 200, "p"),
        (9, "gone", 1, 410, "e"), (10, "empty", 1, 204, ""),
        (12, "tie", 1, 500, "e"), (11, "tie", 1, 200, "p"),
    ]
    got = _outcomes(spark, rows)
    assert got["u404"] == ("not_found", 1, 404)
    assert got["late"] == ("failed", None, None)
    assert got["retry"] == ("ok", 2, 200)
    assert got["gone"] == ("failed", None, None)
    assert got["empty"] == ("failed", None, None)
    assert got["tie"] == ("ok", 1, 200)
    assert _outcomes(spark, rows, retries=4)["late"] == ("ok", 4, 200)


def test_bodies_decode_with_replacement_and_empty_is_missing(spark):
    rows = [(1, "a", 1, 200, b"caf\xe9 \xe2\x82"), (2, "b", 1, 200, b""), (3, "c", 1, 200, "ok é")]
    log = fetch_rows(spark, rows)
    bodies = C.ok_bodies(log, C.first_decisions(log))
    pages = {r.url: r.html for r in C.decode_pages(bodies, 3).collect()}
    assert pages == {"a": "caf� �", "c": "ok é"}
    bad = C.undecodable_pages(bodies, 3).collect()
    assert [(r.url, r.replaced) for r in bad] == [("a", 2)]


def test_read_crawl_drops_redeliveries_and_invalid_rows(spark):
    rows = [(1, "a", 1, 200, "x"), (1, "a", 1, 200, "x"), (2, None, 1, 200, "x"), (3, "b", 0, 200, "x")]
    log = fetch_rows(spark, rows)
    assert [r.fetch_id for r in C.read_crawl(log).collect()] == [1]
    assert sorted(r.reason for r in C.quarantined_attempts(log).collect()) == ["attempt_below_1", "no_url"]


def _keep(spark, urls, predicate):
    df = spark.createDataFrame([(u,) for u in urls], "url string")
    return [r.url for r in df.where(predicate(F.col("url"))).collect()]


def test_domain_filter_uses_dot_boundary_and_ignores_port(spark):
    urls = [B + "/x", "https://notdirectory.example/x", "https://www.directory.example:443/x", "http://[bad/x", "https://u@directory.example/"]
    assert _keep(spark, urls, lambda u: UF.domain_filter(u, "directory.example")) == [
        B + "/x", "https://www.directory.example:443/x", "https://u@directory.example/"]


def test_language_filter(spark):
    urls = [B + "/sitemaps/FR/search/plombier", B + "/search/plombier", B + "/", B + "/de/x"]
    assert _keep(spark, urls, lambda u: UF.language_filter(u, "fr")) == [B + "/sitemaps/FR/search/plombier", B + "/"]
    assert len(_keep(spark, urls, lambda u: UF.language_filter(u, ""))) == 4


def test_search_url_filter_decodes_what_values(spark):
    urls = [B + "/fr/search?what=x&what=caf%C3%A9", B + "/fr/search?what=caf%E9", B + "/fr/search?what=plombier&where=9999",
            B + "/de/search?what=caf%C3%A9", B + "/fr/search?what=caf%C3%A9+bar"]
    assert _keep(spark, urls, lambda u: UF.search_url_filter(u, "café", "fr")) == [urls[0], urls[4]]
    assert _keep(spark, urls, lambda u: UF.search_url_filter(u, "plombier", "fr")) == [urls[2]]


def test_detail_url_filter(spark):
    urls = [B + "/xx/d/plombier", B + "/fr/D/plombier", B + "/plombier/d", B + "/fr/d/a/Plombier-1;v=2"]
    assert _keep(spark, urls, lambda u: UF.detail_url_filter(u, "plombier", "d")) == [urls[0], urls[3]]

"""The stored crawl index answers like the jobs that parse the log, whether it grew in one step or in several."""

import os
import tempfile

from pyspark.sql import functions as F

from crawlframe.plans import standard
from crawlframe.plans.stored_index import StoredCrawlIndex, indexed_crawl
from crawlframe.sources.tables import read_fetches
from tests.helpers import fetch_rows

LABELS = ["suivant", "next"]


def new_folder(spark):
    return os.path.join(tempfile.mkdtemp(prefix="index-", dir=spark.conf.get("spark.checkpoint.dir")), "index")


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_index_agrees_with_the_parsing_jobs_in_one_step_and_in_three(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    path = new_folder(spark)
    whole = indexed_crawl(spark, folder, path)
    assert dict(whole.where("outcome is not null").groupBy("outcome").count().collect()) == dict(
        standard.resolve_responses(spark, folder).groupBy("outcome").count().collect()
    )
    parsed = {r.url: (r.kind, len(r.locs)) for r in standard.parse_sitemaps(spark, folder).collect()}
    bad = {r.url: ("gzip", None) for r in standard.inflate_sitemaps(spark, folder).where("error is not null").select("url").collect()}
    assert {r.url: (r.kind, r.locs) for r in whole.where("kind is not null and kind != 'page'").collect()} == parsed | bad
    entities = {r.url: r["count"] for r in standard.jsonld_entities(spark, folder).groupBy("url").count().collect()}
    assert {r.url: r.entities for r in whole.where("entities > 0").collect()} == entities
    edges = {r.url: r.next_url for r in standard.next_page_edges(spark, folder).collect()}
    assert {r.url: r.next_url for r in whole.where("next_url is not null").collect()} == edges

    log = read_fetches(spark, folder)
    first, last = log.agg(F.percentile_approx("fetch_id", [0.3, 0.7])).first()[0]
    grown = StoredCrawlIndex(spark, new_folder(spark), LABELS)
    for until in (F.col("fetch_id") > last, (F.col("fetch_id") > last) | (F.col("fetch_id") < first), F.lit(True)):
        assert grown.update(log.where(until)) > 0
    assert rows(grown.contents()) == rows(whole)


def test_a_known_log_opens_no_body_again(spark):
    log = fetch_rows(spark, [
        (1, "https://a.example/x", 2, 200, "<h1>Old</h1>"), (2, "https://a.example/s.xml", 1, 200, "<urlset/>"), (3, "https://a.example/z", 1, 503, None),
    ])
    path = new_folder(spark)
    assert StoredCrawlIndex(spark, path, LABELS).update(log) == 3
    index = StoredCrawlIndex(spark, path, LABELS)
    index._parsed = lambda bodies: (_ for _ in ()).throw(AssertionError("parsed again"))
    assert index.update(log) == 0
    assert index.update(fetch_rows(spark, [(4, "https://a.example/z", 2, 404, None)])) == 1
    found = {r.url.rsplit("/", 1)[1]: (r.outcome, r.kind, r.locs, r.entities) for r in index.contents().collect()}
    assert found == {"x": ("ok", "page", None, 0), "s.xml": ("ok", "urlset", 0, None), "z": ("not_found", None, None, None)}
    # An earlier attempt that arrives late decides from then on, and only its page is read.
    late = StoredCrawlIndex(spark, path, LABELS)
    late.update(log.unionByName(fetch_rows(spark, [(5, "https://a.example/x", 1, 200, "<h1>New</h1>")])))
    assert late.bodies.where("h_name is not null").count() == 2 and late.contents().count() == 3
    plan = late.contents()._jdf.queryExecution().executedPlan().toString()
    assert "content" not in plan.replace("contents", "")


def test_an_empty_log_gives_an_empty_index(spark):
    index = StoredCrawlIndex(spark, new_folder(spark), LABELS)
    assert index.update(fetch_rows(spark, [])) == 0 and index.contents().count() == 0

"""Streams and incremental tables over logs whose first batches hold nothing for them."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlframe.streaming.incremental import IncrementalBusinessTable, run_incremental
from crawlframe.streaming.outcomes import run_site_count_stream
from tests.helpers import T0, fetch_rows, site_rows

SITE = {"domain": "directory.example", "detail_marker": "d", "entity_types": ["store"]}
PAGE = "https://www.directory.example/fr/d/geneve/plombier-1"


@pytest.fixture
def root(spark):
    return tempfile.mkdtemp(prefix="first-", dir=spark.conf.get("spark.checkpoint.dir"))


def log_of(spark, *batches):
    """Each batch is logged ten days after the one before."""
    days = [fetch_rows(spark, rows).withColumn("logged_at", F.lit(T0 + dt.timedelta(days=10 * i))) for i, rows in enumerate(batches)]
    out = days[0]
    for day in days[1:]:
        out = out.unionByName(day)
    return out


def table(spark, root):
    return IncrementalBusinessTable(root, "plombier", SITE, spark.createDataFrame([], "code string"))


def test_business_table_starts_with_robots_txt(spark, root):
    robots = (1, "https://www.directory.example/robots.txt", 1, 200, "User-agent: *")
    log = log_of(spark, [robots], [(2, PAGE, 2, 200, "<h1>plombier A</h1>")], [(3, PAGE + "0", 1, 200, "<h1>plombier B</h1>")])
    names = lambda df: sorted(r["name"] for r in df.collect())
    assert names(run_incremental(table(spark, root), log.where("fetch_id = 1"))) == []
    assert names(run_incremental(table(spark, root), log)) == ["plombier A", "plombier B"]
    # A late first attempt replaces the page, and a body of an earlier batch decides again when that attempt turns out to have failed.
    log = log.unionByName(log_of(spark, [], [], [], [(9, PAGE, 1, 200, "<h1>plombier C</h1>")], [(8, PAGE, 1, 500, None)]))
    assert names(run_incremental(table(spark, root), log.where("fetch_id != 8"))) == ["plombier B", "plombier C"]
    assert names(run_incremental(table(spark, root), log)) == ["plombier A", "plombier B"]


def test_late_batches_read_only_the_bodies_they_need(spark, root):
    pages = [[(i, f"{PAGE}{i}", 1, 200, "<h1>plombier</h1>")] for i in range(1, 4)]
    business = table(spark, root)
    run_incremental(business, log_of(spark, *pages))
    read = []
    plain = business._read

    def watched(session, path, schema, *partition_by):
        rows = plain(session, path, schema, *partition_by)
        if path == business.bodies_path:
            read.append(rows)
            rows.where_before, rows.where = rows.where, lambda c: read.append(str(c)) or rows.where_before(c)
        return rows

    business._read = watched
    business.process_batch(fetch_rows(spark, [(9, f"{PAGE}9", 1, 200, "<h1>plombier</h1>")]), 3)
    assert "3" in read[1] and not any(f" {b}" in read[1] for b in (0, 1, 2))
    assert business.table(spark).count() == 4


def test_crawl_report_before_any_site_is_seen(spark, root):
    path = os.path.join(root, "log")
    fetch_rows(spark, [(1, "https://elsewhere.example/", 1, 200, "x")]).coalesce(1).write.parquet(path)
    state = os.path.join(root, "state")
    assert run_site_count_stream(spark, path, state, site_rows(spark)).counts(spark).count() == 0
    fetch_rows(spark, [(2, PAGE, 1, 404, None)]).coalesce(1).write.mode("append").parquet(path)
    counts = run_site_count_stream(spark, path, state, site_rows(spark)).counts(spark).collect()
    assert [tuple(r) for r in counts] == [(1, "not_found", 1)]


def test_site_counts_follow_urls_that_change_their_outcome(spark, root):
    path, state = os.path.join(root, "log"), os.path.join(root, "state")

    def after(*rows):
        fetch_rows(spark, rows).coalesce(1).write.mode("append").parquet(path)
        return {r.outcome: r.urls for r in run_site_count_stream(spark, path, state, site_rows(spark)).counts(spark).collect()}

    assert after((5, PAGE, 1, 500, None), (6, PAGE + "0", 4, 200, "x")) == {"failed": 2}
    assert after((7, PAGE, 2, 200, "x"), (5, PAGE, 1, 500, None)) == {"failed": 1, "ok": 1}
    # The first attempt's record with the smallest fetch_id arrives last, without a status; then one that decides.
    assert after((4, PAGE, 1, None, None)) == {"failed": 1, "ok": 1}
    assert after((3, PAGE, 1, 404, None)) == {"failed": 1, "not_found": 1}

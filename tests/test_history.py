"""Versions of business details, and site profiles read off a crawl."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from crawlframe.plans import history, revisits
from crawlframe.plans.site_profiles import derive_site_profiles
from crawlframe.schemas import CONTACT_FIELDS, RECORD_FIELDS
from tests.helpers import fetch_rows

DAY = dt.datetime(2026, 5, 1)


def new_folder(spark):
    return tempfile.mkdtemp(prefix="history-", dir=spark.conf.get("spark.checkpoint.dir"))


def seen(spark, crawl, rows):
    """(page, name or None if it is gone) of one made-up crawl."""
    day = DAY + dt.timedelta(days=crawl)
    out = [(1, page, name is None, day, name, *[None] * 6) for page, name in rows]
    return spark.createDataFrame(out, "site_id int, source_url string, gone boolean, seen_at timestamp, " + ", ".join(f"{c} string" for c in CONTACT_FIELDS))


def test_versions_over_four_crawls_also_after_a_repeated_one(spark):
    path = new_folder(spark)
    crawls = [[("a", "A"), ("b", "B"), ("x", None)], [("a", "A"), ("b", "B2")], [("b", None), ("a", None)], [("a", "A"), ("b", None)]]
    for number, rows in enumerate(crawls, 1):
        for _ in range(2 if number in (2, 3) else 1):
            history.extend_history(spark, path, seen(spark, number, rows), number)
    found = {(r.source_url, r.version): (r.name, r.valid_from.day - 1, r.valid_to and r.valid_to.day - 1) for r in history.read_history(spark, path).collect()}
    assert found == {("a", 1): ("A", 1, 3), ("a", 2): ("A", 4, None), ("b", 1): ("B", 1, 2), ("b", 2): ("B2", 2, 3)}


def test_current_versions_are_the_refreshed_directory(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    found = history.business_history(spark, folder).cache()
    assert found.groupBy("site_id", "source_url", "version").count().where("count > 1").isEmpty()
    assert found.where("version > 1").count() > 0
    current = found.where("valid_to is null").select("site_id", *RECORD_FIELDS)
    fresh = revisits.refreshed_directory(spark, folder)
    assert current.exceptAll(fresh).isEmpty() and fresh.exceptAll(current).isEmpty()


def test_profiles_of_made_up_hosts(spark):
    page = '<script type="application/ld+json">{"@type": "Store", "name": "A"}</script>'
    log = fetch_rows(spark, [
        (1, "https://www.a.example/fr/d/x", 1, 200, page), (2, "https://WWW.a.example:443/de/d/y", 1, 200, page),
        (3, "https://www.a.example/fr/p/x", 1, 200, page), (4, "https://www.a.example/it/d/z", 1, 200, "<h1>no data</h1>"),
        (5, "https://www.a.example/robots.txt", 1, 200, "User-agent: *\r\nSITEMAP:  https://a.example/s.xml \nSitemap: second"),
        (6, "https://b.example/en/q/x", 1, 200, page), (7, "https://b.example/en/p/x", 1, 200, page), (8, "https://c.example/en/p", 1, 200, page),
    ])
    folder = new_folder(spark)
    log.write.parquet(f"{folder}/fetches.parquet")
    assert sorted(map(tuple, derive_site_profiles(spark, folder).collect())) == [
        ("b.example", "b.example", "https://b.example", None, "p", ["en"], 1),
        ("www.a.example", "a.example", "https://www.a.example", "https://a.example/s.xml", "d", ["de", "fr"], 2),
    ]
    assert derive_site_profiles(spark, folder).where(F.col("host") == "c.example").isEmpty()

"""The next crawl's plan and the clean contact list over small made-up crawls."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlframe.plans.contacts import clean_contacts, international_phone, street, tidy
from crawlframe.plans.recrawl import next_crawl_plan
from tests.helpers import T0, fetch_rows, site_rows

BASE = "https://www.directory.example/fr/d/x/"


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="crawl-", dir=spark.conf.get("spark.checkpoint.dir"))
    frame = '<a href=" https://frame.example/ ">us</a>'
    pages = [
        (1, BASE + "a", 1, 200, f"<h1>A  b</h1><address>Rue 1, 1201 Gen&egrave;ve</address><a href='tel:022 555 12 34'></a>{frame}"),
        (2, BASE + "b", 1, 200, f"<h1>B</h1><a href='mailto:b@b.example?subject=x'></a><a href='tel:12'></a><a href='https://b.example'></a>{frame}"),
        (3, BASE + "c", 1, 200, ""), (4, BASE + "d", 1, 503, None), (5, BASE + "e", 1, 404, None), (6, "https://www.directory.example/help", 1, 503, None),
    ]
    again = fetch_rows(spark, [(11, BASE + "b", 1, 200, pages[1][4]), (12, BASE + "f", 1, 404, None)])
    later = F.lit(T0 + dt.timedelta(days=31))
    final = F.when(F.col("url").endswith("f"), BASE + "g").otherwise(F.col("url"))
    fetch_rows(spark, pages + pages[:1]).write.parquet(f"{path}/fetches.parquet")
    again.withColumn("final_url", final).withColumn("fetched_at", later).write.parquet(f"{path}/revisits.parquet")
    site_rows(spark).write.parquet(f"{path}/sites.parquet")
    spark.createDataFrame([], "list_id int, line_no int, line string").write.parquet(f"{path}/postal_lines.parquet")
    return path


def test_plan_names_each_page_once_with_its_reason(spark, folder):
    plan = next_crawl_plan(spark, folder).collect()
    assert sorted((r.url[-1], r.reason, r.last_fetched is None) for r in plan) == [
        ("a", "old", False), ("c", "empty", False), ("d", "failed", False), ("g", "new", True),
    ]


def test_contacts_are_uniform_and_rejects_are_kept(spark, folder):
    path = tempfile.mkdtemp(prefix="aside-", dir=spark.conf.get("spark.checkpoint.dir")) + "/rejected"
    found = {r.name: tuple(r)[3:] for r in clean_contacts(spark, folder, path).collect()}
    assert found == {
        "A b": ("Rue 1", "1201", "Genève", "+41225551234", None, None, ["website"]),
        "B": (None, None, None, None, "b@b.example", "https://b.example", ["phone"]),
    }
    assert sorted((r.field, r.value) for r in spark.read.parquet(path).collect()) == [("phone", "12"), ("website", "https://frame.example/")]


def test_single_values(spark):
    phones = {"+41 (0)22 555 12 34": "+41225551234", "0041 22 5551234": "+41225551234", "022/555": "+4122555", "(0)22": "+4122", "555": "555"}
    rows = spark.createDataFrame(list(phones.items()), "phone string, want string")
    assert rows.where(~international_phone(F.col("phone"), F.lit("CH")).eqNullSafe(F.col("want"))).isEmpty()
    one = spark.range(1).select(street(F.lit("Rue 1 , 1201 Ville")), street(F.lit("Rue 1,")), street(F.lit("1201 Ville")), tidy(F.lit("  \n")), tidy(F.lit("a \t b ")))
    assert tuple(one.first()) == ("Rue 1", "Rue 1", None, None, "a b")

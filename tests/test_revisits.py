"""Reports on two crawls of a small made-up directory, with expected rows written by hand."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlframe.operators.records import business_key
from crawlframe.plans import revisits
from crawlframe.schemas import POSTAL_LINE_SCHEMA, SEARCH_SCHEMA
from crawlframe.streaming.progress import finished_partitions, read_search_results, write_search_results
from tests.helpers import T0, fetch_rows, site_rows

URL = "https://www.directory.example/fr/d/town/plumber-{}"


def page(name, phone, zipcode="1201"):
    return f'<h1>{name}</h1><p>plumber</p><a href="tel:{phone}">call</a><address>Street 1<br>{zipcode} Town</address>'


@pytest.fixture(scope="module")
def folder(spark):
    path = tempfile.mkdtemp(prefix="crawlframe-revisits-")
    first = [
        (1, URL.format(1), 1, 200, page("Stays", "022 100 00 01")),
        (2, URL.format(2), 1, 200, page("Closes", "022 100 00 02")),
        (3, URL.format(3), 1, 200, page("Changes", "022 100 00 03", "3000")),
        (4, URL.format(4), 1, 200, page("Moves", "022 100 00 04")),
        (5, URL.format(5), 1, 500, None),
        (6, URL.format(6), 1, 200, b"<h1>Caf\xe9</h1>"),
    ]
    second = [
        (1, URL.format(1), 1, 500, None),
        (2, URL.format(2), 1, 404, None),
        (3, URL.format(3), 1, 200, page("Changes", "022 100 00 03", "1201")),
        (4, URL.format(4), 1, 200, page("Moves", "022 100 00 04")),
        (5, URL.format(5), 1, 200, page(" stays", "+41 22 100 00 01")),
    ]
    moved = F.when(F.col("url") == URL.format(4), URL.format(40)).otherwise(F.col("url"))
    searches = [
        (1, 1, "Plumber", "fr", 1, 3, None, None, T0),
        (2, 1, "baker", "fr", None, 3, None, None, T0),
        (3, 1, "plumber", "fr", 2, 3, None, None, T0),
    ]
    tables = {
        "fetches": fetch_rows(spark, first),
        "revisits": fetch_rows(spark, second).withColumn("final_url", moved),
        "sites": site_rows(spark),
        "postal_lines": spark.createDataFrame([(1, 1, " 12 01 "), (2, 1, " ")], POSTAL_LINE_SCHEMA),
        "searches": spark.createDataFrame(searches, SEARCH_SCHEMA),
    }
    for name, table in tables.items():
        table.write.parquet(os.path.join(path, f"{name}.parquet"))
    return path


def test_refreshed_directory_prefers_the_later_crawl_where_it_has_an_answer(spark, folder):
    got = {r.source_url[-1]: (r.name, r.zipcode) for r in revisits.refreshed_directory(spark, folder).collect()}
    assert got.keys() == {"1", "3", "4", "5", "6"}
    assert got["1"] == ("Stays", "1201") and got["3"] == ("Changes", "1201")


def test_directory_changes_names_what_differs(spark, folder):
    got = {r.source_url[-1]: (r.change, r.fields, r.moved_to) for r in revisits.directory_changes(spark, folder).collect()}
    assert got["2"] == ("closed", [], None) and got["5"] == ("opened", [], None)
    assert got["4"] == ("moved", [], URL.format(40))
    assert got["3"][0] == "updated" and "zipcode" in got["3"][1] and "name" not in got["3"][1]
    assert len(got) == 4


def test_merged_directory_names_a_business_with_two_listings_once(spark, folder):
    got = {r.source_url[-1]: (r.name, r.listings, r.sites) for r in revisits.merged_directory(spark, folder).collect()}
    assert got["1"] == ("Stays", 2, 1) and "5" not in got
    assert sum(listings for _, listings, _ in got.values()) == 5


def test_search_alerts_tell_new_matches_once(spark, folder):
    for _ in range(2):
        got = sorted((r.search_id, r.source_url[-1]) for r in revisits.search_alerts(spark, folder).collect())
        assert got == [(1, "3"), (1, "5")]


def test_search_results_of_a_stopped_write_never_count(spark):
    path = os.path.join(tempfile.mkdtemp(), "results")
    row = spark.createDataFrame([(7, "u")], "search_id long, source_url string")
    row = row.select("*", *(F.lit(None).cast("string").alias(c) for c in ("name", "address", "zipcode", "city", "phone", "email", "website")))
    searches = row.select(F.col("search_id").alias("run_id"))
    write_search_results(row, searches.limit(0), path)
    assert read_search_results(spark, path).count() == 0 and finished_partitions(spark, path).count() == 0
    write_search_results(row, searches, path)
    assert read_search_results(spark, path).count() == 1 and finished_partitions(spark, path).count() == 1


def test_names_that_differ_in_accent_form_only_are_one_business(spark):
    rows = [("Caf\u00e9 \u00c9toile", "022 100 00 01", None), ("Cafe\u0301 E\u0301toile", "+41 22 100 00 01", None), ("Cafe Etoile", "022 100 00 01", None)]
    keys = [r[0] for r in spark.createDataFrame(rows, "name string, phone string, zipcode string").select(business_key()).collect()]
    assert keys[0] == keys[1] != keys[2]

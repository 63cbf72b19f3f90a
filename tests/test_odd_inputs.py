"""Inputs that once stopped a job or lost data: broken markup, stray escapes, late records and emptied tables."""

import os
import tempfile
import time

from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.functions.jsonld import truthy_string
from crawlframe.functions.markup import collect_facts
from crawlframe.functions.sitemap_xml import SITEMAP_NS, inflate, parse_sitemap
from crawlframe.streaming.incremental import IncrementalBusinessTable, run_incremental
from crawlframe.streaming.outcomes import run_outcome_stream
from tests.helpers import fetch_rows

PAGE = "<h1>{}</h1><p>plumber</p><address>Street 1<br>1201 Town</address>"  # made up for the tests


def test_half_a_surrogate_pair_in_json_ld_is_replaced():
    facts = collect_facts("https://a.example/", '<script type="application/ld+json">{"name": "Caf\\ud83d"}</script>')
    assert facts["ld_json"] == ['{"name": "Caf�"}']
    whole = collect_facts("https://a.example/", '<script type="application/ld+json">{"name": "\\ud83d\\ude00"}</script>')
    assert whole["ld_json"] == ['{"name": "\U0001f600"}']


def test_unknown_marked_section_is_skipped_like_a_comment():
    facts = collect_facts("https://a.example/", "<h1>A</h1><![foo[x]]><address>Street 1</address>")
    assert facts["error"] is None and facts["address_texts"] == ["Street 1"]


def test_unclosed_and_stray_tags_are_read_in_linear_time():
    began = time.time()
    facts = collect_facts("https://a.example/", "<li>x</b>" * 100_000 + "<h1>A</h1>")
    assert facts["h1_texts"] == ["A"] and time.time() - began < 5


def test_sitemap_of_more_than_64_megabytes_lists_all_its_urls():
    body = f'<urlset xmlns="{SITEMAP_NS}">' + "<url><loc>https://a.example/x</loc></url>" * 2 + " " * (65 << 20) + "<url><loc>b</loc></url></urlset>"
    assert parse_sitemap(inflate("s.xml", body.encode())["content"])["locs"] == ["https://a.example/x", "https://a.example/x", "b"]


def test_text_after_a_nested_element_is_not_part_of_a_loc():
    body = f'<urlset xmlns="{SITEMAP_NS}"><url><loc> a<b>c</b>d</loc><x><loc>no</loc></x></url></urlset>'
    assert parse_sitemap(body.encode()) == {"kind": "urlset", "locs": ["a"]}


def test_stray_percent_sign_leaves_the_other_escapes_decoded(spark):
    row = spark.range(1).select(U.query_values(F.lit("https://a.example/s?what=caf%C3%A9+100%"), "what").alias("v")).first()
    assert row.v == ["café 100%"]


def test_large_integral_numbers_have_no_exponent(spark):
    values = ["1e16", "1201.0", "2.5", "0", "7"]
    frame = spark.createDataFrame([(v,) for v in values], "j string")
    got = [r[0] for r in frame.select(truthy_string(F.try_parse_json("j"))).collect()]
    assert got == ["10000000000000000", "1201", "2.5", None, "7"]


def _folder(spark):
    return tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))


def test_stream_over_several_files_knows_urls_with_late_attempts_only(spark):
    log = os.path.join(_folder(spark), "log")
    for rows in (
        [(1, "https://www.a.example/1", 4, 200, "x")],
        [(2, "https://www.a.example/2", 2, 200, "x")],
        [(3, "https://www.a.example/2", 1, 404, None)],
    ):
        fetch_rows(spark, rows).coalesce(1).write.mode("append").parquet(log)
    latest = run_outcome_stream(spark, log, _folder(spark)).latest(spark)
    assert {r.url[-1]: r.outcome for r in latest.collect()} == {"1": "failed", "2": "not_found"}


def test_incremental_table_reads_late_records_of_a_week_and_empties_buckets(spark):
    site = {"domain": "a.example", "detail_marker": "d", "entity_types": ["store"]}
    table = IncrementalBusinessTable(_folder(spark), "plumber", site, spark.createDataFrame([], "code string"))
    url = "https://www.a.example/fr/d/town/plumber-{}"
    log = [(2, url.format(1), 2, 200, PAGE.format("One"))]
    names = lambda: sorted(r.name for r in run_incremental(table, fetch_rows(spark, log), 24 * 7).collect())
    assert names() == ["One"]
    log.append((3, url.format(2), 1, 200, PAGE.format("Two")))
    assert names() == ["One", "Two"]
    log.append((4, url.format(1), 1, 404, None))
    assert names() == ["Two"]
    assert names() == ["Two"]

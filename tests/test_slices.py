"""Parsing holds the results of a few rows at a time, however many rows Spark hands over at once."""

import pyarrow as pa

from crawlframe.functions import markup, sitemap_xml, slices


def handed_over(count, *columns):
    """One Arrow batch of ``count`` equal rows, as an iterator that Spark would pass."""
    arrays = tuple(pa.array([value] * count) for value in columns)
    return iter([arrays if len(arrays) > 1 else arrays[0]])


def test_page_facts_come_in_slices_of_rows():
    parts = list(markup._page_facts_udf.func(handed_over(2 * slices.SLICE_ROWS + 1, "https://a.example/", "<h1>A</h1>")))
    assert [len(p) for p in parts] == [slices.SLICE_ROWS, slices.SLICE_ROWS, 1]
    assert {tuple(row["h1_texts"]) for p in parts for row in p.to_pylist()} == {("A",)}


def test_slices_of_long_pages_are_short():
    page = "<p>" + "x" * (slices.SLICE_BYTES // 2)
    assert [len(p) for p in markup._page_facts_udf.func(handed_over(5, "https://a.example/", page))] == [2, 2, 1]


def test_sitemaps_are_read_in_slices_and_missing_ones_stay_null():
    xml = b"<urlset>" + b" " * slices.SLICE_BYTES + b"</urlset>"
    inflated = list(sitemap_xml._inflate_udf.func(handed_over(3, "https://a.example/a.xml", xml)))
    parsed = list(sitemap_xml._parse_udf.func(iter([pa.array([None, xml, xml])])))
    assert [len(p) for p in inflated] == [1, 1, 1]
    assert [p.to_pylist() for p in parsed] == [[None, {"kind": "urlset", "locs": []}], [{"kind": "urlset", "locs": []}]]

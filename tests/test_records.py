"""Postal codes, postal filter, CSV export and ordering."""

import os
import tempfile

from crawlframe.operators.ranking import global_rank
from crawlframe.operators.records import postal_filter
from crawlframe.sources.postal import empty_postal_lists, normalise_postal_codes, read_postal_codes


def test_postal_lines(spark):
    # Made-up postal files: list 1 with odd lines, list 2 blank only.
    lines = spark.createDataFrame(
        [(1, 1, "﻿1201"), (1, 2, " 12 01\r"), (1, 3, "\t"), (1, 4, "CH-1202 "), (1, 4, "CH-1202 "), (2, 1, "  ")],
        "list_id int, line_no int, line string",
    )
    codes = sorted((r.list_id, r.line_no, r.code) for r in read_postal_codes(lines).collect())
    assert codes == [(1, 1, "1201"), (1, 2, "12 01"), (1, 4, "CH-1202")]
    norm = sorted((r.list_id, r.code) for r in normalise_postal_codes(read_postal_codes(lines)).collect())
    assert norm == [(1, "1201"), (1, "CH-1202")]
    assert [r.list_id for r in empty_postal_lists(lines).collect()] == [2]


def test_postal_filter_keeps_zipcode_as_written(spark):
    records = spark.createDataFrame(
        [(0, "a", "12 01"), (0, "b", "CH-1201"), (0, "c", None), (1, "d", None)],
        "run_id long, source_url string, zipcode string",
    )
    codes = spark.createDataFrame([(0, "1201")], "run_id long, code string")
    kept = sorted((r.source_url, r.zipcode) for r in postal_filter(records, codes).collect())
    assert kept == [("a", "12 01"), ("d", None)]


def test_global_rank_matches_sorted_order(spark):
    values = [f"u{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(v, i % 3) for i, v in enumerate(reversed(values))], "source_url string, g int")
    ranked = global_rank(df, ["source_url"], num_partitions=7).collect()
    assert sorted((r["rank"], r.source_url) for r in ranked) == list(enumerate(values, start=1))
    grouped = global_rank(df, ["source_url"], group=["g"], num_partitions=5).collect()
    for g in range(3):
        mine = sorted((r["rank"], r.source_url) for r in grouped if r.g == g)
        assert [x for x, _ in mine] == list(range(1, len(mine) + 1))
        assert [u for _, u in mine] == sorted(u for _, u in mine)

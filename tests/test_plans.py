"""Plan shape and partitioning independence of the extraction and directory jobs."""

import contextlib
import io
import os

import pytest

from crawlframe.plans import standard


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_pages_are_parsed_once_after_the_keyword_filter(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    plan = plan_text(standard.extract_businesses(spark, folder))
    assert plan.count("ArrowEvalPython") == 1
    parse_at = plan.index("ArrowEvalPython")
    # The keyword test (a lower-cased substring test on the markup) sits below the parser in the plan.
    assert "Contains(lower(" in plan[parse_at:] or "contains(lower(" in plan[parse_at:]
    # The postal codes (a small table) reach the records through broadcast joins, never a sort-merge join.
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("job", [standard.resolve_responses, standard.site_crawl_report, standard.site_retry_profile])
def test_outcome_reports_do_not_read_bodies(spark, data_dir, job):
    scans = [line for line in plan_text(job(spark, os.path.join(data_dir, "sf0.001"))).splitlines() if "attempt" in line and "ReadSchema" in line]
    assert scans and not any("content:" in line for line in scans)


def test_directory_does_not_depend_on_partitioning(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            results.append(sorted((tuple(r) for r in standard.directory_dump(spark, folder).collect()), key=repr))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
    assert results[0]

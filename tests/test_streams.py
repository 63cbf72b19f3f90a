"""Streams and incremental tables end equal to the batch jobs, also after a restart on the same state."""

import os
import tempfile

import pytest

from crawlframe.plans import standard
from crawlframe.streaming import jobs


@pytest.fixture(scope="module")
def folder(data_dir):
    path = os.path.join(data_dir, "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd sample")
    return path


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def state_root(spark):
    return tempfile.mkdtemp(prefix="stream-state-", dir=spark.conf.get("spark.checkpoint.dir"))


def test_fetch_outcomes_stream_equals_batch_and_resumes(spark, folder):
    root = state_root(spark)
    want = rows(standard.resolve_responses(spark, folder))
    assert rows(jobs.stream_fetch_outcomes(spark, folder, root)) == want
    # A second start on the same checkpoint finds nothing new and changes nothing.
    assert rows(jobs.stream_fetch_outcomes(spark, folder, root)) == want


def test_site_counts_stream_equals_batch_and_never_double_counts(spark, folder):
    root = state_root(spark)
    want = rows(standard.site_crawl_report(spark, folder))
    assert rows(jobs.stream_crawl_report(spark, folder, root)) == want
    assert rows(jobs.stream_crawl_report(spark, folder, root)) == want


def test_business_stream_equals_batch_extraction(spark, folder):
    want = rows(standard.extract_businesses(spark, folder))
    assert rows(jobs.stream_business_records(spark, folder, state_root(spark))) == want


def test_incremental_table_equals_batch_extraction_after_restart(spark, folder):
    root = state_root(spark)
    want = rows(standard.extract_businesses(spark, folder))
    assert rows(jobs.incremental_business_upsert(spark, folder, root)) == want
    # Resuming after the last committed batch leaves the table as it is, without duplicate keys.
    again = rows(jobs.incremental_business_upsert(spark, folder, root))
    assert again == want
    assert len({r[0] for r in again}) == len(again)

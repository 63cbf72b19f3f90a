"""Small log files that wait for a stream are taken together, not in a micro-batch each."""

import glob
import os
import tempfile

import pandas as pd
import pytest

from crawlframe.streaming import jobs
from crawlframe.streaming.outcomes import _outcome_keeper, run_outcome_stream, run_site_count_stream
from tests.helpers import fetch_rows, site_rows

PAGE = "https://www.directory.example/fr/d/geneve/plombier-"


@pytest.fixture
def folder(spark):
    """A crawl folder whose log lies in five files, one made-up page each."""
    path = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))
    for i in range(5):
        log = fetch_rows(spark, [(i, f"{PAGE}{i}", 1, 200, f"<h1>plombier {i}</h1><address>1200 Geneve</address>")])
        log.coalesce(1).write.mode("append").parquet(os.path.join(path, "fetches.parquet"))
    site_rows(spark).write.parquet(os.path.join(path, "sites.parquet"))
    lines = spark.createDataFrame([(1, 1, "1200")], "list_id int, line_no int, line string")
    lines.write.parquet(os.path.join(path, "postal_lines.parquet"))
    return path


def batches(spark, path):
    return spark.read.parquet(path).select("batch_id").distinct().count()


def test_outcomes_take_waiting_files_together(spark, folder):
    sink = run_outcome_stream(spark, os.path.join(folder, "fetches.parquet"), os.path.join(folder, "state"))
    assert sink.latest(spark).count() == 5
    assert batches(spark, sink.changes) == 1


def test_site_counts_take_waiting_files_together(spark, folder):
    sink = run_site_count_stream(spark, os.path.join(folder, "fetches.parquet"), os.path.join(folder, "state"), site_rows(spark))
    assert [tuple(r) for r in sink.counts(spark).collect()] == [(1, "ok", 5)]
    assert batches(spark, sink.deltas) == 1


def test_business_records_take_waiting_files_together(spark, folder):
    root = os.path.join(folder, "state")
    assert jobs.stream_business_records(spark, folder, root).count() == 5
    assert batches(spark, os.path.join(root, "committed_batches")) == 1


def test_a_merged_batch_writes_one_file_for_each_bucket(spark, folder):
    root = os.path.join(folder, "state")
    jobs.stream_business_records(spark, folder, root)
    buckets = glob.glob(os.path.join(root, "businesses", "bucket=*"))
    assert len(glob.glob(os.path.join(root, "businesses", "bucket=*", "version=*", "*.parquet"))) == len(buckets) > 1


class KeptState:
    """What a stream remembers of one group."""

    exists, get = False, None

    def update(self, value):
        self.exists, self.get = True, value


def test_one_call_keeps_the_outcomes_of_many_urls():
    state, keep = KeptState(), _outcome_keeper(3)

    def moves(*records):
        batch = pd.DataFrame(records, columns=["url", "attempt", "fetch_id", "status"])
        return {tuple(row) for part in keep((0,), iter([batch]), state) for row in part.itertuples(index=False)}

    assert moves(("a", 1, 5, 200), ("b", 1, 6, 500), ("c", 4, 7, 200)) == {("a", "ok", None), ("b", "failed", None), ("c", "failed", None)}
    # The first record of attempt 1 of "a" comes late; "b" is answered at its second attempt; "c" stays as it was.
    assert moves(("a", 1, 4, 404), ("b", 2, 8, 200), ("c", 5, 9, 200)) == {("a", "not_found", "ok"), ("b", "ok", "failed")}
    assert moves(("a", 1, 5, 200), ("b", 1, 6, 500)) == set()

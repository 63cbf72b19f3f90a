"""Streaming and incremental directory jobs over a crawl folder, taking ``(spark, location)``.

Each run keeps its state (stream checkpoints, changelogs, the business table)
in a new folder below the session's shared folder and returns the final table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.plans.standard import ATTEMPTS, STANDARD
from crawlframe.schemas import RECORD_FIELDS
from crawlframe.session import broadcast_if_small, work_path
from crawlframe.sources import tables as T
from crawlframe.sources.postal import normalise_postal_codes, read_postal_codes
from crawlframe.streaming.incremental import IncrementalBusinessTable, run_incremental
from crawlframe.streaming.outcomes import read_fetch_stream, run_outcome_stream, run_site_count_stream


def _log_path(location: str) -> str:
    return os.path.join(location, "fetches.parquet")


def stream_fetch_outcomes(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """URL outcomes resolved from the log read as a stream (3 attempts)."""
    sink = run_outcome_stream(spark, _log_path(location), root or work_path(spark, "stream_fetch_outcomes"), ATTEMPTS)
    return sink.latest(spark)


def stream_crawl_report(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Running per-site URL counts by outcome, maintained from the log stream."""
    sites = broadcast_if_small(T.read_sites(spark, location).select("site_id", "domain"))
    sink = run_site_count_stream(spark, _log_path(location), root or work_path(spark, "stream_crawl_report"), sites, ATTEMPTS)
    return sink.counts(spark)


def _standard_table(spark: SparkSession, location: str, root: str) -> IncrementalBusinessTable:
    site = T.read_sites(spark, location).where(F.col("site_id") == STANDARD.site_id).first()
    lines = T.read_postal_lines(spark, location).where(F.col("list_id") == STANDARD.postal_list_id)
    codes = normalise_postal_codes(read_postal_codes(lines)).select("code")
    profile = {"domain": site.domain, "detail_marker": site.detail_marker, "entity_types": list(site.entity_types)}
    return IncrementalBusinessTable(root, STANDARD.keyword, profile, codes, STANDARD.max_retries)


def stream_business_records(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """Business records of the standard query, extracted as fetches arrive in the log stream."""
    root = root or work_path(spark, "stream_business_records")
    table = _standard_table(spark, location, root)
    query = (
        read_fetch_stream(spark, _log_path(location))
        .writeStream.foreachBatch(table.process_batch)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.table(spark)


def incremental_business_upsert(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """The standard query's business table, merged batch by batch of logged_at (weekly windows)."""
    root = root or work_path(spark, "incremental_business_upsert")
    table = _standard_table(spark, location, root)
    return run_incremental(table, T.read_fetches(spark, location), hours=24 * 7).select(*RECORD_FIELDS)

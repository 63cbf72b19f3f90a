"""Every version of each business's details over the crawls of its page.

The history is an append-only table. A crawl adds the versions that it starts and, for those it ends, the same version
again with its end; the latest row of a version counts. Extending the history reads the stored versions and the pages of
the new crawl, never the pages of earlier ones.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.plans.revisits import RevisitedDirectory, revisited_directory
from crawlframe.plans.standard import ATTEMPTS
from crawlframe.schemas import CONTACT_FIELDS
from crawlframe.session import read_or_create, work_path

VERSION_COLUMNS = ["site_id", "source_url", "version", "valid_from", "valid_to", *CONTACT_FIELDS]
HISTORY_SCHEMA = (
    "site_id int, source_url string, version int, valid_from timestamp, valid_to timestamp, "
    + ", ".join(f"{c} string" for c in CONTACT_FIELDS) + ", crawl int"
)


def read_history(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The versions at ``path``, as they stood before the crawl numbered ``before`` if that is given."""
    rows = read_or_create(spark, os.path.join(path, "versions"), HISTORY_SCHEMA, "crawl")
    if before is not None:
        rows = rows.where(F.col("crawl") < before)
    latest = rows.groupBy("site_id", "source_url", "version").agg(
        F.max(F.struct("crawl", "valid_to", "valid_from", *CONTACT_FIELDS)).alias("v")
    )
    return latest.select("site_id", "source_url", "version", "v.valid_from", "v.valid_to", *[f"v.{c}" for c in CONTACT_FIELDS])


def observations(directory: RevisitedDirectory, index: CrawlIndex) -> DataFrame:
    """site_id, source_url, seen_at and the contact fields of each page in ``index``; ``gone`` marks removed ones, without fields."""
    decided = index.decisions.where(F.col("decided_attempt") <= ATTEMPTS)
    times = index.log.select("url", "fetch_id", "fetched_at").join(decided.select("url", "fetch_id"), ["url", "fetch_id"])
    times = times.groupBy(F.col("url").alias("source_url")).agg(F.min("fetched_at").alias("seen_at"))
    records = directory.records(index, directory.pages(index)).withColumn("gone", F.lit(False))
    gone = directory.of_sites(decided.where(F.col("status_code") == 404).select("url")).select(
        "site_id", F.col("url").alias("source_url"), F.lit(True).alias("gone")
    )
    return records.unionByName(gone, allowMissingColumns=True).join(times, "source_url")


def extend_history(spark: SparkSession, path: str, seen: DataFrame, crawl: int) -> None:
    """Take the ``observations`` of one crawl into the history at ``path``. Crawls are numbered in their order.

    Doing it again after a stop adds the same rows again, which count once.
    """
    known = read_history(spark, path, before=crawl)
    last = known.groupBy("site_id", "source_url").agg(F.max(F.struct("version", "valid_from", "valid_to", *CONTACT_FIELDS)).alias("last"))
    both = seen.join(last, ["site_id", "source_url"], "left")
    is_open = F.col("last").isNotNull() & F.col("last.valid_to").isNull()
    same = F.lit(True)
    for c in CONTACT_FIELDS:
        same &= F.col(c).eqNullSafe(F.col(f"last.{c}"))
    ends = is_open & (F.col("gone") | ~same)
    starts = ~F.col("gone") & (~is_open | ~same)
    ended = both.where(ends).select(
        "site_id", "source_url", "last.version", "last.valid_from", F.col("seen_at").alias("valid_to"), *[f"last.{c}" for c in CONTACT_FIELDS]
    )
    started = both.where(starts).select(
        "site_id", "source_url", (F.coalesce("last.version", F.lit(0)) + 1).alias("version"), F.col("seen_at").alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"), *CONTACT_FIELDS,
    )
    rows = ended.unionByName(started).withColumn("crawl", F.lit(crawl))
    rows.write.mode("append").partitionBy("crawl").parquet(os.path.join(path, "versions"))


def business_history(spark: SparkSession, location: str, history_path: str | None = None) -> DataFrame:
    """The history of every business over both crawls in ``location``, stored at ``history_path`` and returned.

    A version holds from the visit that first showed its details until the one that showed others or none; ``valid_to``
    is null while it is current. Failed visits and unchanged pages change nothing.
    """
    path = history_path or work_path(spark, "business_history")
    directory = revisited_directory(spark, location)
    for crawl, index in enumerate((directory.first, directory.second), 1):
        extend_history(spark, path, observations(directory, index), crawl)
    return read_history(spark, path).select(*VERSION_COLUMNS)

"""What the next crawl of all directories has to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.plans.revisits import revisited_directory
from crawlframe.plans.standard import ATTEMPTS, directory_pipeline
from crawlframe.session import work_path
from crawlframe.sinks import write_partitioned
from crawlframe.sources import crawl as C

MOST_DAYS = 30


def last_visits(index: CrawlIndex) -> DataFrame:
    """url, outcome, has_body, decided_at and last_fetched of every URL in the log of ``index``."""
    visits = index.log.where(C.valid_attempts(index.log)).select("url", "fetch_id", "fetched_at")
    deciding = index.decisions.select("url", F.col("fetch_id").alias("_deciding"), "decided_attempt", "status_code", "has_body")
    times = visits.join(deciding.select("url", "_deciding"), "url").groupBy("url").agg(
        F.max("fetched_at").alias("last_fetched"), F.max(F.when(F.col("fetch_id") == F.col("_deciding"), F.col("fetched_at"))).alias("decided_at")
    )
    outcome = C.outcome_under(F.col("decided_attempt"), F.col("status_code"), F.lit(ATTEMPTS))
    return deciding.select("url", outcome.alias("outcome"), "has_body").join(times, "url")


def next_crawl_plan(spark: SparkSession, location: str, output_path: str | None = None, most_days: int = MOST_DAYS) -> DataFrame:
    """site_id, url, reason and last_fetched of every business page to fetch, written partitioned by site_id and returned.

    'new': known from a sitemap, a result page or a redirect, but never fetched; 'failed' and 'empty': the last crawl
    that tried got no answer or an empty page; 'old': its page was fetched over ``most_days`` days before the newest record.
    """
    directory = revisited_directory(spark, location)
    first, second = directory.first, directory.second
    logged = [log.select("url") for log in (first.log, second.log)] + [second.log.select(F.col("final_url").alias("url"))]
    urls = logged[0].unionByName(logged[1]).unionByName(logged[2]).where("url is not null").distinct()
    found = directory_pipeline(spark, location).candidates.select("url", F.col("run_id").cast("int").alias("_site"))
    known = directory.of_sites(urls).select("site_id", "url").unionByName(
        directory.of_sites(found).where("site_id = _site").select("site_id", "url")
    ).distinct()
    again = last_visits(second)
    visits = again.unionByName(last_visits(first).join(again.select("url"), "url", "left_anti"))
    newest = first.log.select("fetched_at").unionByName(second.log.select("fetched_at")).agg(F.max("fetched_at")).first()[0]
    reason = (
        F.when(F.col("outcome").isNull(), "new")
        .when(F.col("outcome") == "failed", "failed")
        .when((F.col("outcome") == "ok") & ~F.col("has_body"), "empty")
        .when((F.col("outcome") == "ok") & (F.col("decided_at") < F.lit(newest) - F.make_dt_interval(F.lit(most_days))), "old")
    )
    plan = known.join(visits, "url", "left").select("site_id", "url", reason.alias("reason"), "last_fetched")
    path = output_path or work_path(spark, "next_crawl_plan")
    write_partitioned(plan.where("reason is not null"), path, "site_id")
    return spark.read.schema(plan.schema).parquet(path).select(*plan.columns)

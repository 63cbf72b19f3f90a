"""Site profiles derived from the crawl itself, for directories that nobody has described yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.functions.text import nullif_empty, strip
from crawlframe.plans.standard import ATTEMPTS, crawl_index

#: JSON-LD types that make a page the page of a business.
BUSINESS_TYPES = ("localbusiness", "professionalservice", "organization", "dentist", "physician", "store")


def derive_site_profiles(spark: SparkSession, location: str) -> DataFrame:
    """One row per host with business pages: how its detail URLs look, and where its sitemaps start.

    A business page has three path segments or more and a JSON-LD object of a business type. The most frequent second
    segment of a host's business pages is its ``detail_marker`` (the first in code-point order among equals);
    ``languages`` are the first segments of the pages with that marker, ``business_pages`` their number. ``root_url`` is
    the first sitemap that the host's robots.txt names, null without one.
    """
    index = crawl_index(spark, location)
    accepted = F.array(*map(F.lit, BUSINESS_TYPES))
    pages = index.all_summaries.where(
        (F.col("decided_attempt") <= ATTEMPTS) & F.exists("entities", lambda e: F.arrays_overlap(e["types"], accepted))
    )
    segments = U.segments(F.col("url"))
    by_language = (
        pages.where(U.parsable(F.col("url")) & (U.host(F.col("url")) != "") & (F.size(segments) >= 3))
        .groupBy(U.host(F.col("url")).alias("host"), F.get(segments, 1).alias("marker"), F.get(segments, 0).alias("language"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    by_marker = by_language.groupBy("host", "marker").agg(F.sum("n").alias("n"), F.sort_array(F.collect_set("language")).alias("languages"))
    best = by_marker.groupBy("host").agg(F.min(F.struct((-F.col("n")).alias("less"), "marker", "languages")).alias("m"))
    hosts = best.withColumn("base_url", F.concat(F.lit("https://"), F.col("host")))

    robots = index.pages_for(url_filter=F.col("url").endswith("/robots.txt")).where(F.col("decided_attempt") <= ATTEMPTS)
    first = F.get(F.filter(F.split("html", r"\r\n|\r|\n"), lambda line: line.rlike("(?i)^sitemap:")), 0)
    root = nullif_empty(strip(F.regexp_replace(first, "(?i)^sitemap:", "")))
    roots = robots.select(F.regexp_replace("url", r"/robots\.txt$", "").alias("base_url"), root.alias("root_url"))
    return hosts.join(roots, "base_url", "left").select(
        "host", F.regexp_replace("host", r"^www\.", "").alias("domain"), "base_url", "root_url", F.col("m.marker").alias("detail_marker"),
        F.col("m.languages").alias("languages"), (-F.col("m.less")).alias("business_pages"),
    )

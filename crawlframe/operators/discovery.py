"""From routed sitemap entries to the search and detail URLs of each query.

Entries are filtered per query, deduplicated per (query, kind, url) keeping the
earliest position, ranked in breadth-first sitemap order and cut at the caps.
The rank is computed in two levels so that no task holds a whole site: the
position inside a sitemap (a sitemap is bounded by the protocol), plus the
number of kept entries in the sitemaps before it (one row per sitemap).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.operators.keywords import join_by_keyword
from crawlframe.operators.url_filters import detail_url_filter, domain_filter, search_url_filter


def filter_entries(entries: DataFrame, runs: DataFrame) -> DataFrame:
    """Entries that pass the domain test and the kind's URL test, one row per (run, entry)."""
    url = F.col("url")
    asked = F.when(F.col("kind") == "search", F.transform(U.query_values(url, "what"), F.lower))
    texts = F.concat(F.array(F.lower(url)), F.coalesce(asked, F.array().cast("array<string>")))
    joined = join_by_keyword(entries, texts, runs, ["site_id", "max_retries"])
    keep = domain_filter(url, F.col("domain")) & F.when(
        F.col("kind") == "search", search_url_filter(url, F.col("keyword"), F.col("language"))
    ).otherwise(detail_url_filter(url, F.col("keyword"), F.col("detail_marker")))
    return joined.where(keep)


def distinct_urls(filtered: DataFrame) -> DataFrame:
    """run_id, kind, url, sitemap, depth, path, pos: each (run, kind, url) at its earliest position."""
    first = filtered.groupBy("run_id", "kind", "url").agg(F.min(F.struct("depth", "path", "pos", "sitemap")).alias("m"))
    return first.select(
        "run_id", "kind", "url",
        F.col("m.sitemap").alias("sitemap"), F.col("m.depth").alias("depth"), F.col("m.path").alias("path"), F.col("m.pos").alias("pos"),
    )


def rank_urls(distinct: DataFrame) -> DataFrame:
    """Add ``rank``: 1-based position per (run, kind) by the sitemap's (depth, path), then pos."""
    in_sitemap = Window.partitionBy("run_id", "kind", "sitemap").orderBy("pos")
    local = distinct.withColumn("_local", F.row_number().over(in_sitemap))
    per_sitemap = local.groupBy("run_id", "kind", "sitemap", "depth", "path").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("run_id", "kind").orderBy("depth", "path").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_sitemap.select("run_id", "kind", "sitemap", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return local.join(offsets, ["run_id", "kind", "sitemap"]).withColumn(
        "rank", (F.col("_before") + F.col("_local")).cast("int")
    ).drop("_local", "_before")


def cap_urls(ranked: DataFrame, runs: DataFrame) -> DataFrame:
    """Keep the first N of each kind; N is the run's cap for that kind, null meaning no cap."""
    caps = runs.select("run_id", "max_search_pages", "max_detail_pages")
    cap = F.when(F.col("kind") == "search", F.col("max_search_pages")).otherwise(F.col("max_detail_pages"))
    return ranked.join(caps, "run_id").where(cap.isNull() | (F.col("rank") <= cap)).drop("max_search_pages", "max_detail_pages")

"""Sitemap documents, their edges and entries, and the breadth-first closure from a site's root.

A sitemap document is read once per URL (``sitemap_documents``); indexes give
edges, URL sets give entries. The closure is a loop with one join per level:
the frontier joins the edges, new URLs are kept once with their smallest
(depth, path), and each level is written once as its own table. ``path`` is the list of child
positions from the root, so ordering by (depth, path) reproduces the visit
order of a breadth-first crawl with a FIFO queue. Closures of many sites and
retry settings run in the same loop, keyed by (site_id, max_retries).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.functions import sitemap_xml as X
from crawlframe.functions import urls as U
from crawlframe.operators.url_filters import domain_filter, route_sitemap, sitemap_follow_filter
from crawlframe.session import broadcast_if_small, checkpoint, checkpoint_counted, union_all


def sitemap_like(url):
    """Bodies worth reading as sitemaps: the URL path ends in '.xml' or '.gz'."""
    p = U.path(url)
    return p.endswith(".xml") | p.endswith(".gz")


def inflate_sitemaps(bodies: DataFrame, max_retries: int | None = None) -> DataFrame:
    """url, content, error: '.gz' sitemaps decompressed; bad gzip data becomes an error row.

    ``bodies`` are ok bodies (see ``sources.crawl.ok_bodies``); ``max_retries``
    None keeps every ok body whatever attempt decided it.
    """
    rows = bodies.where(sitemap_like(F.col("url")))
    if max_retries is not None:
        rows = rows.where(F.col("decided_attempt") <= max_retries)
    inflated = rows.select("url", "decided_attempt", X.inflated(F.col("url"), F.col("content")).alias("z"))
    return inflated.select("url", "decided_attempt", F.col("z.content").alias("content"), F.col("z.error").alias("error"))


def parse_sitemaps(inflated: DataFrame) -> DataFrame:
    """url, kind, locs for inflated sitemaps without an error."""
    parsed = inflated.where(F.col("error").isNull()).select("url", "decided_attempt", X.parsed(F.col("content")).alias("p"))
    return parsed.select("url", "decided_attempt", F.col("p.kind").alias("kind"), F.col("p.locs").alias("locs"))


def sitemap_documents(bodies: DataFrame) -> DataFrame:
    """Every sitemap-like ok body read once: url, decided_attempt, error, kind, locs.

    Checkpointed: closures, entries and reports all read it, and the
    decompression and XML parsing must not run again for each of them.
    """
    rows = bodies.where(sitemap_like(F.col("url")))
    z = X.inflated(F.col("url"), F.col("content"))
    step = rows.select("url", "decided_attempt", z.alias("z"))
    parsed = step.select(
        "url",
        "decided_attempt",
        F.col("z.error").alias("error"),
        F.when(F.col("z.error").isNull(), X.parsed(F.col("z.content"))).alias("p"),
    )
    docs = parsed.select(
        "url", "decided_attempt", "error", F.col("p.kind").alias("kind"), F.coalesce(F.col("p.locs"), F.array().cast("array<string>")).alias("locs")
    )
    return checkpoint(docs)


def sitemap_children(parsed: DataFrame) -> DataFrame:
    """parent, pos, child: one edge per loc of each sitemap index, 0-based position."""
    return parsed.where(F.col("kind") == "sitemapindex").select(
        F.col("url").alias("parent"), F.posexplode("locs").alias("pos", "child")
    )


def sitemap_urls(parsed: DataFrame) -> DataFrame:
    """sitemap, pos, url: one row per loc of each URL set."""
    return parsed.where(F.col("kind") == "urlset").select(
        F.col("url").alias("sitemap"), F.posexplode("locs").alias("pos", "url")
    )


def route_sitemaps(entries: DataFrame) -> DataFrame:
    """sitemap, pos, url, kind: entries labelled by their sitemap's URL; unlabelled ones dropped."""
    return entries.select("sitemap", "pos", "url", route_sitemap(F.col("sitemap")).alias("kind")).where(
        F.col("kind").isNotNull()
    )


def sitemap_closure(docs: DataFrame, roots: DataFrame) -> DataFrame:
    """Sitemaps reachable from each root through followed index edges, once each.

    ``roots``: site_id, max_retries, root_url, domain (one row per closure key).
    ``docs``: ``sitemap_documents``. A sitemap is expanded when it is on the
    site's domain, decided ok within max_retries, and an index. Off-domain URLs
    are neither listed nor expanded. Result: site_id, max_retries, url, depth,
    path, rank (1-based order by depth then path within the key).
    """
    key = ["site_id", "max_retries"]
    start = roots.where(domain_filter(F.col("root_url"), F.col("domain"))).select(
        *key, "root_url", "domain", F.col("root_url").alias("url"), F.lit(0).alias("depth"), F.array().cast("array<int>").alias("path")
    )
    # Index edges carry the attempt that decided their parent, so a run's retry budget filters them directly.
    edges = docs.where(F.col("kind") == "sitemapindex").select(
        F.col("url").alias("parent"), "decided_attempt", F.posexplode("locs").alias("pos", "child")
    )
    frontier, width = checkpoint_counted(start)
    levels = [frontier]
    seen = width
    depth = 0
    while width > 0:
        # Everything reached so far is the union of the level tables (files, never rewritten);
        # both it and the frontier are broadcast when their counts, taken while writing, are small.
        reached = broadcast_if_small(union_all(levels).select(*key, "url"), known_rows=seen)
        step = (
            broadcast_if_small(frontier, known_rows=width)
            .join(edges, F.col("url") == F.col("parent"))
            .where((F.col("decided_attempt") <= F.col("max_retries")) & sitemap_follow_filter(F.col("child"), F.col("root_url")))
            .where(domain_filter(F.col("child"), F.col("domain")))
            .select(*key, "root_url", "domain", F.col("child").alias("url"), F.concat("path", F.array("pos")).alias("path"))
        )
        fresh = (
            step.join(reached, [*key, "url"], "left_anti")
            .groupBy(*key, "root_url", "domain", "url")
            .agg(F.min("path").alias("path"))
            .withColumn("depth", F.lit(depth + 1))
            .select(*key, "root_url", "domain", "url", "depth", "path")
        )
        frontier, width = checkpoint_counted(fresh)
        if width > 0:
            levels.append(frontier)
            seen += width
        depth += 1
    reached = union_all(levels)
    w = Window.partitionBy(*key).orderBy("depth", "path")
    return reached.select(*key, "url", "depth", "path", F.row_number().over(w).cast("int").alias("rank"))


def closure_entries(closure: DataFrame, docs: DataFrame) -> DataFrame:
    """Routed entries of the URL sets in each closure.

    Columns: site_id, max_retries, sitemap, depth, path, pos, url, kind.
    """
    urlsets = docs.where(F.col("kind") == "urlset").select(F.col("url").alias("sitemap"), "decided_attempt", "locs")
    reached = closure.select("site_id", "max_retries", F.col("url").alias("sitemap"), "depth", "path")
    joined = reached.join(urlsets, "sitemap").where(F.col("decided_attempt") <= F.col("max_retries"))
    entries = joined.select(
        "site_id", "max_retries", "sitemap", "depth", "path", F.posexplode("locs").alias("pos", "url")
    )
    return entries.withColumn("kind", route_sitemap(F.col("sitemap"))).where(F.col("kind").isNotNull())

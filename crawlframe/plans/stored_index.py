"""An index of a crawl that outlives the session that made it, and grows with the log.

The folder holds three append-only tables: ``attempts``, the narrow part of each log record; ``bodies``, what the deciding
bodies contain, parsed once; and ``updates``, the versions that are complete. An update reads only narrow columns of the
log to find the records it doesn't know, and opens only the bodies that decide a URL and were never parsed. Questions are
answered from the folder alone, without the log. A stopped update leaves rows of a version that never counts.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.operators import pages as P
from crawlframe.operators import sitemaps as S
from crawlframe.schemas import CONTACT_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint_observed, read_or_create, work_path
from crawlframe.sources import crawl as C
from crawlframe.sources import tables as T

ATTEMPT_SCHEMA = "fetch_id long, url string, attempt int, status_code int, has_body boolean, fetched_at timestamp, version string"
ENTITY_TYPE = "array<struct<ordinal: int, types: array<string>, " + ", ".join(f"{c}: string" for c in CONTACT_FIELDS) + ">>"
BODY_SCHEMA = (
    "url string, fetch_id long, kind string, locs array<string>, next_url string, "
    f"entities {ENTITY_TYPE}, h_name string, h_address string, h_zipcode string, h_city string, h_phone string, h_email string, "
    "h_site_link struct<chosen: boolean, href: string>, h_http_hrefs array<string>, version string"
)


def _stored(rows: DataFrame) -> tuple[DataFrame, dict]:
    return checkpoint_observed(rows, low=F.min("fetch_id"), high=F.max("fetch_id"))


def _between(log: DataFrame, seen: dict) -> DataFrame:
    """The part of ``log`` that can hold the observed records. In a log that is written in order, the rest isn't read."""
    return log.where(F.col("fetch_id").between(seen["low"], seen["high"]))


class StoredCrawlIndex:
    """The index in the folder ``path``, which an update creates if it isn't there yet.

    ``next_labels`` are the texts that mark a link to the next result page.
    """

    def __init__(self, spark: SparkSession, path: str, next_labels: list[str]):
        self.spark = spark
        self.path = path
        self.next_labels = F.array(*[F.lit(label) for label in next_labels]).cast("array<string>")

    def _table(self, name: str, schema: str) -> DataFrame:
        """The rows of complete updates."""
        updates = read_or_create(self.spark, os.path.join(self.path, "updates"), "version string")
        rows = read_or_create(self.spark, os.path.join(self.path, name), schema, "version")
        return rows.join(broadcast_if_small(updates), "version", "left_semi").drop("version")

    @property
    def attempts(self) -> DataFrame:
        """One row per known log record, without its body."""
        return self._table("attempts", ATTEMPT_SCHEMA)

    @property
    def bodies(self) -> DataFrame:
        """What each parsed body contains; for pages the columns of ``operators.pages.summarise_pages``, without the markup."""
        return self._table("bodies", BODY_SCHEMA)

    def _append(self, rows: DataFrame, name: str, version: str) -> None:
        rows.withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").parquet(os.path.join(self.path, name))

    def update(self, log: DataFrame) -> int:
        """Take in what ``log`` has beyond the index; returns the number of new records.

        ``log`` is the whole log so far, or all of it that isn't indexed yet and may still decide a URL.
        """
        known = self.attempts
        fresh, seen = _stored(
            log.where(C.valid_attempts(log)).select("fetch_id", "url", "attempt", "status_code", "fetched_at")
            .join(known.select("fetch_id"), "fetch_id", "left_anti").dropDuplicates(["fetch_id"])
        )
        if not seen["rows"]:
            return 0
        filled = _between(log, seen).where((F.col("status_code") == 200) & (F.length("content") > 0)).select("fetch_id").distinct()
        new = fresh.join(filled.withColumn("has_body", F.lit(True)), "fetch_id", "left").fillna(False, ["has_body"])
        version = uuid.uuid4().hex
        self._append(new, "attempts", version)
        new = self.spark.read.schema(ATTEMPT_SCHEMA).parquet(os.path.join(self.path, "attempts")).where(F.col("version") == version)
        decisions = C.decisions_of(known.unionByName(new.drop("version")).join(new.select("url").distinct(), "url", "left_semi"))
        open_ = decisions.where((F.col("status_code") == 200) & F.col("has_body")).join(
            self.bodies.select("url", "fetch_id"), ["url", "fetch_id"], "left_anti"
        )
        wanted, asked = _stored(open_)
        if asked["rows"]:
            wanted = broadcast_if_small(wanted, known_rows=asked["rows"])
            self._append(self._parsed(C.ok_bodies(_between(log, asked), wanted)), "bodies", version)
        self.spark.createDataFrame([(version,)], "version string").write.mode("append").parquet(os.path.join(self.path, "updates"))
        return int(seen["rows"])

    def _parsed(self, bodies: DataFrame) -> DataFrame:
        is_sitemap = S.sitemap_like(F.col("url"))
        ids = bodies.select("url", "fetch_id")
        documents = S.sitemap_documents(bodies.where(is_sitemap)).join(ids, "url").select(
            "url", "fetch_id", F.coalesce("error", "kind").alias("kind"), F.when(F.col("error").isNull(), F.col("locs")).alias("locs")
        )
        pages = bodies.where(~is_sitemap).select("url", "fetch_id", "decided_attempt", C.decoded(F.col("content")).alias("html"))
        next_url = F.when(F.lower(U.path(F.col("url"))).contains("search"), P.next_page_url(F.col("f"), self.next_labels))
        summaries = P.summarise_pages(P.with_facts(pages), "fetch_id", F.lit("page").alias("kind"), next_url.alias("next_url"))
        return documents.unionByName(summaries.drop("html", "decided_attempt"), allowMissingColumns=True)

    def contents(self, max_retries: int = 3) -> DataFrame:
        """url, outcome, kind, locs, entities, next_url: one row per URL, for a crawl that allows ``max_retries`` attempts.

        kind is 'sitemapindex', 'urlset', 'other', 'malformed' or 'gzip' (bad compressed data) for sitemaps, 'page' for
        other bodies, null without a body. locs and entities are numbers; those that don't apply to the kind are null.
        """
        decided = C.decisions_of(self.attempts)
        outcome = C.outcome_under(F.col("decided_attempt"), F.col("status_code"), F.lit(max_retries))
        joined = decided.withColumn("outcome", outcome).join(self.bodies, ["url", "fetch_id"], "left")
        seen = F.col("outcome") == "ok"
        return joined.select(
            "url", "outcome", F.when(seen, F.col("kind")).alias("kind"),
            F.when(seen & F.col("locs").isNotNull(), F.size("locs")).alias("locs"),
            F.when(seen & (F.col("kind") == "page"), F.size("entities")).alias("entities"),
            F.when(seen, F.col("next_url")).alias("next_url"),
        )


def indexed_crawl(spark: SparkSession, location: str, index_path: str | None = None, site_id: int = 1) -> DataFrame:
    """What the crawl in ``location`` contains, from the index at ``index_path`` after bringing it up to date.

    Without a path, the index goes into a new folder below the shared one. Next links are read with the labels of ``site_id``.
    """
    labels = T.read_sites(spark, location).where(F.col("site_id") == site_id).select("next_labels").first()
    index = StoredCrawlIndex(spark, index_path or work_path(spark, "crawl_index"), list(labels[0]) if labels else [])
    index.update(T.read_fetches(spark, location))
    return index.contents()

"""Directories kept current by a second, partial crawl.

The crawl folder also holds ``revisits``, the fetch log of detail pages that
were fetched again later. A revisit that gives a page replaces the first
crawl's page, one that gives a 404 removes it, and any other leaves it as it
was. Reports on what changed parse only the revisited pages, in both logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import pages as P
from crawlframe.operators.keywords import join_by_keyword
from crawlframe.operators.records import business_key, postal_filter
from crawlframe.operators.url_filters import detail_url_filter
from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.plans.runs import numbered_questions, saved_search_runs, with_usable_postal_list
from crawlframe.plans.standard import ATTEMPTS, crawl_index
from crawlframe.schemas import CONTACT_FIELDS, RECORD_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint, resumable_path, work_path
from crawlframe.sinks import write_partitioned
from crawlframe.sources import crawl as C
from crawlframe.sources import tables as T
from crawlframe.sources.postal import normalise_postal_codes, read_postal_codes
from crawlframe.streaming.progress import finished_partitions, read_search_results, write_search_results


class RevisitedDirectory:
    """The detail pages of every site in two crawls, and the business records on them."""

    def __init__(self, first: CrawlIndex, second: CrawlIndex, sites: DataFrame):
        self.first = first
        self.second = second
        self.sites = broadcast_if_small(sites.select("site_id", "domain", "detail_marker", "entity_types"))

    def pages(self, index: CrawlIndex) -> DataFrame:
        """url, fetch_id of the pages that ``index`` has within the allowed attempts."""
        return index.page_index.where(F.col("decided_attempt") <= ATTEMPTS).select("url", "fetch_id")

    @property
    def gone(self) -> DataFrame:
        """url of what the second crawl found to be removed."""
        removed = (F.col("decided_attempt") <= ATTEMPTS) & (F.col("status_code") == 404)
        return self.second.decisions.where(removed).select("url")

    def of_sites(self, urls: DataFrame) -> DataFrame:
        """``urls`` that are a detail page of a site, with that site's profile."""
        owned = C.url_sites(urls, self.sites).join(self.sites, "site_id")
        return owned.where(detail_url_filter(F.col("url"), "", F.col("detail_marker")))

    def records(self, index: CrawlIndex, urls: DataFrame, *extra: Column) -> DataFrame:
        """site_id, the record fields and ``extra`` for the pages that ``index`` has of ``urls``.

        ``extra`` may use the page summary, the markup and ``hrefs``, the link targets of the page.
        """
        wanted = self.of_sites(self.pages(index).join(urls.select("url"), "url", "left_semi"))
        summaries = P.summarise_pages(P.with_facts(index.pages_for(wanted)), P.link_targets(F.col("f")).alias("hrefs"))
        entity = P.business_entity(F.col("entities"), F.col("entity_types"))
        return self.of_sites(summaries).select(
            "site_id", F.col("url").alias("source_url"), *P.business_record_columns(entity, F.col("domain")), *extra
        )

    def current(self, *extra: Column) -> DataFrame:
        """site_id, the record fields and ``extra`` (see ``records``) of every business after the second crawl."""
        again = self.pages(self.second)
        settled = again.select("url").unionByName(self.gone)
        kept = self.pages(self.first).join(settled, "url", "left_anti")
        return self.records(self.second, again, *extra).unionByName(self.records(self.first, kept, *extra))

    def changes(self) -> DataFrame:
        """site_id, source_url, change, fields, moved_to (see ``directory_changes``)."""
        again = self.pages(self.second)
        log = self.second.log.select("url", "fetch_id", "final_url")
        final = again.join(log, ["url", "fetch_id"]).dropDuplicates(["url"]).select(F.col("url").alias("source_url"), "final_url")
        before = self.records(self.first, again)
        before = before.select("site_id", "source_url", F.struct(*CONTACT_FIELDS).alias("before"))
        both = self.records(self.second, again).join(before, ["site_id", "source_url"], "left").join(final, "source_url")
        differing = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), c) for c in CONTACT_FIELDS]))
        none = F.array().cast("array<string>")
        opened = F.col("before").isNull()
        change = (
            F.when(opened, "opened")
            .when(F.col("final_url") != F.col("source_url"), "moved")
            .when(F.size(differing) > 0, "updated")
        )
        kept = both.select(
            "site_id", "source_url", change.alias("change"), F.when(opened, none).otherwise(differing).alias("fields"),
            F.when(change == "moved", F.col("final_url")).alias("moved_to"),
        ).where(F.col("change").isNotNull())
        closed = self.of_sites(self.pages(self.first).join(self.gone, "url", "left_semi")).select(
            "site_id", F.col("url").alias("source_url"), F.lit("closed").alias("change"), none.alias("fields"),
            F.lit(None).cast("string").alias("moved_to"),
        )
        return kept.unionByName(closed)

    def new_matches(self, questions: DataFrame, codes: DataFrame) -> DataFrame:
        """run_id and the record fields of businesses that match a question only since the second crawl.

        ``questions`` has run_id, site_id and keyword, ``codes`` run_id and code. A page that was not
        fetched again matches as before, so only revisited ones are read.
        """
        again = self.pages(self.second)
        asked = broadcast_if_small(questions.select("run_id", "site_id", "keyword"))
        codes = broadcast_if_small(codes)

        def matches(index: CrawlIndex) -> DataFrame:
            records = self.records(index, again, F.lower("html").alias("_markup"))
            hits = join_by_keyword(records, F.array("_markup"), asked, ["site_id"]).where(F.col("_markup").contains(F.col("keyword")))
            return postal_filter(hits.select("run_id", *RECORD_FIELDS), codes)

        known = matches(self.first).select("run_id", "source_url")
        return matches(self.second).join(known, ["run_id", "source_url"], "left_anti")


def revisited_directory(spark: SparkSession, location: str) -> RevisitedDirectory:
    second = CrawlIndex(T.read_revisits(spark, location))
    return RevisitedDirectory(crawl_index(spark, location), second, T.read_sites(spark, location))


def refreshed_directory(spark: SparkSession, location: str, output_path: str | None = None) -> DataFrame:
    """Every business of every site after the second crawl, written partitioned by site_id and returned."""
    path = output_path or work_path(spark, "refreshed_directory")
    records = revisited_directory(spark, location).current()
    write_partitioned(records, path, "site_id")
    return spark.read.schema(records.schema).parquet(path).select("site_id", *RECORD_FIELDS)


def directory_changes(spark: SparkSession, location: str) -> DataFrame:
    """What the second crawl changed, one row per business listing that opened, closed, moved or was updated.

    'moved': the address now redirects to ``moved_to``. ``fields`` names the
    contact fields that differ for 'moved' and 'updated'.
    """
    return revisited_directory(spark, location).changes()


def merged_directory(spark: SparkSession, location: str) -> DataFrame:
    """One contact list of all sites: each business once, every field from its first listing that has it.

    Listings with the same ``business_key`` are one business; those without a key stand alone. Listings are
    ordered by source_url, then site_id. Each field is a minimum, so a business with very many
    listings is reduced before the shuffle.
    """
    return merge_listings(refreshed_directory(spark, location))


def merge_listings(listings: DataFrame) -> DataFrame:
    """``merged_directory`` of any listings: site_id and the record fields."""
    alone = F.when(business_key().isNull(), F.struct("source_url", "site_id"))
    place = [F.col("source_url"), F.col("site_id")]
    fields = [F.min(F.when(F.col(c).isNotNull(), F.struct(*place, F.col(c).alias("value")))).alias(c) for c in CONTACT_FIELDS]
    per_site = listings.groupBy(business_key().alias("_key"), alone.alias("_alone"), "site_id").agg(
        F.min(F.struct(*place)).alias("_first"), F.count(F.lit(1)).alias("_n"), *fields
    )
    merged = per_site.groupBy("_key", "_alone").agg(
        F.min("_first").alias("_first"), *[F.min(c).alias(c) for c in CONTACT_FIELDS],
        F.sum("_n").alias("listings"), F.count(F.lit(1)).alias("sites"),
    )
    return merged.select("_first.site_id", "_first.source_url", *[F.col(f"{c}.value").alias(c) for c in CONTACT_FIELDS], "listings", "sites")


def search_alerts(spark: SparkSession, location: str, output_path: str | None = None) -> DataFrame:
    """For every saved search, the businesses that match it since the second crawl and did not before.

    Results are stored by search_id with a mark for each finished search: a rerun
    after a stop goes on with the others. Without a path, reruns over the
    same input files share one below the shared folder.
    """
    searches, lines = T.read_searches(spark, location), T.read_postal_lines(spark, location)
    path = output_path or resumable_path(
        spark, "search_alerts", T.read_fetches(spark, location), T.read_revisits(spark, location),
        T.read_sites(spark, location), lines, searches,
    )
    runs = saved_search_runs(searches).select(F.col("run_id").alias("search_id"), "site_id", "keyword", "postal_list_id")
    done = finished_partitions(spark, path).withColumnRenamed("run_id", "search_id")
    pending = checkpoint(with_usable_postal_list(runs, lines).join(done, "search_id", "left_anti"))
    if not pending.isEmpty():
        question = F.struct("site_id", "keyword", "postal_list_id").alias("question")
        asked = numbered_questions(pending.select("site_id", "keyword", "postal_list_id"))
        codes = normalise_postal_codes(read_postal_codes(lines)).withColumnRenamed("list_id", "postal_list_id")
        run_codes = asked.join(codes, "postal_list_id").select("run_id", "code")
        matches = revisited_directory(spark, location).new_matches(asked, run_codes)
        askers = pending.select("search_id", question).join(asked.select("run_id", question), "question")
        alerts = matches.join(askers, "run_id").select("search_id", *RECORD_FIELDS)
        write_search_results(alerts, pending.select(F.col("search_id").alias("run_id")), path)
    return read_search_results(spark, path)

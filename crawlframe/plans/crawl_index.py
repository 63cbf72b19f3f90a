"""The tables a crawl yields before any question is asked of it.

A ``CrawlIndex`` holds, for one fetch log, the deciding attempt of every URL,
the index of pages with a usable body, every sitemap read once (inflated and
parsed) and every search result page parsed once. These depend on the log
alone, not on a site, keyword or postal list, so every directory question over
the same crawl can share them: build the index once and pass it to each
``DirectoryPipeline``. Each table is written once to the shared folder when
first used.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.operators import pages as P
from crawlframe.operators import sitemaps as S
from crawlframe.session import checkpoint
from crawlframe.sources import crawl as C


class CrawlIndex:
    """Question-independent tables of one fetch log, computed lazily and written once each."""

    def __init__(self, log: DataFrame):
        self.spark = log.sparkSession
        self.log = log

    @cached_property
    def decisions(self) -> DataFrame:
        """url, decided_attempt, status_code, fetch_id, has_body: first decisive attempt per URL.

        One aggregation over the narrow columns of the whole log, written once.
        """
        return checkpoint(C.first_decisions(self.log))

    @cached_property
    def page_index(self) -> DataFrame:
        """url, decided_attempt, fetch_id of every URL whose deciding record is a 200 with a body."""
        ok = self.decisions.where((F.col("status_code") == 200) & F.col("has_body"))
        return ok.select("url", "decided_attempt", "fetch_id")

    def bodies_for(self, urls: DataFrame | None = None, url_filter: Column | None = None) -> DataFrame:
        """url, decided_attempt, fetch_id, content_type, content of ok pages, restricted to ``urls``."""
        wanted = self.decisions
        log = self.log
        if url_filter is not None:
            wanted = wanted.where(url_filter)
            log = log.where(url_filter)
        if urls is not None:
            wanted = wanted.join(urls.select("url").distinct(), "url")
        return C.ok_bodies(log, wanted, self.parse_partitions)

    @cached_property
    def parse_partitions(self) -> int | None:
        """Partitions to spread body decoding and parsing over, or None to parse where the bodies are read.

        A large log is read in many splits, so parsing (the Python step) already
        runs in as many tasks. A log that arrives in fewer splits than the
        session has cores is small by construction; it is spread over the cores
        first, so that a single split does not become a single parsing task.
        """
        cores = self.spark.sparkContext.defaultParallelism
        return cores if self.log.rdd.getNumPartitions() < cores else None

    def pages_for(self, urls: DataFrame | None = None, url_filter: Column | None = None) -> DataFrame:
        """url, decided_attempt, html: decoded bodies (not yet limited by a run's attempts)."""
        return self.bodies_for(urls, url_filter).select(
            "url", "decided_attempt", C.decoded(F.col("content")).alias("html")
        )

    # -- sitemaps ---------------------------------------------------------
    @cached_property
    def sitemap_docs(self) -> DataFrame:
        """Every ok body whose path ends in '.xml' or '.gz', inflated and parsed once (see ``sitemap_documents``)."""
        return S.sitemap_documents(self.bodies_for(url_filter=S.sitemap_like(F.col("url"))))

    @cached_property
    def search_facts(self) -> DataFrame:
        """url, decided_attempt, links, link_paths of every ok page whose path mentions 'search'."""
        is_search = F.lower(U.path(F.col("url"))).contains("search")
        pages = P.with_facts(self.pages_for(url_filter=is_search))
        return checkpoint(
            pages.select("url", "decided_attempt", F.col("f.links").alias("links"), P.link_paths(F.col("f")).alias("link_paths"))
        )

    @cached_property
    def all_summaries(self) -> DataFrame:
        """Site-independent extraction of every ok page (see ``operators.pages.summarise_pages``).

        Pages are parsed and summarised in one pass and only the summary is
        written; the raw page facts are never stored.
        """
        return checkpoint(P.summarise_pages(P.with_facts(self.pages_for())))

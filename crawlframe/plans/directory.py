"""The directory pipeline over a stored crawl: sitemaps -> URLs -> result pages -> records.

``DirectoryPipeline`` evaluates every stage for a table of runs (see
``crawlframe.plans.runs``). Stages are computed lazily. A stage is written as a table in the shared
folder when it feeds a loop, holds parsed pages or sitemaps, or is read by
many later stages, so each page and each sitemap is parsed once per pipeline,
however many runs read it, and a lost executor never redoes more than a few
joins; short derivations in between are recomputed rather than written.

Shuffles: the fetch log is aggregated once on narrow columns (url, attempt,
fetch_id, status); bodies are joined back by URL only for the URLs a stage
needs; small inputs (sites, runs, postal codes) are broadcast behind a size
check; everything else is left to adaptive execution.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.operators import discovery as D
from crawlframe.operators import pages as P
from crawlframe.operators import sitemaps as S
from crawlframe.operators.pagination import chain_endings, pagination_chains
from crawlframe.operators.records import page_keyword_filter, postal_filter
from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.schemas import CONTACT_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint, checkpoint_counted, checkpoint_observed, union_all
from crawlframe.sources import crawl as C
from crawlframe.sources.postal import normalise_postal_codes, read_postal_codes

LABEL_SEP = "\x1f"
SITE_COLUMNS = ["domain", "base_url", "root_url", "languages", "detail_marker", "next_labels", "entity_types"]


class DirectoryPipeline:
    """All stages of the directory question for a set of runs over one crawl."""

    def __init__(self, log: DataFrame, sites: DataFrame, runs: DataFrame, postal_lines: DataFrame | None = None,
                 index: CrawlIndex | None = None):
        self.spark = log.sparkSession
        self.log = log
        self.sites = sites
        self.runs_only = runs
        self.postal_lines = postal_lines
        self.index = index if index is not None else CrawlIndex(log)

    # -- inputs -----------------------------------------------------------
    @cached_property
    def _runs_counted(self) -> tuple[DataFrame, int]:
        sites = self.sites.select("site_id", *SITE_COLUMNS)
        return checkpoint_counted(self.runs_only.join(sites, "site_id"))

    @cached_property
    def runs(self) -> DataFrame:
        """Runs with their site profile columns."""
        return self._runs_counted[0]

    @cached_property
    def small_runs(self) -> DataFrame:
        """The runs, broadcast when their count (taken while writing them) is small."""
        return broadcast_if_small(self.runs, known_rows=self._runs_counted[1])

    # -- the crawl's own tables (shared by every pipeline over the same index) ----
    @property
    def decisions(self) -> DataFrame:
        return self.index.decisions

    @property
    def page_index(self) -> DataFrame:
        return self.index.page_index

    def bodies_for(self, urls: DataFrame | None = None, url_filter: Column | None = None) -> DataFrame:
        return self.index.bodies_for(urls, url_filter)

    def pages_for(self, urls: DataFrame | None = None, url_filter: Column | None = None) -> DataFrame:
        return self.index.pages_for(urls, url_filter)

    @property
    def sitemap_docs(self) -> DataFrame:
        return self.index.sitemap_docs

    @property
    def search_facts(self) -> DataFrame:
        return self.index.search_facts

    @property
    def all_summaries(self) -> DataFrame:
        return self.index.all_summaries

    @cached_property
    def closure(self) -> DataFrame:
        """site_id, max_retries, url, depth, path, rank for every (site, attempts) pair of the runs."""
        roots = self.runs.select("site_id", "max_retries", "root_url", "domain").distinct()
        return S.sitemap_closure(self.sitemap_docs, roots)

    @cached_property
    def entries(self) -> DataFrame:
        return S.closure_entries(self.closure, self.sitemap_docs)

    @cached_property
    def filtered_entries(self) -> DataFrame:
        return D.filter_entries(self.entries, self.small_runs)

    @cached_property
    def distinct_urls(self) -> DataFrame:
        return D.distinct_urls(self.filtered_entries)

    @cached_property
    def ranked_urls(self) -> DataFrame:
        return D.rank_urls(self.distinct_urls)

    @cached_property
    def _discovered_observed(self) -> tuple[DataFrame, dict]:
        capped = D.cap_urls(self.ranked_urls, self.small_runs)
        return checkpoint_observed(capped, search_rows=F.count_if(F.col("kind") == "search"))

    @cached_property
    def discovered(self) -> DataFrame:
        """run_id, kind, url, rank, sitemap, depth, path, pos under the caps."""
        return self._discovered_observed[0]

    # -- result pages -----------------------------------------------------
    @cached_property
    def label_sets(self) -> list[list[str]]:
        """Distinct next-page label sets of the runs' sites (a site setting, read from the site table)."""
        rows = self.runs.select(F.array_sort("next_labels").alias("l")).distinct().collect()
        return [list(r["l"] or []) for r in rows]

    def next_edges(self, labels: list[str]) -> DataFrame:
        """url, next_url for search pages under one next-label set."""
        lab = F.array(*[F.lit(x) for x in labels]).cast("array<string>")
        facts = F.struct(F.col("links").alias("links"))
        return self.search_facts.select("url", P.next_page_url(facts, lab).alias("next_url")).where(
            F.col("next_url").isNotNull()
        )

    @cached_property
    def edges_all(self) -> DataFrame:
        """labels_key, url, next_url: next-page edges under each label set of the runs' sites."""
        parts = [
            self.next_edges(labels).withColumn("labels_key", F.lit(LABEL_SEP.join(labels))) for labels in self.label_sets
        ]
        return union_all(parts)

    @cached_property
    def seeds(self) -> DataFrame:
        """Distinct search seeds of all runs."""
        return self.discovered.where(F.col("kind") == "search").select("url").distinct()

    @property
    def has_seeds(self) -> bool:
        """Whether any run has a search seed (counted while discovery was written).

        Without one, no result page is parsed at all.
        """
        return int(self._discovered_observed[1]["search_rows"]) > 0

    def _empty(self, schema: str) -> DataFrame:
        return self.spark.createDataFrame([], schema)

    @cached_property
    def chains(self) -> DataFrame:
        """labels_key, seed, url, step, decided_attempt for every discovered seed (any run)."""
        if not self.has_seeds:
            return self._empty("url string, seed string, step int, labels_key string, decided_attempt int")
        seeds = self.seeds
        parts = []
        for labels in self.label_sets:
            key = LABEL_SEP.join(labels)
            edges = self.edges_all.where(F.col("labels_key") == key).drop("labels_key")
            walked = pagination_chains(seeds, edges, self.page_index)
            parts.append(walked.withColumn("labels_key", F.lit(key)))
        with_attempts = union_all(parts).join(self.page_index.select("url", "decided_attempt"), "url")
        return checkpoint(with_attempts)

    @cached_property
    def chain_endings_all(self) -> DataFrame:
        """labels_key, seed, pages, last_url, next_url, ending of every full chain."""
        parts = []
        for labels in self.label_sets:
            key = LABEL_SEP.join(labels)
            chains = self.chains.where(F.col("labels_key") == key)
            edges = self.edges_all.where(F.col("labels_key") == key).drop("labels_key")
            parts.append(chain_endings(chains, edges, self.page_index).withColumn("labels_key", F.lit(key)))
        return union_all(parts)

    def _run_labels_key(self) -> DataFrame:
        return self.runs.select("run_id", F.array_join(F.array_sort("next_labels"), LABEL_SEP).alias("labels_key"))

    @cached_property
    def run_chains(self) -> DataFrame:
        """run_id, seed, url, step: each run's chains, cut where a page needs more attempts than allowed."""
        seeds = self.discovered.where(F.col("kind") == "search").select("run_id", F.col("url").alias("seed"))
        runs = self._run_labels_key().join(self.runs.select("run_id", "max_retries"), "run_id")
        joined = seeds.join(runs, "run_id").join(self.chains, ["labels_key", "seed"])
        cut = joined.groupBy("run_id", "seed").agg(
            F.min(F.when(F.col("decided_attempt") > F.col("max_retries"), F.col("step"))).alias("_cut")
        )
        kept = joined.join(cut, ["run_id", "seed"]).where(F.col("_cut").isNull() | (F.col("step") < F.col("_cut")))
        return checkpoint(kept.select("run_id", "seed", "url", "step", "decided_attempt"))

    @cached_property
    def run_chain_endings(self) -> DataFrame:
        """run_id, seed, pages, ending for every seed of a run that has a body within the run's attempts."""
        if not self.has_seeds:
            return self._empty("run_id long, seed string, pages int, ending string, last_url string, next_url string")
        cut_seeds = (
            self.run_chains.groupBy("run_id", "seed")
            .agg(F.count(F.lit(1)).cast("int").alias("pages"), F.max_by("url", "step").alias("last_url"))
        )
        runs = self._run_labels_key().join(self.runs.select("run_id", "max_retries"), "run_id")
        full = self.chain_endings_all.select("labels_key", "seed", F.col("pages").alias("_full_pages"), "ending")
        edges = self.edges_all.select("labels_key", F.col("url").alias("last_url"), "next_url")
        joined = cut_seeds.join(runs, "run_id").join(full, ["labels_key", "seed"]).join(edges, ["labels_key", "last_url"], "left")
        ending = F.when(F.col("pages") < F.col("_full_pages"), "missing").otherwise(F.col("ending"))
        return joined.select("run_id", "seed", "pages", ending.alias("ending"), "last_url", "next_url")

    @cached_property
    def listing_links(self) -> DataFrame:
        """run_id, page_url, url: detail links found on each run's chain pages, rebased on the run's site."""
        if not self.has_seeds:
            return self._empty("run_id long, page_url string, url string")
        pages = self.run_chains.select("run_id", F.col("url").alias("page_url")).distinct()
        paths = self.search_facts.select(F.col("url").alias("page_url"), F.explode("link_paths").alias("path"))
        site = self.runs.select("run_id", "base_url", "languages", "detail_marker")
        joined = pages.join(paths, "page_url").join(site, "run_id")
        url = P.listing_url(F.col("path"), F.col("base_url"), F.col("languages"), F.col("detail_marker"))
        return joined.select("run_id", "page_url", url.alias("url")).where(F.col("url").isNotNull()).distinct()

    @cached_property
    def candidates(self) -> DataFrame:
        """run_id, url, in_sitemap, in_listing: detail URLs each run visits."""
        sitemap = self.discovered.where(F.col("kind") == "detail").select(
            "run_id", "url", F.lit(True).alias("s"), F.lit(False).alias("l")
        )
        listing = self.listing_links.select("run_id", "url", F.lit(False).alias("s"), F.lit(True).alias("l"))
        both = sitemap.unionByName(listing).groupBy("run_id", "url").agg(
            F.max("s").alias("in_sitemap"), F.max("l").alias("in_listing")
        )
        return checkpoint(both)

    # -- detail pages and records ----------------------------------------
    @cached_property
    def detail_summaries(self) -> DataFrame:
        """One parsed summary per candidate URL with a body (parsed once, whatever the number of runs)."""
        urls = self.candidates.select("url").distinct()
        return checkpoint(P.summarise_pages(P.with_facts(self.pages_for(urls))))

    @cached_property
    def attached(self) -> DataFrame:
        """Candidates joined to their page: run columns plus the page summary, within the run's attempts."""
        run_cols = self.runs.select("run_id", "keyword", "max_retries", "domain", "entity_types")
        joined = self.candidates.join(run_cols, "run_id").join(self.detail_summaries, "url")
        return joined.where(F.col("decided_attempt") <= F.col("max_retries"))

    @cached_property
    def keyword_pages(self) -> DataFrame:
        return self.attached.where(page_keyword_filter(F.col("html"), F.col("keyword")))

    @cached_property
    def records(self) -> DataFrame:
        """run_id, source_url and the seven fields, before the postal filter."""
        entity = P.business_entity(F.col("entities"), F.col("entity_types"))
        return self.keyword_pages.select(
            "run_id", F.col("url").alias("source_url"), *P.business_record_columns(entity, F.col("domain"))
        )

    @cached_property
    def field_sources(self) -> DataFrame:
        entity = P.business_entity(F.col("entities"), F.col("entity_types"))
        return self.keyword_pages.select(
            "run_id", F.col("url").alias("source_url"), *P.field_source_columns(entity, F.col("domain"))
        )

    @cached_property
    def run_codes(self) -> DataFrame:
        """run_id, code: each run's normalised postal codes (runs without a list have none)."""
        return self.run_codes_counted[0]

    @cached_property
    def run_codes_counted(self) -> tuple[DataFrame, int]:
        if self.postal_lines is None:
            return self.spark.createDataFrame([], "run_id long, code string"), 0
        codes = normalise_postal_codes(read_postal_codes(self.postal_lines))
        lists = self.small_runs.where(F.col("postal_list_id").isNotNull()).select("run_id", F.col("postal_list_id").alias("list_id"))
        return checkpoint_counted(lists.join(codes, "list_id").select("run_id", "code"))

    @cached_property
    def kept_records(self) -> DataFrame:
        """The answer: run_id, source_url and seven fields after the postal filter."""
        codes, rows = self.run_codes_counted
        return postal_filter(self.records, broadcast_if_small(codes, known_rows=rows))

    def answer(self) -> DataFrame:
        return self.kept_records.select("run_id", "source_url", *CONTACT_FIELDS)

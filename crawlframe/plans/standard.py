"""Ready-made directory jobs over a crawl folder.

Each function takes ``(spark, location)``, where ``location`` is a folder with
the tables ``fetches``, ``sites``, ``postal_lines`` and ``searches`` as
Parquet, and returns a DataFrame. Single-query jobs answer the standard
question of the directory team: plumbers ('plombier') on site 1 in French, for
postal list 1, with 3 attempts per URL and no caps. Jobs that write (exports,
quarantines, partitioned results) write below the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import pages as P
from crawlframe.operators import sitemaps as S
from crawlframe.operators import url_filters as UF
from crawlframe.operators.records import business_key, order_records, page_keyword_filter, postal_filter
from crawlframe.plans import reports as R
from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.plans.directory import DirectoryPipeline
from crawlframe.plans.runs import DirectoryQuery, query_runs, saved_search_runs, site_runs, with_usable_postal_list
from crawlframe.schemas import CONTACT_FIELDS, RECORD_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint, read_or_create, resumable_path, work_path
from crawlframe.sinks import export_csv, read_export, write_partitioned
from crawlframe.sources import crawl as C
from crawlframe.sources import tables as T
from crawlframe.sources.postal import empty_postal_lists, normalise_postal_codes, read_postal_codes

# The standard question: keyword, language, postal list, attempts, on site 1, without caps.
STANDARD = DirectoryQuery(site_id=1, keyword="plombier", language="fr", postal_list_id=1, max_retries=3,
                          max_search_pages=None, max_detail_pages=None)
# The crawler's default safety caps on sitemap URLs.
DEFAULT_CAPS = (200, 2000)
ATTEMPTS = 3


class EmptyPostalList(ValueError):
    """A query's postal-code list has no usable code."""


def _log(spark, location):
    return T.read_fetches(spark, location)


def _site(spark, location, site_id: int = STANDARD.site_id) -> DataFrame:
    return T.read_sites(spark, location).where(F.col("site_id") == site_id)


def _site_value(spark, location, column: str, site_id: int = STANDARD.site_id):
    row = _site(spark, location, site_id).select(column).first()
    if row is None:
        raise ValueError(f"site {site_id} is not in the site table")
    return row[0]


_INDEXES: dict[tuple, CrawlIndex] = {}


def crawl_index(spark: SparkSession, location: str) -> CrawlIndex:
    """The ``CrawlIndex`` of the crawl stored in ``location``, shared by every job of this application.

    Outcomes, sitemaps and parsed pages depend on the fetch log alone, so jobs
    over the same crawl reuse them instead of parsing again. The index is keyed
    by the log's file list: a folder that gains or loses files gets a new one
    (files are never rewritten in place).
    """
    log = _log(spark, location)
    key = (spark.sparkContext.applicationId, location, tuple(sorted(log.inputFiles())))
    if key not in _INDEXES:
        _INDEXES[key] = CrawlIndex(log)
    return _INDEXES[key]


def pipeline(spark: SparkSession, location: str, query: DirectoryQuery = STANDARD) -> DirectoryPipeline:
    return DirectoryPipeline(
        _log(spark, location), T.read_sites(spark, location), query_runs(spark, [query]), T.read_postal_lines(spark, location),
        index=crawl_index(spark, location),
    )


def _bodies(spark, location) -> DataFrame:
    return crawl_index(spark, location).bodies_for()


def _string_array(values) -> "F.Column":
    return F.array(*[F.lit(v) for v in (values or [])]).cast("array<string>")


def _single(df: DataFrame) -> DataFrame:
    return df.drop("run_id")


# -- the fetch log -----------------------------------------------------------

def read_crawl(spark: SparkSession, location: str) -> DataFrame:
    """Clean attempts, one per fetch_id; invalid rows are written to a quarantine table."""
    log = _log(spark, location)
    C.quarantined_attempts(log).write.parquet(work_path(spark, "read_crawl_quarantine"))
    return C.read_crawl(log)


def resolve_responses(spark: SparkSession, location: str) -> DataFrame:
    return C.resolve_responses(_log(spark, location), ATTEMPTS)


def decode_pages(spark: SparkSession, location: str) -> DataFrame:
    return C.decode_pages(_bodies(spark, location), ATTEMPTS)


def undecodable_pages(spark: SparkSession, location: str) -> DataFrame:
    """ok pages that are not valid UTF-8; also written as a quarantine table."""
    out = checkpoint(C.undecodable_pages(_bodies(spark, location), ATTEMPTS))
    out.write.parquet(work_path(spark, "undecodable_pages"))
    return out


def late_fetch_records(spark: SparkSession, location: str) -> DataFrame:
    return C.late_fetch_records(_log(spark, location), 3600)


def site_crawl_report(spark: SparkSession, location: str) -> DataFrame:
    """Per site and outcome, the number of distinct URLs of the site in the log."""
    outcomes = C.resolve_responses(_log(spark, location), ATTEMPTS)
    sites = broadcast_if_small(T.read_sites(spark, location))
    per_site = C.url_sites(outcomes, sites)
    return per_site.groupBy("site_id", "outcome").agg(F.count(F.lit(1)).cast("long").alias("urls"))


def site_retry_profile(spark: SparkSession, location: str) -> DataFrame:
    """Per site, how many distinct URLs were decided at the first, second, third or a later attempt, or never.

    ``attempts`` is '1', '2', '3', '4+' or 'never' (no 200 or 404 in any attempt). It
    shows how much a site's answers depend on the retry budget: URLs in '4+'
    are lost at three attempts, 'never' at any budget.
    """
    decisions = C.first_decisions(_log(spark, location), check_bodies=False)
    bucket = (
        F.when(F.col("decided_attempt").isNull(), "never")
        .when(F.col("decided_attempt") >= 4, "4+")
        .otherwise(F.col("decided_attempt").cast("string"))
    )
    sites = broadcast_if_small(T.read_sites(spark, location))
    per_site = C.url_sites(decisions.select("url", bucket.alias("attempts")), sites)
    return per_site.groupBy("site_id", "attempts").agg(F.count(F.lit(1)).cast("long").alias("urls"))


def approx_distinct_urls_per_site(spark: SparkSession, location: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct URLs per site (relative error about 1%)."""
    log = _log(spark, location).select("url").where(F.col("url").isNotNull())
    sites = broadcast_if_small(T.read_sites(spark, location))
    return C.url_sites(log, sites).groupBy("site_id").agg(
        F.approx_count_distinct("url", 0.01).cast("double").alias("urls_estimate")
    )


# -- postal codes ------------------------------------------------------------

def read_postal_codes_job(spark: SparkSession, location: str) -> DataFrame:
    """Codes of every list; lists without any code are written to an error table."""
    lines = T.read_postal_lines(spark, location)
    empty_postal_lists(lines).write.parquet(work_path(spark, "postal_list_errors"))
    return read_postal_codes(lines)


def normalise_postal_codes_job(spark: SparkSession, location: str) -> DataFrame:
    return normalise_postal_codes(read_postal_codes(T.read_postal_lines(spark, location)))


# -- sitemaps ----------------------------------------------------------------

def _parsed_sitemaps(spark, location) -> DataFrame:
    docs = crawl_index(spark, location).sitemap_docs
    return docs.where((F.col("decided_attempt") <= ATTEMPTS) & F.col("error").isNull())


def inflate_sitemaps(spark: SparkSession, location: str) -> DataFrame:
    return S.inflate_sitemaps(_bodies(spark, location), ATTEMPTS).drop("decided_attempt")


def parse_sitemaps(spark: SparkSession, location: str) -> DataFrame:
    return _parsed_sitemaps(spark, location).select("url", "kind", "locs")


def sitemap_children(spark: SparkSession, location: str) -> DataFrame:
    return S.sitemap_children(_parsed_sitemaps(spark, location))


def sitemap_urls(spark: SparkSession, location: str) -> DataFrame:
    return S.sitemap_urls(_parsed_sitemaps(spark, location))


def route_sitemaps(spark: SparkSession, location: str) -> DataFrame:
    return S.route_sitemaps(S.sitemap_urls(_parsed_sitemaps(spark, location)))


def sitemap_follow_filter(spark: SparkSession, location: str) -> DataFrame:
    root = _site_value(spark, location, "root_url")
    return S.sitemap_children(_parsed_sitemaps(spark, location)).where(UF.sitemap_follow_filter(F.col("child"), root))


def sitemap_closure(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).closure.drop("site_id", "max_retries")


def sitemap_errors(spark: SparkSession, location: str) -> DataFrame:
    """Reached sitemaps of every site that give no index or URL set, with the reason; written as quarantine."""
    p = directory_pipeline(spark, location)
    reached = p.closure.select("site_id", "url")
    decided = p.decisions.select("url", "decided_attempt", "status_code", F.lit(True).alias("_logged"))
    docs = p.sitemap_docs.select("url", "error", "kind")
    joined = reached.join(decided, "url", "left").join(docs, "url", "left")
    outcome = C.outcome_under(F.col("decided_attempt"), F.col("status_code"), F.lit(ATTEMPTS))
    reason = (
        F.when(F.col("_logged").isNull(), "never_fetched")
        .when(outcome != "ok", outcome)
        .when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("kind").isNull(), "other")
        .when(~F.col("kind").isin("sitemapindex", "urlset"), F.col("kind"))
    )
    out = joined.select("site_id", "url", reason.alias("reason")).where(F.col("reason").isNotNull())
    out = checkpoint(out)
    out.write.parquet(work_path(spark, "sitemap_errors"))
    return out


def site_profile_check(spark: SparkSession, location: str) -> DataFrame:
    """Per site, whether its root sitemap can start a discovery, and if not, why.

    root_on_domain: the root URL passes the site's own domain test.
    root_outcome: 'ok', 'not_found' or 'failed' within three attempts, or
    'never_fetched'. root_kind: for an ok root, 'sitemapindex', 'urlset',
    'other', 'malformed' or 'gzip' (bad compressed data), or 'not_sitemap'
    when it is not read as a sitemap (its path ends in neither '.xml' nor
    '.gz', or its body is empty); null otherwise. usable: all
    three allow a discovery to start. A broken site row shows up here before
    its runs silently find nothing.
    """
    sites = T.read_sites(spark, location).select("site_id", "domain", "root_url")
    index = crawl_index(spark, location)
    decided = index.decisions.select(
        F.col("url").alias("root_url"), "decided_attempt", "status_code", F.lit(True).alias("_logged")
    )
    docs = index.sitemap_docs.select(F.col("url").alias("root_url"), "error", "kind")
    joined = broadcast_if_small(sites).join(decided, "root_url", "left").join(docs, "root_url", "left")
    outcome = F.when(F.col("_logged").isNull(), "never_fetched").otherwise(
        C.outcome_under(F.col("decided_attempt"), F.col("status_code"), F.lit(ATTEMPTS))
    )
    kind = F.when(
        outcome == "ok",
        F.when(F.col("error").isNotNull(), F.col("error")).otherwise(F.coalesce(F.col("kind"), F.lit("not_sitemap"))),
    )
    on_domain = F.coalesce(UF.domain_filter(F.col("root_url"), F.col("domain")), F.lit(False))
    return joined.select(
        "site_id",
        on_domain.alias("root_on_domain"),
        outcome.alias("root_outcome"),
        kind.alias("root_kind"),
        (on_domain & (outcome == "ok") & F.coalesce(kind.isin("sitemapindex", "urlset"), F.lit(False))).alias("usable"),
    )


# -- URL predicates ----------------------------------------------------------

def _fetched_urls(spark, location) -> DataFrame:
    return _log(spark, location).select("url").where(F.col("url").isNotNull()).distinct()


def _listed_urls(spark, location) -> DataFrame:
    return S.sitemap_urls(_parsed_sitemaps(spark, location)).select("url").distinct()


def domain_filter(spark: SparkSession, location: str) -> DataFrame:
    domain = _site_value(spark, location, "domain")
    return _fetched_urls(spark, location).where(UF.domain_filter(F.col("url"), domain))


def language_filter(spark: SparkSession, location: str) -> DataFrame:
    return _fetched_urls(spark, location).where(UF.language_filter(F.col("url"), "fr"))


def search_url_filter(spark: SparkSession, location: str) -> DataFrame:
    return _listed_urls(spark, location).where(UF.search_url_filter(F.col("url"), "café", "fr"))


def detail_url_filter(spark: SparkSession, location: str) -> DataFrame:
    marker = _site_value(spark, location, "detail_marker")
    return _listed_urls(spark, location).where(UF.detail_url_filter(F.col("url"), STANDARD.keyword, marker))


# -- discovery ---------------------------------------------------------------

def distinct_urls(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).distinct_urls.select("kind", "url", "sitemap", "pos")


def cap_urls(spark: SparkSession, location: str) -> DataFrame:
    q = DirectoryQuery(**{**STANDARD.__dict__, "max_search_pages": DEFAULT_CAPS[0], "max_detail_pages": DEFAULT_CAPS[1]})
    return pipeline(spark, location, q).discovered.select("kind", "url", "rank")


def discover_urls(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).discovered.select("kind", "url", "rank")


# -- result pages ------------------------------------------------------------

def _standard_search_pages(p: DirectoryPipeline) -> DataFrame:
    return p.search_facts.where(F.col("decided_attempt") <= ATTEMPTS)


def next_page_edges(spark: SparkSession, location: str) -> DataFrame:
    p = pipeline(spark, location)
    lab = _string_array(_site_value(spark, location, "next_labels"))
    facts = F.struct(F.col("links").alias("links"))
    return _standard_search_pages(p).select("url", P.next_page_url(facts, lab).alias("next_url")).where(
        F.col("next_url").isNotNull()
    )


def listing_links(spark: SparkSession, location: str) -> DataFrame:
    p = pipeline(spark, location)
    base_url = _site_value(spark, location, "base_url")
    languages = _site_value(spark, location, "languages")
    marker = _site_value(spark, location, "detail_marker")
    paths = _standard_search_pages(p).select(F.col("url").alias("page_url"), F.explode("link_paths").alias("path"))
    url = P.listing_url(F.col("path"), F.lit(base_url), _string_array(languages), F.lit(marker))
    return paths.select("page_url", url.alias("url")).where(F.col("url").isNotNull()).distinct()


def pagination_closure(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).run_chains.select("seed", "url", "step")


def pagination_chain_lengths(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).run_chain_endings.select("seed", "pages", "ending")


def candidate_urls(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).candidates.select("url", "in_sitemap", "in_listing")


def attach_pages(spark: SparkSession, location: str) -> DataFrame:
    return pipeline(spark, location).attached.select("url", "html")


def unvisited_urls(spark: SparkSession, location: str) -> DataFrame:
    p = pipeline(spark, location)
    return p.candidates.select("url").join(_fetched_urls(spark, location), "url", "left_anti")


# -- pages of the whole crawl ------------------------------------------------

def _standard_summaries(spark, location) -> DataFrame:
    """Every page's site-independent extraction, for pages ok within the standard attempts."""
    return crawl_index(spark, location).all_summaries.where(F.col("decided_attempt") <= ATTEMPTS)


def page_keyword_filter_job(spark: SparkSession, location: str) -> DataFrame:
    pages = decode_pages(spark, location)
    return pages.where(page_keyword_filter(F.col("html"), F.lit(STANDARD.keyword))).select("url")


def jsonld_entities(spark: SparkSession, location: str) -> DataFrame:
    summaries = _standard_summaries(spark, location)
    return summaries.select("url", F.explode("entities").alias("e")).select("url", "e.ordinal", "e.types")


def _entities_of_site(spark, location) -> DataFrame:
    accepted = _string_array(_site_value(spark, location, "entity_types"))
    summaries = _standard_summaries(spark, location)
    return summaries.select("url", P.business_entity(F.col("entities"), accepted).alias("e")).where(F.col("e").isNotNull())


def business_entity(spark: SparkSession, location: str) -> DataFrame:
    return _entities_of_site(spark, location).select("url", "e.ordinal")


def entity_fields(spark: SparkSession, location: str) -> DataFrame:
    return _entities_of_site(spark, location).select("url", *[F.col(f"e.{c}").alias(c) for c in CONTACT_FIELDS])


def page_names(spark: SparkSession, location: str) -> DataFrame:
    pages = _standard_summaries(spark, location)
    return pages.select("url", F.col("h_name").alias("name")).where(F.col("name").isNotNull())


def page_addresses(spark: SparkSession, location: str) -> DataFrame:
    pages = _standard_summaries(spark, location)
    return pages.select(
        "url", F.col("h_address").alias("address"), F.col("h_zipcode").alias("zipcode"), F.col("h_city").alias("city")
    ).where(F.col("address").isNotNull())


def page_phones(spark: SparkSession, location: str) -> DataFrame:
    pages = _standard_summaries(spark, location)
    return pages.select("url", F.col("h_phone").alias("phone")).where(F.col("phone").isNotNull())


def page_emails(spark: SparkSession, location: str) -> DataFrame:
    pages = _standard_summaries(spark, location)
    return pages.select("url", F.col("h_email").alias("email")).where(F.col("email").isNotNull())


def page_websites(spark: SparkSession, location: str) -> DataFrame:
    pages = _standard_summaries(spark, location)
    domain = _site_value(spark, location, "domain")
    site = P.page_website(F.col("h_site_link"), F.col("h_http_hrefs"), F.lit(domain))
    return pages.select("url", site.alias("website")).where(F.col("website").isNotNull())


def _site_records(spark, location, summaries: DataFrame) -> DataFrame:
    domain = _site_value(spark, location, "domain")
    types = _site_value(spark, location, "entity_types")
    entity = P.business_entity(F.col("entities"), _string_array(types))
    return summaries.select(F.col("url").alias("source_url"), *P.business_record_columns(entity, F.lit(domain)))


def business_records(spark: SparkSession, location: str) -> DataFrame:
    return _site_records(spark, location, _standard_summaries(spark, location))


def _standard_codes(spark, location) -> DataFrame:
    codes = normalise_postal_codes(read_postal_codes(T.read_postal_lines(spark, location)))
    return codes.where(F.col("list_id") == STANDARD.postal_list_id).select(F.lit(0).cast("long").alias("run_id"), "code")


def postal_filter_job(spark: SparkSession, location: str) -> DataFrame:
    summaries = _standard_summaries(spark, location).where(page_keyword_filter(F.col("html"), F.lit(STANDARD.keyword)))
    records = _site_records(spark, location, summaries).withColumn("run_id", F.lit(0).cast("long"))
    return postal_filter(records, broadcast_if_small(_standard_codes(spark, location))).select(*RECORD_FIELDS)


def extract_businesses(spark: SparkSession, location: str) -> DataFrame:
    """Records of the crawl's detail pages for the standard keyword and postal list, without discovery."""
    marker = _site_value(spark, location, "detail_marker")
    detail = UF.detail_url_filter(F.col("url"), STANDARD.keyword, marker)
    pages = crawl_index(spark, location).pages_for(url_filter=detail).where(F.col("decided_attempt") <= ATTEMPTS)
    pages = pages.where(page_keyword_filter(F.col("html"), F.lit(STANDARD.keyword)))
    summaries = P.summarise_pages(P.with_facts(pages))
    records = _site_records(spark, location, summaries).withColumn("run_id", F.lit(0).cast("long"))
    return postal_filter(records, broadcast_if_small(_standard_codes(spark, location))).select(*RECORD_FIELDS)


# -- the whole question ------------------------------------------------------

def answer_query(log: DataFrame, sites: DataFrame, postal_lines: DataFrame, query: DirectoryQuery = STANDARD,
                 export_path: str | None = None, report_path: str | None = None,
                 index: CrawlIndex | None = None) -> DataFrame:
    """The directory answer for one query over crawl tables, ordered by source_url.

    Fails before any work when the query's postal list holds no code. Writes
    the CSV export and the run's crawl report (to the given new folders, or below
    the shared folder) and returns the records.
    """
    spark = log.sparkSession
    if query.postal_list_id is not None:
        if read_postal_codes(postal_lines.where(F.col("list_id") == query.postal_list_id)).isEmpty():
            raise EmptyPostalList(f"postal list {query.postal_list_id} holds no postal code")
    p = DirectoryPipeline(log, sites, query_runs(spark, [query]), postal_lines, index=index)
    records = checkpoint(_single(p.answer()))
    export_csv(records, export_path or work_path(spark, "find_businesses_csv"))
    _single(R.crawl_report(p)).write.parquet(report_path or work_path(spark, "crawl_report"))
    return records.orderBy("source_url")


def find_businesses(spark: SparkSession, location: str, query: DirectoryQuery = STANDARD,
                    export_path: str | None = None, report_path: str | None = None) -> DataFrame:
    """``answer_query`` over the crawl tables stored in ``location``."""
    return answer_query(T.read_fetches(spark, location), T.read_sites(spark, location),
                        T.read_postal_lines(spark, location), query, export_path, report_path,
                        index=crawl_index(spark, location))


def find_businesses_job(spark: SparkSession, location: str) -> DataFrame:
    return find_businesses(spark, location)


def export_business_csv(spark: SparkSession, location: str) -> DataFrame:
    """Export the standard answer as CSV and return the exported rows read back, numbered."""
    path = work_path(spark, "export_business_csv")
    find_businesses(spark, location, export_path=path)
    back = read_export(spark, path)
    return order_records(back).withColumnRenamed("rank", "row_no").select("row_no", *RECORD_FIELDS)


def export_rows_job(spark: SparkSession, location: str) -> DataFrame:
    from crawlframe.operators.records import export_rows

    return export_rows(_single(pipeline(spark, location).answer()))


def order_records_job(spark: SparkSession, location: str) -> DataFrame:
    return order_records(_single(pipeline(spark, location).answer())).select("source_url", "rank")


def crawl_report(spark: SparkSession, location: str) -> DataFrame:
    return _single(R.crawl_report(pipeline(spark, location)))


def field_source_mix(spark: SparkSession, location: str) -> DataFrame:
    p = pipeline(spark, location)
    kept = p.kept_records.select("run_id", "source_url")
    return p.field_sources.join(kept, ["run_id", "source_url"], "left_semi").drop("run_id")


# -- many queries at once ----------------------------------------------------

def directory_pipeline(spark: SparkSession, location: str) -> DirectoryPipeline:
    """Every site's whole directory: no keyword, any language, no postal filter, no caps."""
    sites = T.read_sites(spark, location)
    return DirectoryPipeline(_log(spark, location), sites, site_runs(sites), T.read_postal_lines(spark, location),
                             index=crawl_index(spark, location))


def directory_dump(spark: SparkSession, location: str, output_path: str | None = None) -> DataFrame:
    """All records of all sites, written partitioned by site_id and returned."""
    p = directory_pipeline(spark, location)
    records = p.answer().withColumnRenamed("run_id", "site_id").withColumn("site_id", F.col("site_id").cast("int"))
    path = output_path or work_path(spark, "directory_dump")
    write_partitioned(records, path, "site_id")
    return spark.read.parquet(path).select(F.col("site_id").cast("int"), *RECORD_FIELDS)


def businesses_per_postal_code(spark: SparkSession, location: str) -> DataFrame:
    from crawlframe.functions.text import remove_whitespace

    dump = directory_dump(spark, location)
    return dump.groupBy("site_id", remove_whitespace(F.col("zipcode")).alias("zipcode")).agg(
        F.count(F.lit(1)).cast("long").alias("records")
    )


def approx_records_per_postal_code(spark: SparkSession, location: str) -> DataFrame:
    from crawlframe.functions.text import remove_whitespace

    dump = directory_dump(spark, location)
    return dump.groupBy("site_id", remove_whitespace(F.col("zipcode")).alias("zipcode")).agg(
        F.approx_count_distinct("source_url", 0.01).cast("double").alias("records_estimate")
    )


def contact_completeness(spark: SparkSession, location: str) -> DataFrame:
    dump = directory_dump(spark, location)
    return dump.groupBy("site_id").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        *[F.count(F.col(c)).cast("long").alias(f"with_{c}") for c in CONTACT_FIELDS],
    )


def orphan_detail_pages(spark: SparkSession, location: str) -> DataFrame:
    """Fetched detail pages of each site that neither its sitemaps nor its search pages lead to."""
    p = directory_pipeline(spark, location)
    sites = T.read_sites(spark, location)
    pages = p.page_index.where(F.col("decided_attempt") <= ATTEMPTS).select("url")
    owned = C.url_sites(pages, broadcast_if_small(sites)).join(sites.select("site_id", "detail_marker"), "site_id")
    detail = owned.where(UF.detail_url_filter(F.col("url"), "", F.col("detail_marker"))).select("site_id", "url")
    reached = p.candidates.select(F.col("run_id").cast("int").alias("site_id"), "url")
    return detail.join(reached, ["site_id", "url"], "left_anti")


def cross_url_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Businesses listed under several URLs of one directory.

    Listings belong together when their ``business_key`` is the same. One row per
    listing URL of a business found under two or more URLs: site_id,
    business_key, listings, source_url, name, zipcode, phone.
    """
    keyed = directory_dump(spark, location).withColumn("business_key", business_key())
    keyed = keyed.where(F.col("business_key").isNotNull())
    counts = keyed.groupBy("site_id", "business_key").agg(F.count(F.lit(1)).alias("listings")).where(F.col("listings") >= 2)
    return keyed.join(counts, ["site_id", "business_key"]).select(
        "site_id", "business_key", F.col("listings").cast("long"), "source_url", "name", "zipcode", "phone"
    )


def saved_search_pipeline(spark: SparkSession, location: str) -> tuple[DirectoryPipeline, DataFrame]:
    """Pipeline over the runnable saved searches, and the quarantine of the others.

    A search without a postal list runs without a postal filter; one whose list
    is unknown or holds no code is quarantined.
    """
    searches = T.read_searches(spark, location)
    lines = T.read_postal_lines(spark, location)
    runs = saved_search_runs(searches)
    ok = with_usable_postal_list(runs, lines)
    quarantine = runs.join(ok.select("run_id"), "run_id", "left_anti").select(
        F.col("run_id").alias("search_id"), F.lit("no_postal_codes").alias("reason")
    )
    pipe = DirectoryPipeline(_log(spark, location), T.read_sites(spark, location), ok, lines, index=crawl_index(spark, location))
    return pipe, quarantine


def run_saved_searches(spark: SparkSession, location: str, output_path: str | None = None) -> DataFrame:
    """Every usable saved search in one job; results partitioned by search_id.

    Searches already finished at ``output_path`` are not run again, so a rerun
    after a stop only adds the missing ones. Without a path, reruns over the same
    input files share one below the shared folder.
    """
    from crawlframe.streaming.progress import finished_partitions, read_search_results, write_search_results

    path = output_path or resumable_path(
        spark, "saved_searches", _log(spark, location), T.read_sites(spark, location),
        T.read_postal_lines(spark, location), T.read_searches(spark, location),
    )
    p, quarantine = saved_search_pipeline(spark, location)
    set_aside = read_or_create(spark, path + "_quarantine", "search_id long, reason string").select("search_id")
    quarantine.join(set_aside, "search_id", "left_anti").write.mode("append").parquet(path + "_quarantine")
    done = finished_partitions(spark, path)
    p.runs_only = p.runs_only.join(done, "run_id", "left_anti")
    pending = checkpoint(p.runs_only.select("run_id"))
    results = p.answer().withColumnRenamed("run_id", "search_id")
    write_search_results(results, pending, path)
    return read_search_results(spark, path)


def search_funnel(spark: SparkSession, location: str) -> DataFrame:
    p, _ = saved_search_pipeline(spark, location)
    return R.search_funnel(p).withColumnRenamed("run_id", "search_id")

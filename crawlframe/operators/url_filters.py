"""URL predicates of a directory query, as native column expressions.

Each takes the URL column and the query's parameters as columns, so one plan
serves many queries at once (one row per query and URL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from crawlframe.functions import urls as U


def _as_col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def domain_filter(url: Column, domain) -> Column:
    """Host equals the site's domain or is one of its subdomains."""
    return U.on_domain(url, _as_col(domain))


def sitemap_follow_filter(child: Column, root_url) -> Column:
    """Follow a child sitemap if it is the root, or its URL mentions /search/ or /detail/."""
    lowered = F.lower(child)
    return (child == _as_col(root_url)) | lowered.contains("/search/") | lowered.contains("/detail/")


def route_sitemap(sitemap: Column) -> Column:
    """'search' or 'detail' by the listing sitemap's URL; null when neither."""
    lowered = F.lower(sitemap)
    return F.when(lowered.contains("/search"), "search").when(lowered.contains("/detail"), "detail")


def path_language(url: Column) -> Column:
    """First path segment, or the second after a leading 'sitemaps' segment."""
    seg = U.segments(url)
    return F.when((F.get(seg, 0) == "sitemaps") & (F.size(seg) >= 2), F.get(seg, 1)).otherwise(F.get(seg, 0))


def language_filter(url: Column, language) -> Column:
    """The path language matches ignoring case; an empty setting or an empty path passes."""
    lang = _as_col(language)
    seg = U.segments(url)
    return U.parsable(url) & (
        lang.isNull() | (lang == "") | (F.size(seg) == 0) | (F.lower(path_language(url)) == F.lower(lang))
    )


def keyword_in_url(url: Column, keyword) -> Column:
    kw = _as_col(keyword)
    return kw.isNull() | (kw == "") | F.lower(url).contains(kw)


def search_url_filter(url: Column, keyword, language) -> Column:
    """A search page of the requested language naming the keyword in the URL or a decoded 'what' value.

    ``keyword`` is expected lower-cased already.
    """
    kw = _as_col(keyword)
    in_what = F.exists(U.query_values(url, "what"), lambda v: F.lower(v).contains(kw))
    return (
        U.parsable(url)
        & F.lower(U.path(url)).contains("search")
        & language_filter(url, language)
        & (keyword_in_url(url, kw) | in_what)
    )


def detail_url_filter(url: Column, keyword, detail_marker="d") -> Column:
    """At least three path segments, the second exactly the detail marker, and the keyword in the URL."""
    seg = U.segments(url)
    return (
        U.parsable(url)
        & (F.size(seg) >= 3)
        & (F.get(seg, 1) == _as_col(detail_marker))
        & keyword_in_url(url, keyword)
    )

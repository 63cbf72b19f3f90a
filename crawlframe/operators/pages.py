"""Extraction over page facts: next links, listing links, JSON-LD entities and HTML fallbacks.

Every rule here is a native expression over the ``page_facts`` struct (see
``crawlframe.functions.markup``). ``first(a, p)`` means the first element of
``a`` that satisfies ``p``, in document order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import jsonld as J
from crawlframe.functions import urls as U
from crawlframe.functions.markup import page_facts
from crawlframe.functions.text import WS, strip
from crawlframe.schemas import CONTACT_FIELDS

# Fallback patterns of the directory pages.
ADDRESS_PATTERN = rf"(?U)(\d{{4,5}}){WS}+([A-Za-z\x{{c0}}-\x{{ff}}\-\s\x{{1c}}-\x{{1f}}]+)"
PHONE_PATTERN = rf"(?U)\+?\d[\d\s.\-\x{{1c}}-\x{{1f}}]{{6,}}"


def first(arr: Column, pred) -> Column:
    return F.get(F.filter(arr, pred), 0)


def with_facts(pages: DataFrame) -> DataFrame:
    """Add ``f``, the page facts of ``url`` and ``html``."""
    return pages.withColumn("f", page_facts(F.col("url"), F.col("html")))


def _is_a(link: Column) -> Column:
    return link["tag"] == "a"


def _joined_text(parts: Column, sep: str) -> Column:
    return F.array_join(F.filter(F.transform(parts, strip), lambda x: x != ""), sep)


# -- search pages ---------------------------------------------------------

def next_page_url(facts: Column, next_labels: Column) -> Column:
    """The resolved URL of a page's successor, or null.

    The first <link> with rel token 'next' wins if it has an href. Otherwise the
    first <a> with rel token 'next', or failing that the first <a>/<button>
    whose stripped text is a next label; if that element has no href the chain
    ends there.
    """
    links = facts["links"]
    link_next = first(links, lambda l: (l["tag"] == "link") & F.array_contains(F.coalesce(l["rel"], F.array()), "next"))
    a_next = first(links, lambda l: _is_a(l) & F.array_contains(F.coalesce(l["rel"], F.array()), "next"))
    labelled = first(
        links, lambda l: l["tag"].isin("a", "button") & F.array_contains(next_labels, F.lower(l["text"]))
    )
    chosen = F.coalesce(a_next, labelled)
    return (
        F.when(link_next.isNotNull() & (link_next["href"] != ""), link_next["abs_url"])
        .when(chosen.isNotNull() & (chosen["href"] != ""), chosen["abs_url"])
    )


def link_paths(facts: Column) -> Column:
    """Paths of the page's <a> links resolved against the page, ';params' dropped; unparsable ones left out."""
    anchors = F.filter(
        facts["links"],
        lambda l: _is_a(l) & l["href"].isNotNull() & (strip(l["href"]) != "") & l["abs_stripped"].isNotNull(),
    )
    good = F.filter(anchors, lambda l: U.parsable(l["abs_stripped"]))
    return F.transform(good, lambda l: U.path(l["abs_stripped"]))


def listing_url(path: Column, base_url: Column, languages: Column, detail_marker: Column) -> Column:
    """Base URL plus path when the path is a detail path of the site, else null."""
    seg = F.array_remove(F.split(path, "/"), "")
    keep = (F.size(seg) >= 3) & F.array_contains(languages, F.get(seg, 0)) & (F.get(seg, 1) == detail_marker)
    return F.when(keep, F.concat(base_url, path))


# -- detail pages ---------------------------------------------------------

def jsonld_entities(facts: Column) -> Column:
    """array<struct<ordinal, types, name, address, zipcode, city, phone, email, website>> in page order."""
    objects = F.flatten(F.transform(facts["ld_json"], J.block_objects))

    def fields(e: Column, i: Column) -> Column:
        addr = J.field(e, "$.address")
        addr_obj = J.vtype(addr).startswith("OBJECT")

        def in_address(key: str) -> Column:
            return F.when(addr_obj, J.truthy_string(J.field(addr, f"$.{key}")))

        return F.struct(
            i.cast("int").alias("ordinal"),
            J.declared_types(e).alias("types"),
            J.truthy_string(J.field(e, "$.name")).alias("name"),
            in_address("streetAddress").alias("address"),
            in_address("postalCode").alias("zipcode"),
            in_address("addressLocality").alias("city"),
            J.truthy_string(J.field(e, "$.telephone")).alias("phone"),
            J.truthy_string(J.field(e, "$.email")).alias("email"),
            J.truthy_string(J.field(e, "$.url")).alias("website"),
        )

    return F.transform(objects, fields)


def business_entity(entities: Column, entity_types: Column) -> Column:
    """The first entity whose declared types share an element with the accepted types."""
    return first(entities, lambda e: F.arrays_overlap(e["types"], entity_types))


def page_name(facts: Column) -> Column:
    return F.when(facts["has_h1"], F.nullif(_joined_text(facts["h1_texts"], ""), F.lit("")))


def page_address(facts: Column) -> Column:
    return F.when(facts["has_address"], F.nullif(_joined_text(facts["address_texts"], " "), F.lit("")))


def address_zipcode(address: Column) -> Column:
    return F.when(address.rlike(ADDRESS_PATTERN), F.regexp_extract(address, ADDRESS_PATTERN, 1))


def address_city(address: Column) -> Column:
    return F.when(address.rlike(ADDRESS_PATTERN), strip(F.regexp_extract(address, ADDRESS_PATTERN, 2)))


def page_phone(facts: Column) -> Column:
    """A tel: link's number as written, else the digits and '+' of the first phone-like text node."""
    tel = first(facts["links"], lambda l: _is_a(l) & l["href"].startswith("tel:"))
    node = first(facts["digit_texts"], lambda t: t.rlike(PHONE_PATTERN))
    return F.when(
        tel.isNotNull(), F.nullif(strip(F.replace(tel["href"], F.lit("tel:"), F.lit(""))), F.lit(""))
    ).otherwise(F.regexp_replace(node, r"(?U)[^\d+]", ""))


def page_email(facts: Column) -> Column:
    mail = first(facts["links"], lambda l: _is_a(l) & l["href"].startswith("mailto:"))
    return F.nullif(strip(F.replace(mail["href"], F.lit("mailto:"), F.lit(""))), F.lit(""))


def website_link(facts: Column) -> Column:
    """struct<chosen, href>: whether a website-marked anchor decides, and its stripped href."""
    marked = first(facts["links"], lambda l: _is_a(l) & F.lower(l["testid"]).contains("website"))
    chosen = marked.isNotNull() & (marked["href"] != "")
    return F.struct(F.coalesce(chosen, F.lit(False)).alias("chosen"), F.when(chosen, strip(marked["href"])).alias("href"))


def link_targets(facts: Column) -> Column:
    """The different stripped hrefs of a page's <a> elements."""
    return F.array_distinct(F.transform(F.filter(facts["links"], lambda l: _is_a(l) & l["href"].isNotNull()), lambda l: strip(l["href"])))


def http_hrefs(facts: Column) -> Column:
    """Stripped hrefs of <a> links that start with 'http', in page order."""
    hrefs = F.transform(F.filter(facts["links"], lambda l: _is_a(l) & l["href"].isNotNull()), lambda l: strip(l["href"]))
    return F.filter(hrefs, lambda h: h.startswith("http"))


def page_website(site_link: Column, hrefs: Column, domain: Column) -> Column:
    fallback = first(hrefs, lambda h: ~h.contains(domain))
    return F.when(site_link["chosen"], F.nullif(site_link["href"], F.lit(""))).otherwise(fallback)


def summarise_pages(pages_with_facts: DataFrame, *extra: str | Column) -> DataFrame:
    """Site-independent extraction per page, so JSON and markup rules run once per page.

    Keeps url, decided_attempt, html and adds entities plus every HTML
    fallback except the website, which depends on the site's domain, and ``extra``.
    """
    f = F.col("f")
    address = page_address(f)
    return pages_with_facts.select(
        "url",
        "decided_attempt",
        "html",
        jsonld_entities(f).alias("entities"),
        page_name(f).alias("h_name"),
        address.alias("h_address"),
        address_zipcode(address).alias("h_zipcode"),
        address_city(address).alias("h_city"),
        page_phone(f).alias("h_phone"),
        page_email(f).alias("h_email"),
        website_link(f).alias("h_site_link"),
        http_hrefs(f).alias("h_http_hrefs"),
        *extra,
    )


def business_fields(entity: Column, domain: Column) -> dict[str, tuple[Column, Column]]:
    """For each contact field, (JSON-LD value, HTML fallback value) over a page summary row."""
    html = {
        "name": F.col("h_name"),
        "address": F.col("h_address"),
        "zipcode": F.col("h_zipcode"),
        "city": F.col("h_city"),
        "phone": F.col("h_phone"),
        "email": F.col("h_email"),
        "website": page_website(F.col("h_site_link"), F.col("h_http_hrefs"), domain),
    }
    return {name: (entity[name], html[name]) for name in CONTACT_FIELDS}


def business_record_columns(entity: Column, domain: Column) -> list[Column]:
    """The seven record fields: JSON-LD first, the HTML fallback filling each gap."""
    return [F.coalesce(j, h).alias(name) for name, (j, h) in business_fields(entity, domain).items()]


def field_source_columns(entity: Column, domain: Column) -> list[Column]:
    """For each field, 'jsonld', 'html' or null by where its value came from."""
    out = []
    for name, (j, h) in business_fields(entity, domain).items():
        out.append(F.when(j.isNotNull(), "jsonld").when(h.isNotNull(), "html").alias(f"{name}_source"))
    return out

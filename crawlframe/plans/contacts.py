"""The merged directory as a uniform contact list, with values that can't be contact details set aside."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.functions.text import WS, nullif_empty, remove_whitespace, strip
from crawlframe.operators.pages import ADDRESS_PATTERN
from crawlframe.plans.revisits import merge_listings, revisited_directory
from crawlframe.schemas import RECORD_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint, work_path
from crawlframe.sources import tables as T

#: What a national number's leading 0 stands for.
CALLING_CODES = {"CH": "+41", "DE": "+49", "AT": "+43"}
COLUMNS = ["site_id", "source_url", "name", "street", "zipcode", "city", "phone", "email", "website", "rejected"]


def tidy(text: Column) -> Column:
    """Each run of white space as one space, none at the ends; null if nothing is left."""
    return nullif_empty(strip(F.regexp_replace(text, rf"(?U){WS}+", " ")))


def street(address: Column) -> Column:
    """An address up to its postal code, without the comma before that."""
    before = F.when(address.rlike(ADDRESS_PATTERN), F.regexp_extract(address, "(?s)^(.*?)" + ADDRESS_PATTERN, 1)).otherwise(address)
    return nullif_empty(F.regexp_replace(before, r"[, ]+$", ""))


def international_phone(phone: Column, country: Column) -> Column:
    """'+', country code and number; a number that can't be dialled stays as it is then."""
    trunk = F.when(phone.rlike(r"^(\+|00)"), F.replace(phone, F.lit("(0)"), F.lit(""))).otherwise(phone)
    digits = F.regexp_replace(trunk, r"[^0-9+]", "")
    code = F.element_at(F.create_map(*[F.lit(x) for pair in CALLING_CODES.items() for x in pair]), country)
    return (
        F.when(digits.startswith("00"), F.regexp_replace(digits, "^00", "+"))
        .when(digits.startswith("0"), F.concat(F.coalesce(code, F.lit("0")), F.regexp_replace(digits, "^0", "")))
        .otherwise(digits)
    )


def links_of_most_pages(listings: DataFrame) -> DataFrame:
    """``href`` of the links that over half of the pages of any one site have: those of its frame, not of a business."""
    pages = listings.groupBy("site_id").agg(F.count(F.lit(1)).alias("pages"))
    links = listings.select("site_id", F.explode("hrefs").alias("href")).groupBy("site_id", "href").agg(F.count(F.lit(1)).alias("n"))
    return links.join(broadcast_if_small(pages), "site_id").where(2 * F.col("n") > F.col("pages")).select("href").distinct()


def clean_contacts(spark: SparkSession, location: str, quarantine_path: str | None = None) -> DataFrame:
    """One row per business of ``merged_directory``, in one form whatever its source.

    A phone number is '+' and 8 to 15 digits, an e-mail address has one '@' and no '?', and a website is not a link that
    most pages of a site have. Other values are null here, named in ``rejected``, and stand as they were in the new table
    ``quarantine_path`` (site_id, source_url, field, value).
    """
    listings = checkpoint(revisited_directory(spark, location).current(F.col("hrefs")))
    merged = merge_listings(listings.select("site_id", *RECORD_FIELDS))
    countries = broadcast_if_small(T.read_sites(spark, location).select("site_id", "country"))
    common = links_of_most_pages(listings).select(F.col("href").alias("_site_link"), F.lit(True).alias("_common"))
    phone = international_phone(tidy(F.col("phone")), F.col("country"))
    email = F.regexp_replace(tidy(F.col("email")), r"(?s)\?.*$", "")
    rows = merged.join(countries, "site_id", "left").withColumn("_website", tidy(F.col("website"))).join(
        common, F.col("_website") == F.col("_site_link"), "left"
    )
    clean = {
        "email": (email, F.length(email) - F.length(F.replace(email, F.lit("@"), F.lit(""))) == 1),
        "phone": (phone, phone.rlike(r"^\+[1-9][0-9]{7,14}$")),
        "website": (F.col("_website"), F.col("_common").isNull()),
    }
    address = tidy(F.col("address"))
    out = checkpoint(rows.select(
        "site_id", "source_url", tidy(F.col("name")).alias("name"), street(address).alias("street"),
        nullif_empty(remove_whitespace(F.col("zipcode"))).alias("zipcode"), tidy(F.col("city")).alias("city"),
        *[F.when(good, value).alias(name) for name, (value, good) in clean.items()],
        F.array_compact(F.array(*[F.when(value.isNotNull() & ~good, name) for name, (value, good) in clean.items()])).alias("rejected"),
        F.create_map(*[x for name in clean for x in (F.lit(name), F.col(name))]).alias("_was"),
    ))
    aside = out.select("site_id", "source_url", F.explode("rejected").alias("field"), "_was")
    aside.select("site_id", "source_url", "field", F.element_at("_was", F.col("field")).alias("value")).write.parquet(
        quarantine_path or work_path(spark, "rejected_contacts")
    )
    return out.select(*COLUMNS)

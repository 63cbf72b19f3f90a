"""Record-level operators: keyword test, postal filter, export shape and order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions.text import WS, composed, remove_whitespace, strip
from crawlframe.operators.ranking import global_rank
from crawlframe.schemas import RECORD_FIELDS


def page_keyword_filter(html_col, keyword_col):
    """The lower-cased markup contains the lower-cased keyword; an empty keyword passes."""
    return keyword_col.isNull() | (keyword_col == "") | F.lower(html_col).contains(keyword_col)


def postal_filter(records: DataFrame, run_codes: DataFrame) -> DataFrame:
    """Keep records whose white-space-free zipcode is one of their run's codes.

    ``records`` has run_id and zipcode; ``run_codes`` is run_id, code with each
    pair once. A run with no code at all keeps every record. Kept rows are
    unchanged. The records are read in one pass: two left joins mark whether a
    run filters at all and whether the zipcode is one of its codes.
    """
    filtering = run_codes.select("run_id").distinct().withColumn("_filters", F.lit(True))
    hits = run_codes.select("run_id", F.col("code").alias("_zip"), F.lit(True).alias("_hit"))
    marked = (
        records.withColumn("_zip", remove_whitespace(F.col("zipcode")))
        .join(filtering, "run_id", "left")
        .join(hits, ["run_id", "_zip"], "left")
    )
    return marked.where(F.col("_filters").isNull() | F.col("_hit").isNotNull()).drop("_zip", "_filters", "_hit")


def export_rows(records: DataFrame) -> DataFrame:
    """The eight record columns in export order, nulls as empty strings."""
    return records.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in RECORD_FIELDS])


def order_records(records: DataFrame, group: tuple[str, ...] = ()) -> DataFrame:
    """Add ``rank``: 1-based code-point order of source_url (within ``group``)."""
    return global_rank(records, ["source_url"], group=group, name="rank")


def business_key() -> Column:
    """What makes two listings the same business: its name and a phone number, or its zipcode without one.

    Names are compared lower-cased with white space collapsed and accents composed. A phone number is
    its last nine digits, so that "+41 22 123 45 67" and "022 123 45 67" agree;
    one without any digit counts as none. Null without a name or without both contacts.
    """
    name = composed(F.lower(strip(F.regexp_replace("name", rf"(?U){WS}+", " "))))
    digits = F.right(F.regexp_replace("phone", r"\D", ""), F.lit(9))
    contact = F.coalesce(
        F.when(digits != "", F.concat(F.lit("tel:"), digits)),
        F.concat(F.lit("zip:"), remove_whitespace(F.col("zipcode"))),
    )
    return F.concat(name, F.lit("|"), contact)

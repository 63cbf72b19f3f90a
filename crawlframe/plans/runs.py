"""Directory queries as rows.

A query ("run") is one row: site, keyword, language, postal list, attempts
and caps. Every pipeline stage works on all runs at once, keyed by ``run_id``,
so a batch of saved searches or one query per site is one Spark job rather
than a loop on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crawlframe.session import checkpoint
from crawlframe.sources.postal import read_postal_codes

RUN_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("site_id", T.IntegerType()),
        T.StructField("keyword", T.StringType()),
        T.StructField("language", T.StringType()),
        T.StructField("postal_list_id", T.IntegerType()),
        T.StructField("max_retries", T.IntegerType()),
        T.StructField("max_search_pages", T.IntegerType()),
        T.StructField("max_detail_pages", T.IntegerType()),
    ]
)


@dataclass(frozen=True)
class DirectoryQuery:
    """One directory question. ``None`` caps mean no cap; ``postal_list_id`` None means no postal filter."""

    site_id: int
    keyword: str
    language: str | None = "fr"
    postal_list_id: int | None = None
    max_retries: int = 3
    max_search_pages: int | None = 200
    max_detail_pages: int | None = 2000


def _normalise(runs: DataFrame) -> DataFrame:
    """Lower-case keywords (no trimming or other normalisation) and fix column types."""
    return runs.select(
        F.col("run_id").cast("long"),
        F.col("site_id").cast("int"),
        F.lower(F.col("keyword")).alias("keyword"),
        F.col("language").cast("string"),
        F.col("postal_list_id").cast("int"),
        F.col("max_retries").cast("int"),
        F.col("max_search_pages").cast("int"),
        F.col("max_detail_pages").cast("int"),
    )


def query_runs(spark: SparkSession, queries: list[DirectoryQuery]) -> DataFrame:
    rows = [
        (i, q.site_id, q.keyword, q.language, q.postal_list_id, q.max_retries, q.max_search_pages, q.max_detail_pages)
        for i, q in enumerate(queries)
    ]
    return _normalise(spark.createDataFrame(rows, RUN_SCHEMA))


def site_runs(sites: DataFrame, keyword: str = "", language: str | None = "", max_retries: int = 3) -> DataFrame:
    """One run per site (run_id = site_id): the whole directory of each site when the keyword is empty."""
    return _normalise(
        sites.select(
            F.col("site_id").alias("run_id"),
            "site_id",
            F.lit(keyword).alias("keyword"),
            F.lit(language).cast("string").alias("language"),
            F.lit(None).cast("int").alias("postal_list_id"),
            F.lit(max_retries).alias("max_retries"),
            F.lit(None).cast("int").alias("max_search_pages"),
            F.lit(None).cast("int").alias("max_detail_pages"),
        )
    )


def saved_search_runs(searches: DataFrame) -> DataFrame:
    """One run per saved search (run_id = search_id)."""
    return _normalise(
        searches.select(
            F.col("search_id").alias("run_id"),
            "site_id",
            "keyword",
            "language",
            "postal_list_id",
            "max_retries",
            "max_search_pages",
            "max_detail_pages",
        )
    )


def with_usable_postal_list(runs: DataFrame, postal_lines: DataFrame) -> DataFrame:
    """The runs that can be answered: without a postal list, or with one that holds a code."""
    usable = read_postal_codes(postal_lines).select(F.col("list_id").alias("postal_list_id")).distinct()
    listed = runs.join(usable, "postal_list_id", "left_semi")
    return listed.unionByName(runs.where(F.col("postal_list_id").isNull()))


def numbered_questions(questions: DataFrame) -> DataFrame:
    """The distinct ``questions`` with a ``run_id`` each, so that searches saved twice are answered once."""
    return checkpoint(questions.distinct().withColumn("run_id", F.monotonically_increasing_id()))

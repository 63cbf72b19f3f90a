"""Readers of the stored crawl and of the directory inputs, each with its declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from crawlframe.schemas import FETCH_SCHEMA, POSTAL_LINE_SCHEMA, REVISIT_SCHEMA, SEARCH_SCHEMA, SITE_SCHEMA


def _path(location: str, table: str) -> str:
    return os.path.join(location, f"{table}.parquet")


def read_fetches(spark: SparkSession, location: str) -> DataFrame:
    """The raw fetch log (redeliveries included) with the declared schema."""
    return spark.read.schema(FETCH_SCHEMA).parquet(_path(location, "fetches"))


def read_revisits(spark: SparkSession, location: str) -> DataFrame:
    """The fetch log of a later, partial crawl; ``final_url`` is the address that answered after redirects."""
    return spark.read.schema(REVISIT_SCHEMA).parquet(_path(location, "revisits"))


def read_sites(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SITE_SCHEMA).parquet(_path(location, "sites"))


def read_postal_lines(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(POSTAL_LINE_SCHEMA).parquet(_path(location, "postal_lines"))


def read_searches(spark: SparkSession, location: str) -> DataFrame:
    return spark.read.schema(SEARCH_SCHEMA).parquet(_path(location, "searches"))

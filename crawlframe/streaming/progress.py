"""Progress markers for restartable batch jobs: which units of work are committed."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.schemas import RECORD_FIELDS
from crawlframe.session import read_or_create


def _marker_path(output_path: str) -> str:
    return output_path.rstrip("/") + "_committed"


def finished_partitions(spark: SparkSession, output_path: str) -> DataFrame:
    """run_id of every unit already committed to ``output_path`` (none before the first commit)."""
    return _commits(spark, output_path).select("run_id").distinct()


def _commits(spark: SparkSession, output_path: str) -> DataFrame:
    return read_or_create(spark, _marker_path(output_path), "run_id long, version string")


def write_search_results(results: DataFrame, pending: DataFrame, path: str) -> None:
    """Write the rows of the ``pending`` searches (run_id), one partition per search_id, and mark them committed.

    Each call writes a version of its own, which the marks name. Rows written before a stop, but not marked, never count.
    """
    version = F.lit(f"v{uuid.uuid4().hex}").alias("version")
    rows = results.select("*", version).sortWithinPartitions("search_id")
    rows.write.mode("append").partitionBy("search_id", "version").parquet(path)
    pending.select("run_id", version).write.mode("append").parquet(_marker_path(path))


def read_search_results(spark: SparkSession, path: str) -> DataFrame:
    """search_id and the record fields of every search committed to ``path``."""
    schema = "search_id long, version string, " + ", ".join(f"{c} string" for c in RECORD_FIELDS)
    marks = _commits(spark, path).withColumnRenamed("run_id", "search_id")
    rows = read_or_create(spark, path, schema, "search_id", "version")
    return rows.join(marks, ["search_id", "version"], "left_semi").select("search_id", *RECORD_FIELDS)

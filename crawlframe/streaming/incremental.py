"""Business records kept current as fetch-log records arrive, in batches or as a stream.

Each batch of log records is folded into two narrow, append-only tables
partitioned by batch id: the first record of each (url, attempt) and the
bodies of the detail pages the query can use. The URLs touched by the batch
are then re-resolved from all batches so far, their pages re-extracted, and
the result merged into the business table by source_url: copy-on-write over
hash buckets of source_url, so a batch writes only the buckets it touches
and the table never holds a key twice. Nothing is replaced in place: a bucket's
latest committed version counts, so replaying a batch after a stop gives the
same table. Superseded versions stay until the owner of the folder removes them.
"""

from __future__ import annotations

import os
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from crawlframe.operators import pages as P
from crawlframe.operators.records import page_keyword_filter, postal_filter
from crawlframe.operators.url_filters import detail_url_filter
from crawlframe.schemas import RECORD_FIELDS
from crawlframe.session import broadcast_if_small, checkpoint_counted, checkpoint_observed, read_or_create
from crawlframe.sources.crawl import DECISIVE, decoded

BUCKETS = 64
HEAD_SCHEMA = "url string, attempt int, head struct<fetch_id: long, status_code: int>, batch_id long"
BODY_SCHEMA = "fetch_id long, url string, content binary, batch_id long"
PROGRESS_SCHEMA = "batch_id long, logged_at timestamp, fetch_id long, version string"


class IncrementalBusinessTable:
    """The records of one query's detail pages, merged batch by batch.

    ``site`` is a dict with domain, detail_marker and entity_types; ``codes``
    a one-column (``code``) table of the normalised postal codes, stored in the
    table's folder once; no codes means no postal filter.
    """

    def __init__(self, root: str, keyword: str, site: dict, codes: DataFrame, max_retries: int = 3):
        self.root = root
        self.keyword = (keyword or "").lower()
        self.site = site
        self.codes_table, self.code_count = checkpoint_counted(codes.select(F.lit(0).cast("long").alias("run_id"), "code"))
        self.max_retries = max_retries
        self.heads_path = os.path.join(root, "attempt_heads")
        self.bodies_path = os.path.join(root, "bodies")
        self.table_path = os.path.join(root, "businesses")
        self.progress_path = os.path.join(root, "committed_batches")

    # -- storage helpers ---------------------------------------------------
    @staticmethod
    def _append(df: DataFrame, path: str, *columns: str) -> None:
        df.write.mode("append").partitionBy(*columns).parquet(path)

    @staticmethod
    def _read(spark: SparkSession, path: str, schema: str, *partition_by: str) -> DataFrame:
        return read_or_create(spark, path, schema, *partition_by)

    def last_commit(self, spark: SparkSession) -> Row | None:
        """``batch_id`` of the last committed batch, and ``logged_at`` and ``fetch_id`` of its last log record."""
        return self._read(spark, self.progress_path, PROGRESS_SCHEMA).orderBy(F.desc("batch_id")).first()

    def _current(self, spark: SparkSession) -> DataFrame:
        """The record fields and ``bucket`` of the latest committed version of each bucket."""
        schema = ", ".join(f"{c} string" for c in RECORD_FIELDS) + ", bucket int, version string"
        rows = self._read(spark, self.table_path, schema, "bucket", "version")
        commits = self._read(spark, self.progress_path, PROGRESS_SCHEMA).select("version", "batch_id")
        versions = rows.select("bucket", "version").distinct().join(commits, "version")
        latest = versions.groupBy("bucket").agg(F.max(F.struct("batch_id", "version"))["version"].alias("version"))
        return rows.where(F.col("source_url").isNotNull()).join(latest, ["bucket", "version"]).select(*RECORD_FIELDS, "bucket")

    def table(self, spark: SparkSession) -> DataFrame:
        return self._current(spark).select(*RECORD_FIELDS)

    # -- one batch -----------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int, logged_at: datetime | None = None, fetch_id: int | None = None) -> None:
        """Fold ``batch`` into the table and commit it; ``logged_at`` and ``fetch_id`` name its last log record."""
        spark = batch.sparkSession
        valid = batch.where(
            F.col("url").isNotNull() & F.col("fetch_id").isNotNull() & F.col("attempt").between(1, self.max_retries)
        )
        wanted = detail_url_filter(F.col("url"), self.keyword, self.site["detail_marker"])
        heads = (
            valid.where(wanted)
            .groupBy("url", "attempt")
            .agg(F.min(F.struct("fetch_id", "status_code")).alias("head"))
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        bodies = (
            valid.where(wanted & (F.col("status_code") == 200) & (F.length("content") > 0))
            .select("fetch_id", "url", "content")
            .dropDuplicates(["fetch_id"])
            .withColumn("batch_id", F.lit(batch_id).cast("long"))
        )
        self._append(heads, self.heads_path, "batch_id")
        self._append(bodies, self.bodies_path, "batch_id")
        # The URLs this batch touched, read back from its partition.
        touched = self._read(spark, self.heads_path, HEAD_SCHEMA, "batch_id").where(F.col("batch_id") == batch_id).select("url").distinct()
        version = f"v{uuid.uuid4().hex}"
        self._merge(spark, touched, batch_id, version)
        spark.createDataFrame([(batch_id, logged_at, fetch_id, version)], PROGRESS_SCHEMA).write.mode("append").parquet(self.progress_path)

    def _records_for(self, spark: SparkSession, touched: DataFrame, batch_id: int) -> DataFrame:
        heads = self._read(spark, self.heads_path, HEAD_SCHEMA, "batch_id").where(F.col("batch_id") <= batch_id).join(touched, "url", "left_semi")
        head = F.struct("head.fetch_id", "head.status_code", "batch_id")
        first = heads.groupBy("url", "attempt").agg(F.min(head).alias("head"))
        decisive = F.col("head.status_code").isin(*DECISIVE)
        decided = first.groupBy("url").agg(F.min(F.when(decisive, F.struct("attempt", "head"))).alias("d")).where("d.head.status_code = 200")
        # The batch that brought a deciding record holds its body, so that only the partitions of those batches are read.
        decisions, seen = checkpoint_observed(
            decided.select("url", "d.head.fetch_id", "d.head.batch_id"), batches=F.collect_set("batch_id")
        )
        bodies = self._read(spark, self.bodies_path, BODY_SCHEMA, "batch_id").where(F.col("batch_id").isin(*seen["batches"]))
        pages = decisions.join(bodies, ["url", "fetch_id", "batch_id"]).dropDuplicates(["url"]).select(
            "url", F.lit(1).alias("decided_attempt"), decoded(F.col("content")).alias("html")
        )
        pages = pages.where(page_keyword_filter(F.col("html"), F.lit(self.keyword)))
        summaries = P.summarise_pages(P.with_facts(pages))
        accepted = F.array(*[F.lit(t) for t in self.site["entity_types"]]).cast("array<string>")
        entity = P.business_entity(F.col("entities"), accepted)
        records = summaries.select(
            F.lit(0).cast("long").alias("run_id"), F.col("url").alias("source_url"),
            *P.business_record_columns(entity, F.lit(self.site["domain"])),
        )
        codes = broadcast_if_small(self.codes_table, known_rows=self.code_count)
        return postal_filter(records, codes).select(*RECORD_FIELDS)

    def _merge(self, spark: SparkSession, touched: DataFrame, batch_id: int, version: str) -> None:
        bucket = (F.pmod(F.xxhash64("source_url"), F.lit(BUCKETS))).cast("int")
        fresh = self._records_for(spark, touched, batch_id).withColumn("bucket", bucket)
        touched_keys = touched.select(F.col("url").alias("source_url")).withColumn("bucket", bucket)
        buckets = touched_keys.select("bucket").distinct()
        kept = self._current(spark).join(buckets, "bucket", "left_semi").join(touched_keys, ["bucket", "source_url"], "left_anti")
        # A row without a URL marks every touched bucket, so that one left without records has a new version too.
        marks = buckets.select(*(F.lit(None).cast("string").alias(c) for c in RECORD_FIELDS), "bucket")
        merged = kept.unionByName(fresh.select(*RECORD_FIELDS, "bucket")).unionByName(marks)
        # Dealt out by bucket, so that a bucket is one file (more if it is large) and not one from every task.
        self._append(merged.withColumn("version", F.lit(version)).hint("rebalance", "bucket"), self.table_path, "bucket", "version")


def run_incremental(table: IncrementalBusinessTable, log: DataFrame, hours: int = 24) -> DataFrame:
    """Consume what the log holds beyond the last commit, in ``logged_at`` windows of ``hours``; return the table.

    The log is written in the order of ``logged_at`` and ``fetch_id``. Each window is read by a range of ``logged_at``.
    """
    spark = log.sparkSession
    last = table.last_commit(spark)
    batch_id = last["batch_id"] + 1 if last else 0
    if last and last["logged_at"]:
        at = F.col("logged_at")
        log = log.where((at >= last["logged_at"]) & ((at > last["logged_at"]) | (F.col("fetch_id") > last["fetch_id"])))
    window = F.window("logged_at", f"{hours} hours")
    ends = log.groupBy(window.alias("w")).agg(F.max(F.struct("logged_at", "fetch_id")).alias("end")).orderBy("w").collect()
    for number, row in enumerate(ends, batch_id):
        inside = (F.col("logged_at") >= row["w"]["start"]) & (F.col("logged_at") < row["w"]["end"])
        table.process_batch(log.where(inside), number, row["end"]["logged_at"], row["end"]["fetch_id"])
    return table.table(spark)

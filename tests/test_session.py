"""Stage tables: counts observed while writing, created-empty state tables, size-checked broadcasts."""

import os
import uuid

from pyspark.sql import functions as F

from crawlframe.plans.crawl_index import CrawlIndex
from crawlframe.plans.standard import crawl_index
from crawlframe.session import broadcast_if_small, checkpoint_observed, read_or_create, union_all


def test_checkpoint_observes_metrics_during_the_write(spark):
    df = spark.range(100).withColumn("even", F.col("id") % 2 == 0)
    table, seen = checkpoint_observed(df, evens=F.count_if("even"))
    assert seen == {"rows": 100, "evens": 50}
    assert table.count() == 100
    empty, seen = checkpoint_observed(df.where("id < 0"))
    assert seen["rows"] == 0 and empty.count() == 0


def test_read_or_create_gives_an_empty_table_then_keeps_rows(spark):
    path = os.path.join(spark.conf.get("spark.checkpoint.dir"), "state-" + uuid.uuid4().hex)
    assert read_or_create(spark, path, "k long, batch_id long", "batch_id").count() == 0
    spark.createDataFrame([(1, 7)], "k long, batch_id long").write.mode("append").partitionBy("batch_id").parquet(path)
    assert [tuple(r) for r in read_or_create(spark, path, "k long, batch_id long", "batch_id").collect()] == [(1, 7)]


def test_union_all_and_broadcast_decision(spark):
    parts = [spark.range(3), spark.range(3, 5)]
    assert sorted(r.id for r in union_all(parts).collect()) == [0, 1, 2, 3, 4]
    small = broadcast_if_small(spark.range(10), max_rows=10)
    large = broadcast_if_small(spark.range(11), max_rows=10)
    assert "broadcast" in small._jdf.queryExecution().analyzed().toString().lower()
    assert "broadcast" not in large._jdf.queryExecution().analyzed().toString().lower()


def test_crawl_index_is_shared_per_crawl_folder(spark, data_dir):
    a = crawl_index(spark, os.path.join(data_dir, "sf0.001"))
    b = crawl_index(spark, os.path.join(data_dir, "sf0.001"))
    c = crawl_index(spark, os.path.join(data_dir, "odd"))
    assert isinstance(a, CrawlIndex) and a is b and a is not c

"""Rows picked from stored tables by their place, and the fetch log read that way."""

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from crawlframe.sources import crawl as C
from crawlframe.sources import places
from tests.helpers import fetch_rows
from tests.test_plans import plan_text


@pytest.fixture()
def stored(spark):
    def write(df, files=3):
        path = os.path.join(tempfile.mkdtemp(prefix="places-", dir=spark.conf.get("spark.checkpoint.dir")), "table")
        df.repartition(files).write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    return write


def test_rows_at_picks_exactly_the_chosen_rows(spark, stored):
    # More rows in a file than one bitmap covers.
    table = stored(spark.range(120_000).select("id", F.lit("x").alias("text")), files=2)
    rng = random.Random(3)
    for wanted in ({rng.randrange(120_000) for _ in range(500)}, set(), {7}, set(range(120_000))):
        ids = spark.createDataFrame([(i,) for i in wanted], "id long")
        chosen = table.select("id", places.place().alias("place")).join(ids, "id").select("place.*")
        got = places.rows_at(table, chosen.unionByName(chosen))
        assert got.columns == ["id", "text"]
        assert sorted(r.id for r in got.select("id").collect()) == sorted(wanted)


def test_only_scans_have_places(spark, stored):
    table = stored(spark.range(5))
    assert places.has_places(table) and places.has_places(table.where("id > 2"))
    assert not places.has_places(spark.range(5)) and not places.has_places(table.union(table))


def test_large_sets_of_places_give_the_same_rows(spark, stored, monkeypatch):
    monkeypatch.setattr(places, "MAX_BROADCAST_BYTES", 0)
    table = stored(spark.range(1000))
    chosen = table.where("id % 7 = 0").select(places.place().alias("place")).select("place.*")
    assert sorted(r.id for r in places.rows_at(table, chosen).collect()) == list(range(0, 1000, 7))


def test_stored_log_equals_log_in_memory_and_shuffles_no_body(spark, stored):
    rows = [(i, f"https://a.example/{i % 40}", 1 + i % 3, [200, 404, 500, None][i % 4], ["page", "", None][i % 5 % 3]) for i in range(300)]
    rows += rows[::7] + rows[::7] + [(900, None, 1, 200, "x"), (901, "https://a.example/z", 0, 200, "x")]
    memory = fetch_rows(spark, rows)
    log = stored(memory)

    def same(a, b):
        key = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
        assert key(a) == key(b.select(*a.columns))
        return a

    attempts = same(C.read_crawl(log), C.read_crawl(memory))
    bodies = same(C.ok_bodies(log, C.first_decisions(log)), C.ok_bodies(memory, C.first_decisions(memory)))
    assert bodies.count() > 0
    for df in (attempts, bodies):
        assert "BroadcastHashJoin" in plan_text(df) and "Exchange hashpartitioning" not in plan_text(df)

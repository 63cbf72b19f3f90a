"""Pagination chains by pointer doubling.

Each result page has at most one successor, so the walk from a seed is a path
in a functional graph. Round k joins every reached (seed, page, step) with
the table of 2^k-step jumps, adding the steps 2^k .. 2^(k+1)-1; pairs already
reached are dropped, which cuts each walk at its first repeat. The jump table
then squares itself. A chain of length L needs about log2(L) rounds, whatever
the number of seeds, and no task ever holds a whole chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import checkpoint, checkpoint_counted, union_all


def pagination_chains(seeds: DataFrame, edges: DataFrame, bodies: DataFrame) -> DataFrame:
    """seed, url, step for every page reached from each seed.

    ``seeds``: url. ``edges``: url, next_url (one row per page at most).
    ``bodies``: url of every page with a body. A walk stops before a page
    already in its chain, at a successor without a body, or at a page without
    a successor. A seed without a body gives no row.
    """
    have = bodies.select("url").distinct()
    jump = checkpoint(
        edges.join(have.withColumnRenamed("url", "next_url"), "next_url").select(
            F.col("url").alias("src"), F.col("next_url").alias("dst")
        )
    )
    reached, seeded = checkpoint_counted(
        seeds.select("url").distinct().join(have, "url").select(F.col("url").alias("seed"), "url", F.lit(0).alias("step"))
    )
    if seeded == 0:
        return reached
    # Reached pairs are the union of the round tables (files, never rewritten).
    rounds = [reached]
    span = 1
    while True:
        reached = union_all(rounds)
        moved = reached.join(jump, reached["url"] == jump["src"]).select(
            "seed", F.col("dst").alias("url"), (F.col("step") + F.lit(span)).alias("step")
        )
        fresh = (
            moved.join(reached.select("seed", "url"), ["seed", "url"], "left_anti")
            .groupBy("seed", "url")
            .agg(F.min("step").alias("step"))
        )
        fresh, added = checkpoint_counted(fresh)
        if added == 0:
            return reached
        rounds.append(fresh)
        a = jump.alias("a")
        b = jump.alias("b")
        jump = checkpoint(
            a.join(b, F.col("a.dst") == F.col("b.src")).select(F.col("a.src").alias("src"), F.col("b.dst").alias("dst"))
        )
        span *= 2


def chain_endings(chains: DataFrame, edges: DataFrame, bodies: DataFrame) -> DataFrame:
    """seed, pages, last_url, ending: 'end' (no successor), 'missing' (successor without body) or 'repeat'."""
    have = bodies.select(F.col("url").alias("next_url"), F.lit(True).alias("next_has_body")).distinct()
    last = chains.groupBy("seed").agg(F.count(F.lit(1)).alias("pages"), F.max_by("url", "step").alias("last_url"))
    nxt = edges.select(F.col("url").alias("last_url"), "next_url")
    ending = (
        F.when(F.col("next_url").isNull(), "end").when(F.col("next_has_body").isNull(), "missing").otherwise("repeat")
    )
    return (
        last.join(nxt, "last_url", "left")
        .join(have, "next_url", "left")
        .select("seed", F.col("pages").cast("int").alias("pages"), "last_url", "next_url", ending.alias("ending"))
    )

"""Connected components of a large graph by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crawlframe.session import checkpoint, checkpoint_observed


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all nodes that reach a smaller one.

    ``edges`` has the ends ``a`` and ``b`` (long, not null). Each step links nodes to the smallest neighbour they know of, until every component is a star around its smallest
    node. A node with very many neighbours is no bottleneck: its smallest neighbour comes from a pre-aggregated minimum,
    and the joins read stored tables on both sides, so adaptive execution can split a large key. Loops (a = b) are
    ignored; repeated edges count once; no edge gives an empty table.
    """
    links = checkpoint(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("low")).distinct()
    )
    seen = None
    while True:
        around = links.union(links.select("low", "node"))
        lowest = checkpoint(around.groupBy("node").agg(F.least(F.min("low"), F.col("node")).alias("best")))
        large = checkpoint(
            links.join(lowest.withColumnRenamed("node", "low"), "low").select("node", F.col("best").alias("low")).distinct()
        )
        parent = checkpoint(large.groupBy("node").agg(F.min("low").alias("best")))
        moved = large.join(parent, "node").where("low != best").select(F.col("low").alias("node"), F.col("best").alias("low"))
        links, state = checkpoint_observed(
            parent.select("node", F.col("best").alias("low")).union(moved).distinct(),
            mark=F.sum(F.xxhash64("node", "low").cast("decimal(38,0)")),
        )
        if (state["rows"], state["mark"]) == seen:
            return links.select("node", F.col("low").alias("component"))
        seen = (state["rows"], state["mark"])

"""Dense 1-based positions in a total order without funnelling rows through one task.

``row_number()`` over a window with no partition moves every row into a single
task. Here rows are range-partitioned and sorted by the order, each row takes
its offset inside its task, and a table with one row per (task, group) - as
small as the number of tasks - supplies the offsets of earlier tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crawlframe.session import checkpoint


def global_rank(
    df: DataFrame,
    order: Sequence[str | Column],
    group: Sequence[str] = (),
    name: str = "rank",
    num_partitions: int | None = None,
    kind: str = "int",
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its ``group`` by ``order``, as type ``kind``.

    The order (with the group) must be unique per row for the result to be
    deterministic. The sorted rows are checkpointed before positions are read,
    so a lost executor cannot reshuffle them.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + [F.col(o) if isinstance(o, str) else o for o in order]
    sorted_rows = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_task", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    sorted_rows = checkpoint(sorted_rows)
    per_task = sorted_rows.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select(
        "_task", *group, "_first", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")
    )
    # One row per (task, group): bounded by the number of tasks plus groups.
    ranked = sorted_rows.join(F.broadcast(offsets), ["_task", *group])
    return ranked.withColumn(name, (F.col("_pos") - F.col("_first") + F.col("_before") + 1).cast(kind)).drop(
        "_task", "_pos", "_first", "_before"
    )

"""Gapless numbers inside groups of any size, without a task that holds a whole group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_in_group(rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str, cells: int = 1024) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each ``group``, with no gaps.

    Rows are dealt over ``cells`` hash cells per group; each cell is numbered by ``order`` on its own and starts where
    the cells before it end. The numbers are repeatable as long as ``order`` tells rows apart; rows equal in ``order``
    share a cell and take its numbers in any order. ``rows`` is read twice, so it should be a stored table.
    """
    dealt = rows.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    earlier = Window.partitionBy(*group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*group, "_cell").agg(F.count(F.lit(1)).alias("_n"))
        .select(*group, "_cell", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(*group, "_cell").orderBy(*order)
    return (
        dealt.join(starts, [*group, "_cell"])
        .withColumn(name, F.col("_start") + F.row_number().over(inside) - 1)
        .drop("_cell", "_start")
    )

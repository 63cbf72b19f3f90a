"""Rows of a stored table picked by where they lie, so that wide rows stay in the tasks that read them.

A row of a Parquet table is named by its file and its number in that file. To pick rows, a job chooses their places from
narrow columns and ``rows_at`` then filters the scan. The places are packed into bitmaps of at most one bit a row of the
touched files (two billion rows are 250 MB), which are broadcast; no row of the table is shuffled.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.session import checkpoint_observed

# Rows that one bitmap covers: the number of bits that Spark's bitmap functions work with.
BLOCK = 32_768
# Bitmaps larger than this are joined by a shuffle instead of a broadcast.
MAX_BROADCAST_BYTES = 512 * 1024 * 1024


def has_places(table: DataFrame) -> bool:
    """Whether ``table`` is a scan of Parquet files, possibly filtered. Joins, unions and local rows have no places."""
    try:
        table.select("_metadata.file_path", "_metadata.row_index")
    except AnalysisException:
        return False
    return True


def place() -> Column:
    """struct<file, row>: where a row of a stored table lies."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def rows_at(table: DataFrame, places: DataFrame) -> DataFrame:
    """The rows of ``table`` whose place is in ``places`` (file, row), each once. Repeated and null places add nothing."""
    bit = F.col("row") % BLOCK
    bitmaps = (
        places.where(F.col("row").isNotNull())
        .groupBy("file", F.floor(F.col("row") / BLOCK).alias("block"))
        .agg(F.bitmap_construct_agg(bit).alias("bits"), F.max(bit).alias("last"))
        .select(F.col("file").alias("_file"), F.col("block").alias("_block"),
                F.substring("bits", F.lit(1), F.floor(F.col("last") / 8).cast("int") + 1).alias("_bits"))
    )
    bitmaps, size = checkpoint_observed(bitmaps, bytes=F.sum(F.length("_bits") + F.length("_file") + 16))
    if (size["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        bitmaps = F.broadcast(bitmaps)
    row = F.col("_metadata.row_index")
    placed = table.select(
        *table.columns, F.col("_metadata.file_path").alias("_file"), F.floor(row / BLOCK).alias("_block"), (row % BLOCK).alias("_bit")
    )
    # Past the end of a bitmap the byte is empty and the test null: the row isn't wanted.
    byte = F.conv(F.hex(F.substring("_bits", F.floor(F.col("_bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    wanted = F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1
    return placed.join(bitmaps, ["_file", "_block"]).where(wanted).select(*table.columns)

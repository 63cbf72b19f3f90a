"""Shards of nearly equal size for a document table, by best-fit-decreasing bin packing of indivisible groups.

Equal texts form a group and stay together. Groups enter shards from the largest to the smallest, each into the shard
with the tightest room that still holds it. Groups of one size are interchangeable, so the packing works on counts per
size: it takes as many steps as there are sizes, whatever the number of groups.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.numbering import number_in_group
from crawlframe.session import checkpoint

#: Sizes are rounded up to this many significant bits for packing: under 0.1 % off, and at most 64 * 2^10 distinct sizes.
SIZE_BITS = 11


def pack_best_fit(counts: dict[int, int], capacity: int, bins: int) -> list[tuple[int, int, int, int]] | None:
    """Best-fit decreasing for ``counts`` (size: number of items) into ``bins`` of ``capacity``; None if they don't fit.

    Returns runs (size, first, end, bin): items first to end - 1 of that size are in the bin. The bins' free room is
    kept in order and searched by bisection. An item makes its bin the tightest, so the next of its size follows it.
    """
    free = [(capacity, b) for b in range(bins)]
    runs = []
    for size in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[size]:
            at = bisect_left(free, (size, -1))
            if at == len(free):
                return None
            room, b = free.pop(at)
            fitting = min(counts[size] - placed, room // size)
            runs.append((size, placed, placed + fitting, b))
            placed += fitting
            insort(free, (room - fitting * size, b))
    return runs


def pack_tightest(counts: dict[int, int], bins: int) -> list[tuple[int, int, int, int]]:
    """``pack_best_fit`` with the smallest capacity (found by bisection) at which everything fits into ``bins``."""
    if not counts:
        return []
    mean = -(-sum(size * n for size, n in counts.items()) // bins)
    low, high = max(mean, max(counts)) - 1, mean + max(counts)  # everything fits at high: an item meets a bin below the mean
    best = pack_best_fit(counts, high, bins)
    while high - low > 1:
        middle = (low + high) // 2
        if (runs := pack_best_fit(counts, middle, bins)) is None:
            low = middle
        else:
            best, high = runs, middle
    return best


def text_size(text: str = "text") -> Column:
    """UTF-8 bytes of a text (null: none) plus 1, so that empty texts also take room."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def assign_shards(documents: DataFrame, shards: int = 8) -> DataFrame:
    """``documents`` (``doc_id``, ``text`` or the columns below) with ``shard``: 0 to ``shards`` - 1, of near equal bytes.

    Rows with equal texts share a shard. Only a group larger than an even share of all bytes, which no shard could hold,
    is cut into smaller groups by a hash of doc_id. Null texts count as empty ones; repeated rows each take room. An
    empty table stays empty. A column ``shard`` that the table already has is replaced.
    """
    text_key = F.sha2(F.coalesce("text", F.lit("")), 256)
    return _assign(documents, text_key, text_size(), shards)


def _assign(rows: DataFrame, key: Column, size: Column, shards: int) -> DataFrame:
    held = rows.select(
        F.struct(*(F.col(f"`{c}`") for c in rows.columns if c != "shard")).alias("_row"),
        key.alias("_key"), size.alias("_size"), F.xxhash64("doc_id").alias("_hash"),
    )
    groups = checkpoint(held.groupBy("_key").agg(F.sum("_size").alias("_bytes")))
    share = -(-(groups.agg(F.sum("_bytes")).first()[0] or 0) // shards)
    part = F.lit(0)
    for group in groups.where(F.col("_bytes") > share).collect():  # fewer than there are shards
        pieces = -(-16 * group["_bytes"] // share)
        part = F.when(F.col("_key") == group["_key"], F.pmod("_hash", F.lit(pieces)).cast("int")).otherwise(part)
    held = held.withColumn("_part", part)
    groups = held.groupBy("_key", "_part").agg(F.sum("_size").alias("_bytes"))
    step = F.pow(F.lit(2.0), F.greatest(F.length(F.bin("_bytes")) - SIZE_BITS, F.lit(0)))
    groups = checkpoint(groups.withColumn("_class", (F.ceil(F.col("_bytes") / step) * step).cast("long")))
    counts = {r["_class"]: r["count"] for r in groups.groupBy("_class").count().collect()}  # bounded by SIZE_BITS
    runs = rows.sparkSession.createDataFrame(pack_tightest(counts, shards), "_class long, _first long, _end long, shard int")
    numbered = number_in_group(groups, ["_class"], ["_key", "_part"], "_nth")
    placed = checkpoint(
        numbered.join(F.broadcast(runs), "_class").where("_nth >= _first and _nth < _end").select("_key", "_part", "shard")
    )
    return held.join(placed, ["_key", "_part"]).select("_row.*", "shard")


def balanced_shards(spark: SparkSession, location: str) -> DataFrame:
    """All ``documents`` in 8 shards of near equal bytes, equal texts together, with gapless slots inside each shard."""
    documents = spark.read.parquet(f"{location}/documents.parquet")
    text = F.coalesce("text", F.lit(""))
    sized = checkpoint(documents.select(
        "doc_id", text_size().alias("size"), F.crc32(text).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("key"),
    ))
    placed = checkpoint(_assign(sized, F.col("key"), F.col("size"), shards=8))
    return number_in_group(placed, ["shard"], ["doc_id", "key"], "slot").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

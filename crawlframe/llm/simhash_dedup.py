"""Near-duplicate documents by SimHash fingerprints, linked through meet-in-the-middle ball hashing.

Two fingerprints within ``max_bits`` of each other share a point half-way between them. Every distinct fingerprint is
therefore sent to all points within half the radius, and fingerprints that meet at a point are linked. No pair of
documents is compared that does not meet, and no pair within the radius is missed.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.llm.components import connected_components
from crawlframe.session import checkpoint

_BITS = 64
_HASH_SEED = 42
_CHUNK = 1 << 16


def simhash(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a text as a signed integer; 0 for a text without words.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer words than
    ``shingle_words`` is one shingle. A bit is set if more than half of the shingles' hashes have it.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    total = len(words) - width + 1
    counts = np.zeros(_BITS, np.int64)
    for start in range(0, total, _CHUNK):
        end = min(start + _CHUNK, total)
        shingles = map(b" ".join, zip(*(words[start + i : end + i] for i in range(width))))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles), np.uint64, end - start)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > total, bitorder="little").view(np.int64)[0])


def fingerprints(documents: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``documents`` with a ``fingerprint`` (long) of each whole text."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return documents.withColumn("fingerprint", fingerprint("text"))


def _flips(bits: int) -> list[int]:
    """The signed 64-bit masks with exactly ``bits`` bits set."""
    masks = (sum(1 << i for i in chosen) for chosen in combinations(range(_BITS), bits))
    return [m - (1 << _BITS) if m >> (_BITS - 1) else m for m in masks]


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints within ``max_bits`` of one another (column ``fingerprint``).

    Fingerprints that meet at a point are linked to one of them instead of pairwise: one that lies within the shorter
    half of the radius is close enough to every other fingerprint at that point.
    """
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = F.array(*(
        F.struct(F.lit(mask).cast("long").alias("flip"), F.lit(bits > near).alias("outer"))
        for bits in range(far + 1) for mask in _flips(bits)
    ))
    emitted = (
        prints.select("fingerprint").distinct()
        .select("fingerprint", F.explode(masks).alias("m"))
        .select(F.col("fingerprint").bitwiseXOR(F.col("m.flip")).alias("point"), "fingerprint", "m.outer")
    )
    centre = F.min(F.when(~F.col("outer"), F.col("fingerprint"))).over(Window.partitionBy("point"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    return (
        emitted.select(F.col("fingerprint").alias("a"), centre.alias("b"))
        .where((F.col("a") != F.col("b")) & (distance <= max_bits))
        .distinct()
    )


def near_duplicate_groups(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Each document's ``doc_id``, ``fingerprint`` (long) and ``component_id``: the smallest doc_id it is linked to.

    Documents are linked if their fingerprints differ in at most ``max_bits`` bits, directly or through others.
    ``component`` also names the group, and ``text_hash`` tells rows with one doc_id apart. Null texts count as empty,
    and all texts without words share the fingerprint 0. Repeated rows each keep a row; a group whose ids are all null
    has a null ``component_id``. An empty table gives an empty result; other columns are ignored.
    """
    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    prints = checkpoint(fingerprints(hashed, shingle_words).drop("text"))
    linked = connected_components(fingerprint_links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    members = checkpoint(
        first.join(linked, "fingerprint", "left")
        .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component"))
    )
    smallest = checkpoint(members.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = checkpoint(members.join(smallest, "component").select("fingerprint", "component", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", "component", "text_hash")


def without_near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One of each group of ``near_duplicate_groups``, with all its columns: the one with the smallest doc_id (null last)."""
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    kept = (
        near_duplicate_groups(documents, shingle_words, max_bits)
        .groupBy("component").agg(F.min(rank).alias("first"))
        .select(F.col("first.doc_id").alias("kept_id"), F.col("first.text_hash").alias("kept_hash"))
    )
    held = documents.select(F.struct("*").alias("_row"), F.col("doc_id").alias("_id"), F.xxhash64("text").alias("_hash"))
    same = F.col("_id").eqNullSafe(F.col("kept_id")) & (F.col("_hash") == F.col("kept_hash"))
    return held.join(checkpoint(kept), same, "left_semi").dropDuplicates(["_id", "_hash"]).select("_row.*")


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, at most 2 differing bits."""
    groups = near_duplicate_groups(spark.read.parquet(f"{location}/documents.parquet"), shingle_words=3, max_bits=2)
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

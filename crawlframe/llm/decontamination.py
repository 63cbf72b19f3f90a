"""Benchmark passages in training documents, found by spaced-seed hashing even where some words were replaced.

A seed is a fixed mask over a few consecutive words of which it ignores some positions. Seeds of benchmark items and of
documents are joined on their hashes; a shared seed says how an item lies over a document, and the words around it are
then compared one by one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.session import checkpoint

#: Word positions that each mask compares. In any 13 words with 2 replaced, at least one mask finds only equal words.
MASKS = (
    (0, 1, 5, 6, 7, 8, 9),
    (0, 1, 3, 4, 6, 8, 9),
    (0, 3, 4, 5, 6, 7, 9),
    (0, 1, 2, 4, 5, 8, 9),
)
#: An overlap counts from this many words on, if the share of equal words in them is high enough.
WINDOW = 13
LEAST_EQUAL = 0.8
#: Shorter items say nothing about a leak and are not looked for.
LEAST_ITEM_WORDS = 5

_WORD = re.compile(r"\w+")
#: Documents are first tested against a bitmap of this many bits, whatever the number of benchmark seeds.
_MAP_BITS = 24


def seeds(words: list[str], short: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and first word positions of all seeds; ``short``: lengths of short items, which are sought word for word."""
    codes = np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))
    hashes, starts = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
    for number, mask in enumerate([*MASKS, *(tuple(range(n)) for n in short)], 1):
        n = len(codes) - mask[-1]
        if n <= 0:
            continue
        mixed = np.full(n, number, np.uint64)
        for position in mask:
            mixed = (mixed ^ codes[position : position + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        hashes.append(mixed)
        starts.append(np.arange(n))
    return np.concatenate(hashes), np.concatenate(starts)


def overlap(document: list[str], item: list[str], shift: int) -> tuple[int, int, int] | None:
    """First and last document word and equal words of the overlap with ``item`` laid ``shift`` words in; None if too weak."""
    low, high = max(0, -shift), min(len(item), len(document) - shift)
    window = min(WINDOW, len(item))
    if high - low < window:
        return None
    equal = np.fromiter((document[shift + i] == item[i] for i in range(low, high)), np.int64, high - low)
    total = np.concatenate(([0], np.cumsum(equal)))
    good = np.flatnonzero(total[window:] - total[:-window] >= LEAST_EQUAL * window)
    if not len(good):
        return None
    first, end = int(good[0]), int(good[-1]) + window
    return shift + low + first, shift + low + end - 1, int(total[end] - total[first])


def leaked_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item that overlap: ``doc_id``, ``item_id``, ``first_word``, ``last_word``, ``equal_words``.

    Also ``text_hash``, which tells rows with one doc_id apart. ``documents`` has ``doc_id`` and ``text``, ``benchmark``
    has ``item_id`` and ``text``; words are compared in lower case without punctuation. Items under
    ``LEAST_ITEM_WORDS`` words and null texts match nothing; items shorter than ``WINDOW`` must be there word for word,
    or nearly so where a seed finds them. Repeated items and documents are reported once. Clean documents have no row.
    """
    spark = documents.sparkSession
    items = checkpoint(benchmark.select("item_id", "text").where("text is not null").distinct())

    def lengths(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {len(_WORD.findall(text.lower())) for text in batch["text"]}
            yield pd.DataFrame({"n": [n for n in found if LEAST_ITEM_WORDS <= n < WINDOW]})

    short = sorted(row["n"] for row in items.select("text").mapInPandas(lengths, "n int").distinct().collect())

    def item_seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item_id, text in zip(batch["item_id"], batch["text"]):
                words = _WORD.findall(text.lower())
                if len(words) >= LEAST_ITEM_WORDS:
                    hashes, starts = seeds(words, [n for n in short if n == len(words)])
                    yield pd.DataFrame({"item_id": item_id, "seed": hashes.view(np.int64), "item_word": starts})

    sought = checkpoint(items.mapInPandas(item_seeds, f"item_id {items.schema['item_id'].dataType.simpleString()}, seed long, item_word long"))
    places = sought.select(F.shiftrightunsigned("seed", 64 - _MAP_BITS).alias("bit")).distinct().toPandas()["bit"]
    bitmap = np.zeros(1 << _MAP_BITS, bool)
    bitmap[places.to_numpy(np.int64)] = True
    packed = spark.sparkContext.broadcast(np.packbits(bitmap))  # 2 MB, whatever the benchmark

    def suspects(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        marked = np.unpackbits(packed.value).view(bool)
        for batch in batches:
            kept = []
            for row, text in enumerate(batch["text"]):
                hashes, starts = seeds(_WORD.findall((text or "").lower()), short)
                if len(hit := np.flatnonzero(marked[(hashes >> np.uint64(64 - _MAP_BITS)).astype(np.int64)])):
                    kept.append((row, hashes[hit].view(np.int64), starts[hit]))
            found = batch.iloc[[row for row, _, _ in kept]].copy()
            for name, at in (("seeds", 1), ("words", 2)):
                found[name] = pd.Series([k[at] for k in kept], index=found.index, dtype=object)
            yield found

    hashed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    id_type = documents.schema["doc_id"].dataType.simpleString()
    suspected = checkpoint(
        hashed.mapInPandas(suspects, f"doc_id {id_type}, text_hash long, text string, seeds array<long>, words array<long>")
    )
    laid = (
        suspected.select("doc_id", "text_hash", F.explode(F.arrays_zip("seeds", "words")).alias("s"))
        .select("doc_id", "text_hash", F.col("s.seeds").alias("seed"), F.col("s.words").alias("word"))
        .join(sought, "seed")
        .select("doc_id", "text_hash", "item_id", (F.col("word") - F.col("item_word")).alias("shift")).distinct()
    )

    @F.pandas_udf("first_word long, last_word long, equal_words long")
    def compare(texts: pd.Series, item_texts: pd.Series, shifts: pd.Series) -> pd.DataFrame:
        rows = [
            overlap(_WORD.findall(text.lower()), _WORD.findall(item.lower()), shift) or (None, None, None)
            for text, item, shift in zip(texts, item_texts, shifts)
        ]
        return pd.DataFrame(rows, columns=["first_word", "last_word", "equal_words"]).astype("Int64")

    texts = suspected.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "text").dropDuplicates(["_id", "_hash"])
    compared = (
        laid.join(texts, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_hash") == F.col("_hash")))
        .join(items.select(F.col("item_id").alias("_item"), F.col("text").alias("item_text")), F.col("item_id").eqNullSafe(F.col("_item")))
        .select("doc_id", "text_hash", "item_id", compare("text", "item_text", "shift").alias("o"))
        .where("o.equal_words is not null")
    )
    best = F.max(F.struct("o.equal_words", "o.first_word", "o.last_word"))
    return compared.groupBy("doc_id", "text_hash", "item_id").agg(best.alias("o")).select(
        "doc_id", "item_id", "o.first_word", "o.last_word", "o.equal_words", "text_hash"
    )


def without_leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The ``documents`` that overlap with no benchmark item, with all their columns (see ``leaked_passages``)."""
    leaked = leaked_passages(documents, benchmark).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    same = documents["doc_id"].eqNullSafe(F.col("_id")) & (F.xxhash64(documents["text"]) == F.col("_hash"))
    return documents.join(checkpoint(leaked.distinct()), same, "left_anti")


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Every overlap between the whole ``documents`` and ``benchmark`` tables."""
    return leaked_passages(
        spark.read.parquet(f"{location}/documents.parquet"), spark.read.parquet(f"{location}/benchmark.parquet")
    ).drop("text_hash")

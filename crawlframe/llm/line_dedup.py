"""Repeated runs of lines across documents, found in a suffix array over line ids, with later copies deleted.

Lines that occur more than once get ids in sorted order. Prefix doubling then sorts the suffixes of all documents by
their first 1, 2, 4, ... lines: the rank of a longer prefix comes from the ranks of its two halves. It stops at the
shortest run that counts, since order beyond that depth can't change which lines go: suffixes that still share a rank
there form an interval whose common prefix is a repeated run, and overlapping runs join to the maximal ones. Fewer
lines count too if they hold many words, so that a long passage goes however few lines it is on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.operators.ranking import global_rank
from crawlframe.session import checkpoint, union_all

#: The shortest run of lines that counts as repeated, whatever it holds.
MIN_LINES = 3
#: Shorter runs count from this many words on.
MIN_WORDS = 50

#: One word: Chinese and Japanese are written without spaces, so each of their characters counts.
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}"
_WORD = rf"(?U)[{_UNSPACED}]|[^\s{_UNSPACED}]+"


def _ranked(suffixes: DataFrame, keys: list[str]) -> DataFrame:
    """``suffixes`` that share ``keys`` with another one, with ``rank``: the place of their keys in sorted order."""
    shared = suffixes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n")
    ranks = checkpoint(global_rank(shared, keys, name="rank", kind="long"))
    return suffixes.join(ranks, keys).drop(*keys)


def _extended(ranked: DataFrame, by: int) -> DataFrame:
    """Each suffix with ``head`` (its rank) and ``tail`` (the rank ``by`` lines on), where both are repeated."""
    document = Window.partitionBy("doc_id", "text_hash").orderBy("line").rangeBetween(by, by)
    return (
        ranked.withColumn("tail", F.first("rank").over(document)).where("tail is not null")
        .withColumnRenamed("rank", "head")
    )


def _with_least_length(ids: Column, words: Column, min_lines: int, min_words: int) -> Column:
    """Each line's ``id`` with ``enough``: how many lines a run from there on must have to count."""

    def enough(line: Column) -> Column:
        held = [sum(F.get(words, line + i) for i in range(n)) for n in range(1, min_lines)]
        return F.coalesce(*(F.when(total >= min_words, n) for n, total in enumerate(held, 1)), F.lit(min_lines))

    return F.transform(ids, lambda line_id, line: F.struct(line_id.alias("id"), enough(line).alias("enough")))


def repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``lines``: the numbers (from 0) of lines within a run that also stands earlier.

    A run is ``min_lines`` (2 or more) equal lines in a row, or fewer that hold ``min_words`` words together; earlier
    means a smaller doc_id (null last), or the same document further up. Rows that repeat both id and text count as one
    document.
    """
    lines = F.split("text", "\n")
    ids = F.transform(lines, lambda line: F.unhex(F.md5(line)))
    words = F.transform(lines, lambda line: F.least(F.regexp_count(line, F.lit(_WORD)), F.lit(min_words)))
    sequences = checkpoint(
        documents.where("text is not null")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), ids.alias("ids"), words.alias("words")).distinct()
    )
    counted = _with_least_length(F.col("ids"), F.col("words"), min_lines, min_words)
    exploded = sequences.select("doc_id", "text_hash", F.posexplode(counted).alias("line", "of")).select("doc_id", "text_hash", "line", "of.*")
    ranked, depth, runs = checkpoint(_ranked(exploded, ["id"])), 1, []
    for length in range(1, min_lines + 1):
        if length == 1:
            found = ranked.select("*", F.col("rank").alias("head"), F.col("rank").alias("tail")).drop("rank")
        else:
            found = checkpoint(_extended(ranked, length - depth))
        runs.append(found.where(F.col("enough") <= length).withColumn("length", F.lit(length)))
        if length == 2 * depth and length < min_lines:
            ranked, depth = checkpoint(_ranked(found, ["head", "tail"])), length
    suffixes = union_all(runs)
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "line")
    intervals = checkpoint(
        suffixes.groupBy("length", "head", "tail").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    )
    return (
        suffixes.join(intervals, ["length", "head", "tail"]).where(place > F.col("first"))
        .select("doc_id", "text_hash", F.explode(F.sequence("line", F.col("line") + F.col("length") - 1)).alias("line"))
        .groupBy("doc_id", "text_hash").agg(F.sort_array(F.collect_set("line")).alias("lines"))
    )


def without_repeated_lines(documents: DataFrame, min_lines: int = MIN_LINES, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, the ``text`` without its repeated lines, ``n_lines``, ``n_removed`` and the maximal ``runs`` removed.

    A run has its first ``line`` and ``length`` in the input. Null texts stay null, with no lines; a text of which all
    lines go is empty. Repeated rows each keep a row; other columns are ignored; an empty table gives an empty result.
    """
    repeated = checkpoint(repeated_lines(documents, min_lines, min_words)).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), "lines"
    )
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    # Merged at every size: whether one side happens to fit into memory shouldn't decide how much the job moves.
    found = documents.select("doc_id", "text").join(repeated.hint("merge"), same, "left").select(
        "doc_id", "text", F.split("text", "\n").alias("all"), F.coalesce("lines", F.array().cast("array<int>")).alias("gone")
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("all") - 1), "gone")
    starts = F.array_except("gone", F.transform("gone", lambda i: i + 1))
    ends = F.array_except("gone", F.transform("gone", lambda i: i - 1))
    return found.select(
        "doc_id",
        F.when(F.size("gone") == 0, F.col("text")).otherwise(F.array_join(F.transform(kept, lambda i: F.get("all", i)), "\n")).alias("text"),
        F.greatest(F.size("all"), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"),
        F.zip_with(starts, ends, lambda a, b: F.struct(a.alias("line"), (b - a + 1).alias("length"))).alias("runs"),
    )


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """All ``documents`` without the runs of lines (three or more, or 50 words) that an earlier document, or place, already has."""
    return without_repeated_lines(spark.read.parquet(f"{location}/documents.parquet"))

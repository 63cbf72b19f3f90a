"""Reply-ordered conversations from messages that quote one another.

Quoted lines start with one ``>`` per level. The passages that a message quotes directly are hashed after normalising
case and white space, and joined to the message of the conversation that said them first. Those links order a
conversation by replies, and the quotes themselves are cut from the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.session import checkpoint, checkpoint_observed, union_all

_MARKS = r"^(?:\s*>)*"


def _lines_at(text: str, level: int) -> Column:
    """The lines of ``text`` that are quoted ``level`` times, without their marks, as one text."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    marks = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    own = F.filter(lines, lambda line: marks(line) == level)
    return F.array_join(F.transform(own, lambda line: F.regexp_replace(line, _MARKS, "")) if level else own, "\n")


def _passages(text: Column) -> Column:
    """Hashes of the paragraphs of ``text`` that hold anything, ignoring case and the amount of white space."""
    parts = F.transform(F.split(text, r"\n\s*\n"), lambda p: F.trim(F.regexp_replace(F.lower(p), r"\s+", " ")))
    return F.array_distinct(F.transform(F.filter(parts, lambda p: p != ""), lambda p: F.md5(p)))


def reply_links(messages: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``reply_to``: the turn that a message answers, for all messages that quote an earlier one.

    A quoted passage belongs to the first message of the conversation with it; of several originals the latest counts.
    """
    said = messages.select("conv_id", "turn", F.explode(_passages(_lines_at("text", 0))).alias("passage"))
    first = said.groupBy("conv_id", "passage").agg(F.min("turn").alias("original"))
    quoted = messages.select("conv_id", "turn", F.explode(_passages(_lines_at("text", 1))).alias("passage"))
    return (
        quoted.join(first, ["conv_id", "passage"]).where("original < turn")
        .groupBy("conv_id", "turn").agg(F.max("original").alias("reply_to"))
    )


def reply_threads(messages: DataFrame) -> DataFrame:
    """``messages`` (``conv_id``, ``turn``, ``role``, ``text``) as threads, without quotes.

    Adds ``reply_to``, ``thread`` (the turn that began it) and ``depth`` (0 for that one): ordered by ``thread``,
    ``depth`` and ``turn``, a conversation reads as its replies go. A message without a known original begins a thread.
    Null ids or turns are never linked; a null text becomes an empty one; repeated rows each keep a row. Only the named
    columns are read. An empty table gives an empty result.
    """
    links = checkpoint(reply_links(messages))
    moving, settled = links.select("conv_id", "turn", F.col("reply_to").alias("thread"), F.lit(1).alias("depth")), []
    moved = 1
    while moved:  # each round doubles the distance to the ancestor that a message points at
        above = union_all([moving, *settled]).select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("_next"), F.col("depth").alias("_more")
        )
        reached, seen = checkpoint_observed(
            moving.join(above, ["conv_id", "thread"], "left").select(
                "conv_id", "turn", F.coalesce("_next", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"), F.col("_next").isNotNull().alias("_moved"),
            ),
            moved=F.count_if("_moved"),
        )
        settled.append(reached.where("not _moved").drop("_moved"))
        moving, moved = reached.where("_moved").drop("_moved"), seen["moved"]
    done = union_all(settled)
    placed = links.join(done, ["conv_id", "turn"])
    clean = messages.select("conv_id", "turn", "role", F.trim(_lines_at("text", 0)).alias("text"))
    return clean.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("thread", "turn").alias("thread"), F.coalesce("depth", F.lit(0)).alias("depth"),
        "turn", "reply_to", "role", "text",
    )

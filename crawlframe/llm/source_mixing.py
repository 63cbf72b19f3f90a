"""Mix document sources to target weights by Pareto order sampling.

Every source gets a target number of words. Whole copies that all its documents are certain to have are given first;
the words still missing come from a sample without replacement of fixed size: documents are ranked by random odds
divided by their inclusion odds, and taken in that order until the target is met. The random odds are hashes of the
document, so a rerun takes the same ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.operators.ranking import global_rank
from crawlframe.session import broadcast_if_small, checkpoint, checkpoint_counted

#: Sampling order is searched in so many steps before single documents are compared.
_STEPS = 2048


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), "")).cast("long")


def sampling_order(size: Column) -> Column:
    """Random odds of a document divided by its inclusion odds, mapped to 0..1 in the same order.

    Inclusion odds grow with the logarithm of the size, so longer documents are somewhat likelier. A factor that all
    documents of a source share would not change their order and is left out.
    """
    chance = (F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    ratio = chance / (1 - chance) / F.log(size + F.lit(2.718281828459045))
    return ratio / (1 + ratio)


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``: ``share`` of all words, split by weight.

    The weights go round the sources in code-point order, null last. No target exceeds ``most_copies`` times its source;
    what lies above is shared out again by weight, until no target is too high. ``share`` must not exceed ``most_copies``.
    """
    ranked = global_rank(sources.withColumn("_null", F.col("source").isNull()), ["_null", "source"], name="_rank")
    nth = F.pmod(F.col("_rank") - 1, F.lit(len(weights)))
    weighted = checkpoint(ranked.select(
        "source", "source_size", (most_copies * F.col("source_size")).alias("_most"),
        F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (nth + 1).cast("int")).alias("_weight"),
    ))
    wanted = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    per_weight, capped = 0.0, -1
    while True:
        full = F.col("_most") <= per_weight * F.col("_weight")
        row = weighted.agg(
            F.count_if(full).alias("n"), F.sum(F.when(full, F.col("_most")).otherwise(0.0)).alias("words"),
            F.sum(F.when(full, 0.0).otherwise(F.col("_weight"))).alias("weight"),
        ).first()
        if row["n"] == capped or not row["weight"]:
            break
        per_weight, capped = (wanted - row["words"]) / row["weight"], row["n"]
    return weighted.select("source", "source_size", F.least("_most", per_weight * F.col("_weight")).alias("target"))


def mixing_plan(sized: DataFrame, weights: Sequence[float], share: float, most_copies: float) -> tuple[DataFrame, int]:
    """One row per source: ``source_size``, ``target``, ``whole`` copies of all, ``last`` order value to take once more.

    ``sized`` is a stored table of ``source``, ``size`` and ``order``. Also returns the number of sources.
    """
    sources = checkpoint(sized.groupBy("source").agg(F.sum("size").alias("source_size")))
    targets = source_targets(sources, weights, share, most_copies)
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets, n = checkpoint_counted(
        targets.withColumn("whole", whole).withColumn("_missing", F.col("target") - F.col("whole") * F.col("source_size"))
    )
    missing = broadcast_if_small(targets.select(F.col("source").alias("_of"), "_missing"), known_rows=n)

    # The step in which a source's running words reach what is missing, then the document within that step.
    stepped = sized.withColumn("_step", F.floor(F.col("order") * _STEPS).cast("int"))
    steps = stepped.groupBy("source", "_step").agg(F.sum("size").alias("_words"))
    before = Window.partitionBy("source").orderBy("_step").rowsBetween(Window.unboundedPreceding, -1)
    reached = (
        steps.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(missing, F.col("source").eqNullSafe(F.col("_of")))
        .where("_before < _missing and _before + _words >= _missing")
        .select("_of", F.col("_step").alias("_at"), "_before", "_missing")
    )
    inside = Window.partitionBy("_of").orderBy("order").rowsBetween(Window.unboundedPreceding, 0)
    last = (
        stepped.join(
            broadcast_if_small(reached, known_rows=n), F.col("source").eqNullSafe(F.col("_of")) & (F.col("_step") == F.col("_at"))
        )
        .withColumn("_middle", F.col("_before") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("_of", "_at").agg(F.max(F.when(F.col("_middle") <= F.col("_missing"), F.col("order"))).alias("_last"))
        .select("_of", F.coalesce("_last", F.col("_at") / _STEPS - 1e-12).alias("last"))
    )
    plan = targets.join(last, F.col("source").eqNullSafe(F.col("_of")), "left")
    return checkpoint(plan.select("source", "source_size", "target", "whole", F.coalesce("last", F.lit(-1.0)).alias("last"))), n


def mix_sources(
    documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most_copies: float = 2.0
) -> DataFrame:
    """``documents`` (``doc_id``, ``text``, ``source``) as a struct ``document``, with ``copies`` and the source's plan.

    ``copies`` is how often the mix takes the whole document (0: not at all), ``size`` its words. ``source_size`` and
    ``target`` are words of its source. Null texts have no words; null is a source of its own and comes last. Rows that
    repeat both id and text are taken or left together. An empty table gives an empty result; other columns are kept.
    """
    sized = checkpoint(
        documents.select("source", word_count().alias("size"), sampling_order(word_count()).alias("order"))
    )
    plan, n = mixing_plan(sized, weights, share, most_copies)
    held = documents.select(F.struct(*(F.col(f"`{c}`") for c in documents.columns)).alias("document"),
                            word_count().alias("size"), sampling_order(word_count()).alias("order"))
    once_more = (F.col("order") <= F.col("last")).cast("long")
    return (
        held.join(broadcast_if_small(plan, known_rows=n), F.col("document.source").eqNullSafe(F.col("source")))
        .select("document", "size", "source_size", "target", (F.col("whole") + once_more).alias("copies"))
    )


def mixed_documents(documents: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as it is taken, with its own columns (see ``mix_sources``)."""
    mixed = mix_sources(documents, **options).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("document.*")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each of the ``documents`` a mix takes that holds 150 % of all words, at most 2 copies of each."""
    documents = spark.read.parquet(f"{location}/documents.parquet").select("doc_id", "text", "source")
    return mix_sources(documents).select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )

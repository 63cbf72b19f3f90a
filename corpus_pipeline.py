"""Turn a raw document table into training shards, one stage after the other.

Each stage takes the documents its predecessor kept and returns them with the columns of ``documents``; the last one
adds the shard. Every stage's result is stored as Parquet, so a stopped run has whole stages to look at or go on from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crawlframe.llm.decontamination import without_leaks
from crawlframe.llm.shard_packing import assign_shards
from crawlframe.llm.simhash_dedup import without_near_duplicates
from crawlframe.llm.source_mixing import mixed_documents
from crawlframe.llm.toxicity import THRESHOLD, score_toxicity, train_toxicity
from crawlframe.session import checkpoint


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model learned from ``labels`` doesn't hold to be toxic."""
    model = train_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    row = docs.select("text", F.struct("*").alias("_row"))
    return score_toxicity(row, model).where(F.col("toxicity.score") < THRESHOLD).select("_row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose 3-word-shingle fingerprints are linked at 2 bits or less."""
    return without_near_duplicates(docs, shingle_words=3, max_bits=2)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that hold no passage of ``benchmark``."""
    return without_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as their source's target weight asks for: not at all, once or twice."""
    return mixed_documents(docs)


def split_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their ``shard``: 8 of nearly equal bytes, copies together."""
    return assign_shards(docs, shards=8)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", split_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``sf_dir``, each stored in the shared folder and read back."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir))
    return docs

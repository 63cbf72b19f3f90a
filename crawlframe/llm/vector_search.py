"""Exact top-k search by inner product with vector-approximation files.

The collection is stored twice: as coarse cells, one small number per component, and as exact vectors. A query first
scans the cells, which bound every score from below and above. Exact vectors are then read in the order of their upper
bounds, and only until the k-th best score is certain.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crawlframe.session import checkpoint, checkpoint_counted

#: Cells per component are 2^CELL_BITS; each vector has its own cell width.
CELL_BITS = 6
#: Queries and vectors that one task compares at a time.
QUERY_BLOCK, VECTOR_BLOCK = 4096, 4096
#: At least this many blocks of vectors, so that small collections are also spread out.
LEAST_BLOCKS = 12


def whole_numbers(vector: str = "embedding", scale: int = 64) -> Column:
    """floor(``scale`` * x) for each component x; null for a vector that is null or holds null or non-finite ones."""
    odd = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~odd, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _width() -> Column:
    """The cell width of a vector: the smallest power of two at which its components fit into the cells."""
    largest = F.coalesce(F.array_max(F.transform("exact", lambda x: F.greatest(x + 1, -x))), F.lit(1))
    return F.pow(F.lit(2.0), F.greatest(F.ceil(F.log2(largest.cast("double"))) - (CELL_BITS - 1), F.lit(0))).cast("long")


def _candidates(k: int):
    """Compares one block of queries with one block of cells: what may be among a query's best k, with score bounds."""

    def compare(queries: pd.DataFrame, cells: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "low": [], "high": []}
        if len(queries) and len(cells):
            asked = np.stack(queries["exact"].to_numpy()).astype(float)
            width = cells["width"].to_numpy(float)
            middle = (np.stack(cells["cells"].to_numpy()) + 0.5) * width[:, None] - 0.5
            ids, own = cells["vec_id"].to_numpy(), queries["query_id"].to_numpy()
            slack = np.abs(asked).sum(axis=1)
            for at in range(0, len(asked), 256):
                scores = asked[at : at + 256] @ middle.T
                margin = slack[at : at + 256, None] * ((width - 1) / 2)
                low, high = scores - margin, scores + margin
                mine = own[at : at + 256, None] == ids
                low[mine] = high[mine] = -np.inf
                bar = np.partition(low, -k, axis=1)[:, -k, None] if low.shape[1] > k else -np.inf
                rows, columns = np.nonzero((high >= bar) & ~mine)
                for name, values in zip(found, (own[at + rows], ids[columns], low[rows, columns], high[rows, columns])):
                    found[name].append(values)
        return pd.DataFrame({name: np.concatenate(v) if v else [] for name, v in found.items()})

    return compare


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``vectors`` has ``vec_id`` and ``exact`` (array<long>), ``queries`` has ``query_id`` and ``exact``. Ties go to the
    smaller vec_id. A query never finds its own id, and only vectors of its own length. Rows with a null id or vector
    take no part; rows that repeat both count once. Fewer than ``k`` candidates give fewer rows; empty tables give none.
    Of vectors that are equal, only those with the k + 1 smallest ids can be found, so only they are compared.
    """
    copies = Window.partitionBy("exact").orderBy("vec_id")
    stored, n_vectors = checkpoint_counted(
        vectors.where("vec_id is not null and exact is not null").select("vec_id", "exact").distinct()
        .withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1)
        .select("vec_id", "exact", F.size("exact").alias("length"), _width().alias("width"))
        .withColumn("cells", F.transform("exact", lambda x: F.floor(x / F.col("width")).cast("byte")))
    )
    asked, n_queries = checkpoint_counted(
        queries.where("query_id is not null and exact is not null").select("query_id", "exact", F.size("exact").alias("length")).distinct()
    )
    query_blocks, vector_blocks = -(-n_queries // QUERY_BLOCK), n_vectors // VECTOR_BLOCK + LEAST_BLOCKS
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1)))
    block = lambda name, n: F.pmod(F.xxhash64(name), F.lit(max(n, 1))).cast("int")
    keys = ["length", "query_block", "vector_block"]
    left = asked.withColumn("query_block", block("query_id", query_blocks)).withColumn("vector_block", every(vector_blocks))
    right = (
        stored.select("vec_id", "cells", "width", "length")
        .withColumn("vector_block", block("vec_id", vector_blocks)).withColumn("query_block", every(query_blocks))
    )
    scanned = checkpoint(
        left.groupBy(*keys).cogroup(right.groupBy(*keys))
        .applyInPandas(_candidates(k), "query_id long, vec_id long, low double, high double")
    )

    exact = stored.select("vec_id", F.col("exact").alias("_vector"))
    wanted = asked.select("query_id", F.col("exact").alias("_query"))
    product = F.aggregate(F.zip_with("_query", "_vector", lambda a, b: a * b), F.lit(0).cast("long"), lambda a, b: a + b)

    def read(pairs: DataFrame) -> DataFrame:
        return pairs.join(exact, "vec_id").join(wanted, "query_id").select("query_id", "vec_id", product.alias("score"))

    def best(scores: DataFrame) -> DataFrame:
        order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        return scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    by_bound = Window.partitionBy("query_id").orderBy(F.desc("high"), "vec_id")
    first = checkpoint(read(scanned.withColumn("_nth", F.row_number().over(by_bound)).where(F.col("_nth") <= k)))
    certain = first.groupBy("query_id").agg(F.min("score").alias("bar"), F.count(F.lit(1)).alias("n"))
    open_pairs = (
        scanned.join(certain, "query_id").where((F.col("high") >= F.col("bar")) | (F.col("n") < k))
        .join(first.select("query_id", "vec_id"), ["query_id", "vec_id"], "left_anti")
    )
    return best(first.union(read(open_pairs))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 20 best matches among all ``embeddings`` for each one whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{location}/embeddings.parquet").select("vec_id", whole_numbers().alias("exact"))
    queries = vectors.where("vec_id % 20 = 0").withColumnRenamed("vec_id", "query_id")
    return top_k(vectors, queries, k=20)

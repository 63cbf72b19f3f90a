"""Fetch outcomes resolved continuously from the fetch-log stream.

The stream is reduced per URL in Spark's state store, keeping for each allowed
attempt number the record with the smallest fetch_id. Redelivered copies (same
fetch_id, identical row) leave that minimum unchanged, and a late record counts
by its attempt number whenever it arrives, so the state after the whole stream
equals the batch resolution.

Two streams use this. One appends each micro-batch's updated URLs to a
changelog. The other keeps running counts per site: its state, held for groups of URLs, also tells what a
URL's outcome was before the batch, so a batch adds one to the new outcome and
takes one from the old, and never reads what earlier batches wrote. Tables are
partitioned by batch id; a replayed batch adds the same rows again, which count once.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from crawlframe.schemas import FETCH_SCHEMA
from crawlframe.session import read_or_create
from crawlframe.sources.crawl import DECISIVE, url_sites

# Rows of the outcome changelog: a URL's outcome as of one micro-batch.
CHANGE_SCHEMA = "url string, outcome string, decided_attempt int, status_code int, fetch_id long, batch_id long"
# Rows of the count changelog: what one micro-batch adds to a site's number of URLs with an outcome.
DELTA_SCHEMA = "site_id int, outcome string, delta long, batch_id long"
# Groups that the running counts keep their URLs in. Each group of a micro-batch costs a Python call and a state
# entry of its own, about four milliseconds of a core, so there are far fewer of them than URLs.
URL_GROUPS = 16_384


def stream_path(path: str) -> str:
    """A path the file stream source accepts: a single file becomes a one-file glob."""
    if os.path.isfile(path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_fetch_stream(spark: SparkSession, path: str, bytes_per_batch: int = 8 * 1024**3) -> DataFrame:
    """The fetch log as a stream whose micro-batches hold files of up to ``bytes_per_batch`` together, each at least one.

    A batch has costs of its own (jobs, state commits, listings), so many small files that wait are taken at once.
    """
    return (
        spark.readStream.schema(FETCH_SCHEMA)
        .option("maxBytesPerTrigger", bytes_per_batch)
        .parquet(stream_path(path))
    )


def attempt_heads(stream: DataFrame, max_retries: int) -> DataFrame:
    """Streaming aggregation: url and, per attempt 1..max_retries, the (fetch_id, status_code) of its first record."""
    # Later attempts decide nothing, but a URL that has only those is known and failed.
    valid = stream.where(F.col("url").isNotNull() & F.col("fetch_id").isNotNull() & (F.col("attempt") >= 1))
    heads = [
        F.min(F.when(F.col("attempt") == a, F.struct("fetch_id", "status_code"))).alias(f"a{a}")
        for a in range(1, max_retries + 1)
    ]
    return valid.groupBy("url").agg(*heads)


def decision_of(max_retries: int) -> Column:
    """struct<attempt, status_code, fetch_id> of the first decisive attempt among the heads, or null."""
    decision = F.lit(None).cast("struct<attempt:int,status_code:int,fetch_id:bigint>")
    for a in range(max_retries, 0, -1):
        head = F.col(f"a{a}")
        decisive = head.isNotNull() & head["status_code"].isin(*DECISIVE)
        decision = F.when(
            decisive,
            F.struct(F.lit(a).alias("attempt"), head["status_code"].alias("status_code"), head["fetch_id"].alias("fetch_id")),
        ).otherwise(decision)
    return decision


def outcome_rows(heads: DataFrame, max_retries: int) -> DataFrame:
    d = decision_of(max_retries)
    outcome = F.when(d.isNull(), "failed").when(d["status_code"] == 200, "ok").otherwise("not_found")
    return heads.select(
        "url", outcome.alias("outcome"), d["attempt"].alias("decided_attempt"), d["status_code"].alias("status_code"),
        d["fetch_id"].alias("fetch_id"),
    )


def _outcome(heads: list[list[int] | None]) -> str:
    """The outcome of a URL from the [fetch_id, status_code] of the first record of each attempt."""
    status = next((head[1] for head in heads if head and head[1] in DECISIVE), None)
    return {None: "failed", 200: "ok"}.get(status, "not_found")


def _outcome_keeper(max_retries: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """The stateful step of ``outcome_moves`` for one group of URLs; its state is, per URL, the first record of each attempt."""

    def keep(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        known = json.loads(state.get[0]) if state.exists else {}
        before = {}
        for batch in batches:
            columns = (batch[c].tolist() for c in ("url", "attempt", "fetch_id", "status"))
            for url, attempt, fetch_id, status in zip(*columns, strict=True):
                if url not in before:
                    before[url] = _outcome(known[url]) if url in known else None
                heads = known.setdefault(url, [None] * max_retries)
                if attempt <= max_retries and (heads[attempt - 1] is None or fetch_id < heads[attempt - 1][0]):
                    heads[attempt - 1] = [fetch_id, status]
        state.update((json.dumps(known),))
        after = [(url, _outcome(known[url]), previous) for url, previous in before.items()]
        moves = [move for move in after if move[1] != move[2]]
        if moves:
            yield pd.DataFrame(moves, columns=["url", "outcome", "previous"])

    return keep


def outcome_moves(stream: DataFrame, max_retries: int) -> DataFrame:
    """url, outcome, previous: the URLs whose outcome a micro-batch changes; previous is null for a new URL."""
    valid = stream.where(F.col("url").isNotNull() & F.col("fetch_id").isNotNull() & (F.col("attempt") >= 1))
    group = F.pmod(F.xxhash64("url"), F.lit(URL_GROUPS)).alias("url_group")
    records = valid.select(group, "url", "attempt", "fetch_id", F.coalesce("status_code", F.lit(0)).alias("status"))
    return records.groupBy("url_group").applyInPandasWithState(
        _outcome_keeper(max_retries), "url string, outcome string, previous string", "heads string", "update", GroupStateTimeout.NoTimeout
    )


def _append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch_id").parquet(path)


class OutcomeChangelog:
    """The outcome of every URL, as of each micro-batch that had records of it."""

    def __init__(self, root: str, max_retries: int):
        self.max_retries = max_retries
        self.changes = os.path.join(root, "changes")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        _append_batch(outcome_rows(batch, self.max_retries), self.changes, batch_id)

    def latest(self, spark: SparkSession) -> DataFrame:
        """The current outcome of every URL seen so far."""
        history = read_or_create(spark, self.changes, CHANGE_SCHEMA, "batch_id")
        latest = history.groupBy("url").agg(F.max_by(F.struct("outcome", "decided_attempt", "status_code"), "batch_id").alias("o"))
        return latest.select("url", "o.outcome", "o.decided_attempt", "o.status_code")


class SiteCounts:
    """Running numbers of URLs by site and outcome, stored as what each micro-batch adds to them."""

    def __init__(self, root: str, sites: DataFrame):
        self.sites = sites
        self.deltas = os.path.join(root, "site_deltas")

    def __call__(self, moves: DataFrame, batch_id: int) -> None:
        change = F.explode(F.array(
            F.struct(F.col("outcome"), F.lit(1).alias("delta")), F.struct(F.col("previous").alias("outcome"), F.lit(-1).alias("delta"))
        ))
        changes = moves.select("url", change.alias("c")).select("url", "c.*").where(F.col("outcome").isNotNull())
        deltas = url_sites(changes, self.sites).groupBy("site_id", "outcome").agg(F.sum("delta").cast("long").alias("delta"))
        _append_batch(deltas, self.deltas, batch_id)

    def counts(self, spark: SparkSession) -> DataFrame:
        """site_id, outcome, urls: the sum of all batches, replayed ones once."""
        deltas = read_or_create(spark, self.deltas, DELTA_SCHEMA, "batch_id").dropDuplicates(["batch_id", "site_id", "outcome"])
        return (
            deltas.groupBy("site_id", "outcome").agg(F.sum("delta").cast("long").alias("urls")).where(F.col("urls") > 0)
        )


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], root: str) -> None:
    query = (
        stream.writeStream.outputMode("update")
        .foreachBatch(sink)
        .option("checkpointLocation", os.path.join(root, "checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def run_outcome_stream(spark: SparkSession, log_path: str, root: str, max_retries: int = 3) -> OutcomeChangelog:
    """Run (or resume) the outcome stream over every file available now; return its changelog."""
    sink = OutcomeChangelog(root, max_retries)
    _run(attempt_heads(read_fetch_stream(spark, log_path), max_retries), sink, root)
    return sink


def run_site_count_stream(spark: SparkSession, log_path: str, root: str, sites: DataFrame, max_retries: int = 3) -> SiteCounts:
    """Run (or resume) the running counts over every file available now; return them."""
    sink = SiteCounts(root, sites)
    _run(outcome_moves(read_fetch_stream(spark, log_path), max_retries), sink, root)
    return sink


# Ship this module's code with the stateful step, so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(__import__(__name__, fromlist=["_"]))

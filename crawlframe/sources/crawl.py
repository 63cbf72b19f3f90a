"""The fetch log as tables: clean attempts, one outcome per URL, decoded page bodies.

Retries become an aggregation. For each URL the records of one attempt number
are reduced to the one with the smallest ``fetch_id`` (which also removes
redelivered copies), and the first attempt whose status is 200 or 404
decides. That first decisive attempt does not depend on how many attempts a
query allows, so it is computed once; a query allowing ``R`` attempts sees
``ok``/``not_found`` when it is ``<= R`` and ``failed`` otherwise.

Bodies come last. In a stored log, decisions remember where the deciding record
lies, and the scan is filtered to those places, so no body is ever shuffled.
A log without places (a union, rows made in memory) is joined by URL instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlframe.functions import urls as U
from crawlframe.functions.text import count_occurrences
from crawlframe.sources.places import has_places, place, rows_at

DECISIVE = (200, 404)


def valid_attempts(log: DataFrame) -> Column:
    return F.col("url").isNotNull() & F.col("attempt").isNotNull() & F.col("fetch_id").isNotNull() & (F.col("attempt") >= 1)


def read_crawl(log: DataFrame) -> DataFrame:
    """One row per distinct fetch_id; redelivered copies collapse, invalid rows are left out.

    Which copy of a stored record stays is settled on its id and place alone.
    """
    valid = log.where(valid_attempts(log))
    if has_places(valid):
        chosen = valid.select("fetch_id", place().alias("place")).groupBy("fetch_id").agg(F.min("place").alias("place"))
        records = rows_at(valid, chosen.select("place.*"))
    else:
        records = valid.dropDuplicates(["fetch_id"])
    return records.select("fetch_id", "url", "attempt", "status_code", "content", "fetched_at", "logged_at")


def quarantined_attempts(log: DataFrame) -> DataFrame:
    """Log rows that cannot be used: missing url, attempt or fetch_id, or attempt below 1."""
    reason = (
        F.when(F.col("fetch_id").isNull(), "no_fetch_id")
        .when(F.col("url").isNull(), "no_url")
        .when(F.col("attempt").isNull(), "no_attempt")
        .otherwise("attempt_below_1")
    )
    return log.where(~valid_attempts(log)).select("fetch_id", "url", "attempt", reason.alias("reason"))


def first_decisions(log: DataFrame, check_bodies: bool = True) -> DataFrame:
    """Per URL: the first decisive attempt (status 200 or 404) and its record, or nulls.

    Columns: url, decided_attempt, status_code, fetch_id, has_body (the deciding
    record's body is non-empty). One row per URL of the log. The body column is
    read once here, only for its length; bodies themselves are joined back later
    for the URLs a job needs. Without ``check_bodies`` the body column is not read
    at all and has_body is null, which is enough for jobs that only count outcomes.
    With it, the decisions of a stored log also have ``place``, where the deciding body lies.
    """
    valid = log.where(valid_attempts(log))
    if not check_bodies:
        return decisions_of(valid.select("url", "attempt", "fetch_id", "status_code", F.lit(None).cast("boolean").alias("has_body")))
    has_body = F.coalesce(F.length("content") > 0, F.lit(False))
    where = [F.when((F.col("status_code") == 200) & has_body, place()).alias("place")] if has_places(valid) else []
    return decisions_of(valid.select("url", "attempt", "fetch_id", "status_code", has_body.alias("has_body"), *where))


def decisions_of(attempts: DataFrame) -> DataFrame:
    """``first_decisions`` from valid attempts of which ``has_body`` (and perhaps ``place``) is already known."""
    kept = ["fetch_id", "status_code", "has_body"] + [c for c in attempts.columns if c == "place"]
    heads = attempts.groupBy("url", "attempt").agg(F.min(F.struct(*kept)).alias("head"))
    decisive = F.col("head.status_code").isin(*DECISIVE)
    decision = F.struct(F.col("attempt").alias("decided_attempt"), *[F.col(f"head.{c}").alias(c) for c in kept])
    return heads.groupBy("url").agg(F.min(F.when(decisive, decision)).alias("d")).select(
        "url", "d.decided_attempt", "d.status_code", *[f"d.{c}" for c in kept if c != "status_code"]
    )


def outcome_under(decided_attempt: Column, status_code: Column, max_retries: Column) -> Column:
    """'ok', 'not_found' or 'failed' for a query allowing ``max_retries`` attempts in total."""
    decided = decided_attempt.isNotNull() & (decided_attempt <= max_retries)
    return F.when(decided & (status_code == 200), "ok").when(decided, "not_found").otherwise("failed")


def resolve_responses(log: DataFrame, max_retries: int = 3) -> DataFrame:
    """One outcome per URL: url, outcome, decided_attempt, status_code."""
    d = first_decisions(log, check_bodies=False)
    r = F.lit(max_retries)
    outcome = outcome_under(F.col("decided_attempt"), F.col("status_code"), r)
    decided = outcome != "failed"
    return d.select(
        "url",
        outcome.alias("outcome"),
        F.when(decided, F.col("decided_attempt")).alias("decided_attempt"),
        F.when(decided, F.col("status_code")).alias("status_code"),
    )


def ok_bodies(log: DataFrame, decisions: DataFrame, partitions: int | None = None,
              columns: tuple[str, ...] = ("content_type", "content")) -> DataFrame:
    """Bodies of URLs whose first decisive attempt is a 200 with a non-empty body.

    ``decisions`` is ``first_decisions`` of the log, or any subset of its rows
    (to fetch only the bodies a job needs). Columns: url, decided_attempt,
    fetch_id and the log's ``columns``. The number of attempts a query allows is
    applied later through ``decided_attempt``. ``partitions`` spreads the
    bodies over that many tasks by (url, fetch_id).
    """
    ok = decisions.where((F.col("status_code") == 200) & F.col("has_body"))
    bodies = log.where(valid_attempts(log) & (F.col("status_code") == 200))
    out = ["url", "decided_attempt", "fetch_id", *columns]
    if "place" in decisions.columns and has_places(bodies):
        found = rows_at(bodies, ok.select("place.*")).withColumnRenamed("attempt", "decided_attempt").select(*out)
        return found if partitions is None else found.repartition(partitions, "url", "fetch_id")
    joined = ok.select("url", "decided_attempt", "fetch_id").join(bodies.select("url", "fetch_id", *columns), ["url", "fetch_id"])
    if partitions is not None:
        joined = joined.repartition(partitions, "url", "fetch_id")
    # Redelivered copies of the deciding record are identical; keep one. A url has one
    # deciding fetch_id, so deduplicating on the join keys needs no shuffle of its own.
    return joined.dropDuplicates(["url", "fetch_id"]).select(*out)


def decoded(content: Column) -> Column:
    """Body bytes as UTF-8 text; each ill-formed sequence becomes U+FFFD."""
    return F.make_valid_utf8(content.cast("string"))


def decode_pages(bodies: DataFrame, max_retries: int | Column = 3) -> DataFrame:
    """url, html for URLs that are ok within ``max_retries`` attempts and have a non-empty body."""
    r = max_retries if isinstance(max_retries, Column) else F.lit(max_retries)
    return bodies.where(F.col("decided_attempt") <= r).select("url", decoded(F.col("content")).alias("html"))


def undecodable_pages(bodies: DataFrame, max_retries: int = 3) -> DataFrame:
    """ok pages whose bytes are not well-formed UTF-8, with the number of replaced sequences."""
    text = F.col("content").cast("string")
    fixed = decoded(F.col("content"))
    literal_marks = count_occurrences(F.decode(F.col("content"), "ISO-8859-1"), "ï¿½")
    replaced = count_occurrences(fixed, "�") - literal_marks
    return bodies.where((F.col("decided_attempt") <= F.lit(max_retries)) & ~F.is_valid_utf8(text)).select(
        "url", replaced.cast("int").alias("replaced"), "content_type"
    )


def late_fetch_records(log: DataFrame, min_delay_seconds: int = 3600) -> DataFrame:
    """Distinct log records that reached the log more than ``min_delay_seconds`` after their fetch."""
    delay_us = F.unix_micros("logged_at") - F.unix_micros("fetched_at")
    return (
        log.where(F.col("fetch_id").isNotNull() & (delay_us > F.lit(min_delay_seconds).cast("long") * 1_000_000))
        .select("fetch_id", "url", F.floor(delay_us / 1_000_000).cast("long").alias("delay_seconds"))
        .dropDuplicates(["fetch_id"])
    )


def url_sites(urls: DataFrame, sites: DataFrame, url_col: str = "url") -> DataFrame:
    """Pairs (site_id, url) for every site whose domain_filter keeps the url.

    An equi-join on dotted host suffixes, so the log is never crossed with the
    site table; ``sites`` is small and broadcast behind a size check by callers.
    """
    u = F.col(url_col)
    candidates = urls.where(U.parsable(u) & U.has_authority(u)).select(
        "*", F.explode(U.host_suffixes(U.host(u))).alias("_suffix")
    )
    site_keys = sites.select("site_id", F.lower("domain").alias("_suffix"))
    return candidates.join(site_keys, "_suffix").drop("_suffix")

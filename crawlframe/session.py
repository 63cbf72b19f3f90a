"""Session-level helpers: shared work folders, checkpoints and size-checked broadcasts.

Intermediate results that are reused or iterated (sitemap levels, pagination
rounds, parsed pages) are cut from their lineage with reliable checkpoints in
the folder the cluster names in ``spark.checkpoint.dir``. Outputs that a job
writes (CSV exports, quarantine tables, stream state) go below the same shared
folder unless the caller passes an explicit destination.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

_LOCAL_ROOTS: dict[int, str] = {}


def _configured_dir(spark: SparkSession) -> str | None:
    for getter in (
        lambda: spark.conf.get("spark.checkpoint.dir", None),
        lambda: spark.sparkContext.getConf().get("spark.checkpoint.dir"),
    ):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Read from ``spark.checkpoint.dir``. Only a local-mode session without that
    setting gets a fresh folder of its own; a cluster session without it is an
    error, because a machine-local folder would not survive executor loss.
    """
    configured = _configured_dir(spark)
    if configured:
        root = configured
    else:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        key = id(spark.sparkContext)
        if key not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[key] = tempfile.mkdtemp(prefix="crawlframe-")
        root = _LOCAL_ROOTS[key]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the shared root for one job output."""
    return os.path.join(shared_root(spark), "crawlframe-out", f"{name}-{uuid.uuid4().hex[:12]}")


def resumable_path(spark: SparkSession, name: str, *inputs: DataFrame) -> str:
    """The folder below the shared root where ``name`` keeps its output for these input files.

    A rerun over unchanged files gets the same folder and can go on there; a new,
    removed or rewritten file leads to another one. The files' names, sizes and
    times are reduced in Spark, without reading any data column.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    versions = []
    for table in inputs:
        files = table.select(file.alias("file")).distinct()
        row = files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()
        versions.append(f"{row[0]}:{row[1]}")
    return os.path.join(shared_root(spark), "crawlframe-out", f"{name}-{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(versions)).hex}")


def checkpoint_observed(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Materialise ``df`` as a Parquet table in the shared folder; return it read back and observed metrics.

    Writing cuts the lineage (a lost executor re-reads files instead of redoing
    parsing or iterations), runs the plan exactly once, and gives adaptive
    execution real file sizes for its join decisions. ``metrics`` are aggregate
    expressions evaluated by an observation during the write (the row count is
    always included as ``rows``), so callers learn sizes without a second job.
    """
    spark = df.sparkSession
    path = os.path.join(shared_root(spark), "stages", uuid.uuid4().hex)
    seen = Observation(f"stage-{uuid.uuid4().hex}")
    exprs = [F.count(F.lit(1)).alias("rows")] + [expr.alias(name) for name, expr in metrics.items()]
    df.observe(seen, *exprs).write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path), dict(seen.get)


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """``checkpoint`` that also returns the number of rows written (counted during the write)."""
    table, seen = checkpoint_observed(df)
    return table, int(seen["rows"])


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared folder and read it back (see ``checkpoint_counted``)."""
    return checkpoint_counted(df)[0]


def union_all(parts: list[DataFrame]) -> DataFrame:
    """The rows of all ``parts`` (same columns), as one plan over their files."""
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def broadcast_if_small(df: DataFrame, max_rows: int = 200_000, known_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` only when a count proves it small; otherwise leave the join to a shuffle.

    Use it for tables whose size does not follow the crawl (sites, postal codes,
    saved searches). ``known_rows`` is a count taken earlier (for instance by
    ``checkpoint_counted``); without it one cheap, limited count job runs.
    """
    rows = known_rows if known_rows is not None else df.limit(max_rows + 1).count()
    if rows <= max_rows:
        return F.broadcast(df)
    return df


def read_or_create(spark: SparkSession, path: str, schema: str, *partition_by: str) -> DataFrame:
    """The Parquet table at ``path``, created empty first when it does not exist yet.

    Appending an empty frame creates the folder on a first run and adds no rows
    otherwise, so readers of state tables (progress markers, changelogs) never
    depend on a failed read to learn that a table is new.
    """
    writer = spark.createDataFrame([], schema).write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.schema(schema).parquet(path)

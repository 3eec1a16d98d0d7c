"""Parquet sinks.

Row counts are taken with ``DataFrame.observe`` during the write itself, so reporting a count
costs no second pass over the data.
"""

from __future__ import annotations

import logging
import posixpath
import uuid
from urllib.parse import urlparse

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.tables import read_glob

log = logging.getLogger(__name__)


def _normalise(path: str) -> tuple[str, str]:
    parsed = urlparse(path)
    scheme = parsed.scheme or "file"
    local = parsed.path if parsed.scheme else path
    return scheme + "://" + parsed.netloc, posixpath.normpath(local)


def paths_overlap(a: str, b: str) -> bool:
    """True when one path is the other or lies inside it."""
    (sa, pa), (sb, pb) = _normalise(a), _normalise(b)
    if sa != sb:
        return False
    return pa == pb or pa.startswith(pb.rstrip("/") + "/") or pb.startswith(pa.rstrip("/") + "/")


def write_counted(df: DataFrame, path: str, mode: str, partition_by: list[str] | None = None) -> int:
    """Write Parquet and return the number of rows written, observed during the write."""
    obs = Observation("rows_written")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    rows = int(obs.get["rows"])
    log.info("wrote %d rows to %s (%s)", rows, path, mode)
    return rows


def replace_dataset(df: DataFrame, target: str, partition_by: list[str] | None = None) -> tuple[int, str]:
    """Make ``df`` the content of ``target`` without deleting anything.

    The rows go to a new snapshot folder under ``target`` and the snapshot is then appended to
    the target's manifest; readers (``read_current``) follow the newest manifest entry, so the
    replacement becomes visible at once, only after the rows are fully written, and earlier
    snapshots stay readable until a retention job removes them.
    """
    snapshot = f"{target.rstrip('/')}/snapshots/{uuid.uuid4().hex}"
    if partition_by:
        rows = write_partitioned(df, snapshot, partition_by)
    else:
        rows = write_counted(df, snapshot, "errorifexists")
    spark = df.sparkSession
    entry = spark.range(1).select(F.lit(snapshot).alias("snapshot"), F.lit(rows).cast("long").alias("rows"),
                                  F.current_timestamp().alias("written_at"))
    entry.write.mode("append").parquet(f"{target.rstrip('/')}/manifest")
    return rows, snapshot


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The newest snapshot registered in a dataset's manifest."""
    manifest = spark.read.parquet(f"{target.rstrip('/')}/manifest")
    newest = manifest.orderBy(F.col("written_at").desc(), F.col("snapshot").desc()).select("snapshot").first()
    return spark.read.parquet(newest["snapshot"])


def copy_overwrite(spark: SparkSession, source: str, target: str) -> tuple[int, DataFrame]:
    """Copy a dataset to ``target``, replacing its current content; return the row count and the copy.

    ``source`` is a path or a pattern; files are matched by column names.
    A target that overlaps the source is refused: the copy would read what it replaces.
    """
    if paths_overlap(source, target):
        raise ValueError(f"target {target!r} overlaps source {source!r}; refusing to copy")
    rows, _ = replace_dataset(read_glob(spark, source, {"mergeSchema": "true"}), target)
    log.info("copied %d rows from %s to %s", rows, source, target)
    return rows, read_current(spark, target)


def export_files(spark: SparkSession, source: str, target: str) -> int:
    """Write all files that ``source`` (a path or pattern) matches to a new folder as one plain Parquet dataset; return its rows.

    Files may differ in their columns, which are matched by name; what a file lacks is NULL. Any Parquet reader can open the folder. If
    it exists already, the export fails and changes nothing: deleting what it holds is left to its owner.
    """
    return write_counted(read_glob(spark, source, {"mergeSchema": "true"}), target, "errorifexists")


def append(df: DataFrame, path: str) -> int:
    """Add a batch to a dataset, keeping earlier batches."""
    return write_counted(df, path, "append")


def write_partitioned(df: DataFrame, path: str, partition_cols: list[str], mode: str = "errorifexists") -> int:
    """Write in directories by ``partition_cols``.

    Rows are rebalanced on the partition columns first, so each directory gets few files,
    while adaptive execution still splits a directory that holds a large share of the rows.
    """
    balanced = df.hint("rebalance", *partition_cols)
    return write_counted(balanced, path, mode, partition_cols)

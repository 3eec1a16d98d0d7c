"""Parquet sources.

A "tables folder" holds one Parquet dataset per table, named ``<table>.parquet`` (a file or a
folder of part files). Readers never infer beyond the file footers and let Catalyst push
filters and column pruning into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of a tables folder."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_merged(spark: SparkSession, paths: list[str] | str, schema: StructType | None = None,
                merge_schema: bool = True) -> DataFrame:
    """Several paths read as one table with the union of their columns.

    Columns absent from a file are NULL. Merging reads every footer; pass ``schema`` to skip
    that (and to widen int to bigint, which merging refuses).
    """
    paths = [paths] if isinstance(paths, str) else list(paths)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("mergeSchema", "true" if merge_schema else "false")
    return reader.parquet(*paths)


def read_glob(spark: SparkSession, url: str, options: dict[str, str] | None = None) -> DataFrame:
    """One path or glob with the caller's reader options."""
    return spark.read.options(**(options or {})).parquet(url)


def read_stream_table(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a stream of its files, in file order.

    A table is a file or a folder of files; both are addressed through a glob so that the
    file source can list them, with the folder as the base path.
    """
    base = tables_dir.rstrip("/")
    schema = spark.read.parquet(table_path(tables_dir, name)).schema
    reader = spark.readStream.schema(schema).option("basePath", base)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The character class keeps the path a glob, which the streaming file source requires.
    return reader.parquet(f"{base}/{name}.parque[t]")


def read_stream_folder(spark: SparkSession, folder: str, schema: StructType,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of Parquet files read as a stream with an explicit schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)

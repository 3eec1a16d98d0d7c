"""Incremental file ingest: every new raw extract file in a landing folder reaches bronze once.

The landing folder is read as a file stream with an explicit schema. The checkpoint records
which files were processed, and the Parquet file sink commits each micro-batch in its own
log, so a stop at any point followed by a restart neither loses nor repeats a file, and a
rerun over the same files adds nothing. The sink folder belongs to this job alone: batch
appends into it would be hidden by the sink's log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.config import SOURCE_SYSTEM
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_stream_folder, read_stream_table, read_table


def stamp_stream(stream: DataFrame, source: str = SOURCE_SYSTEM) -> DataFrame:
    """Lineage for streamed rows; load_timestamp is the time of the micro-batch."""
    return stream.withColumns({"load_timestamp": F.current_timestamp(), "source_system": F.lit(source)})


def ingest_stream(stream: DataFrame, bronze_folder: str, checkpoint: str,
                  source: str = SOURCE_SYSTEM) -> None:
    """Process all files available now into the bronze folder, then stop."""
    (stamp_stream(stream, source).writeStream.format("parquet")
     .option("path", bronze_folder).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())


def ingest_landing_folder(spark: SparkSession, landing: str, schema: StructType, bronze_folder: str,
                          checkpoint: str, max_files_per_trigger: int | None = None) -> None:
    ingest_stream(read_stream_folder(spark, landing, schema, max_files_per_trigger), bronze_folder, checkpoint)


def incremental_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the user extract files of a tables folder into a new bronze folder; return it."""
    folder = new_folder(spark, "bronze/user_dumps_stream")
    stream = read_stream_table(spark, tables_dir, "user_dumps")
    ingest_stream(stream, f"{folder}/data", f"{folder}/checkpoint")
    columns = read_table(spark, tables_dir, "user_dumps").columns
    return spark.read.parquet(f"{folder}/data").select(*columns, "load_timestamp", "source_system")

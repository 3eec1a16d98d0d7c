"""Changelog sink for streaming aggregates.

Each micro-batch writes the rows it updated into its own ``batch_id=<n>`` folder. A batch
retried after a failure replays the same input and replaces only that folder, which this
sink itself created for that batch id; so the sink is idempotent and a restart from the
checkpoint neither loses nor repeats a batch. The current result is the newest row
of every key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def changelog_writer(folder: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(
            f"{folder}/batch_id={batch_id}")
    return write


def latest_rows(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The newest version of every key across all written batches.

    A batch holds a key once, so each column can be reduced by itself, and old versions go within the tasks that read them.
    """
    log = spark.read.parquet(folder)
    return log.groupBy(*keys).agg(*[F.max_by(c, "batch_id").alias(c) for c in log.columns if c not in keys])


def run_to_changelog(stream: DataFrame, folder: str, checkpoint: str, output_mode: str = "update",
                     available_now: bool = True) -> None:
    """Run a streaming query into a changelog until the available input is processed."""
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(changelog_writer(folder))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    writer.start().awaitTermination()

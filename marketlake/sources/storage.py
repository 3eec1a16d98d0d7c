"""Where jobs put what they write.

Outputs go under the shared folder that the cluster names in ``spark.checkpoint.dir``; each
write gets a new folder, so a job never overwrites a dataset that its own plan reads.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder for outputs and checkpoints."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
    return root.rstrip("/")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder that no earlier run has used."""
    return f"{shared_root(spark)}/marketlake/{purpose}/{uuid.uuid4().hex}"

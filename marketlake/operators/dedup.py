"""Removal of delivery copies.

Feeds deliver at least once. Dedup reduces map-side (a ``min`` over a struct led by the
arrival time) before shuffling on the id, so a burst of copies costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.operators.quality import latest_per_key


def first_arrival(df: DataFrame, key: str, arrival: str) -> DataFrame:
    """One row per ``key``: the values of its earliest ``arrival`` (ties: smallest values)."""
    return latest_per_key(df, [key], [F.col(arrival)])


def one_per_id(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key`` for tables whose rows sharing the key are exact copies.

    Every column is an aggregate of its own, so a report reads and shuffles only the columns it uses.
    """
    others = [c for c in df.columns if c != key]
    return df.groupBy(key).agg(*[F.min(c).alias(c) for c in others]).select(*df.columns)


def engagements_dedup(engagements: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per engagement_id with the values of its first arrival.

    ``columns`` narrows the result to what a report needs before the shuffle. Rows of one id
    that tie on the arrival time are exact copies, so narrowing never changes the values.
    """
    if columns is not None:
        keep = ["engagement_id", "ingested_at"] + [c for c in columns if c not in ("engagement_id", "ingested_at")]
        engagements = engagements.select(*keep)
    return first_arrival(engagements, "engagement_id", "ingested_at")


def transactions_dedup(transactions: DataFrame) -> DataFrame:
    """One row per transaction_id; copies are exact."""
    return one_per_id(transactions, "transaction_id")

"""marketlake: batch and streaming data platform for a vehicle marketplace, built on Spark.

Raw daily extracts of users and listings are landed in bronze, cleansed and versioned in
silver, and projected into gold dimensions. Marketplace questions (inventory, engagement,
sales, pricing, geography, recommendations) are answered by DataFrame jobs over those
layers and over the event tables. Every job is a function of DataFrames or of a folder of
Parquet tables; actions happen only in sinks and runners.
"""

from marketlake.config import AS_OF, RUN_TS, SOURCE_SYSTEM

__all__ = ["AS_OF", "RUN_TS", "SOURCE_SYSTEM"]

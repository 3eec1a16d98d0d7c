"""Datasets that are loaded by date, in which one date's rows can be replaced without rewriting the others.

Every load writes its rows to a folder of its own, in one directory for each UTC date, and then lists these dates in the dataset's manifest with a
single file. The newest load of a date holds its current rows. So a load becomes visible at once, one that breaks off changes nothing, and nothing
is deleted.
"""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake.functions.timeutil import utc_date
from marketlake.sources.sinks import write_partitioned

_DAY = "loaded_date"


def load_dates(df: DataFrame, target: str, by: str, replaced: list[date] | None = None) -> int:
    """Make the rows of ``df`` the only ones of their UTC dates in the timestamp ``by``; return how many there are.

    Dates in ``replaced`` lose their earlier rows even if ``df`` has none for them.
    """
    spark = df.sparkSession
    dated = df.withColumn(_DAY, utc_date(by))
    folder = f"{target.rstrip('/')}/loads/{uuid.uuid4().hex}"
    rows = write_partitioned(dated, folder, [_DAY])
    written = spark.read.schema(dated.schema).parquet(folder).groupBy(_DAY).agg(F.count(F.lit(1)).alias("rows"))
    asked = spark.createDataFrame([(day,) for day in replaced or []], f"{_DAY} date")
    entries = written.join(asked, _DAY, "full").select(_DAY, F.coalesce("rows", F.lit(0)).alias("rows"), F.lit(folder).alias("folder"),
                                                       F.current_timestamp().alias("written_at"))
    entries.coalesce(1).write.mode("append").parquet(f"{target.rstrip('/')}/manifest")
    return rows


def read_dates(spark: SparkSession, target: str, schema: StructType, day: date | None = None, superseded: bool = False) -> DataFrame:
    """The current rows of all dates or of one; with ``superseded``, those of earlier loads too."""
    entries = spark.read.parquet(f"{target.rstrip('/')}/manifest")
    if day is not None:
        entries = entries.filter(F.col(_DAY) == F.lit(day))
    if not superseded:
        entries = entries.groupBy(_DAY).agg(F.max_by(F.struct("rows", "folder"), "written_at").alias("newest")).select(_DAY, "newest.*")
    # One row for each date and load.
    paths = [f"{r['folder']}/{_DAY}={r[_DAY]}" for r in entries.filter("rows > 0").collect()]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

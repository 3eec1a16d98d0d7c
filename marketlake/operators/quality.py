"""Data-quality operators: completeness profile, duplicate keys, duplicate flag, NULL mask.

The completeness profile is one aggregate over one scan, whatever the number of columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions.rules import share_pct


COMPLETENESS_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("missing", T.LongType()),
    T.StructField("total_rows", T.LongType()),
    T.StructField("completeness_pct", T.DoubleType()),
])


def _missing(df: DataFrame, name: str) -> Column:
    col = F.col(f"`{name}`")
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def missing_counts(df: DataFrame) -> list[Column]:
    """Aggregates for the row count and the missing values of every column, by position."""
    aggs = [F.count(F.lit(1)).alias("__total")]
    return aggs + [F.count_if(_missing(df, c)).alias(f"__m{i}") for i, c in enumerate(df.columns)]


def completeness_from_counts(spark: SparkSession, table_name: str, columns: list[str],
                             counts: dict) -> DataFrame:
    """The completeness report from counts gathered elsewhere (for example during a write)."""
    total = int(counts["__total"])
    rows = []
    for i, c in enumerate(columns):
        missing = int(counts[f"__m{i}"])
        pct = None if total == 0 else 100.0 - 100.0 * missing / total
        rows.append((table_name, c, missing, total, pct))
    return spark.createDataFrame(rows, COMPLETENESS_SCHEMA)


def completeness(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: missing (NULL, or NaN in float and double), total rows, percent.

    An empty or blank string counts as present. The percent is NULL for an empty table.
    """
    wide = df.agg(*missing_counts(df))
    pairs = ", ".join(f"'{c}', __m{i}" for i, c in enumerate(df.columns))
    long = wide.select(
        F.col("__total").alias("total_rows"),
        F.expr(f"stack({len(df.columns)}, {pairs}) as (column_name, missing)"),
    )
    return long.select(
        F.lit(table_name).alias("table_name"),
        F.col("column_name").cast("string"),
        F.col("missing").cast("long"),
        F.col("total_rows").cast("long"),
        (F.lit(100.0) - share_pct(F.col("missing"), F.col("total_rows"))).alias("completeness_pct"),
    )


def null_mask(df: DataFrame) -> DataFrame:
    """An is-NULL indicator per column; drops no rows."""
    return df.select(*[F.isnull(F.col(f"`{c}`")).alias(f"{c}_is_null") for c in df.columns])


def duplicate_keys(df: DataFrame, keys: list[str], count_name: str = "occurrences") -> DataFrame:
    """Keys that occur more than once, with their row count (exact copies included)."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name))
            .filter(F.col(count_name) > 1))


def duplicate_summary(duplicated: DataFrame) -> DataFrame:
    """Number of duplicated keys (not rows) in the output of ``duplicate_keys``."""
    return duplicated.agg(F.count(F.lit(1)).alias("duplicated_keys"))


def row_count(df: DataFrame) -> DataFrame:
    """One row with the number of rows."""
    return df.agg(F.count(F.lit(1)).alias("rows"))


def duplicate_flag(df: DataFrame, keys: list[str], newest_first: list[str] | None = None) -> DataFrame:
    """Add ``duplicate_flag``: false for exactly one row per key, true for the others.

    The unflagged row has the greatest value of each ``newest_first`` column in turn (NULL
    lowest), then the smallest remaining columns in table order, NULL first; identical copies
    are interchangeable. Nothing is dropped, and the column exists also when no key repeats.

    No key is sorted in one task, however many rows or copies it has. The rows of a key are
    judged in slices, one per input partition; then the slices' first rows are judged among
    themselves, and each slice's other rows stay in their slice. Rows are passed on as they
    are, never counted and rebuilt.
    """
    newest_first = newest_first or []
    key_cols = [F.col(f"`{c}`") for c in keys]
    order = [F.col(f"`{c}`").desc_nulls_last() for c in newest_first]
    order += [F.col(f"`{c}`").asc_nulls_first() for c in df.columns if c not in keys and c not in newest_first]
    order = order or [F.lit(1)]
    sliced = df.withColumn("__slice", F.spark_partition_id())
    in_slice = F.row_number().over(Window.partitionBy(*key_cols, "__slice").orderBy(*order))
    # Slice -1 holds the first row of every slice.
    final = sliced.withColumn("__rank", in_slice).withColumn(
        "__slice", F.when(F.col("__rank") == 1, F.lit(-1)).otherwise(F.col("__slice")))
    place = F.row_number().over(Window.partitionBy(*key_cols, "__slice").orderBy(*order))
    flag = (F.col("__slice") != -1) | (place > 1)
    return final.withColumn("duplicate_flag", flag).drop("__slice", "__rank")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that sorts first by ``order``, then by all columns, NULL first.

    Implemented as a ``min`` over a struct, so rows are reduced map-side before the shuffle
    instead of sorting every row of a key in one task.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = [o.alias(f"__o{i}") for i, o in enumerate(order)]
    payload = [F.col(f"`{c}`").alias(c) for c in others]
    best = df.groupBy(*keys).agg(F.min(F.struct(*ordering, *payload)).alias("__best"))
    return best.select(*keys, *[F.col("__best")[c].alias(c) for c in others]).select(*df.columns)

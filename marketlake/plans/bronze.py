"""Bronze layer: land raw extracts with lineage, checks and a duplicate flag.

One routine serves any table and key. The steps are: read every extract file as one table
with the union of their columns, report schema drift against the declared schema, profile
completeness, report duplicated keys, flag duplicates (nothing is dropped), stamp lineage,
and append to the bronze folder, keeping earlier batches.

The reports are written beside the data; the completeness profile is one aggregate, and
the row count of the append is observed during the write.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.config import RUN_TS, SOURCE_SYSTEM
from marketlake.functions.timeutil import ts_literal
from marketlake.operators import contracts, quality
from marketlake.sources.sinks import append, copy_overwrite as copy_dataset, export_files, write_counted
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_merged, read_table, table_path


@dataclass
class BronzeTable:
    """How one raw table is landed."""
    name: str
    keys: list[str]
    declared: T.StructType
    newest_first: list[str]


USERS = BronzeTable("user_dumps", ["user_id", "extracted_at"], contracts.DECLARED_USERS, ["last_login"])
LISTINGS = BronzeTable("listing_dumps", ["listing_id", "extracted_at"], contracts.DECLARED_LISTINGS, [])


def add_lineage(df: DataFrame, run_ts: datetime = RUN_TS, source: str = SOURCE_SYSTEM) -> DataFrame:
    """Stamp load time and source system on every row."""
    return df.withColumns({"load_timestamp": ts_literal(run_ts), "source_system": F.lit(source)})


def flag_batch(raw: DataFrame, table: BronzeTable, run_ts: datetime = RUN_TS,
               source: str = SOURCE_SYSTEM) -> DataFrame:
    """Lineage and duplicate flag for one batch; one output row per input row."""
    return quality.duplicate_flag(add_lineage(raw, run_ts, source), table.keys, table.newest_first)


def ingest(spark: SparkSession, paths: list[str], table: BronzeTable, bronze_folder: str,
           reports_folder: str, run_ts: datetime = RUN_TS, source: str = SOURCE_SYSTEM) -> int:
    """Land one batch of extract files in bronze and write its reports. Returns rows appended."""
    return append_batch(spark, read_merged(spark, paths), table, bronze_folder, reports_folder, run_ts, source)


def append_batch(spark: SparkSession, raw: DataFrame, table: BronzeTable, bronze_folder: str,
                 reports_folder: str, run_ts: datetime = RUN_TS, source: str = SOURCE_SYSTEM) -> int:
    """Land one batch of raw rows in bronze and write its reports. Returns rows appended.

    The raw rows are scanned once: the completeness counts are observed while the flagged
    batch is written, and the duplicated keys are read back from the written batch's flagged
    rows (a pushed-down filter) rather than by shuffling the raw rows a second time.
    ``run_ts`` identifies the batch in bronze, so each batch needs its own.
    """
    contracts.schema_drift(spark, table.name, raw, table.declared).write.mode("errorifexists").parquet(
        f"{reports_folder}/schema_drift")
    profile = Observation(f"profile_{table.name}")
    flagged = flag_batch(raw, table, run_ts, source).observe(profile, *quality.missing_counts(raw))
    rows = append(flagged, bronze_folder)
    quality.completeness_from_counts(spark, table.name, raw.columns, profile.get).write.mode(
        "errorifexists").parquet(f"{reports_folder}/completeness")
    batch = spark.read.parquet(bronze_folder).filter(
        (F.col("load_timestamp") == ts_literal(run_ts)) & F.col("duplicate_flag"))
    duplicated = batch.groupBy(*table.keys).agg((F.count(F.lit(1)) + 1).alias("occurrences"))
    duplicated.write.mode("errorifexists").parquet(f"{reports_folder}/duplicate_keys")
    return rows


def _run(spark: SparkSession, tables_dir: str, table: BronzeTable) -> DataFrame:
    folder = new_folder(spark, f"bronze/{table.name}")
    ingest(spark, [table_path(tables_dir, table.name)], table, f"{folder}/data", f"{folder}/reports")
    raw_columns = read_table(spark, tables_dir, table.name).columns
    return spark.read.parquet(f"{folder}/data").select(*raw_columns, "load_timestamp", "source_system",
                                                        "duplicate_flag")


def bronze_users_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw user extracts in a new bronze folder; the unflagged row has the latest login."""
    return _run(spark, tables_dir, USERS)


def bronze_listings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw listing extracts in a new bronze folder."""
    return _run(spark, tables_dir, LISTINGS)


def copy_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the listing extracts to a new target folder and return the copy read back."""
    target = new_folder(spark, "copies/listing_dumps")
    _, copy = copy_dataset(spark, table_path(tables_dir, "listing_dumps"), target)
    return copy


def describe_dataset(df: DataFrame, name: str) -> DataFrame:
    """One row per column of a dataset: its place, type and the dataset's rows."""
    columns = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.lit(i).alias("position"),
                                           F.lit(f.dataType.simpleString()).alias("data_type")) for i, f in enumerate(df.schema, 1)]))
    return (quality.row_count(df).select(F.lit(name).alias("table_name"), columns.alias("column"), F.col("rows").alias("total_rows"))
            .select("table_name", "column.*", "total_rows"))


def copy_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both raw extracts, each to a folder of its own, and describe what a plain Parquet reader finds there."""
    described = []
    for name in ("user_dumps", "listing_dumps"):
        folder = new_folder(spark, f"exports/{name}")
        export_files(spark, table_path(tables_dir, name), folder)
        described.append(describe_dataset(spark.read.parquet(folder), name))
    return described[0].unionByName(described[1])


def key_quality(df: DataFrame, table: BronzeTable) -> DataFrame:
    """One row: a table's rows, those without any missing value, and its keys that occur more than once."""
    mask = quality.null_mask(df)
    complete = mask.filter(~F.greatest(*[F.col(f"`{c}`") for c in mask.columns]))
    repeated = quality.duplicate_summary(quality.duplicate_keys(df, table.keys))
    return quality.row_count(df).select(F.lit(table.name).alias("table_name"), "rows", quality.row_count(complete).scalar().alias("complete_rows"),
                                        repeated.scalar().alias("repeated_keys"))


def extract_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many raw extract rows are complete, and how many keys repeat within an extract."""
    return key_quality(read_table(spark, tables_dir, USERS.name), USERS).unionByName(
        key_quality(read_table(spark, tables_dir, LISTINGS.name), LISTINGS))


def schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drift of the user and listing extracts from their declared schemas."""
    users = read_merged(spark, [table_path(tables_dir, "user_dumps")])
    listings = read_merged(spark, [table_path(tables_dir, "listing_dumps")])
    return contracts.schema_drift(spark, "user_dumps", users, contracts.DECLARED_USERS).unionByName(
        contracts.schema_drift(spark, "listing_dumps", listings, contracts.DECLARED_LISTINGS))


def _enforced(spark: SparkSession, tables_dir: str, name: str, enforce) -> DataFrame:
    raw = read_table(spark, tables_dir, name)
    enforced = enforce(raw)
    folder = new_folder(spark, f"typed/{name}")
    contracts.write_typed(enforced, folder)
    return contracts.read_typed_all(spark, folder).select(*enforced.columns)


def schema_enforce_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed user rows with problems and acceptance; accepted and quarantined rows are written."""
    return _enforced(spark, tables_dir, "user_dumps", contracts.enforce_users)


def schema_enforce_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed listing rows with problems and acceptance; accepted and quarantined rows are written."""
    return _enforced(spark, tables_dir, "listing_dumps", contracts.enforce_listings)


def completeness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Completeness of every column of the raw user and listing extracts."""
    return quality.completeness(read_table(spark, tables_dir, "user_dumps"), "user_dumps").unionByName(
        quality.completeness(read_table(spark, tables_dir, "listing_dumps"), "listing_dumps"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User keys that occur more than once within one extract."""
    return quality.duplicate_keys(read_table(spark, tables_dir, "user_dumps"), ["user_id", "extracted_at"])


# --- reference SQL (DuckDB) -----------------------------------------------------------------

USER_COLUMNS = ["user_id", "user_type", "registration_date", "email_verified", "location", "last_login", "email",
                "phone_number", "first_name", "last_name", "state", "country", "extracted_at"]
LISTING_COLUMNS = ["listing_id", "vehicle_id", "seller_id", "make", "model", "year", "price", "category", "is_used",
                   "listing_date", "status", "location", "mileage", "condition", "is_featured", "seller_type",
                   "zip_code", "state", "extracted_at"]


def _flag_sql(table: str, columns: list[str], keys: list[str], first: list[str]) -> str:
    rest = [c for c in columns if c not in keys]
    order = ", ".join(first + [f"{c} ASC NULLS FIRST" for c in rest])
    return f"""
SELECT {", ".join(columns)}, TIMESTAMPTZ '2024-07-01 00:00:00+00' AS load_timestamp,
       'Oracle Production Database' AS source_system,
       row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {order}) > 1 AS duplicate_flag
FROM {table}
"""


BRONZE_USERS_INGEST_SQL = _flag_sql("user_dumps", USER_COLUMNS, ["user_id", "extracted_at"],
                                    ["last_login DESC NULLS LAST"])
BRONZE_LISTINGS_INGEST_SQL = _flag_sql("listing_dumps", LISTING_COLUMNS, ["listing_id", "extracted_at"], [])

COPY_OVERWRITE_SQL = "SELECT * FROM listing_dumps"

DUPLICATE_KEYS_SQL = """
SELECT user_id, extracted_at, count(*) AS occurrences FROM user_dumps GROUP BY 1, 2 HAVING count(*) > 1
"""


def _completeness_sql(table: str, columns: list[str], floats: set[str]) -> str:
    parts = []
    for c in columns:
        missing = f"{c} IS NULL OR isnan({c})" if c in floats else f"{c} IS NULL"
        parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, count_if({missing}) AS missing, "
                     f"count(*) AS total_rows FROM {table}")
    return " UNION ALL ".join(parts)


COMPLETENESS_REPORT_SQL = f"""
SELECT table_name, column_name, missing, total_rows,
       100.0 - 100.0 * missing / NULLIF(total_rows, 0) AS completeness_pct
FROM ({_completeness_sql("user_dumps", USER_COLUMNS, set())}
      UNION ALL {_completeness_sql("listing_dumps", LISTING_COLUMNS, {"price"})})
"""

SCHEMA_ENFORCE_USERS_SQL = """
SELECT user_id, user_type, CAST(TRY_STRPTIME(registration_date, '%Y-%m-%d') AS DATE) AS registration_date,
       email_verified, location,
       timezone('UTC', TRY_STRPTIME(last_login, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])) AS last_login,
       email, phone_number, first_name, last_name, state, country, extracted_at,
       problems, len(problems) = 0 AS accepted
FROM (
  SELECT *, list_filter([
      CASE WHEN user_id IS NULL THEN 'user_id:null' END,
      CASE WHEN user_type IS NULL THEN 'user_type:null' END,
      CASE WHEN registration_date IS NOT NULL AND TRY_STRPTIME(registration_date, '%Y-%m-%d') IS NULL
           THEN 'registration_date:cast' END,
      CASE WHEN registration_date IS NULL THEN 'registration_date:null' END,
      CASE WHEN email_verified IS NULL THEN 'email_verified:null' END,
      CASE WHEN last_login IS NOT NULL
            AND TRY_STRPTIME(last_login, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']) IS NULL
           THEN 'last_login:cast' END,
      CASE WHEN extracted_at IS NULL THEN 'extracted_at:null' END], lambda x: x IS NOT NULL) AS problems
  FROM user_dumps)
"""

SCHEMA_ENFORCE_LISTINGS_SQL = """
SELECT listing_id, vehicle_id, seller_id, make, model, TRY_CAST(year AS INTEGER) AS year,
       CASE WHEN NOT isnan(price) AND NOT isinf(price) AND CAST(TRY_CAST(price AS DECIMAL(12,2)) AS DOUBLE) = price
            THEN TRY_CAST(price AS DECIMAL(12,2)) END AS price,
       category, is_used, CAST(TRY_STRPTIME(listing_date, '%Y-%m-%d') AS DATE) AS listing_date, status, location,
       TRY_CAST(mileage AS INTEGER) AS mileage, condition, is_featured, seller_type, zip_code, state, extracted_at,
       problems, len(problems) = 0 AS accepted
FROM (
  SELECT *, list_filter([
      CASE WHEN listing_id IS NULL THEN 'listing_id:null' END,
      CASE WHEN vehicle_id IS NULL THEN 'vehicle_id:null' END,
      CASE WHEN seller_id IS NULL THEN 'seller_id:null' END,
      CASE WHEN make IS NULL THEN 'make:null' END,
      CASE WHEN model IS NULL THEN 'model:null' END,
      CASE WHEN year IS NOT NULL AND TRY_CAST(year AS INTEGER) IS NULL THEN 'year:cast' END,
      CASE WHEN year IS NULL THEN 'year:null' END,
      CASE WHEN price IS NOT NULL AND (isnan(price) OR isinf(price)
                OR TRY_CAST(price AS DECIMAL(12,2)) IS NULL
                OR CAST(TRY_CAST(price AS DECIMAL(12,2)) AS DOUBLE) <> price) THEN 'price:cast' END,
      CASE WHEN price IS NULL THEN 'price:null' END,
      CASE WHEN category IS NULL THEN 'category:null' END,
      CASE WHEN is_used IS NULL THEN 'is_used:null' END,
      CASE WHEN listing_date IS NOT NULL AND TRY_STRPTIME(listing_date, '%Y-%m-%d') IS NULL
           THEN 'listing_date:cast' END,
      CASE WHEN listing_date IS NULL THEN 'listing_date:null' END,
      CASE WHEN status IS NULL THEN 'status:null' END,
      CASE WHEN mileage IS NOT NULL AND TRY_CAST(mileage AS INTEGER) IS NULL THEN 'mileage:cast' END],
      lambda x: x IS NOT NULL) AS problems
  FROM listing_dumps)
"""

EXTRACT_QUALITY_SQL = " UNION ALL ".join(f"""
SELECT '{table.name}' AS table_name, (SELECT count(*) FROM {table.name}) AS rows,
       (SELECT count(*) FROM {table.name} WHERE {" AND ".join(f"{c} IS NOT NULL" for c in columns)}) AS complete_rows,
       (SELECT count(*) FROM (SELECT 1 FROM {table.name} GROUP BY {", ".join(table.keys)} HAVING count(*) > 1)) AS repeated_keys
""" for table, columns in ((USERS, USER_COLUMNS), (LISTINGS, LISTING_COLUMNS)))

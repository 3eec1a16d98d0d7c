"""The daily lake refresh: one batch of raw extracts through bronze, silver and gold.

A lake is a folder with one dataset per table. Bronze tables grow by appends; every other
table is replaced by writing a new snapshot and registering it in the table's manifest
(``sources/sinks.replace_dataset``), so readers always see a complete table, a failed run
leaves the previous snapshots current, and nothing is deleted.

Per run:

1. bronze: the batch's user and listing files are landed with lineage, reports and the
   duplicate flag (appended);
2. typing: the batch is typed into accepted and quarantine directories in one pass;
3. silver users: the batch is merged into the current user history (or, on the first run,
   the history is built from it), so running batches in load order equals a rebuild;
4. silver listings: the latest accepted row per listing, folding the batch into the
   latest rows kept from earlier runs;
5. gold: both dimensions are rebuilt from the new silver snapshots.

The run returns a report with one row per table written. Re-running a batch (after a
failure, with the same ``run_ts``) appends nothing to bronze a second time and leaves silver
and gold as they were.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import BATCH_SPLIT, RUN_TS, SOURCE_SYSTEM
from marketlake.functions.timeutil import ts_literal
from marketlake.operators.contracts import enforce_listings, enforce_users, read_typed, write_typed
from marketlake.plans import bronze
from marketlake.plans.gold import listing_dimension, user_dimension
from marketlake.plans.silver import (USER_HISTORY_COLUMNS, before_split, derive_listings, from_split,
                                     history_from_typed, latest_typed_listings, merge_typed_users)
from marketlake.sources.sinks import read_current, replace_dataset
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import table_path

def _has_manifest(spark: SparkSession, target: str) -> bool:
    try:
        spark.read.parquet(f"{target}/manifest").limit(1).collect()
        return True
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _loaded_rows(spark: SparkSession, bronze_table: str, run_ts: datetime) -> int | None:
    """Rows a bronze table already holds for this run, or None when the run has not landed.

    A retried run finds its batch by load time (a filter pushed into the scan) and does not
    append it again.
    """
    try:
        landed = spark.read.parquet(bronze_table).filter(F.col("load_timestamp") == ts_literal(run_ts)).count()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return landed or None


def refresh(spark: SparkSession, users_batch: DataFrame, listings_batch: DataFrame, lake: str,
            run_ts: datetime = RUN_TS, source: str = SOURCE_SYSTEM) -> DataFrame:
    """Run one batch of raw user and listing extracts through the lake; return the run report."""
    lake = lake.rstrip("/")
    counts: list[tuple[str, str, int]] = []

    for table, raw in ((bronze.USERS, users_batch), (bronze.LISTINGS, listings_batch)):
        target = f"{lake}/bronze/{table.name}"
        rows = _loaded_rows(spark, target, run_ts)
        if rows is None:
            reports = new_folder(spark, f"reports/{table.name}")
            rows = bronze.append_batch(spark, raw, table, target, reports, run_ts, source)
        counts.append(("bronze", table.name, rows))

    typed_users = new_folder(spark, "typed/user_dumps")
    counts.append(("typed", "user_dumps", write_typed(enforce_users(users_batch), typed_users)))
    typed_listings = new_folder(spark, "typed/listing_dumps")
    counts.append(("typed", "listing_dumps", write_typed(enforce_listings(listings_batch), typed_listings)))

    users_target = f"{lake}/silver/users"
    if _has_manifest(spark, users_target):
        stored = read_current(spark, users_target).select(*USER_HISTORY_COLUMNS)
        history = merge_typed_users(stored, read_typed(spark, typed_users))
    else:
        history = history_from_typed(read_typed(spark, typed_users))
    rows, users_snapshot = replace_dataset(history, users_target, ["created_year", "created_month"])
    counts.append(("silver", "users", rows))

    # The latest typed row per listing is kept as its own table, so each run folds in only
    # the new batch instead of rescanning all of bronze.
    latest_target = f"{lake}/silver/listing_rows"
    candidates = read_typed(spark, typed_listings)
    if _has_manifest(spark, latest_target):
        candidates = read_current(spark, latest_target).unionByName(candidates)
    _, latest_snapshot = replace_dataset(latest_typed_listings(candidates), latest_target)
    rows, listings_snapshot = replace_dataset(derive_listings(spark.read.parquet(latest_snapshot)),
                                              f"{lake}/silver/listings")
    counts.append(("silver", "listings", rows))

    # Snapshots just written are read from their own folders; the manifests serve later readers.
    current = spark.read.parquet(users_snapshot).filter(F.col("is_current"))
    rows, _ = replace_dataset(user_dimension(current, run_ts=run_ts), f"{lake}/gold/dim_user")
    counts.append(("gold", "dim_user", rows))
    rows, _ = replace_dataset(listing_dimension(spark.read.parquet(listings_snapshot), run_ts=run_ts),
                              f"{lake}/gold/dim_listing")
    counts.append(("gold", "dim_listing", rows))

    report = spark.createDataFrame([(layer, table, int(n)) for layer, table, n in counts],
                                   "layer string, table_name string, rows long")
    return report.select(ts_literal(run_ts).alias("run_ts"), "layer", "table_name", "rows")


def lake_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two daily runs into a new lake: the extracts before the batch split date, then the later
    batch; returns both run reports."""
    lake = new_folder(spark, "lake")
    users = spark.read.parquet(table_path(tables_dir, "user_dumps"))
    listings = spark.read.parquet(table_path(tables_dir, "listing_dumps"))
    first = refresh(spark, before_split(users), before_split(listings), lake, BATCH_SPLIT)
    second = refresh(spark, from_split(users), from_split(listings), lake, RUN_TS)
    return first.unionByName(second)

"""Correction of a faulty user extract in every layer of the lake.

Raw and typed users are kept by extract date, so a corrected extract replaces one date's rows and reads no other date's. In the history of users, only
those are built anew whom any load of that date has held; all other versions are taken over as they are. Each layer is replaced at once by a new
snapshot. After a run that broke off, the same run again completes it.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import RUN_TS
from marketlake.functions.timeutil import utc_date
from marketlake.operators.contracts import accepted_rows, enforce_users, rejected_rows
from marketlake.plans import bronze
from marketlake.plans.gold import user_dimension
from marketlake.plans.silver import USER_HISTORY_COLUMNS, history_from_typed
from marketlake.sources.dated import load_dates, read_dates
from marketlake.sources.sinks import read_current, replace_dataset


def stored_history(spark: SparkSession, lake: str) -> DataFrame:
    """The current snapshot of the user history."""
    stored = read_current(spark, f"{lake}/silver/users")
    return stored.select(*[F.col(c).cast("int").alias(c) if c in ("created_year", "created_month") else F.col(c) for c in USER_HISTORY_COLUMNS])


def _store_history(history: DataFrame, lake: str, run_ts: datetime) -> None:
    replace_dataset(history, f"{lake}/silver/users", ["created_year", "created_month"])
    current = stored_history(history.sparkSession, lake).filter("is_current")
    replace_dataset(user_dimension(current, run_ts=run_ts), f"{lake}/gold/dim_user")


def fill_users(user_dumps: DataFrame, lake: str, run_ts: datetime = RUN_TS) -> None:
    """Load user extracts into a new lake: raw and typed by extract date, the history of users and their dimension."""
    load_dates(bronze.flag_batch(user_dumps, bronze.USERS, run_ts), f"{lake}/bronze/users", "extracted_at")
    typed = enforce_users(user_dumps)
    load_dates(typed, f"{lake}/typed/users", "extracted_at")
    stored = read_dates(user_dumps.sparkSession, f"{lake}/typed/users", typed.schema)
    _store_history(history_from_typed(accepted_rows(stored)), lake, run_ts)


def reload_extract(corrected: DataFrame, day: date, lake: str, run_ts: datetime = RUN_TS) -> DataFrame:
    """Put ``corrected`` in the place of all rows extracted on a UTC date; return (table_name, removed, added) in rows.

    The lake then equals one in which only the corrected extract was ever loaded for that date. An empty extract takes the date out, and
    a date without rows so far is added. Rows of other dates are refused.
    """
    spark = corrected.sparkSession
    if not corrected.filter(F.coalesce(utc_date("extracted_at") != F.lit(day), F.lit(True))).isEmpty():
        raise ValueError(f"the corrected extract holds rows of other dates than {day}")
    raw, typed = bronze.flag_batch(corrected, bronze.USERS, run_ts), enforce_users(corrected)
    raw_before = read_dates(spark, f"{lake}/bronze/users", raw.schema, day)
    typed_before = read_dates(spark, f"{lake}/typed/users", typed.schema, day)
    load_dates(raw, f"{lake}/bronze/users", "extracted_at", [day])
    load_dates(typed, f"{lake}/typed/users", "extracted_at", [day])
    typed_now = read_dates(spark, f"{lake}/typed/users", typed.schema, day)

    # Earlier loads count as well: a run may have broken off after it replaced the rows and before it corrected the history.
    concerned = accepted_rows(read_dates(spark, f"{lake}/typed/users", typed.schema, day, superseded=True)).select("user_id").distinct()
    rows = accepted_rows(read_dates(spark, f"{lake}/typed/users", typed.schema)).join(concerned, "user_id", "left_semi")
    before = stored_history(spark, lake)
    _store_history(before.join(concerned, "user_id", "left_anti").select(*USER_HISTORY_COLUMNS).unionByName(history_from_typed(rows)), lake, run_ts)
    now = stored_history(spark, lake)

    counts = None
    for name, old, new in (("bronze_users", raw_before, read_dates(spark, f"{lake}/bronze/users", raw.schema, day)),
                           ("quarantine", rejected_rows(typed_before), rejected_rows(typed_now)),
                           ("user_history", before.join(concerned, "user_id", "left_semi"), now.join(concerned, "user_id", "left_semi"))):
        both = old.select(F.lit(1).alias("removed"), F.lit(0).alias("added")).unionByName(new.select(F.lit(0).alias("removed"), F.lit(1).alias("added")))
        line = both.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("removed", "added")]).select(F.lit(name).alias("table_name"), "removed", "added")
        counts = line if counts is None else counts.unionByName(line)
    return counts

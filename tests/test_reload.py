"""A corrected extract leaves the lake as if only it had ever been loaded."""

from __future__ import annotations

import tempfile
from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake.functions.timeutil import utc_date
from marketlake.operators.contracts import enforce_users
from marketlake.plans.reload import fill_users, reload_extract, stored_history
from marketlake.plans.silver import users_history
from marketlake.sources.dated import load_dates, read_dates
from marketlake.sources.sinks import read_current


def same(a, b) -> bool:
    return a.exceptAll(b.select(*a.columns)).isEmpty() and b.select(*a.columns).exceptAll(a).isEmpty()


def test_reloaded_extracts_equal_a_lake_filled_with_them(spark, sf0001):
    users = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    days = [r[0] for r in users.select(utc_date("extracted_at").alias("day")).distinct().orderBy("day").collect()]
    of_day = utc_date("extracted_at") == F.lit(days[1])
    lake = tempfile.mkdtemp(prefix="reload-")
    fill_users(users.filter(utc_date("extracted_at") != F.lit(days[-1])), lake)

    # Names are changed and users left out for the test.
    corrected = users.filter(of_day & (F.col("user_id") % 3 != 0)).withColumn("first_name", F.lit("Corrected"))
    expected = users.filter(~of_day & (utc_date("extracted_at") != F.lit(days[-1]))).unionByName(corrected)
    # A run that broke off after it had replaced the typed rows.
    load_dates(enforce_users(corrected), f"{lake}/typed/users", "extracted_at", [days[1]])
    report = {r["table_name"]: (r["removed"], r["added"]) for r in reload_extract(corrected, days[1], lake).collect()}
    assert report["bronze_users"] == (users.filter(of_day).count(), corrected.count())
    history = stored_history(spark, lake)
    assert same(history, users_history(expected))
    assert same(read_dates(spark, f"{lake}/bronze/users", users.schema), expected)
    assert read_current(spark, f"{lake}/gold/dim_user").count() == history.filter("is_current").count()

    # A date that had no rows yet, and one that loses all of its rows.
    last = users.filter(utc_date("extracted_at") == F.lit(days[-1]))
    reload_extract(last, days[-1], lake)
    reload_extract(users.limit(0), days[1], lake)
    assert same(stored_history(spark, lake), users_history(users.filter(~of_day)))
    with pytest.raises(ValueError):
        reload_extract(last, date(1999, 1, 1), lake)

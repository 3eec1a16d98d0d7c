"""The lake refresh: batches run in load order leave silver and gold equal to a rebuild."""

from __future__ import annotations

from marketlake.config import BATCH_SPLIT, RUN_TS
from marketlake.plans import gold, pipeline, silver
from marketlake.sources.sinks import read_current


def _same(a, b):
    cols = sorted(a.columns)
    a, b = a.select(cols), b.select(cols)
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_two_runs_equal_a_rebuild(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    users = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    listings = spark.read.parquet(f"{sf0001}/listing_dumps.parquet")
    first = pipeline.refresh(spark, silver.before_split(users), silver.before_split(listings), lake, BATCH_SPLIT)
    second = pipeline.refresh(spark, silver.from_split(users), silver.from_split(listings), lake, RUN_TS)
    report = {(r.layer, r.table_name): r.rows for r in second.collect()}
    assert first.count() == second.count() == 8

    history = read_current(spark, f"{lake}/silver/users").select(*silver.USER_HISTORY_COLUMNS)
    assert _same(history, silver.users_history(users))
    assert report[("silver", "users")] == history.count()
    assert _same(read_current(spark, f"{lake}/silver/listings"), silver.listings_current(listings))
    assert _same(read_current(spark, f"{lake}/gold/dim_user"), gold.user_dimension(silver.current_users(users)))
    assert _same(read_current(spark, f"{lake}/gold/dim_listing"),
                 gold.listing_dimension(silver.listings_current(listings)))
    assert spark.read.parquet(f"{lake}/bronze/user_dumps").count() == users.count()


def test_refresh_report_lists_every_layer(spark, sf0001):
    report = pipeline.lake_refresh(spark, sf0001)
    rows = report.collect()
    assert {(r.layer, r.table_name) for r in rows} == {
        ("bronze", "user_dumps"), ("bronze", "listing_dumps"), ("typed", "user_dumps"), ("typed", "listing_dumps"),
        ("silver", "users"), ("silver", "listings"), ("gold", "dim_user"), ("gold", "dim_listing")}
    assert len(rows) == 16


def test_rerunning_a_batch_changes_nothing(spark, sf0001, tmp_path):
    lake = str(tmp_path / "lake")
    users = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    listings = spark.read.parquet(f"{sf0001}/listing_dumps.parquet")
    pipeline.refresh(spark, users, listings, lake, RUN_TS)
    history = read_current(spark, f"{lake}/silver/users")
    pipeline.refresh(spark, users, listings, lake, RUN_TS)
    assert spark.read.parquet(f"{lake}/bronze/user_dumps").count() == users.count()
    assert spark.read.parquet(f"{lake}/bronze/listing_dumps").count() == listings.count()
    assert _same(read_current(spark, f"{lake}/silver/users"), history)
    assert _same(read_current(spark, f"{lake}/silver/listings"), silver.listings_current(listings))

"""Plan shape and robustness: every query runs over the odd tables; plans stay JVM-side and pushed down."""

from __future__ import annotations

import inspect
import os

import pytest
from pyspark.sql import functions as F

from marketlake.plans import (bronze, gold, inventory,
                               sales, silver, users)
from marketlake.streaming import ingest


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def test_listing_dimension_adds_no_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/listing_dumps.parquet")
    base = _plan(silver.listings_current(raw)).count("Exchange")
    dim = _plan(gold.listing_dimension(silver.listings_current(raw))).count("Exchange")
    assert dim == base


def test_reports_of_latest_values_build_no_history(spark, sf0001):
    for report in (users.verified_users_pct, gold.user_segment_counts):
        assert "Window" not in _plan(report(spark, sf0001))


def test_completeness_is_one_scan(spark, sf0001):
    plan = _plan(bronze.completeness_report(spark, sf0001))
    assert plan.count("FileScan parquet") == 2  # one per table, whatever the number of columns


def test_current_filter_and_partition_pruning_reach_the_snapshot_scan(spark, sf0001):
    history = silver.silver_users_rebuild(spark, sf0001)
    folder = history.inputFiles()[0].rsplit("/created_year=", 1)[0]
    snap = silver.read_user_snapshot(spark, folder)
    plan = _plan(snap.filter(F.col("is_current") & (F.col("created_year") == 2023)).select("user_id"))
    assert "PushedFilters: [IsNotNull(is_current), EqualTo(is_current,true)]" in plan
    assert "PartitionFilters: [isnotnull(created_year" in plan
    assert "ReadSchema: struct<user_id:bigint,is_current:boolean>" in plan


def test_user_dimension_adds_no_shuffle(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    base = _plan(silver.current_users(raw)).count("Exchange")
    assert _plan(gold.user_dimension(silver.current_users(raw))).count("Exchange") == base


@pytest.mark.parametrize("fn,col", [(inventory.new_used_split, "pct"), (inventory.seller_type_distribution, "pct"),
                                    (sales.payment_methods, "pct")])
def test_shares_sum_to_100(spark, sf0001, fn, col):
    total = fn(spark, sf0001).agg(F.sum(col)).first()[0]
    assert abs(total - 100.0) < 1e-9

"""Streaming jobs survive stops and restarts and end equal to the batch answer."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marketlake.functions.timeutil import utc_date, utc_hour
from marketlake.operators.dedup import engagements_dedup
from marketlake.sources.tables import read_stream_folder, read_stream_table
from marketlake.streaming import aggregates, ingest, price_alerts
from marketlake.streaming.changelog import run_to_changelog


def _split(path: str, parts: int, landing: str, start: int = 0, stop: int | None = None, reverse: bool = False):
    """Write slices of a table, in row order, as separate files into a landing folder."""
    table = pq.read_table(path)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    order = list(range(parts))[::-1] if reverse else list(range(parts))
    for k, i in enumerate(order[start:stop]):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(landing, f"part-{start + k:03d}.parquet"))
    return table.schema


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_incremental_ingest_exactly_once_across_restarts(spark, sf0001):
    src = f"{sf0001}/user_dumps.parquet"
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, bronze, ck = f"{work}/landing", f"{work}/bronze", f"{work}/ck"
    os.makedirs(landing)
    schema = spark.read.parquet(src).schema
    _split(src, 3, landing, 0, 2)
    ingest.ingest_landing_folder(spark, landing, schema, bronze, ck, max_files_per_trigger=1)
    _split(src, 3, landing, 2, 3)
    ingest.ingest_landing_folder(spark, landing, schema, bronze, ck, max_files_per_trigger=1)
    ingest.ingest_landing_folder(spark, landing, schema, bronze, ck)
    out = spark.read.parquet(bronze)
    raw = spark.read.parquet(src)
    assert _same(out.select(*raw.columns), raw)
    assert out.filter(F.col("source_system") != "Oracle Production Database").count() == 0
    assert out.select("load_timestamp").distinct().count() >= 2


def test_engagement_counts_stream_equals_batch(spark, sf0001):
    src = f"{sf0001}/listing_engagements.parquet"
    work = tempfile.mkdtemp(prefix="counts-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(src).schema
    _split(src, 4, landing, 0, 2)
    stream = read_stream_folder(spark, landing, schema, 1)
    run_to_changelog(aggregates.hourly_engagement_counts(stream), f"{work}/log", f"{work}/ck")
    _split(src, 4, landing, 2, 4)
    stream = read_stream_folder(spark, landing, schema, 1)
    run_to_changelog(aggregates.hourly_engagement_counts(stream), f"{work}/log", f"{work}/ck")
    got = aggregates.hourly_engagement_result(spark, f"{work}/log")
    truth = (engagements_dedup(spark.read.parquet(src))
             .groupBy("listing_id", utc_hour("event_ts").alias("window_start"), "action_type")
             .agg(F.count(F.lit(1)).alias("engagements")))
    assert _same(got.select("listing_id", "window_start", "action_type", "engagements"), truth)
    assert got.filter(F.unix_micros("window_end") - F.unix_micros("window_start") != 3_600_000_000).count() == 0


def test_dau_stream_equals_batch(spark, sf0001):
    src = f"{sf0001}/listing_engagements.parquet"
    work = tempfile.mkdtemp(prefix="dau-")
    landing = f"{work}/landing"
    os.makedirs(landing)
    schema = spark.read.parquet(src).schema
    _split(src, 3, landing, 0, 1)
    run_to_changelog(aggregates.daily_activity_counts(read_stream_folder(spark, landing, schema, 1)),
                     f"{work}/log", f"{work}/ck")
    _split(src, 3, landing, 1, 3)
    run_to_changelog(aggregates.daily_activity_counts(read_stream_folder(spark, landing, schema, 1)),
                     f"{work}/log", f"{work}/ck")
    got = aggregates.daily_activity_result(spark, f"{work}/log")
    raw = spark.read.parquet(src)
    users = (raw.filter(F.col("user_id").isNotNull()).groupBy(utc_date("event_ts").alias("day"))
             .agg(F.count_distinct("user_id").alias("active_users")))
    engs = raw.groupBy(utc_date("event_ts").alias("day")).agg(F.count_distinct("engagement_id").alias("engagements"))
    assert _same(got, users.join(engs, "day"))


def test_price_alerts_call_no_python_for_each_listing(spark, sf0001, capsys):
    price_alerts.price_drop_alerts(read_stream_table(spark, sf0001, "pricing_history")).explain()
    plan = capsys.readouterr().out
    assert "StateStoreSave" in plan and "Pandas" not in plan

"""Streaming aggregates over the engagement and search feeds.

No watermark drops data: every row counts however late it arrives. Delivery copies are
removed by streaming deduplication on the event id, whose state lives in the checkpointed
state store (partitioned by the id, so it spreads evenly over tasks). Aggregates run in
update mode into a changelog (see ``changelog``); rankings, which streams cannot compute
incrementally, are taken over the current counts when the result is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.functions.timeutil import MICROS_PER_HOUR, utc_date, utc_hour
from marketlake.operators.ranking import top_k_per_group
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_stream_table
from marketlake.streaming.changelog import latest_rows, run_to_changelog


# --- hourly engagement counts ----------------------------------------------------------------

def hourly_engagement_counts(stream: DataFrame) -> DataFrame:
    """Distinct engagements per (listing, UTC hour of event, action); first arrival wins."""
    first = stream.dropDuplicates(["engagement_id"])
    return first.groupBy("listing_id", utc_hour("event_ts").alias("window_start"), "action_type").agg(
        F.count(F.lit(1)).alias("engagements"))


def hourly_engagement_result(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_rows(spark, folder, ["listing_id", "window_start", "action_type"])
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(MICROS_PER_HOUR))
    return latest.select("listing_id", "window_start", end.alias("window_end"), "action_type",
                         F.col("engagements").cast("long"))


def engagement_counts_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = new_folder(spark, "streams/engagement_counts")
    stream = read_stream_table(spark, tables_dir, "listing_engagements", max_files_per_trigger)
    run_to_changelog(hourly_engagement_counts(stream), f"{folder}/log", f"{folder}/checkpoint")
    return hourly_engagement_result(spark, f"{folder}/log")


# --- daily active users --------------------------------------------------------------------

def daily_activity_counts(stream: DataFrame) -> DataFrame:
    """Per UTC day: distinct users and distinct engagements, counted once however often delivered.

    Engagement ids and user ids are deduplicated by one streaming deduplication over tagged
    (kind, day, id) keys, so both counts come from one stateful pipeline.
    """
    day = utc_date("event_ts")
    engagements = stream.select(day.alias("day"), F.lit("e").alias("kind"), F.col("engagement_id").alias("id"))
    users = stream.filter(F.col("user_id").isNotNull()).select(
        day.alias("day"), F.lit("u").alias("kind"), F.col("user_id").alias("id"))
    keys = engagements.unionByName(users).dropDuplicates(["kind", "day", "id"])
    return keys.groupBy("day").agg(
        F.count_if(F.col("kind") == "u").cast("long").alias("active_users"),
        F.count_if(F.col("kind") == "e").cast("long").alias("engagements"))


def daily_activity_result(spark: SparkSession, folder: str) -> DataFrame:
    latest = latest_rows(spark, folder, ["day"])
    return latest.filter(F.col("active_users") > 0).select("day", "active_users", "engagements")


def dau_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = new_folder(spark, "streams/dau")
    stream = read_stream_table(spark, tables_dir, "listing_engagements", max_files_per_trigger)
    run_to_changelog(daily_activity_counts(stream), f"{folder}/log", f"{folder}/checkpoint")
    return daily_activity_result(spark, f"{folder}/log")


# --- trending searches ---------------------------------------------------------------------

def hourly_query_counts(stream: DataFrame) -> DataFrame:
    """Searches per (UTC hour, normalised query); blanks dropped."""
    q = rules.normalise_text_key("search_query")
    return (stream.select(utc_hour("event_ts").alias("window_start"), q.alias("search_query"))
            .filter(F.col("search_query").isNotNull())
            .groupBy("window_start", "search_query").agg(F.count(F.lit(1)).alias("searches")))


def trending_result(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    counts = latest_rows(spark, folder, ["window_start", "search_query"])
    ranked = top_k_per_group(counts, ["window_start"], [F.col("searches").desc(), F.col("search_query").asc()],
                             k, spread_col="search_query")
    return ranked.select("window_start", "rnk", "search_query", F.col("searches").cast("long"))


def trending_searches_stream(spark: SparkSession, tables_dir: str, k: int = 3,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    folder = new_folder(spark, "streams/trending_searches")
    stream = read_stream_table(spark, tables_dir, "search_activity", max_files_per_trigger)
    run_to_changelog(hourly_query_counts(stream), f"{folder}/log", f"{folder}/checkpoint")
    return trending_result(spark, f"{folder}/log", k)


# --- reference SQL (DuckDB): the final result of each stream equals these batch answers ----

ENGAGEMENT_COUNTS_STREAM_SQL = """
SELECT listing_id, time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts)) AS window_start,
       time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts)) + INTERVAL 1 HOUR AS window_end,
       action_type, count(DISTINCT engagement_id) AS engagements
FROM (SELECT DISTINCT ON (engagement_id) * FROM listing_engagements ORDER BY engagement_id, ingested_at)
GROUP BY ALL
"""

DAU_STREAM_SQL = """
SELECT CAST(timezone('UTC', event_ts) AS DATE) AS day, count(DISTINCT user_id) AS active_users,
       count(DISTINCT engagement_id) AS engagements
FROM listing_engagements GROUP BY 1 HAVING count(user_id) > 0
"""

TRENDING_SEARCHES_STREAM_SQL = """
SELECT * FROM (
  SELECT window_start, CAST(row_number() OVER (PARTITION BY window_start ORDER BY searches DESC, search_query)
                            AS INTEGER) AS rnk, search_query, searches
  FROM (SELECT time_bucket(INTERVAL 1 HOUR, timezone('UTC', event_ts)) AS window_start, q AS search_query,
               count(*) AS searches
        FROM (SELECT event_ts, lower(regexp_replace(search_query, '^\\s+|\\s+$', '', 'g')) AS q FROM search_activity)
        WHERE q IS NOT NULL AND q <> '' GROUP BY 1, 2))
WHERE rnk <= 3
"""

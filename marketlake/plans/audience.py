"""Whom to write to: users whose interest in a listing meets news about it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import RUN_TS
from marketlake.functions.timeutil import ts_literal
from marketlake.operators.asof import as_of_join
from marketlake.operators.dedup import engagements_dedup
from marketlake.plans.silver import CURRENT_USERS_SQL, SILVER_LISTINGS_SQL, latest_users, listings_current
from marketlake.sources.tables import read_table


def cheaper_since_interest(engagements: DataFrame, listings: DataFrame, prices: DataFrame, as_of: datetime = RUN_TS) -> DataFrame:
    """Users who saved or contacted an active listing that now costs less than it did when they last did so.

    The price now is one reduced row for each listing, which with the listings' status thins out the engagements before the older price is
    looked up.
    """
    known = prices.filter(F.col("price").isNotNull() & (F.col("changed_at") < ts_literal(as_of)))
    now = known.groupBy("listing_id").agg(F.max_by("price", F.struct("changed_at", "price")).alias("price_now"))
    active = listings.filter("listing_status = 'active'").select("listing_id").join(now, "listing_id")
    interest = (engagements.filter(F.col("action_type").isin("save", "contact") & F.col("user_id").isNotNull()
                                   & (F.col("event_ts") < ts_literal(as_of)))
                .groupBy("user_id", "listing_id").agg(F.max("event_ts").alias("interested_at")).join(active, "listing_id"))
    then = known.select("listing_id", "changed_at", F.col("price").alias("price_then"))
    return (as_of_join(interest, then, ["listing_id"], "interested_at", "changed_at", ["price_then"], inclusive=True)
            .filter("price_now < price_then"))


def price_drop_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users to tell about a lower price, with their current e-mail address."""
    engagements = engagements_dedup(read_table(spark, tables_dir, "listing_engagements"), ["user_id", "listing_id", "action_type", "event_ts"])
    audience = cheaper_since_interest(engagements, listings_current(read_table(spark, tables_dir, "listing_dumps")),
                                      read_table(spark, tables_dir, "pricing_history"))
    users = latest_users(read_table(spark, tables_dir, "user_dumps")).select("user_id", "email")
    return audience.join(users, "user_id", "left").select(
        "user_id", "listing_id", "email", "interested_at", *[F.col(c).cast("decimal(12,2)").alias(c) for c in ("price_then", "price_now")])


# --- reference SQL (DuckDB) -----------------------------------------------------------------

PRICE_DROP_AUDIENCE_SQL = f"""
WITH e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY ingested_at) AS rn FROM listing_engagements)
           WHERE rn = 1),
i AS (
  SELECT user_id, listing_id, max(event_ts) AS interested_at FROM e
  WHERE action_type IN ('save', 'contact') AND user_id IS NOT NULL AND event_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00'
    AND listing_id IN (SELECT listing_id FROM ({SILVER_LISTINGS_SQL}) WHERE listing_status = 'active')
  GROUP BY 1, 2
), p AS (
  SELECT i.user_id, i.listing_id, i.interested_at, arg_max(h.price, h.changed_at) AS price_now,
         arg_max(h.price, h.changed_at) FILTER (h.changed_at <= i.interested_at) AS price_then
  FROM i JOIN pricing_history h ON h.listing_id = i.listing_id
  WHERE h.price IS NOT NULL AND h.changed_at < TIMESTAMPTZ '2024-07-01 00:00:00+00' GROUP BY ALL
)
SELECT p.user_id, p.listing_id, u.email, p.interested_at, p.price_then, p.price_now
FROM p LEFT JOIN ({CURRENT_USERS_SQL}) u ON u.user_id = p.user_id WHERE p.price_now < p.price_then
"""

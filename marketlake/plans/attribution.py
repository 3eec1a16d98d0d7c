"""Which channel brings sales: credit for the first and the last engagement before a purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions.timeutil import utc_date
from marketlake.operators.dedup import engagements_dedup, transactions_dedup
from marketlake.sources.tables import read_table


def first_and_last_touches(sales: DataFrame, engagements: DataFrame, days: int = 30) -> DataFrame:
    """(transaction_id, first, last): the buyer's first and last engagement with the listing within ``days`` before the sale.

    The time that counts is made of whole UTC days, so a user's engagements with a listing are first reduced to the first and
    the last of each day. A sale then meets at most ``days`` + 1 rows, however active its buyer was.
    """
    touch = F.struct("event_ts", "engagement_id", "channel")
    daily = (engagements.filter("user_id IS NOT NULL").groupBy("user_id", "listing_id", utc_date("event_ts").alias("day"))
             .agg(F.min(touch).alias("first"), F.max(touch).alias("last")))
    bought = sales.select("transaction_id", F.col("buyer_id").alias("user_id"), "listing_id", "transaction_date")
    near = F.col("day").between(F.date_sub("transaction_date", days), F.col("transaction_date"))
    return (bought.join(daily, ["user_id", "listing_id"]).filter(near)
            .groupBy("transaction_id").agg(F.min("first").alias("first"), F.max("last").alias("last")))


def channel_credit(sales: DataFrame, touches: DataFrame) -> DataFrame:
    """Per channel, the sales that began and ended with it, and what the latter brought; sales without touches apart.

    Every sale gives one row to its first channel and one to its last, so no channel is joined with another.
    """
    touched = F.col("first").isNotNull()
    credit = F.explode(F.array(
        F.struct(F.col("first.channel").alias("channel"), F.lit(1).alias("first_touch"), F.lit(0).alias("last_touch")),
        F.struct(F.col("last.channel").alias("channel"), F.lit(0).alias("first_touch"), F.lit(1).alias("last_touch"))))
    each = (sales.select("transaction_id", "sale_price").join(touches, "transaction_id", "left")
            .select(touched.alias("touched"), "sale_price", credit.alias("credit")).select("touched", "sale_price", "credit.*"))
    revenue = F.sum(F.when(F.col("last_touch") == 1, F.col("sale_price")))
    return each.groupBy("touched", "channel").agg(
        F.sum("first_touch").alias("first_touch_sales"), F.sum("last_touch").alias("last_touch_sales"),
        F.coalesce(revenue, F.lit(0)).cast("decimal(22,2)").alias("last_touch_revenue"))


def sales_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales and revenue per channel of the buyer's first and last engagement in the 30 days before buying."""
    sales = transactions_dedup(read_table(spark, tables_dir, "transactions").select(
        "transaction_id", "listing_id", "buyer_id", "transaction_date", "sale_price"))
    engagements = engagements_dedup(read_table(spark, tables_dir, "listing_engagements"), ["user_id", "listing_id", "channel", "event_ts"])
    return channel_credit(sales, first_and_last_touches(sales, engagements))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

SALES_ATTRIBUTION_SQL = """
WITH t AS (SELECT DISTINCT * FROM transactions),
e AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY ingested_at) AS rn FROM listing_engagements)
      WHERE rn = 1),
m AS (
  SELECT t.transaction_id, e.channel,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY e.event_ts, e.engagement_id) AS from_first,
         row_number() OVER (PARTITION BY t.transaction_id ORDER BY e.event_ts DESC, e.engagement_id DESC) AS from_last
  FROM t JOIN e ON e.user_id = t.buyer_id AND e.listing_id = t.listing_id
   AND e.event_ts >= CAST(t.transaction_date - 30 AS TIMESTAMPTZ) AND e.event_ts < CAST(t.transaction_date + 1 AS TIMESTAMPTZ)
), credit AS (
  SELECT true AS touched, channel, from_first = 1 AS is_first, from_last = 1 AS is_last, sale_price
  FROM m JOIN t USING (transaction_id) WHERE from_first = 1 OR from_last = 1
  UNION ALL
  SELECT false, NULL, true, true, sale_price FROM t WHERE transaction_id NOT IN (SELECT transaction_id FROM m)
)
SELECT touched, channel, count_if(is_first) AS first_touch_sales, count_if(is_last) AS last_touch_sales,
       coalesce(sum(sale_price) FILTER (is_last), 0) AS last_touch_revenue
FROM credit GROUP BY ALL
"""

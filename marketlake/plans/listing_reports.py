"""Per-listing and per-seller performance reports combining listings, engagement and sales.

Engagements and transactions are first reduced to one row per listing (partial aggregation
absorbs the heavily visited listing), and only then joined to the listing table, so every
join is one-to-one on listing_id.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF
from marketlake.functions import rules
from marketlake.functions.timeutil import MICROS_PER_DAY
from marketlake.operators.dedup import engagements_dedup, transactions_dedup
from marketlake.plans.silver import SILVER_LISTINGS_SQL, listings_current
from marketlake.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    silver = listings_current(read_table(spark, tables_dir, "listing_dumps"))
    eng = engagements_dedup(read_table(spark, tables_dir, "listing_engagements"),
                            ["user_id", "listing_id", "action_type", "event_ts"])
    tx = transactions_dedup(read_table(spark, tables_dir, "transactions"))
    return silver, eng, tx


def sales_per_listing(tx: DataFrame) -> DataFrame:
    """Per listing: distinct sales, revenue and first sale date."""
    return tx.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("__sales"),
        F.sum("sale_price").alias("__revenue"),
        F.min("transaction_date").alias("__first_sale"))


def funnel(silver: DataFrame, eng: DataFrame, tx: DataFrame) -> DataFrame:
    """Views, distinct viewers, clicks, contacts, sale flag and contact rate per listing."""
    a = F.col("action_type")
    per = eng.groupBy("listing_id").agg(
        F.count_if(a == "view").cast("long").alias("views"),
        F.count_distinct(F.when(a == "view", F.col("user_id"))).alias("viewers"),
        F.count_if(a == "click").cast("long").alias("clicks"),
        F.count_if(a == "contact").cast("long").alias("contacts"))
    sold = tx.select("listing_id").distinct().withColumn("sold", F.lit(True))
    out = silver.select("listing_id").join(per, "listing_id", "left").join(sold, "listing_id", "left")
    zero = F.lit(0).cast("long")
    out = out.select("listing_id",
                     F.coalesce("views", zero).alias("views"),
                     F.coalesce("viewers", zero).alias("viewers"),
                     F.coalesce("clicks", zero).alias("clicks"),
                     F.coalesce("contacts", zero).alias("contacts"),
                     F.coalesce("sold", F.lit(False)).alias("sold"))
    return out.withColumn("contact_rate", rules.ratio(F.col("contacts"), F.col("views")))


def listing_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return funnel(*_inputs(spark, tables_dir))


def scorecard(silver: DataFrame, tx: DataFrame) -> DataFrame:
    """Per seller: listings, active listings, sales, revenue and mean days to first sale."""
    joined = silver.join(sales_per_listing(tx), "listing_id", "left")
    days = F.datediff("__first_sale", "listing_date")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("listing_status") == "active").cast("long").alias("active"),
        F.coalesce(F.sum("__sales"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.sum("__revenue"), F.lit(0)).cast("decimal(22,2)").alias("revenue"),
        F.avg(days).cast("double").alias("avg_days_to_sell"))


def seller_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, _, tx = _inputs(spark, tables_dir)
    return scorecard(silver, tx)


def lift(silver: DataFrame, eng: DataFrame, tx: DataFrame) -> DataFrame:
    """Featured against non-featured listings: engagements per listing and share sold."""
    per = eng.groupBy("listing_id").agg(F.count(F.lit(1)).alias("__eng"))
    sold = tx.select("listing_id").distinct().withColumn("__sold", F.lit(1))
    joined = silver.select("listing_id", "is_featured").join(per, "listing_id", "left").join(
        sold, "listing_id", "left")
    grouped = joined.groupBy("is_featured").agg(
        F.count(F.lit(1)).alias("listings"),
        F.coalesce(F.sum("__eng"), F.lit(0)).alias("__eng"),
        F.count("__sold").alias("__sold"))
    return grouped.select("is_featured", "listings",
                          rules.ratio(F.col("__eng"), F.col("listings")).alias("avg_engagements"),
                          rules.share_pct(F.col("__sold"), F.col("listings")).alias("sold_pct"))


def featured_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lift(*_inputs(spark, tables_dir))


def stale(silver: DataFrame, eng: DataFrame, as_of: date = AS_OF, min_age_days: int = 90,
          quiet_days: int = 30) -> DataFrame:
    """Active listings at least ``min_age_days`` old with no engagement in the last ``quiet_days``."""
    cutoff = F.timestamp_micros(F.unix_date(F.lit(as_of)).cast("long") * F.lit(MICROS_PER_DAY))
    since = F.timestamp_micros(F.unix_micros(cutoff) - F.lit(quiet_days * MICROS_PER_DAY))
    ts = F.col("event_ts")
    per = eng.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("engagements_total"),
        F.max(F.when(ts < cutoff, ts)).alias("last_engagement_ts"),
        F.count_if((ts >= since) & (ts < cutoff)).alias("__recent"))
    candidates = silver.filter((F.col("listing_status") == "active") & (F.col("listing_age_days") >= min_age_days))
    joined = candidates.select("listing_id", "listing_age_days").join(per, "listing_id", "left")
    return (joined.filter(F.coalesce(F.col("__recent"), F.lit(0)) == 0)
            .select("listing_id", "listing_age_days", "last_engagement_ts",
                    F.coalesce("engagements_total", F.lit(0)).cast("long").alias("engagements_total")))


def stale_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver, eng, _ = _inputs(spark, tables_dir)
    return stale(silver, eng)



# --- reference SQL (DuckDB) -----------------------------------------------------------------

_SILVER = f"({SILVER_LISTINGS_SQL})"
_ENG = """(
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY ingested_at) AS rn FROM listing_engagements)
  WHERE rn = 1)"""
_TX = "(SELECT DISTINCT ON (transaction_id) * FROM transactions)"

LISTING_FUNNEL_SQL = f"""
SELECT l.listing_id,
       count(CASE WHEN e.action_type = 'view' THEN 1 END) AS views,
       count(DISTINCT CASE WHEN e.action_type = 'view' THEN e.user_id END) AS viewers,
       count(CASE WHEN e.action_type = 'click' THEN 1 END) AS clicks,
       count(CASE WHEN e.action_type = 'contact' THEN 1 END) AS contacts,
       EXISTS (SELECT 1 FROM transactions t WHERE t.listing_id = l.listing_id) AS sold,
       CAST(count(CASE WHEN e.action_type = 'contact' THEN 1 END) AS DOUBLE)
         / NULLIF(count(CASE WHEN e.action_type = 'view' THEN 1 END), 0) AS contact_rate
FROM {_SILVER} l LEFT JOIN {_ENG} e USING (listing_id)
GROUP BY l.listing_id
"""

SELLER_SCORECARD_SQL = f"""
WITH per AS (SELECT listing_id, count(*) AS sales, sum(sale_price) AS revenue, min(transaction_date) AS first_sale
             FROM {_TX} GROUP BY 1)
SELECT l.seller_id, count(*) AS listings, count_if(l.listing_status = 'active') AS active,
       CAST(coalesce(sum(p.sales), 0) AS BIGINT) AS sales,
       CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(22,2)) AS revenue,
       avg(p.first_sale - l.listing_date) AS avg_days_to_sell
FROM {_SILVER} l LEFT JOIN per p USING (listing_id) GROUP BY 1
"""

FEATURED_LIFT_SQL = f"""
WITH per AS (
  SELECT l.listing_id, l.is_featured, (SELECT count(*) FROM {_ENG} e WHERE e.listing_id = l.listing_id) AS eng,
         EXISTS (SELECT 1 FROM transactions t WHERE t.listing_id = l.listing_id) AS sold
  FROM {_SILVER} l)
SELECT is_featured, count(*) AS listings, CAST(sum(eng) AS DOUBLE) / count(*) AS avg_engagements,
       100.0 * count_if(sold) / count(*) AS sold_pct
FROM per GROUP BY 1
"""

STALE_INVENTORY_SQL = f"""
WITH per AS (
  SELECT listing_id, count(*) AS total,
         max(CASE WHEN event_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00' THEN event_ts END) AS last_ts,
         count_if(event_ts >= TIMESTAMPTZ '2024-06-01 00:00:00+00'
                  AND event_ts < TIMESTAMPTZ '2024-07-01 00:00:00+00') AS recent
  FROM {_ENG} GROUP BY 1)
SELECT l.listing_id, l.listing_age_days, p.last_ts AS last_engagement_ts, coalesce(p.total, 0) AS engagements_total
FROM {_SILVER} l LEFT JOIN per p USING (listing_id)
WHERE l.listing_status = 'active' AND l.listing_age_days >= 90 AND coalesce(p.recent, 0) = 0
"""

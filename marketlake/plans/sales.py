"""Sales, promotion and service reports.

Transactions, feature uses and appointments arrive with exact copies; each report first
keeps one row per id (reduced map-side), then aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.functions.timeutil import month_start
from marketlake.operators.dedup import one_per_id, transactions_dedup
from marketlake.operators.ranking import top_k
from marketlake.plans.silver import SILVER_LISTINGS_SQL, listings_current
from marketlake.sources.tables import read_table

MONEY = "decimal(22,2)"


def _tx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return transactions_dedup(read_table(spark, tables_dir, "transactions"))


def _revenue(col: str = "sale_price"):
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def sold_per_month(tx: DataFrame) -> DataFrame:
    """Vehicles sold per calendar month, plus a total row with month NULL."""
    rolled = tx.rollup(month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("vehicles_sold"))
    return rolled.select("month", "vehicles_sold")


def vehicles_sold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sold_per_month(_tx(spark, tables_dir))


def avg_sale_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean sale price over priced sales, as a double."""
    tx = _tx(spark, tables_dir)
    return tx.agg(F.count("sale_price").alias("priced_sales"),
                  F.try_divide(F.sum("sale_price").cast("double"),
                               F.count("sale_price").cast("double")).alias("avg_sale_price"))


def delivery_request_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of sales whose buyer requested delivery (NULL counts as not requested)."""
    tx = _tx(spark, tables_dir)
    out = tx.agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("delivery_requested")).cast("long").alias("delivered"))
    return out.withColumn("delivery_pct", rules.share_pct(F.col("delivered"), F.col("sales")))


def payment_mix(tx: DataFrame) -> DataFrame:
    per = tx.groupBy("payment_method").agg(F.count(F.lit(1)).alias("sales"), _revenue().alias("revenue"))
    total = per.agg(F.sum("sales")).scalar()
    return per.select("payment_method", "sales", rules.share_pct(F.col("sales"), total).alias("pct"), "revenue")


def payment_methods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payment_mix(_tx(spark, tables_dir))


def dealer_ranking(tx: DataFrame, dealers: DataFrame, k: int = 10) -> DataFrame:
    """The k dealers with most vehicles sold, then highest revenue, then smallest seller id."""
    per_seller = tx.groupBy("seller_id").agg(F.count(F.lit(1)).alias("vehicles_sold"),
                                             _revenue().alias("revenue"))
    matched = per_seller.join(dealers.select("seller_id", "dealer_name"), "seller_id", "inner")
    ranked = top_k(matched, k, [F.col("vehicles_sold").desc(), F.col("revenue").desc(),
                                F.col("seller_id").asc()])
    return ranked.select("rnk", "seller_id", "dealer_name", "vehicles_sold", "revenue")


def top_dealers(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return dealer_ranking(_tx(spark, tables_dir), read_table(spark, tables_dir, "dealers"), k)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Buyers with at least two purchases, with spend and first and last purchase dates."""
    tx = _tx(spark, tables_dir).filter(F.col("buyer_id").isNotNull())
    per = tx.groupBy("buyer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        _revenue().alias("total_spent"),
        F.min("transaction_date").alias("first_purchase"),
        F.max("transaction_date").alias("last_purchase"))
    return per.filter(F.col("purchases") >= 2)


def revenue_by_make_month(tx: DataFrame, silver: DataFrame) -> DataFrame:
    """Sales and revenue per make and month, per make, and in total."""
    makes = silver.select("listing_id", "make")
    joined = tx.join(makes, "listing_id", "left")
    rolled = joined.rollup("make", month_start("transaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("vehicles_sold"), _revenue().alias("revenue"),
        F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, F.lit("month")).when(F.col("__gid") == 1, F.lit("make"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "make", "month", "vehicles_sold", "revenue")


def revenue_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = listings_current(read_table(spark, tables_dir, "listing_dumps"))
    return revenue_by_make_month(_tx(spark, tables_dir), silver)


def _features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return one_per_id(read_table(spark, tables_dir, "feature_usage"), "usage_id")


def promotion_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid uses and revenue per feature type."""
    paid = _features(spark, tables_dir).filter(F.col("payment_id").isNotNull())
    return paid.groupBy("feature_type").agg(F.count(F.lit(1)).alias("paid_uses"),
                                            _revenue("amount").alias("revenue"))


def promotion_usage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Uses, distinct listings and paid uses per feature type and month."""
    uses = _features(spark, tables_dir)
    return uses.groupBy("feature_type", month_start("used_on").alias("month")).agg(
        F.count(F.lit(1)).alias("uses"),
        F.count_distinct("listing_id").alias("listings"),
        F.count_if(F.col("payment_id").isNotNull()).cast("long").alias("paid_uses"))


def service_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings and distinct users per month of booking."""
    appts = read_table(spark, tables_dir, "service_appointments")
    return appts.groupBy(month_start("booked_on").alias("month")).agg(
        F.count(F.lit(1)).alias("bookings"), F.count_distinct("user_id").alias("users"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_TX = "(SELECT DISTINCT ON (transaction_id) * FROM transactions)"
_FEATURES = "(SELECT DISTINCT ON (usage_id) * FROM feature_usage)"

VEHICLES_SOLD_SQL = f"""
SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(*) AS vehicles_sold
FROM {_TX} GROUP BY ROLLUP (1)
"""

AVG_SALE_PRICE_SQL = f"""
SELECT count(sale_price) AS priced_sales, CAST(avg(sale_price) AS DOUBLE) AS avg_sale_price FROM {_TX}
"""

DELIVERY_REQUEST_RATE_SQL = f"""
SELECT count(*) AS sales, count_if(delivery_requested) AS delivered,
       100.0 * count_if(delivery_requested) / NULLIF(count(*), 0) AS delivery_pct
FROM {_TX}
"""

PAYMENT_METHODS_SQL = f"""
SELECT payment_method, count(*) AS sales, 100.0 * count(*) / sum(count(*)) OVER () AS pct,
       CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22,2)) AS revenue
FROM {_TX} GROUP BY 1
"""

TOP_DEALERS_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY vehicles_sold DESC, revenue DESC, seller_id) AS INTEGER) AS rnk,
         seller_id, dealer_name, vehicles_sold, revenue
  FROM (SELECT t.seller_id, d.dealer_name, count(*) AS vehicles_sold,
               CAST(coalesce(sum(t.sale_price), 0) AS DECIMAL(22,2)) AS revenue
        FROM {_TX} t JOIN dealers d ON t.seller_id = d.seller_id GROUP BY 1, 2))
WHERE rnk <= 10
"""

REPEAT_BUYERS_SQL = f"""
SELECT buyer_id, count(*) AS purchases, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22,2)) AS total_spent,
       min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
FROM {_TX} WHERE buyer_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
"""

REVENUE_ROLLUP_SQL = f"""
SELECT CASE grouping(make, month) WHEN 0 THEN 'month' WHEN 1 THEN 'make' ELSE 'all' END AS level,
       make, month, count(*) AS vehicles_sold, CAST(coalesce(sum(sale_price), 0) AS DECIMAL(22,2)) AS revenue
FROM (SELECT l.make, CAST(date_trunc('month', t.transaction_date) AS DATE) AS month, t.sale_price
      FROM {_TX} t LEFT JOIN ({SILVER_LISTINGS_SQL}) l USING (listing_id))
GROUP BY ROLLUP (make, month)
"""

PROMOTION_REVENUE_SQL = f"""
SELECT feature_type, count(*) AS paid_uses, CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS revenue
FROM {_FEATURES} WHERE payment_id IS NOT NULL GROUP BY 1
"""

PROMOTION_USAGE_SQL = f"""
SELECT feature_type, CAST(date_trunc('month', used_on) AS DATE) AS month, count(DISTINCT usage_id) AS uses,
       count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN payment_id IS NOT NULL THEN usage_id END) AS paid_uses
FROM {_FEATURES} GROUP BY 1, 2
"""

SERVICE_BOOKINGS_SQL = """
SELECT CAST(date_trunc('month', booked_on) AS DATE) AS month, count(*) AS bookings,
       count(DISTINCT user_id) AS users
FROM service_appointments GROUP BY 1
"""

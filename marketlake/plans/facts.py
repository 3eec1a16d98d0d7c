"""Facts of the gold layer: sales, tied to the dimensions as they were at the time, and each listing's months on offer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF
from marketlake.functions import rules
from marketlake.functions.timeutil import midnight_utc, month_start, utc_date, utc_month
from marketlake.operators.asof import as_of_join
from marketlake.operators.dedup import engagements_dedup, one_per_id, transactions_dedup
from marketlake.plans.silver import SILVER_LISTINGS_SQL, SILVER_USERS_SQL, listings_current, users_history
from marketlake.sources.sinks import write_counted, write_partitioned
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Midnight UTC at the start of year 1, in microseconds: before any observation.
BEGINNING = -62_135_596_800_000_000


def party_keys(sales: DataFrame, history: DataFrame) -> DataFrame:
    """Per sale, the surrogate keys of buyer and seller as they were known before its ``cutoff``.

    A user who is first seen later counts as known by the first version. Both roles are looked up together.
    """
    role = F.explode(F.array(F.struct(F.lit("buyer").alias("role"), F.col("buyer_id").alias("user_id")),
                             F.struct(F.lit("seller").alias("role"), rules.seller_user_id("seller_id").alias("user_id"))))
    parties = sales.select("transaction_id", "cutoff", role.alias("party")).select("transaction_id", "cutoff", "party.*")
    known_from = F.when(F.col("row_num") == 1, F.timestamp_micros(F.lit(BEGINNING))).otherwise(F.col("valid_from"))
    versions = history.select("user_id", known_from.alias("known_from"), "surrogate_key")
    found = as_of_join(parties.filter("user_id IS NOT NULL"), versions, ["user_id"], "cutoff", "known_from", ["surrogate_key"])
    return found.groupBy("transaction_id").agg(
        *[F.max(F.when(F.col("role") == r, F.col("surrogate_key"))).alias(f"{r}_key") for r in ("buyer", "seller")])


def sales_facts(transactions: DataFrame, listings: DataFrame, history: DataFrame, prices: DataFrame) -> DataFrame:
    """One row per sale with its listing, the parties' versions and the asking price when the day of the sale ended.

    No sale is lost or repeated: whatever is missing on the other sides is NULL.
    """
    sales = transactions_dedup(transactions).withColumn("cutoff", midnight_utc(F.date_add("transaction_date", 1)))
    asking = prices.filter("price IS NOT NULL").select("listing_id", "changed_at", F.col("price").alias("asking_price"))
    priced = as_of_join(sales, asking, ["listing_id"], "cutoff", "changed_at", ["asking_price"])
    offered = listings.select("listing_id", F.col("listing_id").alias("listing_key"), "listing_date")
    asked, paid = F.col("asking_price").cast("double"), F.col("sale_price").cast("double")
    return (priced.join(offered, "listing_id", "left").join(party_keys(sales, history), "transaction_id", "left")
            .select("transaction_id", "listing_id", "listing_key", "buyer_key", "seller_key", "transaction_date", "sale_price",
                    F.col("asking_price").cast("decimal(12,2)").alias("asking_price"),
                    F.try_divide(F.lit(100.0) * (asked - paid), asked).alias("discount_pct"),
                    F.datediff("transaction_date", "listing_date").alias("days_to_sell"), "payment_method", "delivery_requested"))


def fact_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the sales fact table from the raw tables."""
    facts = sales_facts(read_table(spark, tables_dir, "transactions"), listings_current(read_table(spark, tables_dir, "listing_dumps")),
                        users_history(read_table(spark, tables_dir, "user_dumps")), read_table(spark, tables_dir, "pricing_history"))
    folder = new_folder(spark, "gold/fact_sales")
    write_counted(facts, folder, "errorifexists")
    return spark.read.parquet(folder)


def months_on_offer(listings: DataFrame, transactions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """(listing_id, month, days_on_offer, sold): every month in which a listing was on offer, from its date to its first sale.

    Unsold listings are on offer until the day before ``as_of`` if active, else until the extract that last shows them.
    """
    first_sale = transactions.groupBy("listing_id").agg(F.min("transaction_date").alias("first_sale"))
    unsold_end = F.when(F.col("listing_status") == "active", F.date_sub(F.lit(as_of), 1)).otherwise(utc_date("extracted_at"))
    last_day = F.greatest("listing_date", F.coalesce("first_sale", unsold_end))
    month = F.explode(F.sequence(month_start("listing_date"), month_start("last_day"), F.expr("INTERVAL 1 MONTH")))
    days = F.datediff(F.least("last_day", F.last_day("month")), F.greatest("listing_date", "month")) + 1
    return (listings.join(first_sale, "listing_id", "left").withColumn("last_day", last_day).withColumn("month", month)
            .select("listing_id", "month", days.alias("days_on_offer"),
                    (F.col("first_sale").isNotNull() & (month_start("last_day") == F.col("month"))).alias("sold")))


def listing_month_facts(offered: DataFrame, prices: DataFrame, engagements: DataFrame, usage: DataFrame) -> DataFrame:
    """Each month on offer with the price when it ended, and what happened in it; what is missing counts as 0.

    Engagements and promotions are reduced to one row for each listing and month before they meet the listings.
    """
    priced = as_of_join(offered.withColumn("month_end", midnight_utc(F.add_months("month", 1))), prices.filter("price IS NOT NULL"),
                        ["listing_id"], "month_end", "changed_at", ["price"])
    visits = engagements.groupBy("listing_id", utc_month("event_ts").alias("month")).agg(
        F.count(F.lit(1)).alias("engagements"), F.count_if(F.col("action_type") == "contact").alias("contacts"))
    paid = (usage.filter("payment_id IS NOT NULL").groupBy("listing_id", month_start("used_on").alias("month"))
            .agg(F.count(F.lit(1)).alias("paid_promotions")))
    counts = [F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("engagements", "contacts", "paid_promotions")]
    return (priced.join(visits, ["listing_id", "month"], "left").join(paid, ["listing_id", "month"], "left")
            .select("listing_id", "month", "days_on_offer", F.col("price").cast("decimal(12,2)").alias("price"), *counts, "sold"))


def fact_listing_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the inventory fact table, partitioned by month."""
    offered = months_on_offer(listings_current(read_table(spark, tables_dir, "listing_dumps")), read_table(spark, tables_dir, "transactions"))
    engagements = engagements_dedup(read_table(spark, tables_dir, "listing_engagements"), ["listing_id", "action_type", "event_ts"])
    usage = one_per_id(read_table(spark, tables_dir, "feature_usage").select("usage_id", "listing_id", "used_on", "payment_id"), "usage_id")
    facts = listing_month_facts(offered, read_table(spark, tables_dir, "pricing_history"), engagements, usage)
    folder = new_folder(spark, "gold/fact_listing_month")
    write_partitioned(facts, folder, ["month"])
    return spark.read.parquet(folder).withColumn("month", F.col("month").cast("date")).select(*facts.columns)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

FACT_SALES_SQL = f"""
WITH t AS (
  SELECT *, CAST(transaction_date + 1 AS TIMESTAMPTZ) AS cutoff,
         CASE WHEN regexp_full_match(seller_id, 'S[0-9]+') THEN TRY_CAST(substr(seller_id, 2) AS BIGINT) END AS seller_user
  FROM (SELECT DISTINCT * FROM transactions)
), u AS (SELECT user_id, surrogate_key, valid_from FROM ({SILVER_USERS_SQL})),
party AS (
  SELECT t.transaction_id, u.user_id,
         coalesce(arg_max(u.surrogate_key, u.valid_from) FILTER (u.valid_from < t.cutoff),
                  arg_min(u.surrogate_key, u.valid_from)) AS key
  FROM t JOIN u ON u.user_id IN (t.buyer_id, t.seller_user) GROUP BY ALL
), asked AS (
  SELECT t.transaction_id, arg_max(p.price, p.changed_at) AS asking_price
  FROM t JOIN pricing_history p ON p.listing_id = t.listing_id AND p.changed_at < t.cutoff AND p.price IS NOT NULL GROUP BY 1
)
SELECT t.transaction_id, t.listing_id, l.listing_id AS listing_key, b.key AS buyer_key, s.key AS seller_key, t.transaction_date,
       t.sale_price, a.asking_price,
       CASE WHEN a.asking_price <> 0 THEN 100 * (CAST(a.asking_price AS DOUBLE) - t.sale_price) / a.asking_price END AS discount_pct,
       CAST(t.transaction_date - l.listing_date AS INTEGER) AS days_to_sell, t.payment_method, t.delivery_requested
FROM t LEFT JOIN ({SILVER_LISTINGS_SQL}) l ON l.listing_id = t.listing_id
LEFT JOIN asked a ON a.transaction_id = t.transaction_id
LEFT JOIN party b ON b.transaction_id = t.transaction_id AND b.user_id = t.buyer_id
LEFT JOIN party s ON s.transaction_id = t.transaction_id AND s.user_id = t.seller_user
"""

FACT_LISTING_MONTH_SQL = f"""
WITH l AS (
  SELECT l.*, s.first_sale, greatest(listing_date, coalesce(first_sale, CASE WHEN listing_status = 'active' THEN DATE '2024-06-30'
                                     ELSE CAST(timezone('UTC', extracted_at) AS DATE) END)) AS last_day
  FROM ({SILVER_LISTINGS_SQL}) l
  LEFT JOIN (SELECT listing_id, min(transaction_date) AS first_sale FROM transactions GROUP BY 1) s USING (listing_id)
), m AS (
  SELECT *, CAST(unnest(generate_series(date_trunc('month', listing_date), date_trunc('month', last_day), INTERVAL 1 MONTH)) AS DATE) AS month FROM l
), e AS (
  SELECT listing_id, CAST(date_trunc('month', timezone('UTC', event_ts)) AS DATE) AS month, count(*) AS engagements, count_if(action_type = 'contact') AS contacts
  FROM (SELECT *, row_number() OVER (PARTITION BY engagement_id ORDER BY ingested_at) AS rn FROM listing_engagements) WHERE rn = 1 GROUP BY 1, 2
), p AS (
  SELECT listing_id, CAST(date_trunc('month', used_on) AS DATE) AS month, count(DISTINCT usage_id) AS paid FROM feature_usage
  WHERE payment_id IS NOT NULL GROUP BY 1, 2
), h AS (
  SELECT m.listing_id, m.month, arg_max(h.price, h.changed_at) AS price
  FROM m JOIN pricing_history h ON h.listing_id = m.listing_id AND h.price IS NOT NULL
   AND h.changed_at < CAST(CAST(m.month + INTERVAL 1 MONTH AS DATE) AS TIMESTAMPTZ)
  GROUP BY 1, 2
)
SELECT m.listing_id, m.month, CAST(least(last_day, last_day(m.month)) - greatest(listing_date, m.month) + 1 AS INTEGER) AS days_on_offer, h.price,
       coalesce(engagements, 0) AS engagements, coalesce(contacts, 0) AS contacts, coalesce(paid, 0) AS paid_promotions,
       first_sale IS NOT NULL AND date_trunc('month', last_day) = m.month AS sold
FROM m LEFT JOIN e ON e.listing_id = m.listing_id AND e.month = m.month LEFT JOIN p ON p.listing_id = m.listing_id AND p.month = m.month
LEFT JOIN h ON h.listing_id = m.listing_id AND h.month = m.month
"""

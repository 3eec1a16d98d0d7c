"""Inventory reports over the current listing table (one latest accepted row per listing).

Each report is an aggregation with map-side partial aggregation; shares are computed over
the already aggregated rows, which are few.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF
from marketlake.functions import rules
from marketlake.functions.timeutil import month_start
from marketlake.operators.ranking import top_k
from marketlake.plans.silver import SILVER_LISTINGS_SQL, listings_current
from marketlake.sources.tables import read_table


def silver_listings_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listings_current(read_table(spark, tables_dir, "listing_dumps"))


def _with_share(counts: DataFrame, count_col: str = "listings") -> DataFrame:
    """Add each group's percent of the total; the total is a scalar subquery over the groups."""
    total = counts.agg(F.sum(count_col)).scalar()
    return counts.withColumn("pct", rules.share_pct(F.col(count_col), total))


def count_active(silver: DataFrame) -> DataFrame:
    return silver.agg(F.count_if(F.col("listing_status") == "active").cast("long").alias("active_listings"))


def active_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of listings whose latest status is active."""
    return count_active(silver_listings_of(spark, tables_dir))


def new_used_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and share of new and used listings."""
    silver = silver_listings_of(spark, tables_dir)
    kind = F.when(F.col("is_used"), F.lit("used")).when(~F.col("is_used"), F.lit("new"))
    counts = silver.groupBy(kind.alias("condition_type")).agg(F.count(F.lit(1)).alias("listings"))
    return _with_share(counts)


def make_model_ranking(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k makes and the k make-model pairs with most listings."""
    makes = silver.groupBy("make").agg(F.count(F.lit(1)).alias("listings"))
    models = silver.groupBy("make", "model").agg(F.count(F.lit(1)).alias("listings"))
    top_makes = top_k(makes, k, [F.col("listings").desc(), F.col("make").asc()])
    top_models = top_k(models, k, [F.col("listings").desc(), F.col("make").asc(), F.col("model").asc()])
    cols = ["level", "rnk", "make", "model", "listings"]
    return (top_makes.select(F.lit("make").alias("level"), "rnk", "make",
                             F.lit(None).cast("string").alias("model"), "listings").select(*cols)
            .unionByName(top_models.select(F.lit("model").alias("level"), *cols[1:])))


def listings_by_make_model(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return make_model_ranking(silver_listings_of(spark, tables_dir), k)


def days_on_market(silver: DataFrame, transactions: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Mean days to first sale (sold) or to ``as_of`` (active); expired listings left out."""
    first_sale = transactions.groupBy("listing_id").agg(F.min("transaction_date").alias("first_sale"))
    status = F.col("listing_status")
    days = (F.when(status == "sold", F.datediff("first_sale", "listing_date"))
            .when(status == "active", F.datediff(F.lit(as_of), F.col("listing_date"))))
    scoped = (silver.filter(status.isin("sold", "active"))
              .join(first_sale, "listing_id", "left")
              .withColumn("__days", days)
              .filter(F.col("__days").isNotNull()))
    return scoped.groupBy("listing_status").agg(
        F.count(F.lit(1)).alias("listings"), F.avg("__days").cast("double").alias("avg_days"))


def avg_days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return days_on_market(silver_listings_of(spark, tables_dir), read_table(spark, tables_dir, "transactions"))


def turnover(silver: DataFrame, transactions: DataFrame) -> DataFrame:
    """New listings, sales and their ratio per calendar month."""
    new = silver.select(month_start("listing_date").alias("month"),
                        F.lit(1).alias("__new"), F.lit(None).cast("long").alias("__tx"))
    sold = transactions.select(month_start("transaction_date").alias("month"),
                               F.lit(0).alias("__new"), F.col("transaction_id").alias("__tx"))
    per_month = new.unionByName(sold).groupBy("month").agg(
        F.sum("__new").cast("long").alias("new_listings"),
        F.count_distinct("__tx").alias("sales"))
    return per_month.withColumn("turnover", rules.ratio(F.col("sales"), F.col("new_listings")))


def inventory_turnover(spark: SparkSession, tables_dir: str) -> DataFrame:
    return turnover(silver_listings_of(spark, tables_dir), read_table(spark, tables_dir, "transactions"))


def seller_type_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings per seller type as stored, NULL its own group, with shares."""
    counts = silver_listings_of(spark, tables_dir).groupBy("seller_type").agg(F.count(F.lit(1)).alias("listings"))
    return _with_share(counts)


def geo_rollup(silver: DataFrame) -> DataFrame:
    """Listings per (state, city), per state, and in total; levels tell subtotals from NULLs."""
    rolled = silver.rollup("state", "city").agg(F.count(F.lit(1)).alias("listings"),
                                                F.grouping_id().alias("__gid"))
    level = (F.when(F.col("__gid") == 0, F.lit("city")).when(F.col("__gid") == 1, F.lit("state"))
             .otherwise(F.lit("all")))
    return rolled.select(level.alias("level"), "state", "city", "listings")


def listings_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geo_rollup(silver_listings_of(spark, tables_dir))


def vehicle_prices(silver: DataFrame, specs: DataFrame) -> DataFrame:
    """Count and mean asking price per make, model and year; spec values win where present."""
    s = specs.select("vehicle_id", F.col("make").alias("__make"), F.col("model").alias("__model"),
                     F.col("year").cast("int").alias("__year"))
    joined = silver.join(s, "vehicle_id", "left")
    return joined.groupBy(
        F.coalesce("__make", "make").alias("make"),
        F.coalesce("__model", "model").alias("model"),
        F.coalesce("__year", "year").cast("int").alias("year"),
    ).agg(F.count(F.lit(1)).alias("listings"), F.avg("price").cast("double").alias("avg_price"))


def avg_price_by_vehicle(spark: SparkSession, tables_dir: str) -> DataFrame:
    return vehicle_prices(silver_listings_of(spark, tables_dir), read_table(spark, tables_dir, "vehicle_specs"))


def extract_inventory(listing_dumps: DataFrame) -> DataFrame:
    """Per extract: distinct listings, and distinct listings shown active, sold and expired.

    Reduced first per (extract, listing) to three flags, then counted per extract, so no
    distinct-count expansion is needed.
    """
    st = rules.normalise_status("status")
    per_listing = listing_dumps.groupBy("extracted_at", "listing_id").agg(
        F.max((st == "active").cast("int")).alias("a"),
        F.max((st == "sold").cast("int")).alias("s"),
        F.max((st == "expired").cast("int")).alias("e"))
    return per_listing.groupBy("extracted_at").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("a") == 1).cast("long").alias("active"),
        F.count_if(F.col("s") == 1).cast("long").alias("sold"),
        F.count_if(F.col("e") == 1).cast("long").alias("expired"))


def daily_active_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_inventory(read_table(spark, tables_dir, "listing_dumps"))


def prices_vs_base(silver: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Asking price against the depreciation base price for the reporting year."""
    base = rules.base_price("year", "mileage", as_of.year)
    return silver.select("listing_id", "price", base.alias("base_price")).withColumn(
        "price_ratio", rules.ratio(F.col("price"), F.col("base_price")))


def price_vs_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prices_vs_base(silver_listings_of(spark, tables_dir))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_SILVER = f"({SILVER_LISTINGS_SQL})"

ACTIVE_LISTINGS_SQL = f"SELECT count_if(listing_status = 'active') AS active_listings FROM {_SILVER}"

NEW_USED_SPLIT_SQL = f"""
SELECT CASE WHEN is_used THEN 'used' ELSE 'new' END AS condition_type, count(*) AS listings,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_SILVER} GROUP BY 1
"""

LISTINGS_BY_MAKE_MODEL_SQL = f"""
WITH makes AS (SELECT make, count(*) AS listings FROM {_SILVER} GROUP BY make),
models AS (SELECT make, model, count(*) AS listings FROM {_SILVER} GROUP BY make, model)
SELECT * FROM (
  SELECT 'make' AS level, CAST(row_number() OVER (ORDER BY listings DESC, make) AS INTEGER) AS rnk,
         make, CAST(NULL AS VARCHAR) AS model, listings FROM makes) WHERE rnk <= 10
UNION ALL
SELECT * FROM (
  SELECT 'model' AS level, CAST(row_number() OVER (ORDER BY listings DESC, make, model) AS INTEGER) AS rnk,
         make, model, listings FROM models) WHERE rnk <= 10
"""

AVG_DAYS_ON_MARKET_SQL = f"""
WITH first_sale AS (SELECT listing_id, min(transaction_date) AS first_sale FROM transactions GROUP BY 1),
d AS (
  SELECT l.listing_status,
         CASE WHEN l.listing_status = 'sold' THEN f.first_sale - l.listing_date
              ELSE DATE '2024-07-01' - l.listing_date END AS days
  FROM {_SILVER} l LEFT JOIN first_sale f USING (listing_id)
  WHERE l.listing_status IN ('sold', 'active'))
SELECT listing_status, count(*) AS listings, avg(days) AS avg_days FROM d WHERE days IS NOT NULL GROUP BY 1
"""

INVENTORY_TURNOVER_SQL = f"""
WITH n AS (SELECT CAST(date_trunc('month', listing_date) AS DATE) AS month, count(*) AS new_listings
           FROM {_SILVER} GROUP BY 1),
s AS (SELECT CAST(date_trunc('month', transaction_date) AS DATE) AS month, count(DISTINCT transaction_id) AS sales
      FROM transactions GROUP BY 1)
SELECT month, coalesce(new_listings, 0) AS new_listings, coalesce(sales, 0) AS sales,
       CAST(coalesce(sales, 0) AS DOUBLE) / NULLIF(coalesce(new_listings, 0), 0) AS turnover
FROM n FULL OUTER JOIN s USING (month)
"""

SELLER_TYPE_DISTRIBUTION_SQL = f"""
SELECT seller_type, count(*) AS listings, 100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM {_SILVER} GROUP BY 1
"""

LISTINGS_BY_GEO_SQL = f"""
SELECT CASE grouping(state, city) WHEN 0 THEN 'city' WHEN 1 THEN 'state' ELSE 'all' END AS level,
       state, city, count(*) AS listings
FROM {_SILVER} GROUP BY ROLLUP (state, city)
"""

AVG_PRICE_BY_VEHICLE_SQL = f"""
SELECT coalesce(s.make, l.make) AS make, coalesce(s.model, l.model) AS model,
       CAST(coalesce(s.year, l.year) AS INTEGER) AS year, count(*) AS listings,
       CAST(avg(l.price) AS DOUBLE) AS avg_price
FROM {_SILVER} l LEFT JOIN vehicle_specs s USING (vehicle_id) GROUP BY 1, 2, 3
"""

DAILY_ACTIVE_INVENTORY_SQL = """
SELECT extracted_at, count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN lower(trim(status, ' ')) = 'active' THEN listing_id END) AS active,
       count(DISTINCT CASE WHEN lower(trim(status, ' ')) = 'sold' THEN listing_id END) AS sold,
       count(DISTINCT CASE WHEN lower(trim(status, ' ')) = 'expired' THEN listing_id END) AS expired
FROM listing_dumps GROUP BY 1
"""

PRICE_VS_BASE_SQL = f"""
SELECT listing_id, price, base_price, CAST(price AS DOUBLE) / CAST(base_price AS DOUBLE) AS price_ratio FROM (
  SELECT listing_id, price,
         CASE WHEN year IS NULL OR mileage IS NULL THEN NULL
              ELSE CAST(greatest(2000, 50000 - 1000 * (2024 - year) - 0.05 * mileage) AS DECIMAL(12,2)) END
           AS base_price
  FROM {_SILVER})
"""

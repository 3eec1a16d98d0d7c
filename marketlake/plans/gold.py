"""Gold layer: the user and listing dimensions, and the reports built directly on them.

Both dimensions are projections of silver: a filter and a select, with no shuffle of their
own beyond what silver needs.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.config import AS_OF, RUN_TS
from marketlake.functions import rules
from marketlake.functions.timeutil import midnight_utc, ts_literal, utc_date
from marketlake.plans.silver import CURRENT_USERS_SQL, SILVER_LISTINGS_SQL, current_users, latest_users, listings_current
from marketlake.sources.sinks import write_counted
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table


def user_dimension(current: DataFrame, as_of: date = AS_OF, run_ts: datetime = RUN_TS) -> DataFrame:
    """One row per current user with tenure and login-recency segments."""
    return user_segments(current, as_of).select(
        F.col("surrogate_key").alias("user_key"),
        "user_id",
        F.col("full_name").alias("user_name"),
        F.col("email").alias("user_email"),
        F.col("user_status").alias("status"),
        midnight_utc("registration_date").alias("created_date"),
        F.col("account_age_days").alias("tenure_days"),
        utc_date("last_login").alias("last_login_date"),
        F.col("location").alias("user_city"),
        F.col("state").alias("user_state"),
        F.col("country").alias("user_country"),
        "user_segment",
        "days_since_last_login",
        "recency_segment",
        ts_literal(run_ts).alias("etl_updated_at"),
    )


def user_segments(users: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Add each user's tenure segment, days since the last login and login-recency segment."""
    since = F.datediff(F.lit(as_of), utc_date("last_login")).cast("int")
    return users.withColumns({
        "user_segment": rules.tenure_segment("account_age_days"),
        "days_since_last_login": since,
        "recency_segment": rules.recency_segment(since),
    })


def listing_dimension(silver: DataFrame, run_ts: datetime = RUN_TS) -> DataFrame:
    """One row per silver listing with its age segment and geographic key."""
    return silver.select(
        F.col("listing_id").alias("listing_key"),
        F.col("listing_title").alias("listing_name"),
        F.col("price").alias("listing_price"),
        F.col("price_category").alias("price_tier"),
        F.col("listing_date").alias("created_date"),
        F.col("listing_status").alias("status"),
        "is_active",
        F.col("listing_age_days").alias("days_on_market"),
        F.col("category").alias("listing_category"),
        F.col("city").alias("listing_city"),
        F.col("state").alias("listing_state"),
        F.col("zip_code").alias("listing_postal_code"),
        F.col("user_id").alias("seller_id"),
        rules.listing_age_segment("listing_age_days").alias("listing_age_segment"),
        rules.geo_key("city", "state", "zip_code").alias("geo_key"),
        ts_literal(run_ts).alias("etl_updated_at"),
    )


def dim_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the user dimension from the raw user extracts."""
    dim = user_dimension(current_users(read_table(spark, tables_dir, "user_dumps")))
    folder = new_folder(spark, "gold/dim_user")
    write_counted(dim, folder, "errorifexists")
    return spark.read.parquet(folder)


def dim_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build and write the listing dimension from the raw listing extracts."""
    dim = listing_dimension(listings_current(read_table(spark, tables_dir, "listing_dumps")))
    folder = new_folder(spark, "gold/dim_listing")
    write_counted(dim, folder, "errorifexists")
    return spark.read.parquet(folder)


def segment_counts(dim: DataFrame) -> DataFrame:
    """Users per (tenure segment, recency segment) pair present."""
    return dim.groupBy("user_segment", "recency_segment").agg(F.count(F.lit(1)).alias("users"))


def user_segment_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many current users fall in each tenure and recency segment."""
    return segment_counts(user_segments(latest_users(read_table(spark, tables_dir, "user_dumps"))))


def attach_sellers(silver: DataFrame, current: DataFrame) -> DataFrame:
    """Each listing with its seller's current user row; unmatched listings are kept.

    The user side has one row per user, so no listing is repeated. Neither side is broadcast
    by hint: both grow with the marketplace, and the planner picks the strategy from sizes.
    """
    sellers = current.select(
        F.col("user_id").alias("__uid"),
        F.col("user_type").alias("seller_user_type"),
        F.col("location").alias("seller_location"),
        F.col("user_status").alias("seller_status"),
    )
    joined = silver.join(sellers, silver["user_id"] == sellers["__uid"], "left")
    return joined.select("listing_id", "seller_id", F.col("user_id").alias("seller_user_id"),
                         "seller_type", "seller_user_type", "seller_location", "seller_status")


def listings_with_seller(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = listings_current(read_table(spark, tables_dir, "listing_dumps"))
    return attach_sellers(silver, latest_users(read_table(spark, tables_dir, "user_dumps")))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

DIM_USER_SQL = f"""
SELECT surrogate_key AS user_key, user_id, full_name AS user_name, email AS user_email, user_status AS status,
       CAST(registration_date AS TIMESTAMP) AS created_date, account_age_days AS tenure_days,
       CAST(last_login AS DATE) AS last_login_date, location AS user_city, state AS user_state,
       country AS user_country,
       CASE WHEN account_age_days < 30 THEN 'new' WHEN account_age_days < 180 THEN 'growing'
            WHEN account_age_days < 365 THEN 'established' ELSE 'veteran' END AS user_segment,
       CAST(DATE '2024-07-01' - CAST(last_login AS DATE) AS INTEGER) AS days_since_last_login,
       CASE WHEN last_login IS NULL THEN 'never_logged_in'
            WHEN DATE '2024-07-01' - CAST(last_login AS DATE) <= 7 THEN 'active_recent'
            WHEN DATE '2024-07-01' - CAST(last_login AS DATE) <= 30 THEN 'active_month'
            WHEN DATE '2024-07-01' - CAST(last_login AS DATE) <= 90 THEN 'inactive_quarter'
            ELSE 'dormant' END AS recency_segment,
       TIMESTAMP '2024-07-01 00:00:00' AS etl_updated_at
FROM ({CURRENT_USERS_SQL})
"""

USER_SEGMENT_COUNTS_SQL = f"""
SELECT user_segment, recency_segment, count(*) AS users FROM ({DIM_USER_SQL}) GROUP BY ALL
"""

DIM_LISTING_SQL = f"""
SELECT listing_id AS listing_key, listing_title AS listing_name, price AS listing_price,
       price_category AS price_tier, listing_date AS created_date, listing_status AS status, is_active,
       listing_age_days AS days_on_market, category AS listing_category, city AS listing_city,
       state AS listing_state, zip_code AS listing_postal_code, user_id AS seller_id,
       CASE WHEN listing_age_days <= 7 THEN 'new' WHEN listing_age_days <= 30 THEN 'recent'
            WHEN listing_age_days <= 90 THEN 'standard' ELSE 'stale' END AS listing_age_segment,
       concat_ws('_', city, state, zip_code) AS geo_key,
       TIMESTAMP '2024-07-01 00:00:00' AS etl_updated_at
FROM ({SILVER_LISTINGS_SQL})
"""

LISTINGS_WITH_SELLER_SQL = f"""
SELECT l.listing_id, l.seller_id, l.user_id AS seller_user_id, l.seller_type,
       u.user_type AS seller_user_type, u.location AS seller_location, u.user_status AS seller_status
FROM ({SILVER_LISTINGS_SQL}) l LEFT JOIN ({CURRENT_USERS_SQL}) u ON l.user_id = u.user_id
"""

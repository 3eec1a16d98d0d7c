"""User reports: verification, geography, cohort retention, activity profiles, identity clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.functions.timeutil import utc_month
from marketlake.operators.components import connected_components
from marketlake.operators.dedup import engagements_dedup, transactions_dedup
from marketlake.plans.silver import CURRENT_USERS_SQL, latest_users
from marketlake.sources.tables import read_table


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_users(read_table(spark, tables_dir, "user_dumps"))


def verification(current: DataFrame) -> DataFrame:
    out = current.agg(F.count(F.lit(1)).alias("users"),
                      F.count_if(F.col("email_verified")).cast("long").alias("verified"))
    return out.withColumn("verified_pct", rules.share_pct(F.col("verified"), F.col("users")))


def verified_users_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of current users with a verified e-mail address (NULL counts as unverified)."""
    return verification(_current(spark, tables_dir))


def geography(current: DataFrame, searches: DataFrame) -> DataFrame:
    """Registered users, searching users and searches per location; NULL is its own location.

    Both sides are tagged and stacked, then grouped once: grouping treats NULLs as equal,
    which a join would not.
    """
    zero = F.lit(0).cast("long")
    registered = current.select("location", F.lit(1).cast("long").alias("__reg"),
                                F.lit(None).cast("long").alias("__user"), zero.alias("__search"))
    searched = searches.select("location", zero.alias("__reg"), F.col("user_id").alias("__user"),
                               F.lit(1).cast("long").alias("__search"))
    return registered.unionByName(searched).groupBy("location").agg(
        F.sum("__reg").cast("long").alias("registered_users"),
        F.count_distinct("__user").alias("searching_users"),
        F.sum("__search").cast("long").alias("searches"))


def user_geography(spark: SparkSession, tables_dir: str) -> DataFrame:
    return geography(_current(spark, tables_dir), read_table(spark, tables_dir, "search_activity"))


def retention(current: DataFrame, engagements: DataFrame, searches: DataFrame) -> DataFrame:
    """Active users per (registration-month cohort, activity month) against cohort size."""
    cohorts = current.select("user_id", F.trunc("registration_date", "month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    act = (engagements.select("user_id", "event_ts").unionByName(searches.select("user_id", "event_ts"))
           .filter(F.col("user_id").isNotNull())
           .select("user_id", utc_month("event_ts").alias("activity_month")).distinct())
    active = (act.join(cohorts, "user_id", "inner")
              .groupBy("cohort", "activity_month").agg(F.count(F.lit(1)).alias("active_users")))
    out = active.join(sizes, "cohort", "inner")
    return out.select("cohort", "activity_month", "active_users", "cohort_size",
                      rules.share_pct(F.col("active_users"), F.col("cohort_size")).alias("retention_pct"))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retention(_current(spark, tables_dir), read_table(spark, tables_dir, "listing_engagements"),
                     read_table(spark, tables_dir, "search_activity"))


def activity_profile(current: DataFrame, engagements: DataFrame, searches: DataFrame,
                     transactions: DataFrame) -> DataFrame:
    """Per current user: engagements, contacts, searches, purchases and last activity.

    Each source is reduced to one row per user first; the three summaries are stacked and
    grouped once, then attached to the current users.
    """
    zero = F.lit(0).cast("long")
    none_ts = F.lit(None).cast("timestamp")
    e = engagements.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("engagements"),
        F.count_if(F.col("action_type") == "contact").cast("long").alias("contacts"),
        zero.alias("searches"), zero.alias("purchases"), F.max("event_ts").alias("last_activity_ts"))
    s = searches.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        zero.alias("engagements"), zero.alias("contacts"), F.count(F.lit(1)).alias("searches"),
        zero.alias("purchases"), F.max("event_ts").alias("last_activity_ts"))
    p = transactions.filter(F.col("buyer_id").isNotNull()).groupBy(F.col("buyer_id").alias("user_id")).agg(
        zero.alias("engagements"), zero.alias("contacts"), zero.alias("searches"),
        F.count(F.lit(1)).alias("purchases"), none_ts.alias("last_activity_ts"))
    per = e.unionByName(s).unionByName(p).groupBy("user_id").agg(
        F.sum("engagements").alias("engagements"), F.sum("contacts").alias("contacts"),
        F.sum("searches").alias("searches"), F.sum("purchases").alias("purchases"),
        F.max("last_activity_ts").alias("last_activity_ts"))
    out = current.select("user_id").join(per, "user_id", "left")
    return out.select("user_id",
                      *[F.coalesce(c, zero).cast("long").alias(c)
                        for c in ("engagements", "contacts", "searches", "purchases")],
                      "last_activity_ts")


def user_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return activity_profile(
        _current(spark, tables_dir),
        engagements_dedup(read_table(spark, tables_dir, "listing_engagements"),
                          ["user_id", "action_type", "event_ts"]),
        read_table(spark, tables_dir, "search_activity"),
        transactions_dedup(read_table(spark, tables_dir, "transactions")))


def contact_links(user_dumps: DataFrame) -> DataFrame:
    """(user_id, contact) edges: cleaned e-mails and phone numbers, empty and NULL ignored."""
    email = rules.clean_email("email")
    phone = rules.clean_phone("phone_number")
    emails = user_dumps.select("user_id", F.concat(F.lit("e:"), email).alias("contact")).filter(
        email.isNotNull() & (email != ""))
    phones = user_dumps.select("user_id", F.concat(F.lit("p:"), phone).alias("contact")).filter(
        phone.isNotNull() & (phone != ""))
    return emails.unionByName(phones).distinct()


def identity_clusters(spark: SparkSession, user_dumps: DataFrame) -> DataFrame:
    """Every user with the smallest user_id of its cluster and the cluster size.

    Users are linked through shared contact values of the same kind, transitively.
    """
    nodes = user_dumps.select("user_id").distinct()
    labels = connected_components(spark, nodes, contact_links(user_dumps), "user_id", "contact")
    sizes = labels.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "cluster_id").select("user_id", "cluster_id", "cluster_size")


def identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return identity_clusters(spark, read_table(spark, tables_dir, "user_dumps"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_CURRENT = f"({CURRENT_USERS_SQL})"

VERIFIED_USERS_PCT_SQL = f"""
SELECT count(*) AS users, count_if(email_verified) AS verified,
       100.0 * count_if(email_verified) / NULLIF(count(*), 0) AS verified_pct
FROM {_CURRENT}
"""

USER_GEOGRAPHY_SQL = f"""
WITH r AS (SELECT location, count(*) AS registered_users FROM {_CURRENT} GROUP BY 1),
s AS (SELECT location, count(DISTINCT user_id) AS searching_users, count(*) AS searches
      FROM search_activity GROUP BY 1)
SELECT coalesce(r.location, s.location) AS location, coalesce(r.registered_users, 0) AS registered_users,
       coalesce(s.searching_users, 0) AS searching_users, coalesce(s.searches, 0) AS searches
FROM r FULL OUTER JOIN s ON r.location IS NOT DISTINCT FROM s.location
"""

COHORT_RETENTION_SQL = f"""
WITH c AS (SELECT user_id, CAST(date_trunc('month', registration_date) AS DATE) AS cohort FROM {_CURRENT}),
sizes AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY 1),
act AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', CAST(timezone('UTC', event_ts) AS DATE)) AS DATE) AS activity_month
  FROM (SELECT user_id, event_ts FROM listing_engagements UNION ALL SELECT user_id, event_ts FROM search_activity)
  WHERE user_id IS NOT NULL)
SELECT c.cohort, a.activity_month, count(*) AS active_users, s.cohort_size,
       100.0 * count(*) / s.cohort_size AS retention_pct
FROM act a JOIN c USING (user_id) JOIN sizes s USING (cohort)
GROUP BY c.cohort, a.activity_month, s.cohort_size
"""

USER_ACTIVITY_SUMMARY_SQL = f"""
WITH e AS (
  SELECT user_id, count(*) AS engagements, count_if(action_type = 'contact') AS contacts, max(event_ts) AS last_e
  FROM (SELECT DISTINCT ON (engagement_id) * FROM listing_engagements ORDER BY engagement_id, ingested_at)
  WHERE user_id IS NOT NULL GROUP BY 1),
s AS (SELECT user_id, count(*) AS searches, max(event_ts) AS last_s FROM search_activity
      WHERE user_id IS NOT NULL GROUP BY 1),
p AS (SELECT buyer_id AS user_id, count(DISTINCT transaction_id) AS purchases FROM transactions
      WHERE buyer_id IS NOT NULL GROUP BY 1)
SELECT u.user_id, coalesce(e.engagements, 0) AS engagements, coalesce(e.contacts, 0) AS contacts,
       coalesce(s.searches, 0) AS searches, coalesce(p.purchases, 0) AS purchases,
       CASE WHEN e.last_e IS NULL THEN s.last_s WHEN s.last_s IS NULL THEN e.last_e
            ELSE greatest(e.last_e, s.last_s) END AS last_activity_ts
FROM {_CURRENT} u LEFT JOIN e USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN p USING (user_id)
"""

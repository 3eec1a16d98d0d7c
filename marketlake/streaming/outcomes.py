"""What users did within a day of searching, from the search and engagement feeds.

The 24 hours after a search are the rest of its UTC day and the next day up to the same time. So whether anything happened in them follows from
a user's last engagement on the first day and first engagement on the second. The engagement feed is reduced to these as it arrives, in any order, and
no search is ever paired with single engagements.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.functions.timeutil import MICROS_PER_DAY, utc_date
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_stream_table
from marketlake.streaming.changelog import run_to_changelog


def daily_extents(engagements: DataFrame) -> DataFrame:
    """Per user and UTC day: the first and last engagement, and the first and last contact."""
    contact = F.when(F.col("action_type") == "contact", F.col("event_ts"))
    return (engagements.filter(F.col("user_id").isNotNull()).groupBy("user_id", utc_date("event_ts").alias("day"))
            .agg(F.min("event_ts").alias("first_any"), F.max("event_ts").alias("last_any"),
                 F.min(contact).alias("first_contact"), F.max(contact).alias("last_contact")))


def known_searches(searches: DataFrame) -> DataFrame:
    """Searches of known users with their normalised query."""
    return (searches.select("user_id", "event_ts", rules.normalise_text_key("search_query").alias("search_query"))
            .filter("user_id IS NOT NULL AND search_query IS NOT NULL"))


def run_outcomes(searches: DataFrame, engagements: DataFrame, folder: str) -> None:
    """Take in what is new of both feeds; a restart goes on from the checkpoints in the folder."""
    run_to_changelog(known_searches(searches), f"{folder}/searches", f"{folder}/searches-checkpoint", "append")
    run_to_changelog(daily_extents(engagements), f"{folder}/extents", f"{folder}/extents-checkpoint")


def search_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per query: searches, those followed by any engagement within 24 hours and those followed by a contact, as of now."""
    # Extents only ever widen, so all versions of one together give the newest.
    bounds = ["first_any", "first_contact"], ["last_any", "last_contact"]
    extents = (spark.read.parquet(f"{folder}/extents").groupBy("user_id", "day")
               .agg(*[F.min(c).alias(c) for c in bounds[0]], *[F.max(c).alias(c) for c in bounds[1]]))
    today = extents.select("user_id", "day", *bounds[1])
    tomorrow = extents.select("user_id", F.date_sub("day", 1).alias("day"), *bounds[0])
    searches = spark.read.parquet(f"{folder}/searches").withColumn("day", utc_date("event_ts"))
    joined = searches.join(today, ["user_id", "day"], "left").join(tomorrow, ["user_id", "day"], "left")

    def happened(what: str) -> Column:
        a_day_on = F.timestamp_micros(F.unix_micros("event_ts") + F.lit(MICROS_PER_DAY))
        return (F.col(f"last_{what}") >= F.col("event_ts")) | (F.col(f"first_{what}") <= a_day_on)

    return joined.groupBy("search_query").agg(F.count(F.lit(1)).alias("searches"), F.count_if(happened("any")).alias("followed"),
                                              F.count_if(happened("contact")).alias("contacted"))


def search_outcomes_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Which queries lead to engagements and contacts, and which lead nowhere."""
    folder = new_folder(spark, "streams/search_outcomes")
    run_outcomes(read_stream_table(spark, tables_dir, "search_activity", max_files_per_trigger),
                 read_stream_table(spark, tables_dir, "listing_engagements", max_files_per_trigger), folder)
    return search_outcomes(spark, folder)


# --- reference SQL (DuckDB) -----------------------------------------------------------------

SEARCH_OUTCOMES_STREAM_SQL = """
WITH s AS (
  SELECT search_id, user_id, event_ts, lower(regexp_replace(search_query, '^\\s+|\\s+$', '', 'g')) AS search_query
  FROM search_activity WHERE user_id IS NOT NULL
), o AS (
  SELECT s.search_id, s.search_query, count(e.user_id) > 0 AS followed, count(*) FILTER (e.action_type = 'contact') > 0 AS contacted
  FROM s LEFT JOIN listing_engagements e
    ON e.user_id = s.user_id AND epoch_us(e.event_ts) BETWEEN epoch_us(s.event_ts) AND epoch_us(s.event_ts) + 86400000000
  WHERE s.search_query <> '' GROUP BY 1, 2
)
SELECT search_query, count(*) AS searches, count(*) FILTER (followed) AS followed, count(*) FILTER (contacted) AS contacted FROM o GROUP BY 1
"""

"""Streaming price-drop alerts that stay correct when observations arrive out of time order.

State per listing (in the checkpointed state store) is its set of priced observations.
When new observations of a listing arrive, its drops are found again from the whole set and
written as one row; the current alerts of a listing are those in the row of the latest batch
that touched it, so an alert made wrong by an older, later-arriving row is
withdrawn or corrected. A listing's observation set is small (its price history), so the
state stays bounded per key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_stream_table
from marketlake.streaming.changelog import latest_rows, run_to_changelog


def drops_of(observations: str) -> Column:
    """Drops of one listing: observations priced below the previous one, of observations in time order."""
    seen = F.col(observations)
    steps = F.zip_with(F.slice(seen, 1, F.size(seen) - 1), F.slice(seen, 2, F.size(seen)), lambda old, new: F.struct(
        old["changed_at"].alias("since"), new["changed_at"].alias("dropped_at"), old["price"].alias("old_price"), new["price"].alias("new_price")))
    return F.filter(steps, lambda s: (s["new_price"] < s["old_price"]) & (s["since"] < s["dropped_at"]))


def price_drop_alerts(stream: DataFrame) -> DataFrame:
    """Per updated listing: its full current set of drops."""
    seen = F.array_sort(F.collect_set(F.struct("changed_at", "price")))
    return (stream.filter(F.col("price").isNotNull()).groupBy("listing_id").agg(seen.alias("seen"))
            .select("listing_id", drops_of("seen").alias("drops")))


def run_alerts(stream: DataFrame, log_folder: str, checkpoint: str) -> None:
    run_to_changelog(price_drop_alerts(stream), log_folder, checkpoint)


def current_alerts(spark: SparkSession, log_folder: str) -> DataFrame:
    """The drops found by the latest batch that touched each listing."""
    current = latest_rows(spark, log_folder, ["listing_id"]).select("listing_id", F.explode("drops").alias("drop"))
    old, new = F.col("drop.old_price"), F.col("drop.new_price")
    return current.select(
        "listing_id", "drop.dropped_at", old.cast("decimal(12,2)").alias("old_price"), new.cast("decimal(12,2)").alias("new_price"),
        F.try_divide((old - new).cast("double") * 100.0, old.cast("double")).alias("drop_pct"))


def price_drop_alerts_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    folder = new_folder(spark, "streams/price_alerts")
    stream = read_stream_table(spark, tables_dir, "pricing_history", max_files_per_trigger)
    run_alerts(stream, f"{folder}/log", f"{folder}/checkpoint")
    return current_alerts(spark, f"{folder}/log")


# --- reference SQL (DuckDB): the final alerts equal every drop of the whole table ----------

PRICE_DROP_ALERTS_STREAM_SQL = """
SELECT listing_id, changed_at AS dropped_at, prev_price AS old_price, price AS new_price,
       CAST(prev_price - price AS DOUBLE) * 100.0 / CAST(prev_price AS DOUBLE) AS drop_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY changed_at) AS prev_price
      FROM (SELECT DISTINCT listing_id, changed_at, price FROM pricing_history WHERE price IS NOT NULL))
WHERE price < prev_price
"""

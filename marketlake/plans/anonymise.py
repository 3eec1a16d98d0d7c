"""A copy of the user table for analysts, in which nobody can be singled out.

The copy is made from counts of users with equal values and never from the users' own rows. So neither its order nor the way in which its rows
are spread over files can say who they are.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.plans.gold import DIM_USER_SQL, user_segments
from marketlake.plans.silver import CURRENT_USERS_SQL, latest_users
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: From the coarsest to the finest: the last ones are hidden first.
TELLING = ["user_type", "created_year", "state", "city"]
SHOWN = ["email_verified", "recency_segment"]
#: Rows that one row of counts is written out as at a time.
ROWS_AT_ONCE = 10_000


def shared_values(counted: DataFrame, k: int = 10) -> DataFrame:
    """Counts of users by values that at least k users share; ``level`` tells how many of the telling values had to be hidden.

    ``counted`` has the telling and the shown columns and ``users``. Values are hidden one after the other, each time only for users who still
    share theirs with fewer than k others; those that remain in the end have none left, except for the first two, which go together.
    NULL is a value like any other.
    """
    kept, left = [], counted
    for level, known in enumerate((4, 3, 2), start=1):
        values = TELLING[:known]
        # Grouped as finely as the window, so a window never holds more rows than there are combinations of the shown columns.
        groups = (left.groupBy(*values, *SHOWN).agg(F.sum("users").alias("users"))
                  .withColumn("sharing", F.sum("users").over(Window.partitionBy(*values))))
        kept.append(groups.filter(F.col("sharing") >= k).withColumn("level", F.lit(level)).drop("sharing"))
        left = groups.filter(F.col("sharing") < k)
    kept.append(left.groupBy(*SHOWN).agg(F.sum("users").alias("users")).withColumn("level", F.lit(4)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), kept).select("level", *TELLING, *SHOWN, "users")


def rows_from_counts(counted: DataFrame, count: str, at_once: int = ROWS_AT_ONCE) -> DataFrame:
    """Each row as often as its count says; a large count is written out by many tasks."""
    rows = [F.col(c) for c in counted.columns if c != count]
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1, F.lit(at_once).cast("long")))
    parts = counted.filter(F.col(count) > 0).select("*", starts.alias("__start"))
    size = F.least(F.lit(at_once), F.col(count) - F.col("__start")).cast("int")
    spread = parts.select(*rows, "__start", size.alias("__size")).repartition(*rows, "__start")
    return spread.select(*rows, F.explode(F.array_repeat(F.lit(True), F.col("__size"))).alias("__row")).drop("__row")


def anonymised_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write one row per current user, with type, year of registration, state and city only as far as ten users share them."""
    users = user_segments(latest_users(read_table(spark, tables_dir, "user_dumps"))).withColumn("city", F.col("location"))
    folder = new_folder(spark, "shared/anonymised-users")
    users.groupBy(*TELLING, *SHOWN).agg(F.count(F.lit(1)).alias("users")).write.parquet(f"{folder}/counts")
    rows_from_counts(shared_values(spark.read.parquet(f"{folder}/counts")), "users").write.parquet(f"{folder}/users")
    return spark.read.parquet(f"{folder}/users")


# --- reference SQL (DuckDB) -----------------------------------------------------------------

ANONYMISED_USERS_SQL = f"""
WITH u AS (
  SELECT c.user_type, c.created_year, c.state, c.location AS city, c.email_verified, d.recency_segment
  FROM ({CURRENT_USERS_SQL}) c JOIN ({DIM_USER_SQL}) d ON d.user_id = c.user_id
), a AS (SELECT *, count(*) OVER (PARTITION BY user_type, created_year, state, city) >= 10 AS one FROM u),
b AS (SELECT *, NOT one AND count(*) FILTER (NOT one) OVER (PARTITION BY user_type, created_year, state) >= 10 AS two FROM a),
c AS (SELECT *, NOT one AND NOT two AND count(*) FILTER (NOT one AND NOT two) OVER (PARTITION BY user_type, created_year) >= 10 AS three FROM b),
l AS (SELECT *, CASE WHEN one THEN 1 WHEN two THEN 2 WHEN three THEN 3 ELSE 4 END AS level FROM c)
SELECT level, CASE WHEN level < 4 THEN user_type END AS user_type, CASE WHEN level < 4 THEN created_year END AS created_year,
       CASE WHEN level < 3 THEN state END AS state, CASE WHEN level < 2 THEN city END AS city, email_verified, recency_segment
FROM l
"""

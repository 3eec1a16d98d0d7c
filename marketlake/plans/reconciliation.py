"""Proof that no raw row is lost on the way to silver: every row of every extract has one outcome.

Rejected rows are those that quarantine holds. Of the accepted rows of one key and extract, one was taken over and the others are
duplicates. The row taken over either made a difference in silver (it opened a user's version, or is a listing's current row) or it
didn't. All of this is counted from the tables as written, and the sums are held against them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.operators.contracts import enforce_listings, enforce_users, read_typed, write_typed
from marketlake.plans.silver import SILVER_LISTINGS_SQL, SILVER_USERS_SQL, USER_OBSERVATIONS_SQL, history_from_typed, latest_listings
from marketlake.sources.sinks import write_counted
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table


class RowsLost(RuntimeError):
    """Counts of outcomes differ from the rows that the tables hold."""


def outcomes(accepted: DataFrame, rejected: DataFrame, key: str, effective: DataFrame, names: tuple[str, str]) -> DataFrame:
    """(extracted_at, outcome, row_count) of all rows of a table's extracts.

    ``effective`` has the ``key`` and ``extracted_at`` of rows that made a difference; ``names`` are the outcomes of rows that did and
    of those that didn't. Copies are counted before anything is joined.
    """
    observed = accepted.groupBy(key, "extracted_at").agg(F.count(F.lit(1)).alias("copies"))
    marked = observed.join(effective.select(key, "extracted_at", F.lit(True).alias("effective")), [key, "extracted_at"], "left")
    counts = marked.groupBy("extracted_at").agg(
        F.sum(F.col("copies") - 1).alias("duplicate"), F.count("effective").alias(names[0]),
        F.count_if(F.col("effective").isNull()).alias(names[1]))
    taken = counts.unpivot("extracted_at", ["duplicate", *names], "outcome", "row_count")
    refused = rejected.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("row_count")).withColumn("outcome", F.lit("rejected"))
    return taken.unionByName(refused).filter("row_count > 0")


def _check(report: DataFrame, name: str, effective: str, raw_rows: int, silver_rows: int) -> None:
    found = report.filter(F.col("table_name") == name).agg(
        F.sum("row_count"), F.sum(F.when(F.col("outcome") == effective, F.col("row_count")))).first()
    counted = tuple(n or 0 for n in found)
    if counted != (raw_rows, silver_rows):
        raise RowsLost(f"{name}: outcomes of {counted[0]} rows, {counted[1]} of them {effective}, "
                       f"but there are {raw_rows} raw rows and {silver_rows} in silver")


def load_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take both extracts through typing into silver and report what became of every raw row; fail if any is unaccounted for."""
    parts, held = [], []
    for name, key, enforce, build, started, names in (
            ("user_dumps", "user_id", enforce_users, history_from_typed, "valid_from", ("new_version", "unchanged")),
            ("listing_dumps", "listing_id", enforce_listings, latest_listings, "extracted_at", ("current", "superseded"))):
        raw, folder = read_table(spark, tables_dir, name), new_folder(spark, f"reconciliation/{name}")
        write_typed(enforce(raw), f"{folder}/typed")
        accepted = read_typed(spark, f"{folder}/typed")
        silver_rows = write_counted(build(accepted).select(key, F.col(started).alias("extracted_at")), f"{folder}/silver", "errorifexists")
        found = outcomes(accepted, read_typed(spark, f"{folder}/typed", False), key, spark.read.parquet(f"{folder}/silver"), names)
        parts.append(found.select(F.lit(name).alias("table_name"), "extracted_at", "outcome", "row_count"))
        held.append((name, names[0], raw.count(), silver_rows))
    folder = new_folder(spark, "reconciliation/report")
    write_counted(parts[0].unionByName(parts[1]), folder, "errorifexists")
    report = spark.read.parquet(folder)
    for expected in held:
        _check(report, *expected)
    return report


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_ACCEPTED_LISTINGS = SILVER_LISTINGS_SQL[:SILVER_LISTINGS_SQL.index("), latest AS (")] + ")"

LOAD_RECONCILIATION_SQL = f"""
WITH u AS (SELECT extracted_at, count(*) AS observed FROM ({USER_OBSERVATIONS_SQL}) GROUP BY 1),
ua AS (SELECT extracted_at, count(*) AS accepted FROM ({USER_OBSERVATIONS_SQL.replace("WHERE rn = 1", "")}) GROUP BY 1),
ur AS (SELECT extracted_at, count(*) AS total FROM user_dumps GROUP BY 1),
v AS (SELECT valid_from AS extracted_at, count(*) AS opened FROM ({SILVER_USERS_SQL}) GROUP BY 1),
la AS (SELECT extracted_at, count(*) AS accepted, count(DISTINCT listing_id) AS observed FROM ({_ACCEPTED_LISTINGS} SELECT * FROM accepted) GROUP BY 1),
lr AS (SELECT extracted_at, count(*) AS total FROM listing_dumps GROUP BY 1),
s AS (SELECT extracted_at, count(*) AS current FROM ({SILVER_LISTINGS_SQL}) GROUP BY 1),
a AS (SELECT 'user_dumps' AS table_name, extracted_at, total, coalesce(accepted, 0) AS accepted, coalesce(observed, 0) AS observed, coalesce(opened, 0) AS effective
      FROM ur LEFT JOIN ua USING (extracted_at) LEFT JOIN u USING (extracted_at) LEFT JOIN v USING (extracted_at)
      UNION ALL SELECT 'listing_dumps', extracted_at, total, coalesce(accepted, 0), coalesce(observed, 0), coalesce(current, 0)
      FROM lr LEFT JOIN la USING (extracted_at) LEFT JOIN s USING (extracted_at)),
o AS (SELECT table_name, extracted_at, 'rejected' AS outcome, total - accepted AS row_count FROM a
      UNION ALL SELECT table_name, extracted_at, 'duplicate', accepted - observed FROM a
      UNION ALL SELECT table_name, extracted_at, CASE table_name WHEN 'user_dumps' THEN 'new_version' ELSE 'current' END, effective FROM a
      UNION ALL SELECT table_name, extracted_at, CASE table_name WHEN 'user_dumps' THEN 'unchanged' ELSE 'superseded' END, observed - effective FROM a)
SELECT * FROM o WHERE row_count > 0
"""

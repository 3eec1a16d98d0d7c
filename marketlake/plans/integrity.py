"""Do the raw tables' references to users, listings and vehicles hold?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.operators.references import Reference, checked_values, write_orphans
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: Which columns refer to what. A seller id means the user whose number follows its S.
USERS = {"listing_engagements": ["user_id"], "search_activity": ["user_id"], "service_appointments": ["user_id"],
         "transactions": ["buyer_id", "seller_id"], "listing_dumps": ["seller_id"], "dealers": ["seller_id"]}
LISTINGS = ["transactions", "listing_engagements", "pricing_history", "feature_usage", "service_appointments"]
VEHICLES = ["vehicle_specs"]


def marketplace_references() -> list[Reference]:
    def text(column: str):
        return F.col(column).cast("string")

    users = [Reference(table, column, "user", rules.seller_user_id(column).cast("string") if column == "seller_id" else text(column))
             for table, columns in USERS.items() for column in columns]
    listings = [Reference(table, "listing_id", "listing", text("listing_id")) for table in LISTINGS]
    return users + listings + [Reference(table, "vehicle_id", "vehicle", text("vehicle_id")) for table in VEHICLES]


def referential_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reference: rows, NULLs, and values that name no user, listing or vehicle; the latter are also written to a table of their own."""
    references = marketplace_references()
    tables = {name: read_table(spark, tables_dir, name) for name in {r.table for r in references} | {"user_dumps", "listing_dumps"}}
    keys = {kind: F.col(f"{kind}_id").cast("string") for kind in ("user", "listing", "vehicle")}
    owners = {"user": "user_dumps", "listing": "listing_dumps", "vehicle": "listing_dumps"}
    return write_orphans(checked_values(tables, references, keys, owners), references, new_folder(spark, "quality/orphans"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

_SELLER = "CASE WHEN regexp_full_match(seller_id, 'S[0-9]+') THEN TRY_CAST(substr(seller_id, 2) AS BIGINT) END"


def _reference_sql(table: str, column: str, key: str, known: str) -> str:
    orphan = f"{column} IS NOT NULL AND ({key} IS NULL OR {key} NOT IN (SELECT {known} WHERE {known.split()[0]} IS NOT NULL))"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS total_rows, count(*) - count({column}) AS null_rows, "
            f"count_if({orphan}) AS orphan_rows, count(DISTINCT CASE WHEN {orphan} THEN {column} END) AS orphan_keys FROM {table}")


REFERENTIAL_INTEGRITY_SQL = " UNION ALL ".join(
    [_reference_sql(t, c, _SELLER if c == "seller_id" else c, "user_id FROM user_dumps") for t, cs in USERS.items() for c in cs]
    + [_reference_sql(t, "listing_id", "listing_id", "listing_id FROM listing_dumps") for t in LISTINGS]
    + [_reference_sql(t, "vehicle_id", "vehicle_id", "vehicle_id FROM listing_dumps") for t in VEHICLES])

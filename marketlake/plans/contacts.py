"""Car-sale contact records: cleansing and merging records that share a repaired e-mail."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.functions import rules
from marketlake.sources.tables import read_table


def cleanse(car_sales: DataFrame) -> DataFrame:
    """Trim names, repair e-mails and phones, flatten addresses, split the vehicle description.

    The description is split at its first two spaces into year, make and model (the rest,
    which may contain spaces). Years that are not integers become NULL.
    """
    parts = F.split(F.col("vehicle_year_make_model"), " ", 3)
    return car_sales.select(
        "id",
        F.trim("name").alias("name"),
        rules.repair_email("email").alias("email"),
        F.regexp_replace("address", r"\r?\n", ", ").alias("address"),
        rules.clean_phone("phone").alias("phone"),
        F.col("vehicle_year").try_cast("int").alias("vehicle_year"),
        "vehicle_category",
        F.try_element_at(parts, F.lit(1)).try_cast("int").alias("sale_year"),
        F.try_element_at(parts, F.lit(2)).alias("make"),
        F.try_element_at(parts, F.lit(3)).alias("model"),
    )


def contact_cleanse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleanse(read_table(spark, tables_dir, "car_sales"))


def dedupe(car_sales: DataFrame) -> DataFrame:
    """One row per repaired e-mail: records, smallest id and distinct names."""
    return car_sales.groupBy(rules.repair_email("email").alias("email")).agg(
        F.count(F.lit(1)).alias("records"),
        F.min("id").alias("first_id"),
        F.count_distinct("name").alias("names"))


def contact_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe(read_table(spark, tables_dir, "car_sales"))


# --- reference SQL (DuckDB) -----------------------------------------------------------------

CONTACT_CLEANSE_SQL = """
SELECT id, trim(name, ' ') AS name, lower(regexp_replace(email, '\\s+', '', 'g')) AS email,
       regexp_replace(address, '\\r?\\n', ', ', 'g') AS address,
       regexp_replace(phone, '[^0-9+\\-]', '', 'g') AS phone,
       TRY_CAST(vehicle_year AS INTEGER) AS vehicle_year, vehicle_category,
       TRY_CAST(split_part(vehicle_year_make_model, ' ', 1) AS INTEGER) AS sale_year,
       CASE WHEN strpos(vehicle_year_make_model, ' ') > 0 THEN split_part(vehicle_year_make_model, ' ', 2) END
         AS make,
       CASE WHEN regexp_matches(vehicle_year_make_model, '^[^ ]* [^ ]* ')
            THEN regexp_extract(vehicle_year_make_model, '^[^ ]* [^ ]* (.*)$', 1) END AS model
FROM car_sales
"""

CONTACT_DEDUPE_SQL = """
SELECT lower(regexp_replace(email, '\\s+', '', 'g')) AS email, count(*) AS records, min(id) AS first_id,
       count(DISTINCT name) AS names
FROM car_sales GROUP BY 1
"""

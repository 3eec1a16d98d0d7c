"""Generated tables: reproducible, independent of partitioning, within their value ranges."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.functions.timeutil import utc_date
from marketlake.operators.contracts import accepted_rows, enforce_listings, enforce_users
from marketlake.plans import generate
from marketlake.plans.silver import current_users, listings_current


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_users_do_not_depend_on_partitioning(spark):
    a = generate.users_from_range(spark.range(0, 500, 1, 1), seed=7)
    b = generate.users_from_range(spark.range(0, 500, 1, 13), seed=7)
    assert _same(a, b)
    assert not _same(a, generate.users_from_range(spark.range(0, 500, 1, 1), seed=8))


def test_users_have_logins_between_registration_and_today(spark):
    users = generate.generate_users_table(spark, 2000)
    typed = accepted_rows(enforce_users(users))
    assert typed.count() == 2000
    assert typed.select("user_id").distinct().count() == 2000
    bad = typed.filter((utc_date("last_login") < F.col("registration_date"))
                       | (utc_date("last_login") > F.lit("2024-07-01").cast("date"))
                       | (F.datediff(F.lit("2024-07-01").cast("date"), "registration_date") < 30))
    assert bad.count() == 0
    assert current_users(users).count() == 2000


def test_listings_follow_new_and_used_rules(spark):
    listings = generate.generate_listings_table(spark, 3000, n_users=200)
    typed = accepted_rows(enforce_listings(listings))
    assert typed.count() == 3000
    used, new = typed.filter("is_used"), typed.filter("NOT is_used")
    assert used.filter((F.col("mileage") < 5000) | (F.col("mileage") > 150000)).count() == 0
    assert new.filter((F.col("mileage") < 0) | (F.col("mileage") > 200)).count() == 0
    assert new.filter(~F.col("condition").isin("excellent", "good")).count() == 0
    sellers = typed.select(F.substring("seller_id", 2, 20).cast("long").alias("uid")).distinct()
    assert sellers.filter((F.col("uid") < generate.USER_ID_BASE)
                          | (F.col("uid") >= generate.USER_ID_BASE + 200)).count() == 0
    assert listings_current(listings).count() == 3000


def test_listing_prices_near_base_price(spark):
    from marketlake.functions.rules import base_price

    listings = generate.generate_listings_table(spark, 1000, n_users=10)
    ratio = F.col("price") / base_price("year", "mileage", 2024).cast("double")
    assert listings.filter((ratio < 0.8999) | (ratio > 1.1001)).count() == 0


def test_car_sales_emails_have_no_spaces(spark):
    sales = generate.generate_car_sales_table(spark, 500)
    assert sales.select("id").distinct().count() == 500
    assert sales.filter(F.col("email").rlike(r"\s")).count() == 0
    assert sales.filter(~F.col("email").rlike(r"^[a-zà-ÿ.\-]+\.[0-9]{4}@[a-z.]+$")).count() == 0
    assert sales.filter(~F.col("address").contains("\n")).count() == 0


def test_generate_table_writes_rows_from_a_recipe(spark, tmp_path):
    path = str(tmp_path / "users")
    written = generate.generate_table(spark, 321, lambda ids: generate.users_from_range(ids, seed=3), path, 5)
    assert written == 321
    assert _same(spark.read.parquet(path), generate.users_from_range(spark.range(321), seed=3))

"""Schema contracts and quality operators on small made-up rows with odd values."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.operators import contracts, quality

USER_SCHEMA = ("user_id bigint, user_type string, registration_date string, email_verified boolean, "
               "location string, last_login string, extracted_at timestamp")
TS = datetime(2024, 6, 1, 2, 0, tzinfo=timezone.utc)


def test_enforce_users_reasons_and_types(spark):
    rows = [
        (1, "private", "2024-01-05", True, "Gent", "2024-05-01 10:00:00.000000", TS),
        (2, "dealer", "05/01/2024", False, None, "2024-05-01 10:00:00", TS),
        (3, None, "", None, None, None, TS),
        (4, "private", " 2024-01-05", True, None, "yesterday", TS),
        (None, "private", None, True, None, None, None),
    ]
    out = contracts.enforce_users(spark.createDataFrame(rows, USER_SCHEMA)).orderBy(F.col("user_id").asc_nulls_last())
    got = [(r.user_id, r.problems, r.accepted) for r in out.collect()]
    assert got == [
        (1, [], True),
        (2, ["registration_date:cast"], False),
        (3, ["user_type:null", "registration_date:cast", "email_verified:null"], False),
        (4, ["registration_date:cast", "last_login:cast"], False),
        (None, ["user_id:null", "registration_date:null", "extracted_at:null"], False),
    ]
    first = out.first()
    assert str(first.registration_date) == "2024-01-05"
    assert out.schema["registration_date"].dataType == T.DateType()
    assert out.schema["last_login"].dataType == T.TimestampType()
    assert out.filter("user_id = 1").select(F.unix_micros("last_login")).first()[0] == 1714557600000000


def test_enforce_listings_lossy_price(spark):
    schema = "listing_id bigint, year bigint, price double, listing_date string, mileage bigint"
    rows = [(1, 2020, 12.99, "2024-01-01", 10), (2, 2020, 12.999, "2024-01-01", 10),
            (3, 2020, float("nan"), "2024-01-01", 10), (4, 2020, float("inf"), "2024-01-01", 10),
            (5, 3_000_000_000, 1.0, "2024-01-01", 3_000_000_000), (6, 2020, None, "2024-01-01", None)]
    out = contracts.enforce_listings(spark.createDataFrame(rows, schema)).orderBy("listing_id").collect()
    assert [r.problems for r in out] == [
        [], ["price:cast"], ["price:cast"], ["price:cast"],
        ["year:cast", "mileage:cast"], ["price:null"]]
    assert float(out[0].price) == 12.99 and out[1].price is None


def test_accepted_plus_rejected_is_input(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/listing_dumps.parquet")
    enforced = contracts.enforce_listings(raw)
    assert contracts.accepted_rows(enforced).count() + contracts.rejected_rows(enforced).count() == raw.count()


def test_schema_drift_statuses(spark):
    actual = T.StructType([T.StructField("user_type", T.StringType()), T.StructField("user_id", T.LongType()),
                           T.StructField("location", T.StringType()), T.StructField("extra", T.StringType())])
    rows = {r[1]: r for r in contracts.drift_rows("users", actual, contracts.DECLARED_USERS)}
    assert rows["user_id"][-1] == "type"
    assert rows["user_type"][-1] == "nullability"
    assert rows["location"][-1] == "position"
    assert rows["registration_date"][-1] == "missing" and rows["registration_date"][3] is None
    assert rows["extra"][-1] == "extra" and rows["extra"][2] is None


def test_schema_drift_position(spark):
    actual = T.StructType([T.StructField("location", T.StringType(), True),
                           T.StructField("user_type", T.StringType(), False)])
    expected = T.StructType([T.StructField("user_type", T.StringType(), False),
                             T.StructField("location", T.StringType(), True)])
    assert {r[1]: r[-1] for r in contracts.drift_rows("t", actual, expected)} == \
        {"user_type": "position", "location": "position"}


def test_completeness_counts_nan_but_not_blank(spark):
    df = spark.createDataFrame([(1.0, ""), (float("nan"), "NaN"), (None, None), (2.0, " ")], "d double, s string")
    got = {r.column_name: r for r in quality.completeness(df, "t").collect()}
    assert (got["d"].missing, got["d"].total_rows, got["d"].completeness_pct) == (2, 4, 50.0)
    assert (got["s"].missing, got["s"].completeness_pct) == (1, 75.0)
    empty = quality.completeness(spark.createDataFrame([], "d double"), "t").collect()
    assert empty[0].missing == 0 and empty[0].total_rows == 0 and empty[0].completeness_pct is None


def test_duplicate_keys_and_flag(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (1, "a"), (2, "z")], "k int, v string")
    keys = quality.duplicate_keys(df, ["k"]).collect()
    assert [(r.k, r.occurrences) for r in keys] == [(1, 3)]
    flagged = quality.duplicate_flag(df, ["k"]).orderBy("k", "v", "duplicate_flag").collect()
    assert [(r.k, r.v, r.duplicate_flag) for r in flagged] == [(1, "a", False), (1, "a", True), (1, "b", True),
                                                                (2, "z", False)]
    single = quality.duplicate_flag(spark.createDataFrame([(1,), (2,)], "k int"), ["k"]).collect()
    assert [r.duplicate_flag for r in single] == [False, False]


def test_bronze_flag_prefers_latest_login(spark, sf0001):
    from marketlake.plans import bronze

    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    flagged = bronze.flag_batch(raw, bronze.USERS)
    assert flagged.count() == raw.count()
    assert flagged.filter(~F.col("duplicate_flag")).count() == raw.select("user_id", "extracted_at").distinct().count()
    assert flagged.filter(F.col("duplicate_flag").isNull()).count() == 0
    groups = flagged.groupBy("user_id", "extracted_at").agg(
        F.max(F.coalesce("last_login", F.lit(""))).alias("best"),
        F.max(F.when(~F.col("duplicate_flag"), F.coalesce("last_login", F.lit("")))).alias("kept"))
    assert groups.filter(F.col("best") != F.col("kept")).count() == 0


def test_latest_per_key_picks_first_by_order_then_values(spark):
    df = spark.createDataFrame([(1, 5, "b"), (1, 5, "a"), (1, 3, None), (2, 1, None), (2, 1, "x")],
                               "k int, t int, v string")
    out = quality.latest_per_key(df, ["k"], [-F.col("t")]).orderBy("k").collect()
    assert [(r.k, r.t, r.v) for r in out] == [(1, 5, "a"), (2, 1, None)]


def test_duplicate_summary_counts_keys_not_rows(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (2,), (2,), (3,)], "k int")
    assert quality.duplicate_summary(quality.duplicate_keys(df, ["k"])).first().duplicated_keys == 2
    assert quality.row_count(df).first().rows == 6


def test_null_mask_keeps_rows(spark):
    df = spark.createDataFrame([(1, None), (None, "a")], "a int, b string")
    assert [tuple(r) for r in quality.null_mask(df).collect()] == [(False, True), (True, False)]


def test_bronze_ingest_reports_match_direct_computation(spark, sf0001, tmp_path):
    from marketlake.plans import bronze

    path = f"{sf0001}/user_dumps.parquet"
    rows = bronze.ingest(spark, [path], bronze.USERS, str(tmp_path / "data"), str(tmp_path / "reports"))
    raw = spark.read.parquet(path)
    assert rows == raw.count()
    observed = spark.read.parquet(str(tmp_path / "reports" / "completeness"))
    direct = quality.completeness(raw, "user_dumps")
    assert observed.exceptAll(direct).count() == 0 and direct.exceptAll(observed).count() == 0
    dups = spark.read.parquet(str(tmp_path / "reports" / "duplicate_keys"))
    expected = quality.duplicate_keys(raw, ["user_id", "extracted_at"])
    assert dups.exceptAll(expected).count() == 0 and expected.exceptAll(dups).count() == 0
    # A second batch appends and keeps the first.
    bronze.ingest(spark, [path], bronze.USERS, str(tmp_path / "data"), str(tmp_path / "reports2"))
    assert spark.read.parquet(str(tmp_path / "data")).count() == 2 * rows


def test_copy_overwrite_replaces_target_and_refuses_overlap(spark, sf0001, tmp_path):
    import pytest

    from marketlake.sources import sinks

    source = f"{sf0001}/listing_dumps.parquet"
    target = str(tmp_path / "copy")
    sinks.replace_dataset(spark.range(3), target)
    rows, copy = sinks.copy_overwrite(spark, source, target)
    raw = spark.read.parquet(source)
    assert rows == raw.count()
    assert copy.exceptAll(raw).count() == 0 and raw.exceptAll(copy).count() == 0
    assert sinks.read_current(spark, target).count() == rows
    with pytest.raises(ValueError):
        sinks.copy_overwrite(spark, source, source)
    with pytest.raises(ValueError):
        sinks.copy_overwrite(spark, str(tmp_path), target)


def test_typed_folder_holds_accepted_and_quarantine_from_one_pass(spark, sf0001, tmp_path):
    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    enforced = contracts.enforce_users(raw)
    folder = str(tmp_path / "typed")
    assert contracts.write_typed(enforced, folder) == raw.count()
    accepted = contracts.read_typed(spark, folder)
    rejected = contracts.read_typed(spark, folder, accepted=False)
    assert accepted.count() + rejected.count() == raw.count()
    assert "problems" not in accepted.columns
    assert rejected.filter(F.size("problems") == 0).count() == 0
    assert accepted.schema["registration_date"].dataType == T.DateType()


def test_duplicate_flag_with_a_burst_of_copies_and_null_preference(spark):
    # Made-up rows: one key with many copies and NULL preferred values, one key alone.
    rows = [(1, None, "b")] * 50 + [(1, "2024-01-02", "z")] * 30 + [(1, "2024-01-02", "a")] * 20 + [(2, None, None)]
    df = spark.createDataFrame(rows, "k int, login string, v string").repartition(7)
    flagged = quality.duplicate_flag(df, ["k"], ["login"])
    kept = {(r.k, r.login, r.v) for r in flagged.filter(~F.col("duplicate_flag")).collect()}
    assert kept == {(1, "2024-01-02", "a"), (2, None, None)}
    assert flagged.count() == len(rows)
    assert flagged.filter(~F.col("duplicate_flag")).count() == 2


def test_duplicate_flag_never_gathers_a_key_in_one_task(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b")], "k int, v string")
    plan = quality.duplicate_flag(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    exchanges = [line for line in plan.splitlines() if "hashpartitioning" in line]
    assert exchanges and all("__slice" in line for line in exchanges)
    assert "Generate" not in plan


def test_duplicate_flag_with_very_many_copies_of_one_row(spark):
    # Made-up rows: two million copies of one row beside a better one.
    copies = spark.range(0, 2_000_000, 1, 16).select(F.lit(1).alias("k"), F.lit("b").alias("v"))
    df = copies.unionByName(spark.createDataFrame([(1, "a"), (None, "n"), (None, "m")], "k int, v string"))
    counts = quality.duplicate_flag(df, ["k"]).groupBy("k", "v", "duplicate_flag").count().collect()
    assert {tuple(r) for r in counts} == {(1, "b", True, 2_000_000), (1, "a", False, 1), (None, "m", False, 1),
                                          (None, "n", True, 1)}


def test_logins_of_another_time_zone(spark):
    raw = spark.createDataFrame([("2024-01-10 12:00:00",), ("2024-07-10 12:00:00.5",), ("noon",)], "last_login string")
    typed = contracts.enforce_users(raw, "Europe/Brussels").select(F.date_format("last_login", "HH:mm"), "accepted")
    assert [tuple(r) for r in typed.collect()] == [("11:00", True), ("10:00", True), (None, False)]
    assert contracts.enforce_users(raw, "Asia/Tokyo").first()["last_login"].hour == 3

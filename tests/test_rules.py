"""Column rules on boundary values; inputs are made up for the tests."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from marketlake.functions import rules


def _eval(spark, values, schema, expr):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_clean_email(spark):
    assert _eval(spark, ["  A@B.Com ", None, "\tx@y.z"], "c string", rules.clean_email("c")) == \
        ["a@b.com", None, "\tx@y.z"]


def test_repair_email_removes_inner_white_space(spark):
    assert _eval(spark, ["Jan.Peeters.1234@\n   Example.COM", None], "c string", rules.repair_email("c")) == \
        ["jan.peeters.1234@example.com", None]


def test_clean_phone(spark):
    assert _eval(spark, ["+32 (0)2-555.01 x12", "n/a", None], "c string", rules.clean_phone("c")) == \
        ["+3202-5550112", "", None]


def test_default_first_name(spark):
    assert _eval(spark, [None, "", "  ", " Ann "], "c string", rules.default_first_name("c")) == \
        ["Unknown", "Unknown", "Unknown", "Ann"]


def test_full_name(spark):
    df = spark.createDataFrame([("Ann", None), (None, None)], "a string, b string")
    assert [r[0] for r in df.select(rules.full_name("a", "b")).collect()] == ["Ann", ""]


def test_user_status(spark):
    df = spark.createDataFrame([(29, None), (30, None), (200, 90), (200, 91), (None, 5)], "age int, since int")
    as_of = date(2024, 7, 1)
    login = F.when(F.col("since").isNotNull(), F.date_sub(F.lit(as_of), F.col("since")))
    got = [r[0] for r in df.select(rules.user_status("age", login, as_of)).collect()]
    assert got == ["new", "inactive", "active", "inactive", "active"]


@pytest.mark.parametrize("days,label", [(-1, "new"), (29, "new"), (30, "growing"), (179, "growing"),
                                        (180, "established"), (364, "established"), (365, "veteran"),
                                        (None, "veteran")])
def test_tenure_segment(spark, days, label):
    assert _eval(spark, [days], "d int", rules.tenure_segment("d")) == [label]


@pytest.mark.parametrize("days,label", [(None, "never_logged_in"), (-1, "active_recent"), (7, "active_recent"),
                                        (8, "active_month"), (30, "active_month"), (31, "inactive_quarter"),
                                        (90, "inactive_quarter"), (91, "dormant")])
def test_recency_segment(spark, days, label):
    assert _eval(spark, [days], "d int", rules.recency_segment("d")) == [label]


@pytest.mark.parametrize("days,label", [(7, "new"), (8, "recent"), (30, "recent"), (31, "standard"),
                                        (90, "standard"), (91, "stale"), (None, "stale")])
def test_listing_age_segment(spark, days, label):
    assert _eval(spark, [days], "d int", rules.listing_age_segment("d")) == [label]


def test_geo_key(spark):
    df = spark.createDataFrame([("Gent", None, "9000"), ("a", None, ""), (None, None, None)],
                               "c string, s string, z string")
    assert [r[0] for r in df.select(rules.geo_key("c", "s", "z")).collect()] == ["Gent_9000", "a_", ""]


def test_base_price(spark):
    df = spark.createDataFrame([(2020, 100000), (1976, 150000), (None, 10), (2020, None)], "y long, km long")
    got = [r[0] for r in df.select(rules.base_price("y", "km", 2024)).collect()]
    assert [None if g is None else float(g) for g in got] == [41000.0, 2000.0, None, None]


def test_price_category(spark):
    got = _eval(spark, [9999.99, 10000.0, 24999.0, 25000.0, 39999.0, 40000.0, None], "p double", rules.price_category("p"))
    assert got == ["budget", "mid", "mid", "premium", "premium", "luxury", None]


def test_seller_user_id(spark):
    got = _eval(spark, ["S12", "S999999999", "bad", " s12", "12", "S", "S1x", None], "s string",
                rules.seller_user_id("s"))
    assert got == [12, 999999999, None, None, None, None, None, None]


def test_normalise_text_key(spark):
    got = _eval(spark, ["  ŠKODA Octavia ", "škoda octavia", "   ", "", None], "q string",
                rules.normalise_text_key("q"))
    assert got == ["škoda octavia", "škoda octavia", None, None, None]


def test_to_utc(spark):
    df = spark.createDataFrame([("2024-01-15 12:00:00",), ("2024-07-15 12:00:00",)], "t string")
    got = [r[0] for r in df.select(F.date_format(rules.to_utc(F.to_timestamp("t"), "Europe/Brussels"),
                                                 "HH:mm")).collect()]
    assert got == ["11:00", "10:00"]


def test_long_seller_ids_are_read_whole(spark):
    df = spark.createDataFrame([("S" + "0" * 60 + "12",), ("S" + "9" * 60,)], "s string")
    assert [r[0] for r in df.select(rules.seller_user_id("s")).collect()] == [12, None]

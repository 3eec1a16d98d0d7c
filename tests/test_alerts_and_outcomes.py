"""Listing alerts, the anonymised copy of the users and search outcomes on small tables made up for the tests."""

from __future__ import annotations

import random
import tempfile
from collections import Counter
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import functions as F

from marketlake.plans.alerts import matched_searches, matching_listings
from marketlake.plans.anonymise import rows_from_counts, shared_values
from marketlake.sources.tables import read_stream_folder
from marketlake.streaming import outcomes


def test_alerts_equal_a_comparison_of_all_searches_with_all_listings(spark):
    draw = random.Random(5)
    words = ["Red", "blue", "van", "Old", "city", "diesel"]
    listings = [(i, date(2024, 6, 25 + draw.randrange(3)), " ".join(draw.choices(words, k=4))) for i in range(60)]
    searches = [(draw.choice([None, *range(12)]), draw.choice([None, " ", "boat", "\t".join(draw.choices(words, k=draw.randrange(1, 4)))]))
                for _ in range(150)]
    # Two users with the same searches, one of them with more than one page of equal listings.
    searches += [(100, "Van"), (101, "vAN van")]
    got = matching_listings(spark.createDataFrame(searches, "user_id long, search_query string"),
                            spark.createDataFrame(listings, "listing_id long, listing_date date, words string"), 5)
    expected = set()
    for user in {u for u, _ in searches if u is not None}:
        matches = Counter(i for u, q in searches if u == user and q and q.split()
                          for i, _, text in listings if set(q.lower().split()) <= set(text.lower().split()))
        best = sorted(matches, key=lambda i: (-matches[i], -listings[i][1].toordinal(), i))[:5]
        expected |= {(user, rank, i, matches[i]) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in got.collect()} == expected and len(expected) > 50


def test_every_shown_combination_is_shared(spark):
    places = [("A", "a")] * 12 + [("A", "b")] * 3 + [("B", f"b{i}") for i in range(10)] + [("C", None)] * 9 + [(None, "d")] * 3
    users = [(kind, 2023, *place, i % 3 > 0, "dormant") for kind in ("buyer", None) for i, place in enumerate(places)]
    users += [("admin", None, "Z", "z", None, "dormant")] * 9
    columns = "user_type string, created_year int, state string, city string, email_verified boolean, recency_segment string"
    counted = spark.createDataFrame(users, columns).groupBy("user_type", "created_year", "state", "city", "email_verified", "recency_segment").count()
    rows = rows_from_counts(shared_values(counted.withColumnRenamed("count", "users")), "users", at_once=4).collect()
    shared = Counter(tuple(r)[:5] for r in rows)
    assert len(rows) == len(users)
    assert all(n >= 10 for (level, *_), n in shared.items() if level < 4)
    assert shared == {(1, "buyer", 2023, "A", "a"): 12, (2, "buyer", 2023, "B", None): 10, (3, "buyer", 2023, None, None): 15,
                      (1, None, 2023, "A", "a"): 12, (2, None, 2023, "B", None): 10, (3, None, 2023, None, None): 15, (4, None, None, None, None): 9}


def test_search_outcomes_are_corrected_by_late_rows_after_a_restart(spark):
    noon = datetime(2024, 3, 1, 12, tzinfo=timezone.utc)
    day = timedelta(days=1)
    tick = timedelta(microseconds=1)
    searches = [(1, 1, " Van", noon), (2, 2, "van", noon), (3, 3, "VAN ", noon), (4, 4, "bus", noon), (5, None, "bus", noon), (6, 1, " ", noon)]
    engagements = [(1, "view", noon + day), (2, "contact", noon + day + tick), (2, "contact", noon - tick), (4, "view", noon), (None, "contact", noon)]
    late = [(3, "contact", noon + timedelta(hours=13)), (4, "contact", noon)]
    work = tempfile.mkdtemp(prefix="outcomes-")
    s_schema, e_schema = "search_id long, user_id long, search_query string, event_ts timestamp", "user_id long, action_type string, event_ts timestamp"

    def arrive(rows: list, schema: str, name: str) -> None:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{work}/{name}")

    def run() -> set:
        outcomes.run_outcomes(read_stream_folder(spark, f"{work}/s", spark.read.parquet(f"{work}/s").schema, 1),
                              read_stream_folder(spark, f"{work}/e", spark.read.parquet(f"{work}/e").schema, 1), f"{work}/out")
        return {tuple(r) for r in outcomes.search_outcomes(spark, f"{work}/out").collect()}

    arrive(searches[:5], s_schema, "s")
    arrive(engagements, e_schema, "e")
    assert run() == {("van", 3, 1, 0), ("bus", 1, 1, 0)}
    arrive(searches[5:], s_schema, "s")
    arrive(late + engagements, e_schema, "e")
    assert run() == {("van", 3, 2, 1), ("bus", 1, 1, 1)}
    assert run() == {("van", 3, 2, 1), ("bus", 1, 1, 1)}


def test_users_of_one_query_with_many_matches_are_dealt_to_several_tasks(spark):
    searches = spark.range(1000).selectExpr("id AS user_id", "'made up' AS query", "1L AS n")
    found = spark.range(50).selectExpr("'made up' AS query", "'made up ' || id AS text")
    tasks = matched_searches(searches, found, rows_per_task=2000).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 50_000
    assert max(r["count"] for r in tasks) < 25_000

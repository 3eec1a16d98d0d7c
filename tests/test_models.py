"""Queries without a single exact SQL answer: brute-force checks, bounds and held-out accuracy."""

from __future__ import annotations

import math
import re
from collections import defaultdict

import pandas as pd
from pyspark.sql import functions as F

from marketlake.plans import price_model, users
from marketlake.plans.silver import listings_current


def _union_find_clusters(pdf: pd.DataFrame) -> dict[int, int]:
    parent: dict[int, int] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    owners: dict[str, int] = {}
    for row in pdf.itertuples(index=False):
        uid = int(row.user_id)
        find(uid)
        email = None if row.email is None else str(row.email).strip(" ").lower()
        phone = None if row.phone_number is None else re.sub(r"[^0-9+\-]", "", str(row.phone_number))
        for kind, value in (("e", email), ("p", phone)):
            if value:
                key = f"{kind}:{value}"
                if key in owners:
                    union(uid, owners[key])
                else:
                    owners[key] = uid
    return {u: find(u) for u in parent}


def test_identity_resolution_matches_union_find(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in users.identity_clusters(spark, raw).collect()}
    expected = _union_find_clusters(raw.select("user_id", "email", "phone_number").toPandas())
    sizes = defaultdict(int)
    for root in expected.values():
        sizes[root] += 1
    assert got == {u: (root, sizes[root]) for u, root in expected.items()}


def test_identity_resolution_links_transitively(spark):
    # Made-up contacts: 1 and 2 share an e-mail, 2 and 3 a phone, 4 is alone.
    rows = [(3, "c@x", "+1"), (2, " B@X", "+1"), (1, "b@x ", None), (4, "d@x", ""), (5, None, "n/a")]
    df = spark.createDataFrame(rows, "user_id long, email string, phone_number string")
    got = {r.user_id: (r.cluster_id, r.cluster_size) for r in users.identity_clusters(spark, df).collect()}
    assert got == {1: (1, 3), 2: (1, 3), 3: (1, 3), 4: (4, 1), 5: (5, 1)}


def test_price_model_beats_median_on_held_out_sales(spark, sf001):
    listings = listings_current(spark.read.parquet(f"{sf001}/listing_dumps.parquet"))
    rows = price_model.training_rows(spark.read.parquet(f"{sf001}/transactions.parquet"), listings)
    bucket = F.pmod(F.xxhash64("listing_id"), F.lit(5))
    train, test = rows.filter(bucket != 0), rows.filter(bucket == 0)
    model = price_model.fit_price_model(train)
    held_out = price_model.absolute_error(model, test).first()
    median = train.select(F.median(F.exp("label"))).first()[0]
    baseline = test.select(F.avg(F.abs(F.exp("label") - F.lit(median)))).first()[0]
    assert held_out.rows > 20
    assert held_out.mae < 0.6 * baseline


def test_price_estimate_covers_active_listings(spark, sf0001):
    out = price_model.price_estimate(spark, sf0001)
    listings = listings_current(spark.read.parquet(f"{sf0001}/listing_dumps.parquet"))
    assert out.count() == listings.filter("is_active").count()
    assert out.filter(F.col("estimated_price").isNull() | (F.col("estimated_price") <= 0)).count() == 0

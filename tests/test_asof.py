"""The as-of join against a search through all observations, with ties, gaps and a key with very many observations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from marketlake.operators.asof import as_of_join

START = datetime(2024, 1, 1, tzinfo=timezone.utc)


def moment(hours):
    return START + timedelta(hours=hours)


def made_up_rows():
    draw = random.Random(3)
    seen = [(k, moment(draw.randint(0, 200)), draw.choice([None, "a", "b", "c"]), draw.randint(0, 5)) for k in (1, 2, 3) for _ in range(40)]
    seen += [(9, START + timedelta(minutes=i), "hot", i) for i in range(5000)]
    seen += seen[:20] + [(None, moment(1), "x", 1), (4, None, "x", 1), (5, moment(100), "late", 1)]
    rows = [(i, draw.choice([1, 2, 3, 9]), moment(draw.randint(-5, 210))) for i in range(300)]
    return rows + [(300, 4, moment(5)), (301, 5, moment(99)), (302, 5, moment(100)), (303, None, moment(5)), (304, 1, None), (305, 7, moment(5)), (305, 7, moment(5))], seen


def by_definition(rows, seen, inclusive):
    out = []
    for i, key, at in rows:
        earlier = [(t, v is not None, v or "", n) for k, t, v, n in seen
                   if None not in (key, at, t) and k == key and (t < at or inclusive and t == at)]
        _, known, label, number = max(earlier, default=(None, False, "", None))
        out.append((i, key, at, label if known else None, number))
    return sorted(out, key=str)


@pytest.mark.parametrize("inclusive", [False, True])
@pytest.mark.parametrize("hours", [1, 24, 10_000])
def test_matches_the_definition(spark, inclusive, hours):
    rows, seen = made_up_rows()
    left = spark.createDataFrame(rows, "id long, key long, at timestamp").repartition(3)
    right = spark.createDataFrame(seen, "key long, seen timestamp, label string, number long").repartition(3)
    got = as_of_join(left, right, ["key"], "at", "seen", ["label", "number"], inclusive, hours * 3_600_000_000)
    assert got.columns == ["id", "key", "at", "label", "number"]
    plain = [(r.id, r.key, r.at and r.at.replace(tzinfo=timezone.utc), r.label, r.number) for r in got.collect()]
    assert sorted(plain, key=str) == by_definition(rows, seen, inclusive)


def test_nothing_known_and_nothing_asked(spark):
    rows, seen = made_up_rows()
    left = spark.createDataFrame(rows, "id long, key long, at timestamp")
    right = spark.createDataFrame(seen, "key long, seen timestamp, label string, number long")
    assert as_of_join(left.limit(0), right, ["key"], "at", "seen", ["label"]).collect() == []
    got = as_of_join(left, right.limit(0), ["key"], "at", "seen", ["label"]).collect()
    assert len(got) == len(rows) and all(r.label is None for r in got)

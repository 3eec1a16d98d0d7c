"""Type 2 history: versions, merges and their invariants."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from marketlake.operators.history import build_versions, merge_versions
from marketlake.plans import silver


def _ts(day: int) -> datetime:
    return datetime(2024, 1, day, tzinfo=timezone.utc)


def _obs(spark, rows):
    return spark.createDataFrame(rows, "k long, v string, extra string, ts timestamp")


def test_a_b_a_makes_three_versions(spark):
    obs = _obs(spark, [(1, "A", "x", _ts(1)), (1, "A", "y", _ts(2)), (1, "B", "z", _ts(3)), (1, "A", "w", _ts(4))])
    got = build_versions(obs, "k", "ts", ["v"]).orderBy("valid_from").collect()
    assert [(r.v, r.extra, r.valid_from.day, r.valid_to.day if r.valid_to else None, r.is_current, r.row_num)
            for r in got] == [("A", "y", 1, 3, False, 1), ("B", "z", 3, 4, False, 2), ("A", "w", 4, None, True, 3)]


def test_null_change_opens_version(spark):
    obs = _obs(spark, [(1, "X", "a", _ts(1)), (1, None, "b", _ts(2)), (1, None, "c", _ts(3))])
    got = build_versions(obs, "k", "ts", ["v"]).orderBy("valid_from").collect()
    assert [(r.v, r.extra, r.row_num) for r in got] == [("X", "a", 1), (None, "c", 2)]


def _history(spark, rows):
    return build_versions(_obs(spark, rows), "k", "ts", ["v"])


def test_merge_refreshes_untracked_and_keeps_absent_keys(spark):
    history = _history(spark, [(1, "A", "x", _ts(1)), (2, "Q", "q", _ts(1))])
    batch = _obs(spark, [(1, "A", "fresh", _ts(5))])
    merged = merge_versions(history, batch, "k", "ts", ["v"]).orderBy("k").collect()
    assert [(r.k, r.v, r.extra, r.valid_from.day, r.is_current, r.row_num) for r in merged] == [
        (1, "A", "fresh", 1, True, 1), (2, "Q", "q", 1, True, 1)]


def test_merge_twice_changes_nothing(spark):
    history = _history(spark, [(1, "A", "x", _ts(1))])
    batch = _obs(spark, [(1, "B", "y", _ts(3)), (3, "N", "n", _ts(3))])
    once = merge_versions(history, batch, "k", "ts", ["v"])
    twice = merge_versions(once, batch, "k", "ts", ["v"])
    cols = sorted(once.columns)
    assert once.select(cols).exceptAll(twice.select(cols)).count() == 0
    assert twice.select(cols).exceptAll(once.select(cols)).count() == 0
    rows = once.orderBy("k", "valid_from").collect()
    assert [(r.k, r.v, r.row_num, r.is_current) for r in rows] == [(1, "A", 1, False), (1, "B", 2, True),
                                                                  (3, "N", 1, True)]


def _same(a, b):
    cols = sorted(a.columns)
    return a.select(cols).exceptAll(b.select(cols)).count() == 0 and b.select(cols).exceptAll(a.select(cols)).count() == 0


def test_merge_in_load_order_equals_rebuild(spark, sf0001):
    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    rebuilt = silver.users_history(raw)
    merged = silver.merge_users(silver.users_history(silver.before_split(raw)), silver.from_split(raw))
    assert _same(rebuilt, merged)


def test_history_invariants(spark, sf0001):
    history = silver.users_history(spark.read.parquet(f"{sf0001}/user_dumps.parquet"))
    per_user = history.groupBy("user_id").agg(F.sum(F.col("is_current").cast("int")).alias("cur"))
    assert per_user.filter("cur <> 1").count() == 0
    assert history.select("surrogate_key").distinct().count() == history.count()
    # Intervals chain without gaps or overlaps: each valid_to is the next version's valid_from.
    chained = history.alias("a").join(history.alias("b"), (F.col("a.user_id") == F.col("b.user_id"))
                                      & (F.col("a.row_num") + 1 == F.col("b.row_num")))
    assert chained.filter(F.col("a.valid_to") != F.col("b.valid_from")).count() == 0
    assert chained.count() == history.filter(~F.col("is_current")).count()


def test_cleaning_twice_equals_once(spark, sf0001):
    from marketlake.functions import rules

    raw = spark.read.parquet(f"{sf0001}/user_dumps.parquet")
    once = raw.select(rules.clean_email("email").alias("e"), rules.clean_phone("phone_number").alias("p"),
                      rules.default_first_name("first_name").alias("f"))
    twice = once.select(rules.clean_email("e").alias("e"), rules.clean_phone("p").alias("p"),
                        rules.default_first_name("f").alias("f"))
    assert once.exceptAll(twice).count() == 0


def _python_versions(rows):
    """Plain-Python type 2 history of (key, value, extra, day) rows, one row per key and day."""
    out = []
    by_key = {}
    for k, v, extra, day in sorted(rows, key=lambda r: (r[0], r[3])):
        by_key.setdefault(k, []).append((v, extra, day))
    for k, obs in by_key.items():
        runs = []
        for v, extra, day in obs:
            if runs and runs[-1]["v"] == v:
                runs[-1].update(extra=extra)
            else:
                runs.append({"v": v, "extra": extra, "from": day})
        for i, r in enumerate(runs):
            to = runs[i + 1]["from"] if i + 1 < len(runs) else None
            out.append((k, r["v"], r["extra"], r["from"], to, to is None, i + 1))
    return sorted(out, key=lambda r: (r[0], r[3]))


def test_versions_match_python_on_random_sequences(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    observation = st.tuples(st.integers(1, 3), st.sampled_from(["A", "B", None]), st.sampled_from(["x", "y"]),
                            st.integers(1, 12))

    @settings(max_examples=15, deadline=None)
    @given(st.lists(observation, min_size=1, max_size=12, unique_by=lambda r: (r[0], r[3])))
    def check(rows):
        df = spark.createDataFrame([(k, v, e, _ts(d)) for k, v, e, d in rows],
                                   "k long, v string, extra string, ts timestamp")
        got = sorted(((r.k, r.v, r.extra, r.valid_from.day, r.valid_to.day if r.valid_to else None,
                       r.is_current, r.row_num) for r in build_versions(df, "k", "ts", ["v"]).collect()),
                     key=lambda r: (r[0], r[3]))
        assert got == _python_versions(rows)

    check()


def _local(dt):
    """A collected timestamp comes back as a naive local time."""
    return dt.astimezone().replace(tzinfo=None) if dt is not None else None


def _python_price_versions(rows):
    """Price versions by a plain walk over each listing's sorted, de-duplicated priced rows."""
    out = []
    for k in sorted({r[0] for r in rows}):
        seen = sorted({(ts, p) for key, ts, p in rows if key == k and p is not None})
        starts = [(ts, p) for i, (ts, p) in enumerate(seen) if i == 0 or p != seen[i - 1][1]]
        for i, (ts, p) in enumerate(starts):
            to = starts[i + 1][0] if i + 1 < len(starts) else None
            out.append((k, p, _local(ts), _local(to), to is None, i + 1))
    return sorted(out, key=lambda r: (r[0], r[2], r[1]))


def _price_rows(spark, rows):
    return spark.createDataFrame(rows, "listing_id long, changed_at timestamp, price decimal(12,2)")

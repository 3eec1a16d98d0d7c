"""Targets, quotas and the mix against direct calculations, on small made-up tables."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.mixing import highest_quotients, mixed, mixed_documents


def targets_by_rounds(sizes: dict, weights=(5, 2, 1), most=3) -> dict:
    """Share out what is left by weight, fix the sources that reach their limit, and again."""
    names = sorted(sizes, key=lambda x: (x is None, x))
    weight = {x: weights[i % len(weights)] for i, x in enumerate(names)}
    left, free, target = float(sum(sizes.values())), set(names), {}
    while free:
        unit = left / sum(weight[x] for x in free)
        full = {x for x in free if weight[x] * unit > most * sizes[x]}
        for x in full or free:
            target[x] = most * sizes[x] if full else weight[x] * unit
        left -= sum(target[x] for x in full)
        free = free - full if full else set()
    return target


def test_quotas_are_those_of_one_seat_after_the_other():
    draw = np.random.default_rng(2)
    for _ in range(300):
        sizes = draw.integers(0, draw.choice([5, 1000]), draw.integers(1, 12)).astype(float)
        seats = int(draw.integers(0, 60))
        plain = np.zeros(len(sizes), int)
        for _ in range(seats if sizes.sum() else 0):
            plain[np.argmax(sizes / (2 * plain + 1))] += 1
        assert (highest_quotients(sizes, seats) == plain).all()


def made_up_rows(draw, sources):
    rows = [(i, " ".join(["w"] * draw.choice([1, 5, 30, 200])), draw.choice(sources)) for i in range(400)]
    return rows + [(900, None, "a"), (901, "", "b"), (902, " \t\n", None), (5, rows[5][1], rows[5][2]), (None, "x y z", "a")]


@pytest.mark.parametrize("sources", [["a", "b", "c", None], ["a", "a", "a", "a", "a", "b", "Z", "é"], ["only"], list("abcdefghijkl") + ["a"] * 40])
def test_every_source_comes_near_its_target(spark, sources):
    rows = made_up_rows(random.Random(4), sources)
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("size", F.lit("clash"))
    got = mixed(spark, docs).collect()
    assert Counter((r["doc_id"], r["size"]) for r in got) == Counter((i, len((t or "").split())) for i, t, _ in rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for r in got:
        assert 0 <= r["taken"] <= 3 * r["size"]
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
    expected = targets_by_rounds(sizes)
    for r in got:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(expected[r["source"]])
    assert all(abs(taken[x] - expected[x]) <= 2 for x in sizes)
    again = mixed(spark, docs.repartition(5)).collect()
    assert Counter(map(tuple, got)) == Counter(map(tuple, again))


def test_documents_stand_in_the_mix_as_often_as_taken(spark):
    rows = made_up_rows(random.Random(6), ["a", "b", "c"])
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("times", F.lit("clash"))
    out = mixed_documents(spark, docs)
    assert out.columns == docs.columns
    expected = Counter()
    for r in mixed(spark, docs).collect():
        if r["taken"]:
            expected[r["doc_id"]] += int(r["taken"] / r["size"] + 0.5)
    assert Counter(r["doc_id"] for r in out.collect()) == +expected


def test_no_rows_and_no_words(spark):
    schema = "doc_id long, text string, source string"
    assert mixed(spark, spark.createDataFrame([], schema)).collect() == []
    assert [r["taken"] for r in mixed(spark, spark.createDataFrame([(1, None, None), (2, "", "a")], schema)).collect()] == [0, 0]

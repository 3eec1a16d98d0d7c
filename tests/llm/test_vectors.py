"""Embedding duplicates and neighbours against comparisons of all pairs, on made-up vectors and whole tables."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from marketlake.llm import embedding_duplicates, vector_search
from marketlake.llm.embedding_duplicates import duplicate_vectors
from marketlake.llm.vector_search import CodeIndex, embedding_neighbours, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, key string"


def usable_rows(rows):
    return [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows
            if v and None not in v and np.isfinite(v).all() and any(v)]


def made_up_rows():
    draw, rows = np.random.default_rng(3), []
    for i in range(60):
        centre = draw.normal(size=12)
        rows += [(len(rows) + n, (centre + draw.normal(size=12) * 0.12 * n).tolist(), "x") for n in range(6)]
    copies = [(1000 + i, rows[7][1], None) for i in range(40)]
    odd = [(2000, None, "x"), (2001, [], "x"), (2002, [0.0] * 12, "x"), (2003, [None] + [1.0] * 11, "x"), (2004, [float("nan")] * 12, "x"),
           (2005, [float("inf")] + [1.0] * 11, "x"), (2006, [1.0, 2.0], "x"), (2007, [1.0, 2.0], "x"), (3, rows[3][1], "x")]
    return rows + copies + odd


def by_definition(rows, cosine):
    good = usable_rows(rows)
    links, label = {}, {i: i for i, _, _ in rows}
    for i, (a, x) in enumerate(good):
        links[i] = [j for j, (_, y) in enumerate(good) if i != j and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= cosine]
    for i in links:
        for j in links[i]:
            old, new = sorted((label[good[i][0]], label[good[j][0]]))[::-1]
            label = {k: new if v == old else v for k, v in label.items()}
    counts = {good[i][0]: len(found) for i, found in links.items()}
    return sorted((i, counts.get(i, 0), label[i], label[i] == i) for i, _, _ in rows)


@pytest.mark.parametrize("block", [4096, 50])
def test_duplicates_are_those_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_duplicates, "_BLOCK", block)
    rows = made_up_rows()
    got = duplicate_vectors(spark, spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == by_definition(rows, 0.9)


def test_a_comparison_needs_memory_in_proportion_to_its_vectors():
    n = 4000
    vectors = np.random.default_rng(3).normal(size=(n, 8)).astype(np.float32)
    table = pa.table({"key": [f"{i:05d}" for i in range(n)], "embedding": pa.array([*vectors]), "copies": [1] * n, "block": [i % 2 for i in range(n)]})
    tracemalloc.start()
    found = embedding_duplicates._compared(0.9)(table)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.num_rows and peak < 50_000_000


def test_no_vectors(spark):
    nothing = spark.createDataFrame([(1, None, "x")], SCHEMA)
    assert list(map(tuple, duplicate_vectors(spark, nothing).collect())) == [(1, 0, 1, True)]
    assert duplicate_vectors(spark, nothing.limit(0)).collect() == []
    assert nearest_neighbours(spark, nothing, nothing).collect() == []


def test_index_finds_every_code_within_the_radius():
    draw = np.random.default_rng(5)
    found = draw.integers(0, 256, (2000, 8)).astype(np.uint8)
    index = CodeIndex(found)
    for radius in (0, 7, 8, 20, 27, 64):
        distance = np.unpackbits(found ^ found[5], axis=1).sum(axis=1)
        assert (index.within(found[5], radius) == np.flatnonzero(distance <= radius)).all()


def nearest_by_definition(rows, queries, n):
    good = [(i, v) for i, v in usable_rows(rows) if len(v) == len(rows[0][1])]
    good = list({(i, v.tobytes()): (i, v) for i, v in good}.values())
    out = {}
    for q, x in good:
        if q in queries:
            scores = sorted(((-(x * y).sum(), i) for i, y in good if i != q))
            out[q] = [(i, -s) for s, i in scores[:n]]
    return out


def test_few_rows_are_ranked_exactly(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "_INDEX_BLOCK", 100)
    rows = [(i, [x * (1 + i % 3) for x in v] if v and None not in v else v, k) for i, v, k in made_up_rows() if i < 40 or i >= 1000]
    frame = spark.createDataFrame(rows, SCHEMA)
    got = nearest_neighbours(spark, frame.filter("vec_id % 4 = 0"), frame, neighbours=200, radius=1.0).collect()
    expected = nearest_by_definition(rows, {i for i, _, _ in rows if i % 4 == 0}, 200)
    assert {r["query_id"] for r in got} == set(expected)
    for q, near in expected.items():
        mine = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == q)
        assert [m[0] for m in mine] == list(range(1, len(near) + 1))
        assert [m[1] for m in mine] == [i for i, _ in near]
        assert np.allclose([m[2] for m in mine], [s for _, s in near], rtol=1e-12)


def test_recall_over_a_whole_table(spark, sf001):
    rows = [(r["vec_id"], r["embedding"], None) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    expected = nearest_by_definition(rows, {i for i, _, _ in rows if i % 20 == 0}, 20)
    got = embedding_neighbours(spark, sf001).collect()
    assert len(got) == sum(map(len, expected.values()))
    found = {(r["query_id"], r["vec_id"]) for r in got}
    assert np.mean([(q, i) in found for q, near in expected.items() for i, _ in near]) >= 0.95

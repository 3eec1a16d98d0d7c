"""Whole-number k-means against its definition, on made-up vectors and whole tables."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from marketlake.llm.centroid_clusters import cluster_vectors, coefficients, embedding_clusters, from_coefficients, nearest_centroids


def by_definition(rows, clusters=8, rounds=10):
    order = sorted(rows, key=lambda r: (hashlib.sha256(f"3:{r[0]}".encode()).hexdigest(), coefficients(np.array([r[1]]))[0].tolist()))
    centroids = [list(v) for _, v in order[:clusters]]
    x = np.array([v for _, v in rows])

    def assign():
        d = ((x[:, None] - np.array(centroids)[None]) ** 2).sum(axis=2)
        return d.argmin(axis=1), d.min(axis=1)

    for _ in range(rounds):
        number, _ = assign()
        for k in range(len(centroids)):
            mine = x[number == k]
            if len(mine):
                centroids[k] = [int(s) // len(mine) for s in mine.sum(axis=0)]
    number, distance = assign()
    return sorted((i, int(k), int(d)) for (i, _), k, d in zip(rows, number, distance)), centroids


def test_transform_keeps_distances_and_turns_back():
    rows = np.random.default_rng(1).integers(-5000, 5000, (50, 16))
    found = coefficients(rows)
    assert (from_coefficients(found) == rows).all()
    assert (((found[0] - found) ** 2).sum(axis=1) == 16 * ((rows[0] - rows) ** 2).sum(axis=1)).all()
    assert (np.abs(found[:, 0]) == np.abs(rows.sum(axis=1))).all()


def test_nearest_centroid_is_that_of_all_distances():
    draw = np.random.default_rng(2)
    for spread in (1, 3, 2000):
        rows, centroids = draw.integers(-spread, spread + 1, (500, 64)), draw.integers(-spread, spread + 1, (9, 64))
        centroids[7] = centroids[2]
        distance = ((rows[:, None] - centroids[None]) ** 2).sum(axis=2)
        number, found = nearest_centroids(coefficients(rows), coefficients(centroids))
        assert (number == distance.argmin(axis=1)).all() and (found == distance.min(axis=1)).all()


@pytest.mark.parametrize("n", [0, 1, 5, 300])
def test_clusters_are_those_of_the_definition(spark, n):
    draw = np.random.default_rng(n)
    rows = [(i, draw.integers(-60, 60, 8).tolist()) for i in range(n)]
    rows += [(1000 + i, rows[0][1]) for i in range(n // 3)] + rows[:3]
    frame = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, vector array<long>, cluster string").repartition(3)
    got, centroids = cluster_vectors(spark, frame)
    got = sorted((r["row"]["vec_id"], r["cluster"], r["distance"]) for r in got.collect())
    if n:
        assert (got, centroids.tolist()) == by_definition(rows)
    else:
        assert got == [] and len(centroids) == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    rows = [(r["vec_id"], [int(np.floor(float(c) * 1024)) for c in r["embedding"]])
            for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect() if r["embedding"]]
    expected, centroids = by_definition(rows)
    got = embedding_clusters(spark, folder).collect()
    assert sorted((r["vec_id"], r["cluster"], r["distance"]) for r in got) == expected
    inertia = {k: sum(d for _, c, d in expected if c == k) for k in range(8)}
    for r in got:
        text = ",".join(map(str, centroids[r["cluster"]]))
        assert r["centroid_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert (r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values()))

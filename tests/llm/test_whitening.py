"""Whitening against a decomposition of all rows at once, on made-up vectors and whole tables."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.whitening import fit_whitening, identity_error, whiten, whitened_embeddings


def check(spark, rows, components=8, rank=None):
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows.tolist())], "whitened long, v array<double>").repartition(3)
    fit = fit_whitening(frame, "v", components)
    centred = rows - rows.mean(axis=0)
    _, deviations, axes = np.linalg.svd(centred, full_matrices=False)
    rank = min(rank or components, components)
    assert np.allclose(fit.deviations[:rank], deviations[:rank] / np.sqrt(len(rows)), rtol=1e-9) and not fit.deviations[rank:].any()
    assert np.allclose(np.abs((fit.axes[:, :rank] * axes[:rank].T).sum(axis=0)), 1, atol=1e-9)
    assert np.allclose(fit.explained, (deviations ** 2 / (deviations ** 2).sum())[:components], atol=1e-12)
    got = whiten(frame, "v", fit)
    assert identity_error(got.select("whitened"), "whitened", rank) < 1e-8
    values = np.array([r["whitened"][:rank] for r in sorted(got.collect(), key=lambda r: r["row"]["whitened"])])
    assert np.allclose(values, centred @ fit.axes[:, :rank] / fit.deviations[:rank], atol=1e-7)
    return got


def test_axes_and_deviations(spark):
    draw = np.random.default_rng(1)
    check(spark, draw.normal(size=(300, 20)) @ draw.normal(size=(20, 20)) + 1000)


def test_badly_scaled_vectors(spark):
    draw = np.random.default_rng(2)
    turn = np.linalg.qr(draw.normal(size=(6, 6)))[0]
    check(spark, draw.normal(size=(400, 6)) * 10.0 ** -np.arange(6) @ turn, 6)


def test_vectors_in_fewer_dimensions(spark):
    draw = np.random.default_rng(3)
    got = check(spark, np.round(draw.normal(size=(200, 3)) * 50) @ np.round(draw.normal(size=(3, 12)) * 9), 8, rank=3)
    assert got.filter(F.exists(F.slice("whitened", 4, 5), lambda x: x.isNotNull())).count() == 0


def by_definition(rows):
    good = [(i, v) for i, v in rows if v is not None and None not in v and np.isfinite(v).all()]
    x = np.array([[int(np.floor(c * 1024)) + 100_000 for c in np.array(v, np.float32).astype(float)] for _, v in good], object)
    total, n = x.sum(axis=0), len(x)
    exact = ((n * x - total) ** 2).sum(axis=1)
    return {i: int(d) for (i, _), d in zip(good, exact)}, np.array((n * x - total) / n, float)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_whole_table(spark, sf001, name):
    folder = sf001.replace("sf0.01", name)
    rows = [(r["vec_id"], r["embedding"]) for r in spark.read.parquet(f"{folder}/embeddings.parquet").collect()]
    deviations, centred = by_definition(rows)
    got = whitened_embeddings(spark, folder).collect()
    assert len(got) == 8 * len(centred)
    assert all(r["deviation"] == deviations[r["vec_id"]] and r["n"] == len(centred) for r in got if rows.count((r["vec_id"], None)) == 0)
    values = np.linalg.eigvalsh(centred.T @ centred / len(centred))[::-1]
    assert all(np.isclose(r["explained"], values[r["component"] - 1] / values.sum(), rtol=1e-9) and r["identity_error"] < 1e-9 for r in got)


def test_few_and_odd_rows(spark, tmp_path):
    nan = float("nan")
    odd = [(1, None), (2, [1.0, None]), (3, [nan, 1.0]), (4, [])]
    for i, (rows, expected) in enumerate([(odd, 0), ([*odd, (5, [1.0, 2.0])], 2), ([(5, [1.0, 2.0]), (6, [1.0, 2.0]), (7, [3.0])], 5),
                                          ([(5, [0.0, 2.0]), (None, [1.0, 2.0]), (6, [1.0, 2.0])], 6)]):
        folder = str(tmp_path / str(i))
        spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{folder}/embeddings.parquet")
        got = whitened_embeddings(spark, folder).collect()
        assert len(got) == expected
        assert [r["whitened"] for r in got if r["component"] == 2] == [None] * sum(r["component"] == 2 for r in got)

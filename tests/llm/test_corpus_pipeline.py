"""The stages one after the other over a small table, as the pipeline runs them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from marketlake.sources.storage import new_folder


def test_stages_hand_on_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        folder = new_folder(spark, "test-stage")
        stage(spark, docs, sf0001).write.parquet(folder)
        docs = spark.read.parquet(folder)
        counts.append(docs.count())
        assert name == "packing" or docs.columns == columns
    assert counts[0] >= counts[1] > counts[2] >= counts[3] > 0 and counts[4] > 0
    assert docs.agg({"length": "max"}).first()[0] <= 4096


@pytest.mark.parametrize("kind", ["odd", "unlabelled", "empty"])
def test_small_and_odd_tables(spark, tmp_path, kind):
    # Texts of made-up words; every third source is missing.
    draw = random.Random(1)
    words = "the of and house garden water morning people city train".split()
    rows = [(i, " ".join(f"{draw.choice(words)}{draw.randint(0, 50)}" for _ in range(60)), None if kind == "unlabelled" else "en", "a" if i % 3 else None, 1)
            for i in range(30)]
    odd = [(100, None, "en", "a", None), (101, "", "en", None, None), (102, rows[0][1], "en", "b", 1)]
    table = {"odd": rows + odd, "unlabelled": rows, "empty": []}[kind]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    # The copy and the texts without words go; the mix of sources may leave a document out.
    assert packed <= set(range(30)) | {102} and not {0, 102} <= packed
    assert len(packed) >= (25 if table else 0)

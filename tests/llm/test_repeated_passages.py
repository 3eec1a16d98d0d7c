"""Passage removal against a direct reading of its rule, on small made-up texts and the odd rows."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from marketlake.llm import repeated_passages
from marketlake.llm.repeated_passages import remove_repeated_passages, without_repeated_passages


def by_definition(rows: list[tuple], size: int) -> list[tuple]:
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for _, text in rows]
    order = [float("inf") if doc is None else doc for doc, _ in rows]
    smallest: dict[tuple, float] = {}
    for doc, w in zip(order, words):
        for i in range(len(w) - size + 1):
            key = tuple(w[i:i + size])
            smallest[key] = min(doc, smallest.get(key, doc))
    out = []
    for (doc_id, _), doc, w in zip(rows, order, words):
        gone = {j for i in range(len(w) - size + 1) if smallest[tuple(w[i:i + size])] < doc for j in range(i, i + size)}
        out.append((doc_id, len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone)))
    return sorted(out, key=str)


def removed(spark, rows, size=4, **options):
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash")).repartition(3)
    got = remove_repeated_passages(spark, docs, size, **options)
    return sorted([(r["others"]["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got.collect()], key=str)


def made_up_rows():
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choice("a b c é d e 你好").split(" ")[0] + str(draw.randint(0, 3)) for _ in range(draw.randint(0, 40))))
            for i in range(60)]
    passage = "one passage of text that many of the texts share"
    rows += [(100 + i, f"{i} x{i}\t{passage}\n y{i}  {passage}" if i % 2 else passage) for i in range(20)]
    return rows + [(7, rows[7][1]), (8, "another text under an id in use " * 3), (None, passage), (None, passage),
                   (200, None), (201, ""), (202, " \n\t "), (203, "long " * 30_000 + passage), (0, passage)]


def test_matches_the_definition(spark):
    rows = made_up_rows()
    assert removed(spark, rows) == by_definition(rows, 4)


def test_a_sketch_that_overflows_changes_nothing(spark):
    rows = made_up_rows()
    assert removed(spark, rows, sketch_bits=20) == removed(spark, rows, sketch_bits=24)


def test_gaps_round_trip():
    import numpy as np

    for cells in ([0], [5, 6, 260, 261, 2000], [254, 255, 256, 511], list(range(0, 100_000, 255))):
        cells = np.array(cells)
        assert (repeated_passages._from_gaps(repeated_passages._gaps(cells)) == cells).all()


def test_no_rows(spark):
    assert removed(spark, []) == []


def test_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
    got = remove_repeated_passages(spark, docs).collect()
    assert sorted([(r["others"]["doc_id"], r["n_words"], r["n_removed"], r["kept_text"]) for r in got], key=str) == by_definition(rows, 13)


def test_documents_keep_their_columns_and_untouched_texts(spark):
    passage = "a passage of five words"
    docs = spark.createDataFrame([(1, passage, "a"), (2, f"before  it {passage}", "b"), (3, passage, "c"), (4, "two\n words", "d"), (5, None, "e")],
                                 "doc_id long, text string, kept_text string")
    got = without_repeated_passages(spark, docs, window_words=4)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [(1, passage, "a"), (2, "before it", "b"), (4, "two\n words", "d"), (5, None, "e")]

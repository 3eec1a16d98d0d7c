"""Benchmark passages against a direct reading of their rule, and suffix arrays against sorted lists, on made-up texts."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import benchmark_leaks
from marketlake.llm.benchmark_leaks import benchmark_contamination, benchmark_passages, without_benchmark_passages
from marketlake.llm.suffix_arrays import Texts, places, suffix_array


def words_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def by_definition(docs, items, size):
    windows = {}
    for item, text in items:
        w = words_of(text)
        for i in range(len(w) - min(size, len(w)) + 1 if w else 0):
            windows.setdefault(tuple(w[i:i + size]), set()).add(item)
    lengths = {len(x) for x in windows}
    out = []
    for doc, text in docs:
        w, hit, found = words_of(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if tuple(w[i:i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found |= windows[tuple(w[i:i + n])]
        out.append((doc, len(w), sorted(hit), sorted(map(str, found))))
    return sorted(out, key=str)


def longest_match(text, items):
    w, best = words_of(text), 0
    for _, item in items:
        other = words_of(item)
        run = [0] * (len(other) + 1)
        for x in w:
            run = [0] + [run[j] + 1 if x == y else 0 for j, y in enumerate(other)]
            best = max(best, *run)
    return best


def made_up_rows():
    draw = random.Random(4)
    text = lambda n, kinds: " ".join(draw.choice(kinds) for _ in range(n))
    items = [(i, text(draw.randint(4, 14), ["a", "b", "é", "d"])) for i in range(12)]
    items += [(50, "very " * 40), (51, "Short, item"), (52, None), (53, ""), (54, "--"), (3, "another text under an id in use"), (55, items[2][1])]
    docs = [(i, text(draw.randint(0, 60), ["a", "B", "É", "é", "d", "x", "a,b"])) for i in range(80)]
    docs += [(100 + i, f"x{i} {items[i][1].upper() if i % 2 else items[i][1]}. y") for i in range(10)]
    docs += [(200, None), (201, ""), (202, " \n"), (203, "very " * 3000), (204, "the short\nITEM"), (205, items[1][1]), (205, items[1][1]),
             (None, items[5][1]), (206, "word " * 50_000 + items[4][1])]
    return docs, items


def searched(spark, docs, items, size=4):
    frame = spark.createDataFrame(docs, "doc_id long, text string").withColumn("found", F.lit("clash")).repartition(3)
    got = benchmark_passages(spark, frame, spark.createDataFrame(items, "item_id long, text string"), size).collect()
    rows = []
    for r in got:
        found = r["found"]
        hit = [w for a, b in zip(found["first_words"], found["last_words"]) for w in range(a, b + 1)]
        rows.append((r["others"]["doc_id"], found["n_words"], hit, sorted(found["items"] or [])))
    return sorted(rows, key=str), got


def test_matches_the_definition(spark):
    docs, items = made_up_rows()
    rows, got = searched(spark, docs, items)
    assert rows == by_definition(docs, items, 4)
    for r in got:
        if r["found"]["n_words"] < 1000:
            longest = r["found"]["longest"]
            assert (longest is None) == (r["found"]["items"] is None)
            if longest:
                assert longest["words"] == longest_match(r["text"], items)
                texts = [words_of(t) for i, t in items if str(i) == longest["item"]]
                mine = words_of(r["text"])[longest["word"]:][:longest["words"]]
                assert any(t[longest["item_word"]:][:longest["words"]] == mine for t in texts)


def test_a_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    docs, items = made_up_rows()
    monkeypatch.setattr(benchmark_leaks, "BLOCK_BYTES", 200)
    assert searched(spark, docs, items)[0] == by_definition(docs, items, 4)


def test_nothing_to_look_for_or_in(spark):
    assert searched(spark, [], [(1, "a b c d")])[0] == []
    assert searched(spark, [(1, "a b c d")], [])[0] == [(1, 4, [], [])]
    assert searched(spark, [(1, "a b c d")], [(1, None)])[0] == [(1, 4, [], [])]


def test_documents_with_passages_go(spark):
    docs = spark.createDataFrame([(1, "x", "a b c d e"), (2, "y", "b c e"), (3, None, None)], "doc_id long, others string, text string")
    clean = without_benchmark_passages(spark, docs, spark.createDataFrame([(7, "B c D e")], "item_id long, text string"), 3)
    assert clean.columns == docs.columns and sorted(map(tuple, clean.collect())) == [(2, "y", "b c e"), (3, None, None)]


def test_whole_table(spark, sf0001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{sf0001}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted((r["doc_id"], r["n_words"], r["n_hit"], r["n_items"]) for r in benchmark_contamination(spark, sf0001).collect())
    expected = by_definition(docs, items, 10)
    assert got == sorted((d, n, len(hit), len(found)) for d, n, hit, found in expected)
    assert any(hit for _, _, hit, _ in expected)


def test_suffix_array_and_search():
    draw = np.random.default_rng(2)
    lengths = [0, 1, 30, 0, 200, 7]
    words, first = draw.integers(1, 4, sum(lengths)).astype(np.uint64), np.concatenate([[0], np.cumsum(lengths)])
    texts = Texts(words, first)
    suffixes = [words[i:texts.end[i]].tolist() for i in range(len(words))]
    order = suffix_array(texts, 200)
    assert [suffixes[i] for i in order] == sorted(suffixes)
    sought = Texts(draw.integers(1, 5, 60).astype(np.uint64), np.array([0, 60]))
    at, size = np.arange(50), draw.integers(1, 10, 50)
    low, high = places(texts, order, sought, at, size)
    for i in at:
        wanted = sought.words[i:i + size[i]].tolist()
        assert [suffixes[j][:size[i]] == wanted for j in order] == [low[i] <= k < high[i] for k in range(len(order))]

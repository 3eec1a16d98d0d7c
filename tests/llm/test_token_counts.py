"""Token counts against the tokenizer library, on made-up strings and whole documents."""

from __future__ import annotations

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from marketlake.llm import token_counts
from marketlake.llm.token_counts import TokenCounter, with_token_counts

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def counter():
    return TokenCounter(VOCABULARY)


def by_library(texts: list[str]) -> list[int]:
    from tokenizers import Tokenizer

    return [len(e.ids) for e in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]


def test_made_up_strings(counter):
    draw = random.Random(9)
    parts = ["'", "s", "re", "ll", " ", "  ", "\n", "\t", "a", "the", "The", "ing", "é", "你好", "😀", "1", "23", "½", "!", "--", "_", "\x1c", "\x85",
             " ", "　", "'s", "'ve", "'re", "'d", "I'm", "<|endoftext|>", "́", "ﬁ", "\x00", "zzzz", "aaaaaaaa", "hello", "world", "."]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randint(0, 12))) for _ in range(6000)]
    texts += ["".join(chr(draw.choice([draw.randint(1, 0x2FF), draw.randint(0x370, 0xD7FF)])) for _ in range(30)) for _ in range(300)]
    texts += ["a" * 5000, " " * 3000 + "x", "word " * 20_000]
    got = counter.count(pa.array(texts, pa.large_string())).tolist()
    wrong = [(t[:60], a, b) for t, a, b in zip(texts, got, by_library(texts)) if a != b]
    assert wrong == []


def test_starting_anew_changes_nothing(counter, monkeypatch):
    texts = pa.array(["some words", "that need states", "and more of them"], pa.large_string())
    whole = counter.count(texts).tolist()
    monkeypatch.setattr(token_counts, "_STATES", 1)
    assert [counter.count(texts.slice(i, 1))[0] for i in range(3)] == whole


def test_whole_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    texts = {r["doc_id"]: r["text"] or "" for r in docs.collect()}
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in with_token_counts(docs, VOCABULARY).select("whole.*", "n_tokens").collect()}
    assert got == {i: (len(t.encode()), n) for (i, t), n in zip(texts.items(), by_library(list(texts.values())))}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None), (1, ""), (None, "one two"), (None, "one two")], "doc_id long, text string").withColumn("n_tokens", F.lit("clash"))
    assert sorted(r["n_tokens"] for r in with_token_counts(docs, VOCABULARY).select("n_tokens").collect()) == [0, 0, 2, 2]
    assert with_token_counts(docs.limit(0), VOCABULARY).collect() == []

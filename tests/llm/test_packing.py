"""Packing: complete, gapless, near the lower bound, optimal where that can be enumerated; ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from marketlake.llm import packing
from marketlake.llm.packing import PackingPlan, packed, packed_documents, sequences, token_pieces

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def contents(plan: PackingPlan, counts: dict[int, int]) -> dict[int, list[tuple[int, int]]]:
    """(offset, length) of the pieces of each sequence."""
    out, runs = defaultdict(list), sorted(plan.runs)
    for i, (length, first, sequence, each, offset) in enumerate(runs):
        last = runs[i + 1][1] if i + 1 < len(runs) and runs[i + 1][0] == length else counts[length]
        for nr in range(last - first):
            out[sequence + nr // each].append((offset + nr % each * length, length))
    return out


def check_gapless(found: dict[int, list[tuple[int, int]]], capacity: int) -> None:
    for parts in found.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= capacity


def fewest(pieces: tuple[int, ...], capacity: int) -> int:
    @lru_cache(None)
    def rest(left: tuple[int, ...]) -> int:
        if not left:
            return 0
        first, others = left[-1], left[:-1]
        best = len(left)
        for n in range(len(others) + 1):
            for chosen in {c for c in combinations(range(len(others)), n) if first + sum(others[i] for i in c) <= capacity}:
                best = min(best, 1 + rest(tuple(x for i, x in enumerate(others) if i not in chosen)))
        return best

    return rest(tuple(sorted(pieces)))


def test_plans_hold_every_piece_once_and_are_near_the_optimum():
    draw, more = random.Random(1), 0
    for _ in range(150):
        pieces = [draw.randint(1, 20) for _ in range(draw.randint(1, 8))]
        counts = {n: pieces.count(n) for n in set(pieces)}
        plan = PackingPlan(counts, 20)
        found = contents(plan, counts)
        check_gapless(found, 20)
        assert sorted(n for parts in found.values() for _, n in parts) == sorted(pieces)
        assert len(found) == plan.sequences
        more += len(found) - fewest(tuple(pieces), 20)
    assert more <= 2


def test_fixed_sets_never_cost_a_sequence():
    draw = random.Random(8)
    for _ in range(120):
        pieces = tuple(draw.randint(3, 20) for _ in range(draw.randint(2, 8)))
        plan = PackingPlan({}, 20)
        plan.left = {n: pieces.count(n) for n in set(pieces)}
        plan.lengths, plan.used = sorted(plan.left), dict.fromkeys(plan.left, 0)
        plan._fix_dominant_sets()
        rest = tuple(n for n, c in plan.left.items() for _ in range(c))
        assert plan.sequences + fewest(rest, 20) == fewest(pieces, 20)


def test_many_pieces_fill_their_sequences():
    draw = np.random.default_rng(4)
    lengths, times = np.unique(np.minimum(draw.lognormal(6, 1, 200_000).astype(int) + 1, 4096), return_counts=True)
    plan = PackingPlan(dict(zip(lengths.tolist(), times.tolist())), 4096)
    assert plan.sequences <= 1.001 * np.dot(lengths, times) / 4096 + 1


def whole_texts() -> list[tuple]:
    texts = ["The cat's MAT, isn't 'it'?", None, "", " \n ", "é É ﬁ 你好 don't<|endoftext|>x <|endoftext|>", "a b c \x1c d\x85e", "é İ ΑΣ ΑΣ. 123 4½",
             "word " * 9_000, "word " * 4_095, "word " * 4_096, "same text", "same text"]
    return list(enumerate(texts)) + [(10, "same text"), (None, "no id")]


def test_ids_are_those_of_the_tokenizer_and_texts_survive(spark):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    docs = spark.createDataFrame(whole_texts(), "doc_id long, text string").withColumn("length", F.lit("clash")).repartition(3)
    out = packed(spark, token_pieces(docs, TOKENIZER))
    rows = out.collect()
    ids = defaultdict(list)
    for r in sorted(rows, key=lambda r: (str(r["doc_id"]), r["piece"])):
        ids[r["doc_id"]].append(np.frombuffer(r["ids"], "<u4").tolist())
        assert r["length"] == len(ids[r["doc_id"]][-1]) and r["start"] == 4096 * r["piece"]
    for doc_id, text in whole_texts():
        expected = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum(ids[doc_id], []) == expected * (2 if doc_id == 10 else 1)
    check_gapless({k: [(r["offset"], r["length"]) for r in rows if r["sequence_id"] == k] for k in {r["sequence_id"] for r in rows}}, 4096)
    for r in sequences(out).collect():
        assert r["ids"] == b"".join(p["ids"] for p in sorted(rows, key=lambda p: p["offset"]) if p["sequence_id"] == r["sequence_id"])


def test_words_are_remembered_and_forgotten(sf001, monkeypatch):
    import duckdb
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "_REMEMBERED", 2000)
    texts = [t or "" for (t,) in duckdb.connect().execute(f"SELECT text FROM '{sf001}/documents.parquet' LIMIT 300").fetchall()]
    tokenizer, library = packing.WordTokenizer(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    got = [ids for i in range(0, len(texts), 50) for ids in tokenizer.encode(texts[i:i + 50])]
    assert got == [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]


def test_digest_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    row = packed_documents(spark, docs, TOKENIZER).first()
    ids = token_pieces(docs, TOKENIZER).first()["ids"]
    assert (row["ids_crc32"], row["length"], row["offset"]) == (zlib.crc32(ids), 3, 0)
    assert packed_documents(spark, docs.limit(0), TOKENIZER).collect() == []

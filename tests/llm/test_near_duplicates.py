"""Near-duplicate classes against a comparison of all pairs, on made-up texts and the odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm.near_duplicates import aligned_similarity, drop_near_duplicates, near_duplicate_classes


def words(text) -> list[str]:
    return re.findall(r"[^\x00-\x2F:-@\[-`{-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def runs_of_five(text) -> list[tuple]:
    w, seen, out = words(text), Counter(), []
    for i in range(max(1, len(w) - 4) if w else 0):
        seen[tuple(w[i:i + 5])] += 1
        out.append((*w[i:i + 5], seen[tuple(w[i:i + 5])]))
    return out


def similarity(a: list, b: list) -> float:
    """By the plain quadratic table for the longest common subsequence."""
    best = [0] * (len(b) + 1)
    for x in a:
        row = [0]
        for j, y in enumerate(b):
            row.append(best[j] + 1 if x == y else max(best[j + 1], row[j]))
        best = row
    return best[-1] / (len(a) + len(b) - best[-1]) if a or b else 0.0


def made_up_texts() -> list[str]:
    draw = random.Random(11)
    originals = [[f"w{draw.randint(0, 900)}" for _ in range(draw.choice([8, 40, 90, 150]))] for _ in range(25)]
    texts = []
    for w in originals:
        texts.append(" ".join(w))
        for changes in (0, 1, 2, 6):
            v = list(w)
            for _ in range(changes):
                v[draw.randrange(len(v))] = f"new{draw.randint(0, 99)}"
            texts.append(", ".join(v).upper() + ".")
        texts.append(" ".join(w[len(w) // 2:] + w[:len(w) // 2]))
    return texts


def test_classes_are_those_of_all_pairs(spark):
    texts = made_up_texts()
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, " ,; "), (903, "two words"), (904, "Two, words!"), (905, "other words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("content", F.lit("extra")).repartition(3)
    got = {r["doc_id"]: (r["class_id"], r["kept"], r["class_size"]) for r in near_duplicate_classes(spark, docs).collect()}
    found = {i: runs_of_five(t) for i, t in rows}
    label = {i: i for i, _ in rows}
    for i, _ in rows:
        for j, _ in rows:
            if i < j and min(len(found[i]), len(found[j])) >= 0.8 * max(len(found[i]), len(found[j]), 1) \
                    and similarity(found[i], found[j]) >= 0.8:
                old, new = sorted((label[i], label[j]))[::-1]
                label = {k: new if v == old else v for k, v in label.items()}
    sizes = Counter(label.values())
    assert got == {i: (c, i == c, sizes[c]) for i, c in label.items()}
    assert max(sizes.values()) == 4


@pytest.mark.parametrize("least", [0.5, 0.8])
def test_alignment_is_exact_from_the_threshold_on(least):
    draw = random.Random(3)
    for _ in range(300):
        a = draw.sample(range(60), draw.randint(1, 40))
        b = [x for x in a if draw.random() < 0.93] + draw.sample(range(60, 99), draw.randint(0, 4))
        if draw.random() < 0.3:
            draw.shuffle(b)
        if b:
            whole = similarity(a, b)
            got = aligned_similarity(np.array(a, np.uint64), np.array(b, np.uint64), least)
            assert got == (whole if whole >= least else 0.0)


def test_one_row_of_each_class_stays(spark):
    text = "a text of more than five words that stands here several times"
    rows = [(1, text, "x"), (1, text, "x"), (2, text + " again", "y"), (None, text, None), (3, None, "z"), (3, None, "z"),
            (4, "", "z"), (5, "long " * 50_000, "z"), (6, "long " * 50_001, None), (1, "another text under the same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, copy_nr string")
    kept = drop_near_duplicates(spark, docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], (r["text"] or "")[:9]) for r in kept.collect()) == [
        (1, "a text of"), (1, "another t"), (3, ""), (4, ""), (5, "long long")]


def test_no_rows(spark):
    assert near_duplicate_classes(spark, spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_copies_that_are_alike_only_through_their_original(spark):
    # Each copy changes other words of the original, so two copies differ twice as much as a copy and the original.
    draw = random.Random(4)
    original = [f"w{i}" for i in range(400)]
    texts = [" ".join(original)]
    for copy in range(150):
        changed = list(original)
        for at in draw.sample(range(5, 390), 8):
            changed[at] = f"c{copy}n{at}"
        texts.append(" ".join(changed))
    docs = spark.createDataFrame([(1000 - i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    got = near_duplicate_classes(spark, docs).collect()
    alike = {1000 - i for i, text in enumerate(texts) if jaccard(texts[0], text) >= 0.8}
    assert len(alike) > 140
    assert len({r["class_id"] for r in got if r["doc_id"] in alike}) == 1


def test_twins_in_a_large_family_meet(spark):
    # All texts share most of their wording but are just too different; each has one twin that is alike enough.
    common, texts = [f"w{i}" for i in range(300)], []
    for family in range(400):
        one = [f"f{family}n{i}" if i % 40 == 20 and i < 280 else w for i, w in enumerate(common)]
        two = [f"t{family}n{i}" if i % 40 == 0 and 0 < i < 280 else w for i, w in enumerate(one)]
        texts += [" ".join(one), " ".join(two)]
    assert all(jaccard(texts[i], texts[i + 1]) >= 0.8 for i in range(0, 800, 2))
    assert max(jaccard(texts[0], text) for text in texts[2:]) < 0.8
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(spark, docs).collect()}
    assert got == {i: i - i % 2 for i in range(800)}


def jaccard(a: str, b: str) -> float:
    x, y = ({tuple(w[i:i + 5]) for i in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(x & y) / len(x | y)

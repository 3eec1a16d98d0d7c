"""Licence detection against a direct search for the base phrases, and on sentences made up for the test."""

from __future__ import annotations

import random
import re
import time

from pyspark.sql import functions as F

from marketlake.llm.license_rules import BASE_PHRASES, LONGEST, rules
from marketlake.llm.license_scan import document_licenses, scan_licenses


def base_places(text) -> tuple:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for p in [phrase.split()]
             for i in range(len(words)) if words[i:i + len(p)] == p]
    starts = [i for i, _ in found]
    return (len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found})))


def test_there_are_hundreds_of_rules_and_each_begins_with_its_keyword():
    found = rules()
    assert len(found) > 400
    for r in found:
        assert re.match(re.escape(r.keyword) + r"(?: |\(|$)", r.pattern) and not re.search(r"[*+]", r.pattern)
        assert r.pattern.replace("?: ", "").count(" ") + r.pattern.count("(?: ") < LONGEST


def test_whole_table(spark, sf001):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    got = document_licenses(spark, sf001).collect()
    assert {r["doc_id"]: tuple(r)[1:6] for r in got} == {i: base_places(t) for i, t in texts.items()}
    assert sum(r["n_base"] for r in got) > 10
    assert all(0 <= r["score"] <= 1 and set(r["base_labels"].split(",")) <= set(r["labels"].split(",")) | {""} for r in got)


def test_made_up_sentences(spark):
    texts = [("Licensed under the Apache License, Version 2.0.", ["apache"]), ("MIT License! mit-license MIT license", ["mit"]),
             ("the GNU Lesser General Public License v3", ["gpl", "lgpl"]), ("SPDX-License-Identifier: BSD 3-Clause License", ["bsd"]),
             ("available under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]), ("This work is under a Creative Commons Attribution-ShareAlike 4.0 licence", ["cc-by-sa"]),
             ("Permission is hereby granted, free of charge, to any person obtaining a copy of", ["mit"]), ("no such thing", []),
             ("Kit license, admit license, mit licenses", []), (None, []), ("", []), ("\x00 .,", []), ("é" * 5 + " word " * 40_000 + "mit license", ["mit"])]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(texts)] * 2, "doc_id long, text string").withColumn("words", F.lit("clash"))
    got = scan_licenses(docs).collect()
    assert len(got) == 2 * len(texts)
    for r in got:
        text, labels = texts[r["doc_id"]]
        assert sorted({d["label"] for d in r["detections"]}) == labels, text
        assert r["n_words"] == base_places(text)[0] and sum(d["base"] for d in r["detections"]) == base_places(text)[1]
    assert scan_licenses(docs.limit(0)).collect() == []


def shortest_matches(pattern: str) -> list[str]:
    """What a pattern matches without its optional parts, for each of its alternatives."""
    pattern = re.sub(r"\[(.)[^]]*\]", r"\1", pattern)
    while optional := re.search(r"\((?:\?:)[^()]*\)\?", pattern):
        pattern = pattern.replace(optional[0], "")
    pattern = re.sub(r"[^)]\?(?!:)", "", pattern)
    if group := re.search(r"\(\?:([^()]*)\)", pattern):
        return [text for part in group[1].split("|") for text in shortest_matches(pattern.replace(group[0], part, 1))]
    return [pattern]


def test_the_shortest_match_of_every_rule_is_found(spark):
    texts = [(text, r.label) for r in rules() for text in shortest_matches(r.pattern)]
    assert all(any(re.fullmatch(r.pattern, text) for r in rules() if r.label == label) for text, label in texts)
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(texts)], "doc_id long, text string")
    missed = [texts[r["doc_id"]] for r in scan_licenses(docs).collect() if not r["detections"]]
    assert missed == []


def test_plan_has_no_python_and_no_shuffle(spark, sf0001):
    plan = document_licenses(spark, sf0001)._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan and "Exchange" not in plan


def by_definition(text: str) -> list[tuple]:
    """Every match of every rule that no better one contains, by comparing all with all."""
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    tried = [(phrase.split()[0], phrase, label, 0, True) for phrase, label in BASE_PHRASES.items()]
    tried += [(r.keyword, r.pattern, r.label, r.priority, False) for r in rules()]
    found = []
    for i, word in enumerate(words):
        ahead = " ".join(words[i:i + LONGEST])
        for keyword, pattern, label, priority, base in tried:
            if keyword == word and (match := re.match(f"(?:{pattern})(?= |\\Z)", ahead)):
                found.append((i, i + match[0].count(" ") + 1, label, priority, base))
    better = lambda o, d: o[0] <= d[0] and o[1] >= d[1] and (o[3] > d[3] or o[3] == d[3] and o[1] - o[0] > d[1] - d[0])
    return sorted(d for d in found if d[4] or not any(better(o, d) for o in found))


def test_contained_matches_go_as_when_all_are_compared(spark):
    draw = random.Random(8)
    pieces = [text for r in rules()[::7] for text in shortest_matches(r.pattern)] + list(BASE_PHRASES) + ["version 2", "the", "or later", "licensed under the"]
    texts = [" ".join(draw.choice(pieces) for _ in range(draw.randint(1, 12))) for _ in range(150)] + ["see the mit license\x85", "mit license\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for r in scan_licenses(docs).collect():
        got = sorted((d["start"], d["end"], d["label"], d["priority"], d["base"]) for d in r["detections"])
        assert got == by_definition(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_a_list_of_very_many_licences_takes_linear_time(spark):
    def seconds(lines: int) -> float:
        docs = spark.createDataFrame([(1, "name, MIT License, Apache License 2.0\n" * lines)], "doc_id long, text string")
        begin = time.perf_counter()
        assert scan_licenses(docs).select(F.size("detections")).first()[0] >= 2 * lines
        return time.perf_counter() - begin

    seconds(100)
    assert seconds(24_000) < 3 * 4 * max(seconds(6_000), 0.5)

"""Licence statements in texts, found with DataFrame functions only.

A cheap test for keywords sorts out most texts. In the rest, each word with which a signature can begin is
looked at: the signatures of that keyword are tried on the words from there on. Detections that lie
within one of higher priority, or of equal priority and greater length, are dropped.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.license_rules import BASE_PHRASES, LONGEST, Rule, rules
from marketlake.sources.tables import read_table

_NO_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_FOUND = "array<array<struct<start:int,end:int,label:string,priority:int,confidence:double,base:boolean>>>"


def _by_keyword(found: list[Rule]) -> Column:
    """The rules as a constant map from keyword to an array of rules."""
    base = [(phrase.split()[0], phrase, label, 0, 0.7, True) for phrase, label in BASE_PHRASES.items()]
    groups: dict[str, list[Column]] = {}
    for keyword, pattern, label, priority, confidence, is_base in [*base, *((*r, False) for r in found)]:
        groups.setdefault(keyword, []).append(F.struct(
            F.lit(f"^(?:{pattern})(?= |\\z)").alias("pattern"), F.lit(label).alias("label"), F.lit(priority).alias("priority"),
            F.lit(confidence).alias("confidence"), F.lit(is_base).alias("base")))
    return F.create_map(*[x for keyword, group in groups.items() for x in (F.lit(keyword), F.array(*group))])


def _detections(words: Column, found: list[Rule]) -> Column:
    """Every match of every rule: for each word at which any begins, in order, an array of those."""
    keywords = sorted({r.keyword for r in found} | {phrase.split()[0] for phrase in BASE_PHRASES})
    by_keyword = _by_keyword(found)
    starts = F.filter(F.transform(words, lambda word, i: F.when(word.isin(keywords), i)), lambda i: i.isNotNull())

    def at(i: Column) -> Column:
        ahead = F.array_join(F.slice(words, i + 1, F.lit(LONGEST)), " ")
        tried = F.transform(F.element_at(by_keyword, F.get(words, i)), lambda r: F.struct(
            r.alias("rule"), F.regexp_substr(ahead, r["pattern"]).alias("match")))
        return F.transform(F.filter(tried, lambda t: t["match"].isNotNull()), lambda t: F.struct(
            i.alias("start"), (i + F.size(F.split(t["match"], " "))).alias("end"), t["rule"]["label"].alias("label"),
            t["rule"]["priority"].alias("priority"), t["rule"]["confidence"].alias("confidence"), t["rule"]["base"].alias("base")))

    return F.filter(F.transform(starts, at), lambda found: F.size(found) > 0)


def _not_contained(found: Column) -> Column:
    """The matches that no better one contains.

    No match is longer than LONGEST words, so one that contains another begins at one of as many words before it at most. Each match is
    compared with those only, and the work grows with the number of matches.
    """

    def left(group: Column, i: Column) -> Column:
        first = F.greatest(i - LONGEST, F.lit(0))
        near = F.flatten(F.slice(found, first + 1, i - first + 1))

        def hidden(d: Column) -> Column:
            return F.exists(near, lambda o: (o["start"] <= d["start"]) & (o["end"] >= d["end"]) & (
                (o["priority"] > d["priority"]) | (o["priority"] == d["priority"]) & (o["end"] - o["start"] > d["end"] - d["start"])))

        return F.filter(group, lambda d: d["base"] | ~hidden(d))

    return F.flatten(F.transform(found, left))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, detections) for every row; a detection has start, end, label, priority, confidence and base.

    Words are runs of letters, digits and characters beyond ASCII; A to Z count as a to z. ``start`` and ``end``
    count words from 0, ``end`` exclusive. Places of the base phrases are always among the detections. A
    NULL text is an empty one. Columns other than ``doc_id`` and ``text`` are not read.
    """
    found = rules()
    joined = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), _NO_WORD, " "))
    # Every signature holds one of these, so a text without them needs no closer look.
    likely = F.col("joined").rlike(r"(?i)licen[sc]|gpl|cc|cddl|cecill|eupl|epl|mpl|asl|wtfpl|all rights|permission|redistribution|this |public domain|creative commons")
    lower = F.translate("joined", string.ascii_uppercase, string.ascii_lowercase)
    detections = _not_contained(F.col("matches"))
    return (docs.select("doc_id", joined.alias("joined"))
            .withColumn("n_words", F.when(F.col("joined") == "", 0).otherwise(F.regexp_count("joined", F.lit(" ")) + 1).cast("long"))
            .withColumn("words", F.when(likely, F.split(lower, " ")))
            .withColumn("matches", F.coalesce(_detections(F.col("words"), found).cast(_FOUND), F.array().cast(_FOUND)))
            .select("doc_id", "n_words", detections.alias("detections")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: places of the base phrases, the licences found, and how sure the surest detection is."""
    scanned = scan_licenses(read_table(spark, tables_dir, "documents"))
    base = F.filter("detections", lambda d: d["base"])
    starts = F.transform(base, lambda d: d["start"].cast("long"))

    def listed(found: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(found, lambda d: d["label"]))), ",")

    return scanned.select("doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
                          F.array_max(starts).alias("last_word"), listed(base).alias("base_labels"), listed("detections").alias("labels"),
                          F.coalesce(F.array_max(F.transform("detections", lambda d: d["confidence"])), F.lit(0.0)).alias("score"))

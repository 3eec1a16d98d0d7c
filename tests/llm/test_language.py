"""Language identification on held-out texts, and the effect of each kind of evidence. Texts are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlake.llm.language import (UNKNOWN, documents_in_known_languages, fit_language_model, identify_languages,
                                     page_languages, page_rows)

EN = "the house that they have built stands on the other side of the river and the people were there with their children"
DE = "das haus das sie gebaut haben steht auf der anderen seite des flusses und die leute waren mit ihren kindern dort"


def made_up_model(spark):
    rows = [(lang, " ".join(w[i:] + w[:i])) for lang, text in (("en", EN), ("de", DE)) for w in [text.split()] for i in range(15)]
    return fit_language_model(spark.createDataFrame(rows, "lang string, text string"))


def test_held_out_documents_and_pages(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held_out = F.xxhash64("doc_id") % 2 == 0
    model = fit_language_model(docs.filter(~held_out))
    rows = docs.filter(held_out & (F.length("text") > 60)).select(
        F.struct("doc_id", "lang").alias("whole"), "text", F.lit(None).cast("string").alias("declared"),
        *[F.lit("").alias(c) for c in ("host", "domain", "suffix")])
    got = identify_languages(spark, rows, model).select("whole.lang", "language").collect()
    assert len(got) > 300
    assert sum(r["lang"] == r["language"] for r in got) >= 0.98 * len(got)
    pages = page_languages(spark, sf001).join(page_rows(spark.read.parquet(f"{sf001}/pages.parquet")).select("whole.page_id", "declared"), "page_id").collect()
    assert len(pages) == spark.read.parquet(f"{sf001}/pages.parquet").count()
    assert sum(r["declared"] == r["language"] for r in pages) >= 0.97 * len(pages)


def test_declaration_and_address_decide_where_the_text_cannot(spark):
    rows = [(i, EN, "en", "en.example") for i in range(30)] + [(100 + i, DE, "de", "de.example") for i in range(30)]
    rows += [(200, "in it", "de", "de.example"), (201, "in it", "en", "en.example"), (202, EN, "de", "de.example"), (203, DE, None, None),
             (204, None, "en", "en.example"), (205, " 12 !?", "en", "en.example"), (206, "你好世界 " * 20, "zh", "en.example"), (207, DE * 3000, "xx", "x")]
    frame = spark.createDataFrame(rows, "id long, text string, declared string, host string").select(
        F.struct("id", F.lit("clash").alias("evidence")).alias("whole"), "text", "declared", "host", F.col("host").alias("domain"), F.lit("example").alias("suffix"))
    got = {r["id"]: (r["language"], r["probability"]) for r in identify_languages(spark, frame, made_up_model(spark)).select("whole.*", "language", "probability").collect()}
    assert len(got) == len(rows)
    assert {i: got[i][0] for i in range(200, 208)} == {200: "de", 201: "en", 202: "en", 203: "de", 204: UNKNOWN, 205: UNKNOWN, 206: UNKNOWN, 207: "de"}
    assert all(0 <= p <= 1 for _, p in got.values())


def test_rare_languages_are_known(spark):
    rows = [("en", f"{EN} {i}") for i in range(500)] + [("en", EN)] * 500 + [("de", DE), ("el", "το σπίτι που έχτισαν")]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    assert fit_language_model(labelled, sample_rows=5).languages == ["de", "el", "en", UNKNOWN]


def test_documents_without_a_language_go(spark):
    schema = "doc_id long, text string, lang string, source string, evidence string"
    rows = [(i, EN, "en", "a", None) for i in range(5)] + [(i, DE, "de", "b", "x") for i in range(5)] + [(9, None, "en", "a", None), (9, "", "en", None, None)]
    docs = spark.createDataFrame(rows, schema)
    got = documents_in_known_languages(spark, docs)
    assert got.columns == docs.columns and sorted(r["doc_id"] for r in got.collect()) == sorted([*range(5)] * 2)
    assert documents_in_known_languages(spark, docs.limit(0)).collect() == []

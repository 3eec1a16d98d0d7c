"""Language identification that weighs a text against what is declared and where it comes from.

Four kinds of evidence are multiplied as in Bayes' rule:

* the *text*: byte trigrams under a model of each language, fitted on a bounded number of labelled texts of each;
* the *declared* language, as reliable as declarations turn out to be over all rows;
* the *address*: languages of the other rows of the same host, smoothed with those of its domain, of its
  address suffix and of all rows, so a host with few rows leans on the level above.

Declarations and addresses are counted over all rows with the probabilities that the texts alone give.
The language ``und`` stands for none of the known ones; every trigram is equally likely in it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from marketlake.llm.wordarrays import runs, text_bytes
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

UNKNOWN = "und"
_TRIGRAMS = 1 << 16
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint32)
_LOWER[65:91] += 32
_LOWER[~_LETTER] = 32


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(trigram of letters and word ends, text it stands in). Anything but letters counts as one space."""
    data, offsets = text_bytes(texts)
    letters = _LOWER[data]
    if len(letters) < 3:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    code = (letters[:-2] * np.uint32(0x9E3779B1) ^ letters[1:-1] * np.uint32(0x85EBCA6B) ^ letters[2:] * np.uint32(0xC2B2AE35))
    code = (code * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))
    ok = (letters[1:-1] != 32) & (owner[:-2] == owner[2:])
    return code[ok].astype(np.int64), owner[:-2][ok]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in runs(batch.column(1)):
            labels = batch.column(0).slice(row, len(texts)).dictionary_encode()
            code, owner = _trigrams(texts)
            label = labels.indices.to_numpy(zero_copy_only=False)[owner].astype(np.int64)
            found, n = np.unique(label * _TRIGRAMS + code, return_counts=True)
            yield pa.RecordBatch.from_pydict({
                "lang": labels.dictionary.take(pa.array(found // _TRIGRAMS)).cast(pa.string()),
                "code": pa.array(found % _TRIGRAMS), "n": pa.array(n.astype(np.int64))})


class LanguageModel:
    """Log probabilities of trigrams: a row for each of ``languages``, the last of which is ``und``."""

    def __init__(self, languages: list[str], counts: np.ndarray, smoothing: float = 0.05):
        self.languages = [*languages, UNKNOWN]
        share = (counts + smoothing) / (counts.sum(axis=1, keepdims=True) + smoothing * _TRIGRAMS)
        self.table = np.log(np.vstack([share, np.full(_TRIGRAMS, 1 / _TRIGRAMS)])).T.astype(np.float32)


def fit_language_model(labelled: DataFrame, sample_rows: int = 4000) -> LanguageModel:
    """Fit on (lang, text) rows; ``sample_rows`` bounds how many different texts of each language are used.

    They are picked by a hash of their text, so every labelled language is known, however rare it is.
    """
    rows = labelled.filter("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    smallest = Window.partitionBy("lang").orderBy("draw")
    drawn = (rows.select("lang", "draw").distinct().withColumn("nr", F.row_number().over(smallest))
             .filter(F.col("nr") <= sample_rows).select("lang", "draw"))
    sample = rows.join(drawn, ["lang", "draw"], "left_semi").groupBy("lang", "draw").agg(F.min("text").alias("text")).select("lang", "text")
    counts = sample.mapInArrow(_counted, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counts["lang"].unique())
    table = np.zeros((len(languages), _TRIGRAMS))
    table[counts["lang"].map(languages.index).to_numpy(int), counts["code"].to_numpy(int)] = counts["n"]
    return LanguageModel(languages, table)


def _text_evidence(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = model.value.table
        for batch in batches:
            at = batch.schema.get_field_index("text")
            for row, texts in runs(batch.column(at)):
                code, owner = _trigrams(texts)
                total = np.zeros((len(texts), table.shape[1]))
                if len(code):
                    first = np.flatnonzero(np.diff(owner, prepend=-1))
                    # Each letter stands in up to three trigrams, so they count as a third of as much evidence.
                    total[owner[first]] = np.add.reduceat(table[code], first, axis=0, dtype=np.float64) / 3
                part = batch.slice(row, len(texts))
                out = {name: part.column(i) for i, name in enumerate(batch.schema.names) if i != at}
                out["evidence"] = pa.array(list(total), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_pydict(out)

    return run


def _probabilities(logs: Column) -> Column:
    """From logarithms that lack a common term to probabilities that sum up to one."""
    powers = F.transform(logs, lambda x: F.exp(x - F.array_max(logs)))
    return F.transform(powers, lambda x: x / F.aggregate(powers, F.lit(0.0), lambda a, b: a + b))


def _summed(rows: DataFrame, keys: list[str], value: str, length: int) -> DataFrame:
    return rows.groupBy(*keys).agg(F.array(*[F.sum(F.get(value, F.lit(i))) for i in range(length)]).alias("n"))


def _smoothed(counts: Column, above: Column, weight: float) -> Column:
    total = F.aggregate(counts, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(counts, above, lambda n, p: (n + weight * p) / (total + weight))


def identify_languages(spark: SparkSession, rows: DataFrame, model: LanguageModel, weight: float = 5.0) -> DataFrame:
    """Add the language to rows (whole, text, declared, host, domain, suffix): returns (whole, language, probability, by_text).

    ``whole`` is handed on as it is. ``declared`` is a language code; unknown codes and NULL are evidence of their
    own. NULL in an address level counts as a value. Texts of under three bytes count as texts without letters. ``weight`` is the number of rows that the level above
    counts for. Texts without letters (NULL and empty ones too) are ``und`` with probability 1, whatever is declared.
    """
    size = len(model.languages)
    sent = spark.sparkContext.broadcast(model)
    folder = new_folder(spark, "languages")
    fields = [rows.schema[c] for c in ("whole", "declared", "host", "domain", "suffix")]
    (rows.select("whole", "text", "declared", "host", "domain", "suffix")
     .mapInArrow(_text_evidence(sent), StructType([*fields, StructField("evidence", ArrayType(DoubleType()))]))
     .withColumn("by_text", _probabilities(F.col("evidence")))
     .withColumn("empty", F.forall("evidence", lambda x: x == 0))
     .withColumn("declared", F.when(F.col("declared").isin(model.languages), F.col("declared")).otherwise(
         F.when(F.col("declared").isNotNull(), "other").otherwise("none")))
     .write.parquet(folder))
    scored = spark.read.parquet(folder)
    known = scored.filter("not empty").select("declared", "host", "domain", "suffix", "by_text")

    # One row for each language that can be declared.
    declared = {r["declared"]: np.array(r["n"]) for r in _summed(known, ["declared"], "by_text", size).collect()}
    of_language = sum(declared.values(), np.zeros(size))
    reliability = F.create_map(*[x for name, n in declared.items() for x in (
        F.lit(name), F.array(*map(F.lit, np.log((n + 0.5) / (of_language + 0.5 * (size + 2))).tolist())))]) if declared else F.create_map(F.lit("none"), F.array(F.lit(0.0)))
    overall = F.array(*map(F.lit, ((of_language + 0.1) / (of_language + 0.1).sum()).tolist()))

    hosts = _summed(known, ["host", "domain", "suffix"], "by_text", size)
    hosts.write.parquet(f"{folder}-hosts")
    hosts = spark.read.parquet(f"{folder}-hosts")
    suffixes = _summed(hosts, ["suffix"], "n", size).select(F.col("suffix").alias("s"), _smoothed(F.col("n"), overall, weight).alias("by_suffix"))
    domains = (_summed(hosts, ["domain", "suffix"], "n", size).join(suffixes, F.col("suffix").eqNullSafe(F.col("s")))
               .select(F.col("domain").alias("d"), "s", _smoothed(F.col("n"), F.col("by_suffix"), weight).alias("by_domain")))
    priors = (hosts.join(domains, F.col("domain").eqNullSafe(F.col("d")) & F.col("suffix").eqNullSafe(F.col("s")))
              .select(F.struct("host", "domain", "suffix").alias("address"), "n", "by_domain"))
    # A row's own text has had its say: it is taken out of its host's counts.
    others = F.zip_with("n", "by_text", lambda n, p: F.greatest(n - p, F.lit(0.0)))
    evidence = [F.col("evidence"), F.transform(_smoothed(others, F.col("by_domain"), weight), lambda p: F.log(p)), reliability[F.col("declared")]]
    total = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), evidence)
    fused = (scored.join(priors, F.struct("host", "domain", "suffix").eqNullSafe(F.col("address")), "left")
             .withColumn("fused", F.when(~F.col("empty"), _probabilities(total))))
    names = F.array(*map(F.lit, model.languages))

    def best(p: str) -> Column:
        return F.get(names, F.array_position(p, F.array_max(p)).cast("int") - 1)

    return fused.select("whole", F.when(F.col("empty"), UNKNOWN).otherwise(best("fused")).alias("language"),
                        F.when(F.col("empty"), 1.0).otherwise(F.array_max("fused")).alias("probability"),
                        F.when(F.col("empty"), UNKNOWN).otherwise(best("by_text")).alias("language_by_text"))


def page_rows(pages: DataFrame) -> DataFrame:
    """Pages as evidence: visible text, the language that the markup declares, and the levels of the address."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]*)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1\s*>|<[^>]*>|&#?\w+;", " ")
    declared = F.lower(F.regexp_extract("html", r"(?is)<html\b[^>]*?\blang\s*=\s*[\"']?\s*([a-z]+)", 1))
    return pages.select(F.struct("page_id", "url").alias("whole"), text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
                        host.alias("host"), F.regexp_extract(host, r"([^.]+\.[^.]+)$", 1).alias("domain"),
                        F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"))


def page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every page."""
    model = fit_language_model(read_table(spark, tables_dir, "documents"))
    return identify_languages(spark, page_rows(read_table(spark, tables_dir, "pages")), model).select(
        "whole.*", "language", "probability", "language_by_text")


def documents_in_known_languages(spark: SparkSession, docs: DataFrame, sample_rows: int = 4000) -> DataFrame:
    """The documents whose language is one of those labelled in ``docs``; ``lang`` counts as declared, ``source`` as host.

    Without any label there is nothing to judge by, and all documents stay.
    """
    rows = docs.select(F.struct("*").alias("whole"), "text", F.col("lang").alias("declared"), F.col("source").alias("host"),
                       F.lit("").alias("domain"), F.lit("").alias("suffix"))
    model = fit_language_model(docs, sample_rows)
    if set(model.languages) <= {UNKNOWN}:
        return docs
    return identify_languages(spark, rows, model).filter(F.col("language") != UNKNOWN).select("whole.*")

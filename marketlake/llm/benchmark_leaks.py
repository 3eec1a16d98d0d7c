"""Training documents that hold passages of benchmark texts, found with suffix arrays.

A passage is a run of consecutive words of a benchmark item. The corpus is dealt in shards, runs of whole documents that
one task holds at a time. The task builds a suffix array over the words of its shard and looks every suffix of the
benchmark up in it by binary search. That gives all places where a passage stands. From each of them, a search in the suffix
array of the benchmark gives the longest verbatim match.

Words that no benchmark item has split a document. Only stretches between them that are long enough for a passage
get into the suffix array, which keeps it small without losing a match.

Nothing is shuffled. The benchmark is sent to the tasks in blocks of bounded size. If it has several, the documents pass
through as many steps, one after the other, each adding to what the ones before found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm.suffix_arrays import Texts, places, shared_words, suffix_array
from marketlake.llm.wordarrays import NOT_ALPHANUMERIC, Words, runs
from marketlake.sources.tables import read_table

#: Bytes of documents in a shard. A longer document is a shard of its own.
SHARD_BYTES = 1 << 22
#: Bytes of benchmark texts that are sent to the tasks at once.
BLOCK_BYTES = 1 << 24

FOUND = ("struct<n_words: long, first_words: array<long>, last_words: array<long>, items: array<string>, "
         "longest: struct<words: long, word: long, item: string, item_word: long>>")


class Benchmark:
    """A block of benchmark items: their words, the passages to look for and a suffix array of their own."""

    def __init__(self, items: list[tuple[str | None, str]], window_words: int):
        self.names = sorted({name for name, _ in items}, key=lambda name: (name is None, name))
        words = Words(pa.array([text for _, text in items], pa.large_string()), NOT_ALPHANUMERIC)
        self.texts = Texts(words.hashes(ignore_case=True), words.first)
        number = {name: i for i, name in enumerate(self.names)}
        lengths = np.diff(words.first)
        self.item = np.repeat(np.array([number[name] for name, _ in items], np.int64), lengths)
        self.item_word = np.arange(len(self.item)) - np.repeat(words.first[:-1], lengths)
        size = np.repeat(np.minimum(lengths, window_words), lengths)
        self.passages = np.flatnonzero(np.arange(len(size)) + size <= self.texts.end)
        self.sizes = size[self.passages]
        self.vocabulary = np.unique(self.texts.words)
        self.order = suffix_array(self.texts, int(lengths.max(initial=1)))

    def longest(self, texts: Texts, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(words, benchmark word) of the longest match of each suffix of ``texts`` with any benchmark item."""
        place, _ = places(self.texts, self.order, texts, at, texts.end[at] - at)
        near = np.stack([self.order[np.maximum(place - 1, 0)], self.order[np.minimum(place, len(self.order) - 1)]])
        shared = np.stack([shared_words(texts, at, self.texts, n, len(self.order)) for n in near])
        best = shared.argmax(axis=0), np.arange(len(at))
        return shared[best], near[best]


def _stretches(inside: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first word, last word + 1) of every run of words that are ``inside``, cut where a text ends."""
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    cuts = first[1:-1][(first[1:-1] > 0) & (first[1:-1] < len(inside))]
    begins[cuts], ends[cuts - 1] = inside[cuts], inside[cuts - 1]
    return np.flatnonzero(begins), np.flatnonzero(ends) + 1


def _known_words(hashes: np.ndarray, first: np.ndarray, vocabulary: np.ndarray, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """The words in stretches of at least ``shortest`` words of the vocabulary, and where each stretch begins among them."""
    known = vocabulary[np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)] == hashes
    start, end = _stretches(known, first)
    long = end - start >= shortest
    start, end = start[long], end[long]
    return _expanded(start, end)[0], np.concatenate([[0], np.cumsum(end - start)])


def _expanded(low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every number from ``low`` to ``high`` of each range, with the range's own number."""
    counts = high - low
    owner = np.repeat(np.arange(len(low)), counts)
    return np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts), owner


def _matches(hashes: np.ndarray, first: np.ndarray, benchmark: Benchmark) -> tuple | None:
    """What a shard shares with the benchmark.

    (first word, last word + 1) of every passage; (document, item) of every pair that shares one; and for every
    document with a passage its longest match as (document, words, word, benchmark word).
    """
    if not len(benchmark.passages):
        return None
    at, bounds = _known_words(hashes, first, benchmark.vocabulary, int(benchmark.sizes.min()))
    if not len(at):
        return None
    shard = Texts(hashes[at], bounds)
    order = suffix_array(shard, int(benchmark.sizes.max()))
    low, high = places(shard, order, benchmark.texts, benchmark.passages, benchmark.sizes)
    found = np.flatnonzero(high > low)
    if not len(found):
        return None
    # Passages of equal words share one range of the suffix array, which is looked at once.
    ranges, which = np.unique(np.stack([low, high, benchmark.sizes])[:, found], axis=1, return_inverse=True)
    entry, owner = _expanded(ranges[0], ranges[1])
    suffix = order[entry]
    document = np.searchsorted(first, at[suffix], "right") - 1

    holders = np.unique(np.stack([owner, document]), axis=1)
    items = np.unique(np.stack([which.ravel(), benchmark.item[benchmark.passages[found]]]), axis=1)
    begin, end = np.searchsorted(items[0], holders[0]), np.searchsorted(items[0], holders[0], "right")
    item, holder = _expanded(begin, end)
    pairs = np.unique(np.stack([holders[1][holder], items[1][item]]), axis=1)

    hit = np.unique(suffix)
    words, benchmark_word = benchmark.longest(shard, hit)
    owner_of_hit = np.searchsorted(first, at[hit], "right") - 1
    best = np.lexsort((at[hit], -words, owner_of_hit))
    best = best[np.unique(owner_of_hit[best], return_index=True)[1]]
    longest = owner_of_hit[best], words[best], at[hit][best], benchmark_word[best]
    return (at[suffix], at[suffix] + ranges[2][owner]), pairs, longest


def _lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of all entries of a column of number lists."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), counts), column.flatten().to_numpy(zero_copy_only=False)


def _as_lists(rows: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows, np.arange(n + 1)), pa.int32()), pa.array(values, pa.int64()))


def _searched(benchmark: Broadcast):
    def shard(texts: pa.Array, before: pa.StructArray) -> pa.StructArray:
        words = Words(texts, NOT_ALPHANUMERIC)
        first, n = words.first, len(texts)
        change = np.zeros(len(words.start) + 1, np.int64)
        for name, step in (("first_words", 1), ("last_words", -1)):
            row, place = _lists(before.field(name))
            np.add.at(change, first[row] + place + (step < 0), step)
        items, longest = before.field("items").to_pylist(), before.field("longest").to_pylist()
        found = _matches(words.hashes(ignore_case=True), first, benchmark.value)
        if found:
            (begin, end), pairs, best = found
            np.add.at(change, begin, 1)
            np.add.at(change, end, -1)
            for row, item in pairs.T.tolist():
                items[row] = [*(items[row] or []), benchmark.value.names[item]]
            for row, length, at, benchmark_word in zip(*(x.tolist() for x in best)):
                if not longest[row] or longest[row]["words"] < length:
                    longest[row] = {"words": length, "word": at - int(first[row]), "item": benchmark.value.names[benchmark.value.item[benchmark_word]],
                                    "item_word": int(benchmark.value.item_word[benchmark_word])}
        begin, end = _stretches(np.cumsum(change[:-1]) > 0, first)
        row = np.searchsorted(first, begin, "right") - 1
        kind = before.type
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(first), pa.int64()), _as_lists(row, begin - first[row], n), _as_lists(row, end - 1 - first[row], n),
             pa.array(items, kind.field("items").type), pa.array(longest, kind.field("longest").type)],
            fields=[kind.field(i) for i in range(kind.num_fields)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch.column("text"), SHARD_BYTES):
                part = batch.slice(row, len(texts))
                yield pa.RecordBatch.from_arrays([part.column("others"), part.column("text"), shard(texts, part.column("found"))],
                                                 batch.schema.names)

    return run


def benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """Each document with the benchmark passages that it holds.

    ``docs`` has a column ``text``, ``benchmark`` the columns ``item_id`` and ``text``. Returns one row per row of ``docs``:
    ``others`` (a struct of the columns other than ``text``), ``text`` and ``found``, a struct of

    * ``n_words``, the words of the text;
    * ``first_words`` and ``last_words``, where each stretch of words within passages begins and ends, counted from 0;
    * ``items``, the ids (as strings) of the items with a passage in the document, or NULL;
    * ``longest``, the longest verbatim match: its length in ``words``, the ``word`` where it begins, the ``item`` and its
      ``item_word``; NULL without a passage.

    Words are runs of letters, digits and characters beyond ASCII, and A to Z count as a to z. A passage has ``window_words``
    words; a shorter item is one passage as a whole. A NULL text has no words, and an item without words is never found.
    Items that share an id count as one.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    result = docs.select(others.alias("others"), "text", F.lit(None).cast(FOUND).alias("found"))
    items = benchmark.filter(F.col("text").isNotNull()).select(F.col("item_id").cast("string").alias("item"), "text")
    blocks = 1 + (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES
    for block in range(blocks):
        mine = items.filter(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).orderBy("item", "text").collect()
        sent = spark.sparkContext.broadcast(Benchmark([tuple(r) for r in mine], window_words))
        result = result.mapInArrow(_searched(sent), result.schema)
    return result


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``docs`` without the documents that hold a benchmark passage."""
    clean = benchmark_passages(spark, docs, benchmark, window_words).filter(F.col("found.items").isNull())
    return clean.select(*[F.col("text") if c == "text" else F.col("others")[c].alias(c) for c in docs.columns])


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words within benchmark passages, and the items that those are from."""
    searched = benchmark_passages(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                  read_table(spark, tables_dir, "benchmark"))
    lengths = F.zip_with("found.first_words", "found.last_words", lambda first, last: last - first + 1)
    items = F.array_sort(F.coalesce("found.items", F.array().cast("array<string>")))
    n_hit = F.aggregate(lengths, F.lit(0).cast("long"), lambda total, x: total + x)
    return searched.select("others.doc_id", "found.n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                           F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "found.longest")

"""Near-duplicate documents by order MinHash and banded alignment.

A document is the sequence of its runs of five words, each labelled with how often it has occurred
in the text so far, so all of a document's runs differ. For each of several hash functions the
sketch takes the runs with the smallest hashes and keeps them *in text order*. Two texts share a
sketch value only if they share those runs and their order, so the chance follows their edit
similarity, not just their common vocabulary.

Texts with the same words are one text from the start. Texts that share a sketch value are first compared
with one text of that value, which puts most copies in one class at a cost of one comparison per text. Texts
of a value that are still in different classes then all meet each other. Profiles of 1024 bits rule out most of
these pairs without their texts: two texts differ in at least as many runs as their profiles do in bits. The
comparison aligns the two sequences within a band around the diagonal and counts the runs that stay in
order; connected components over the accepted pairs are the classes.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlake.llm.wordarrays import NOT_ALPHANUMERIC, Words, _within, mix, runs, windows
from marketlake.operators.components import component_roots
from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

#: 64-bit words of a profile, and texts in each of the blocks into which the texts of a sketch value are split.
_PROFILE_WORDS = 16
_BLOCK = 1000

_SEEDS = mix(np.arange(1, 65, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def _shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(labelled hashes of each text's runs of words, first run of each text). A text of fewer words is one run."""
    words = Words(texts, NOT_ALPHANUMERIC)
    hashes = words.hashes(ignore_case=True)
    found, at = windows(hashes, words.first, size)
    counts = np.diff(words.first)
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        at = np.concatenate([at, words.first[short]])
        padded = np.zeros(len(short), np.uint64)
        for i in range(size - 1):
            more = counts[short] > i
            padded[more] = mix(padded[more] + hashes[words.first[short[more]] + i])
        found = np.concatenate([found, padded])
        order = np.argsort(at, kind="stable")
        found, at = found[order], at[order]
    first = np.searchsorted(at, words.first)
    owner = np.repeat(np.arange(len(texts), dtype=np.uint64), np.diff(first))
    key = mix(found ^ mix(owner))
    order = np.argsort(key, kind="stable")
    new = np.ones(len(key), bool)
    new[1:] = key[order][1:] != key[order][:-1]
    seen = np.empty(len(key), np.uint64)
    seen[order] = _within(np.diff(np.append(np.flatnonzero(new), len(key)))).astype(np.uint64)
    return mix(found + seen * np.uint64(0xA24BAED4963EE407)), first


def _sketch(shingles: np.ndarray, sketches: int, order: int) -> np.ndarray:
    """Per hash function, one value for the smallest runs in text order."""
    hashed = (shingles[None, :] ^ _SEEDS[:sketches, None]) * np.uint64(0xD6E8FEB86659FD93)
    hashed ^= hashed >> np.uint64(32)
    hashed *= np.uint64(0x94D049BB133111EB)
    least = min(order, len(shingles))
    at = np.argpartition(hashed, least - 1, axis=1)[:, :least] if least < len(shingles) else np.tile(np.arange(least), (sketches, 1))
    at.sort(axis=1)
    value = _SEEDS[:sketches].copy()
    for i in range(least):
        value = mix(value + shingles[at[:, i]])
    return value


def _content(shingles: np.ndarray) -> bytes:
    """128 bits that tell texts with different words apart."""
    nr = np.arange(1, len(shingles) + 1, dtype=np.uint64)
    return np.array([np.bitwise_xor.reduce(mix(shingles + seed * nr)) for seed in _SEEDS[:2]], ">u8").tobytes()


def _profile(shingles: np.ndarray) -> bytes:
    """Bits that each run of a text flips one of, so a run that only one of two texts has changes one bit at most."""
    flips = np.bincount((mix(shingles) % np.uint64(64 * _PROFILE_WORDS)).astype(np.int64), minlength=64 * _PROFILE_WORDS)
    return np.packbits(flips % 2 == 1).tobytes()


def _sketched(size: int, sketches: int, order: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch.column(2)):
                found = list(_texts_shingles(texts, size))
                yield pa.RecordBatch.from_pydict({
                    "doc": batch.column(0).slice(row, len(texts)), "text_hash": batch.column(1).slice(row, len(texts)),
                    "content": pa.array([_content(x) if len(x) else None for x in found], pa.binary()),
                    "sketch": pa.array([_sketch(x, sketches, order).view(np.int64) if len(x) else None for x in found],
                                       pa.list_(pa.int64())),
                    "runs": pa.array([len(x) for x in found], pa.int64()),
                    "profile": pa.array([_profile(x) for x in found], pa.binary())})

    return run


def _texts_shingles(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    found, first = _shingles(texts, size)
    return (found[a:b] for a, b in zip(first[:-1], first[1:]))


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Runs that two texts have in the same order, as a share of all runs of both.

    Every run occurs once in each text, so the longest common subsequence is the longest increasing
    one among the positions of the shared runs. Only positions within the band count in which texts
    of similarity ``least`` or more can lie. The result is exact from ``least`` on and 0 below.
    """
    if min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    band = int((1 - least) * (len(a) + len(b)) / (1 + least)) + 1
    order = np.argsort(b)
    at = np.minimum(np.searchsorted(b, a, sorter=order), len(b) - 1)
    there = order[at]
    shared = np.flatnonzero((b[there] == a) & (np.abs(there - np.arange(len(a))) <= band))
    if len(shared) < least * (len(a) + len(b) - len(shared)):
        return 0.0
    ends: list[int] = []
    for position in there[shared].tolist():
        i = bisect_left(ends, position)
        ends[i:i + 1] = [position]
    similarity = len(ends) / (len(a) + len(b) - len(ends))
    return similarity if similarity >= least else 0.0


def _verified(size: int, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in runs(batch.column(2)):
                part = batch.slice(row, len(texts))
                a_side = _texts_shingles(texts, size)
                b_side = (x for _, more in runs(part.column(3)) for x in _texts_shingles(more, size))
                keep = [_content(x) == a and _content(y) == b and aligned_similarity(x, y, least) > 0 for a, b, x, y in
                        zip(part.column(0).to_pylist(), part.column(1).to_pylist(), a_side, b_side)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1)], names=["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _shared_values(texts: DataFrame) -> DataFrame:
    """(content, doc, nr, value, n) of the sketch values that n > 1 texts have.

    Besides each value by itself there is each with the next one: texts that share both are more alike.
    """
    both = F.transform("sketch", lambda value, i: F.xxhash64(value, F.get("sketch", (i + 1) % F.size("sketch"))))
    values = texts.select("content", "doc", F.posexplode(F.concat("sketch", both)).alias("nr", "value"))
    sizes = values.groupBy("nr", "value").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return values.join(sizes, ["nr", "value"])


def _candidate_pairs(shared: DataFrame) -> DataFrame:
    """Texts paired with the first text of each sketch value they have.

    For every other value the first text is the one that shares most with others: copies that were changed in
    different places are often alike only through their original. For the rest it is drawn, in four
    ways, so a text whose first mate turns out to be too different meets others.
    """
    popular = shared.groupBy("content").agg(F.sum("n").alias("popularity"))
    order = F.when(F.col("nr") % 2 == 0, -F.col("popularity")).otherwise(F.xxhash64("content", F.col("nr") % 8))
    mates = shared.join(popular, "content").withColumn("mate", F.struct(order, "content", "doc"))
    first = mates.groupBy("nr", "value").agg(F.min("mate").alias("first"))
    met = shared.join(first, ["nr", "value"]).filter("content <> first.content")
    a_first = F.col("content") < F.col("first.content")
    own, other = F.struct("content", "doc"), F.struct("first.content", "first.doc")
    return met.select(F.when(a_first, own).otherwise(other).alias("a"), F.when(a_first, other).otherwise(own).alias("b")).distinct()


def _unmet_members(shared: DataFrame, texts: DataFrame, roots: DataFrame, sketches: int) -> DataFrame:
    """The texts of every sketch value whose texts are in more than one class, once for each pair of blocks they are in.

    A value of two texts needs no second look. Pairs of values are left out, as who shares one shares both values.
    """
    classed = (shared.filter((F.col("nr") < sketches) & (F.col("n") > 2)).select("content", "nr", "value", "n")
               .join(roots, "content", "left").withColumn("class", F.xxhash64(F.coalesce("root", "content"))).drop("root"))
    split = classed.groupBy("nr", "value").agg(F.min("class").alias("low"), F.max("class").alias("high")).filter("low <> high")
    blocks = F.ceil(F.col("n") / _BLOCK)
    own, other = F.pmod(F.xxhash64("content"), blocks), F.col("other")
    return (classed.join(split.select("nr", "value"), ["nr", "value"]).join(texts.select("content", "doc", "runs", "profile"), "content")
            .withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            .select(F.xxhash64("nr", "value", F.least("own", other), F.greatest("own", other)).alias("key"),
                    F.signum(F.col("own") - other).cast("long").alias("side"), "class", "runs", "profile", "content", "doc"))


def _close_pairs(least: float):
    """Pairs of different classes, from rows sorted by key, that can have a similarity of ``least`` by length and profile."""

    def pairs_of(rows: pa.Table, bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
        side, label, size = (rows.column(i).to_numpy() for i in (1, 2, 3))
        profile = np.frombuffer(b"".join(rows.column(4).to_pylist()), np.uint64).reshape(-1, _PROFILE_WORDS)
        ends = rows.select(["content", "doc"])
        for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            nr = np.arange(first, last)
            left, right = nr[side[nr] <= 0], nr[side[nr] >= 0]
            step = max(1, 200_000 // max(1, len(right)))
            for at in range(0, len(left), step):
                a, b = left[at:at + step, None], right[None, :]
                # Within a block each text stands on both sides.
                fits = (label[a] != label[b]) & ((side[a] < 0) | (a < b)) & (
                    np.minimum(size[a], size[b]) >= least * np.maximum(size[a], size[b]))
                i, j = np.nonzero(fits)
                i, j = a[i, 0], b[0, j]
                differ = np.bitwise_count(profile[i] ^ profile[j]).sum(axis=1, dtype=np.int64)
                close = differ <= (1 - least) / (1 + least) * (size[i] + size[j]) + 1e-6
                if close.any():
                    x, y = ends.take(pa.array(i[close])), ends.take(pa.array(j[close]))
                    yield from pa.table([*x.columns, *y.columns], names=["content_a", "doc_a", "content_b", "doc_b"]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: list[pa.RecordBatch] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([*rest, batch])
            new = np.flatnonzero(np.diff(rows.column(0).to_numpy())) + 1
            if len(new):
                yield from pairs_of(rows, np.append(0, new))
            rest = rows.slice(new[-1] if len(new) else 0).to_batches()
        if rest:
            rows = pa.Table.from_batches(rest)
            yield from pairs_of(rows, np.array([0, rows.num_rows]))

    return run


def _unmet_pairs(members: DataFrame, met: DataFrame, least: float) -> DataFrame:
    """Pairs of members of one sketch value that are in different classes and have not been compared."""
    close = (members.repartition("key").sortWithinPartitions("key")
             .mapInArrow(_close_pairs(least), "content_a binary, doc_a long, content_b binary, doc_b long"))
    x, y = (F.struct(F.col(f"content_{side}").alias("content"), F.col(f"doc_{side}").alias("doc")) for side in "ab")
    return close.select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct().join(met, ["a", "b"], "left_anti")


def near_duplicate_classes(spark: SparkSession, docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8,
                           sketches: int = 24, order: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``text_hash``, ``class_id``, ``class_size`` and ``kept``.

    Words are runs of letters and digits; A to Z count as a to z. Two texts are linked if at least
    ``similarity`` of all their runs of ``shingle_words`` words stand in both, in the same order; classes
    are closed under links. ``class_id`` is the smallest doc_id of the class and ``kept`` marks one
    row of it. A pair of similarity 0.8 shares none of the 24 sketch values about once in ten
    million pairs; pairs that share one are compared unless they are in one class already.

    Texts without words (NULL and empty ones too) are like no other text: each such row is its own class
    and is kept. Texts shorter than a run are linked only if their words are equal. Rows that
    repeat a doc_id are told apart by their texts. A NULL doc_id is larger than all others.
    Columns other than ``doc_id`` and ``text`` are not read.
    """
    folder = new_folder(spark, "near-duplicates")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    last = int(np.iinfo(np.int64).max)
    keyed = docs.select(F.coalesce("doc_id", F.lit(last)).alias("doc"), F.xxhash64("text").alias("text_hash"), "text")
    sketched = stored(keyed.mapInArrow(_sketched(shingle_words, sketches, order),
                                       "doc long, text_hash long, content binary, sketch array<long>, runs long, profile binary")
                      .withColumn("row", F.monotonically_increasing_id()), "sketches")
    texts = sketched.filter("content is not null").groupBy("content").agg(
        F.min(F.struct("doc", "sketch", "runs", "profile")).alias("first")).select("content", "first.*")
    shared = stored(_shared_values(texts), "shared")
    whole = keyed.select("doc", "text")

    def linked(pairs: DataFrame) -> DataFrame:
        return (pairs.join(whole.withColumnsRenamed({"doc": "doc_a", "text": "text_a"}), F.col("a.doc") == F.col("doc_a"))
                .join(whole.withColumnsRenamed({"doc": "doc_b", "text": "text_b"}), F.col("b.doc") == F.col("doc_b"))
                .select(F.col("a.content").alias("a"), F.col("b.content").alias("b"), "text_a", "text_b")
                .mapInArrow(_verified(shingle_words, similarity), "a binary, b binary"))

    def rooted(links: DataFrame) -> DataFrame:
        return component_roots(spark, links, "a", "b").select(F.col("node").alias("content"), "root")

    pairs = stored(_candidate_pairs(shared), "pairs")
    links = stored(linked(pairs), "links")
    roots = rooted(links)
    unmet = stored(_unmet_pairs(_unmet_members(shared, texts, roots, sketches), pairs, similarity), "unmet-pairs")
    more = stored(linked(unmet), "more-links")
    if not more.isEmpty():
        roots = rooted(links.unionByName(more))
    # A row without words is a class of its own, under its own row number.
    group = F.coalesce("root", "content", F.col("row").cast("string").cast("binary"))
    rows = sketched.drop("sketch", "runs", "profile").join(roots, "content", "left").select("doc", "text_hash", "row", group.alias("group"))
    classes = rows.groupBy("group").agg(F.min(F.struct("doc", "text_hash", "row")).alias("first"),
                                        F.count(F.lit(1)).alias("class_size"))
    return rows.join(classes, "group").select(
        F.nullif("doc", F.lit(last)).alias("doc_id"), "text_hash", F.nullif("first.doc", F.lit(last)).alias("class_id"),
        "class_size", (F.col("row") == F.col("first.row")).alias("kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """The documents that ``near_duplicate_classes`` keeps, with all their columns.

    Rows that repeat both the doc_id and the text are one document.
    """
    kept = near_duplicate_classes(spark, docs, **options).filter("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_text")).distinct()
    whole = docs.select(F.struct("*").alias("whole"))
    same = F.col("whole.doc_id").eqNullSafe(F.col("kept_id")) & (F.xxhash64("whole.text") == F.col("kept_text"))
    copies = Window.partitionBy("kept_id", "kept_text").orderBy("kept_id")
    return (whole.join(kept, same).withColumn("copy_nr", F.row_number().over(copies)).filter("copy_nr = 1")
            .select("whole.*"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near copies of every document."""
    return near_duplicate_classes(spark, read_table(spark, tables_dir, "documents")).drop("text_hash")

"""Removal of passages that an earlier document already has.

A passage is a window of consecutive words. A window that several documents share stays in the
document with the smallest id and is cut from the others. The work is done in three steps:

1. *Sketch.* Each task counts the hashes of its windows in a count-min sketch whose counters
   stop at two, and the partial sketches are added up. A count is never too low, so a window that
   the sketch puts at one is unique and needs no shuffle. A fuller sketch lets more unique
   windows through to the next step and changes no result.
2. *Exact grouping.* Only windows estimated as repeated are grouped, on 128 bits of hash, for the
   smallest document id. A window shared by a third of all documents is reduced within the tasks.
3. *Removal.* Each document gets the list of windows that it keeps, one row for each distinct window
   over all documents, and drops every other window that the sketch holds for repeated.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from marketlake.llm.wordarrays import Words, mix, runs, windows
from marketlake.sources.tables import read_table

_SECOND = np.uint64(0xC2B2AE3D27D4EB4F)
_BLOCK_BITS = 20
#: Hashes that a task gathers before it sends them to the sketch.
_FLUSH = 1 << 22


def _cells(hashes: np.ndarray, sketch_bits: int) -> list[np.ndarray]:
    """The cell of each hash in both rows of the sketch."""
    shift = np.uint64(64 - sketch_bits)
    return [(hashes >> shift).astype(np.uint32), (mix(hashes ^ _SECOND) >> shift).astype(np.uint32)]


def _gaps(cells: np.ndarray) -> bytes:
    """Sorted distinct cells as the gaps between them; a byte of 255 adds 255 and is no cell itself."""
    gaps = np.diff(cells, prepend=-1) - 1
    full = gaps // 255
    out = np.full(int(full.sum()) + len(cells), 255, np.uint8)
    out[np.cumsum(full + 1) - 1] = gaps % 255
    return out.tobytes()


def _from_gaps(data: bytes) -> np.ndarray:
    gaps = np.frombuffer(data, np.uint8)
    ends = gaps != 255
    return (np.cumsum(gaps, dtype=np.int64) + np.cumsum(ends) - 1)[ends]


def _partial_sketch(size: int, sketch_bits: int):
    """Tasks' part of the sketch: by row and block, the cells hit once and those hit more often."""

    def flush(hashes: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        for row, cells in enumerate(_cells(np.concatenate(hashes), sketch_bits)):
            cells.sort()
            new = np.ones(len(cells), bool)
            new[1:] = cells[1:] != cells[:-1]
            distinct, more = cells[new], np.unique(cells[~new])
            blocks = np.arange((1 << sketch_bits >> _BLOCK_BITS) + 1, dtype=np.int64) << _BLOCK_BITS
            at, more_at = np.searchsorted(distinct, blocks), np.searchsorted(more, blocks)
            found = [i for i in range(len(blocks) - 1) if at[i + 1] > at[i]]
            yield pa.RecordBatch.from_pydict({
                "block": pa.array([row * (len(blocks) - 1) + i for i in found], pa.int32()),
                "cells": pa.array([_gaps(distinct[at[i]:at[i + 1]].astype(np.int64) - blocks[i]) for i in found], pa.binary()),
                "more": pa.array([_gaps(more[more_at[i]:more_at[i + 1]].astype(np.int64) - blocks[i]) for i in found], pa.binary())})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, texts in runs(batch.column(0)):
                words = Words(texts)
                held.append(windows(words.hashes(), words.first, size)[0])
                if sum(map(len, held)) >= _FLUSH:
                    yield from flush(held)
                    held = []
        if sum(map(len, held)):
            yield from flush(held)

    return run


def _merged_sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up partial sketches that arrive sorted by block; return the cells hit at least twice, as compressed bits."""
    current, once, twice = None, None, None

    def result() -> pa.RecordBatch:
        bits = pa.compress(np.packbits(twice).tobytes(), "zstd", asbytes=True)
        return pa.RecordBatch.from_pydict({"block": pa.array([current], pa.int32()), "bits": pa.array([bits], pa.binary())})

    for batch in batches:
        for block, cells, more in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if block != current:
                if current is not None and twice.any():
                    yield result()
                current, once, twice = block, np.zeros(1 << _BLOCK_BITS, bool), np.zeros(1 << _BLOCK_BITS, bool)
            cells = _from_gaps(cells)
            twice[cells[once[cells]]] = True
            once[cells] = True
            twice[_from_gaps(more)] = True
    if current is not None and twice.any():
        yield result()


class Sketch:
    """Two rows of bits: which cells hold two windows or more.

    Few bits are set, so the blocks are kept and sent compressed. Only a task that looks windows up unpacks them.
    """

    def __init__(self, sketch_bits: int, blocks: dict[int, bytes]):
        self.sketch_bits, self.blocks = sketch_bits, blocks

    @cached_property
    def rows(self) -> np.ndarray:
        bits, length = np.zeros(2 << self.sketch_bits >> 3, np.uint8), 1 << _BLOCK_BITS >> 3
        for block, data in self.blocks.items():
            bits[block * length:(block + 1) * length] = np.frombuffer(pa.decompress(data, length, "zstd"), np.uint8)
        return bits.reshape(2, -1)


def repeated_window_sketch(docs: DataFrame, size: int, sketch_bits: int) -> Sketch:
    """The sketch of all windows of ``docs``, with 2**sketch_bits cells in each row.

    The result is at most 2**sketch_bits / 4 bytes, however many documents there are.
    """
    partial = docs.select("text").mapInArrow(_partial_sketch(size, sketch_bits), "block int, cells binary, more binary")
    merged = (partial.repartition("block").sortWithinPartitions("block")
              .mapInArrow(_merged_sketch, "block int, bits binary"))
    return Sketch(sketch_bits, {row["block"]: bytes(row["bits"]) for row in merged.collect()})


def _estimated_repeated(hashes: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for cells, row in zip(_cells(hashes, (sketch.shape[1] * 8).bit_length() - 1), sketch):
        found &= (row[cells >> np.uint32(3)] >> (7 - (cells & np.uint32(7))).astype(np.uint8) & 1).astype(bool)
    return found


def _repeated(size: int, sketch):
    """Rows (hash, second hash, document id) of the windows estimated as repeated, once per document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for row, texts in runs(batch.column(1)):
                words = Words(texts)
                hashes = words.hashes()
                found, at = windows(hashes, words.first, size)
                keep = _estimated_repeated(found, sketch.value.rows)
                second, _ = windows(mix(hashes ^ _SECOND), words.first, size)
                owner = np.searchsorted(words.first, at[keep], "right") - 1
                yield pa.RecordBatch.from_pydict({"h": found[keep].view(np.int64), "h2": second[keep].view(np.int64),
                                                  "doc": ids[row + owner].astype(np.int64)})

    return run


def _cleaned(size: int, sketch):
    """Texts without the repeated windows that are not on the document's own list."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept_lists, texts_at = batch.schema.get_field_index("kept_windows"), batch.schema.get_field_index("text")
            for row, texts in runs(batch.column(texts_at)):
                texts_out, counts, removed = [], [], []
                words = Words(texts)
                found, at = windows(words.hashes(), words.first, size)
                cut = np.flatnonzero(_estimated_repeated(found, sketch.value.rows))
                owner = np.searchsorted(words.first, at[cut], "right") - 1
                bounds = np.searchsorted(owner, np.arange(len(texts) + 1))
                change = np.zeros(len(words.start) + 1, np.int32)
                for i in np.flatnonzero(np.diff(bounds)):
                    mine = cut[bounds[i]:bounds[i + 1]]
                    kept = batch.column(kept_lists)[row + int(i)]
                    if kept.is_valid:
                        mine = mine[~np.isin(found[mine].view(np.int64), kept.values.to_numpy(zero_copy_only=False))]
                    np.add.at(change, at[mine], 1)
                    np.add.at(change, at[mine] + size, -1)
                gone = np.cumsum(change[:-1]) > 0
                data = words.data.tobytes()
                for i in range(len(texts)):
                    a, b = words.first[i], words.first[i + 1]
                    stay = np.flatnonzero(~gone[a:b]) + a
                    texts_out.append(b" ".join([data[s:e] for s, e in zip(words.start[stay].tolist(), words.end[stay].tolist())]).decode())
                    counts.append(b - a)
                    removed.append(b - a - len(stay))
                part = batch.slice(row, len(texts))
                out = {name: part.column(i) for i, name in enumerate(batch.schema.names) if name != "kept_windows"}
                out |= {"kept_text": pa.array(texts_out, pa.string()), "n_words": pa.array(counts, pa.int64()),
                        "n_removed": pa.array(removed, pa.int64())}
                yield pa.RecordBatch.from_pydict(out)

    return run


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, window_words: int = 13,
                             sketch_bits: int = 29) -> DataFrame:
    """Documents without the passages that a document with a smaller id has.

    Returns one row per input row: ``others`` (a struct of the columns other than ``text``), ``text``,
    ``kept_text`` (the words that stay, joined by one space), ``n_words`` and ``n_removed``. Words are
    separated by white space and compared as they are. Windows are judged on the input, so a word
    goes if any window over it goes.

    A NULL text has no words. Texts shorter than a window keep every word. Rows that repeat a
    doc_id are one document: they don't cut each other. A NULL doc_id counts as larger than all
    others. The sketch takes 2**sketch_bits / 4 bytes in each Python worker and less in the driver.
    """
    others = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    owner = F.coalesce("doc_id", F.lit(int(np.iinfo(np.int64).max)))
    keyed = docs.select(others.alias("others"), "text", owner.alias("window_owner"))
    sketch = spark.sparkContext.broadcast(repeated_window_sketch(docs, window_words, sketch_bits))
    owners = (keyed.select("window_owner", "text").mapInArrow(_repeated(window_words, sketch), "h long, h2 long, doc long")
              .groupBy("h", "h2").agg(F.min("doc").alias("window_owner")))
    kept = owners.groupBy("window_owner").agg(F.collect_list("h").alias("kept_windows"))
    schema = StructType([keyed.schema["others"], StructField("text", StringType()), StructField("kept_text", StringType()),
                         StructField("n_words", LongType()), StructField("n_removed", LongType())])
    return (keyed.join(kept, "window_owner", "left").select("others", "text", "kept_windows")
            .mapInArrow(_cleaned(window_words, sketch), schema))


def without_repeated_passages(spark: SparkSession, docs: DataFrame, **options) -> DataFrame:
    """``docs`` with its own columns and cleaned texts; texts that lose nothing stay as they are.

    Documents that lose every word are left out.
    """
    text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.col("kept_text")).alias("text")
    return (remove_repeated_passages(spark, docs, **options).filter("n_removed = 0 or n_removed < n_words")
            .select(*[text if c == "text" else F.col("others")[c].alias(c) for c in docs.columns]))


def repeated_passage_digest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: words, words removed and the SHA-256 of the text that stays."""
    cleaned = remove_repeated_passages(spark, read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("others.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))

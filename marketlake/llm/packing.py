"""Packing tokenised documents into training sequences of bounded length.

Documents are tokenised and cut into pieces that fit a sequence. Pieces of equal length are
interchangeable, so the packing is worked out on the histogram of lengths: as many rows as a sequence has
tokens, for any number of documents. The plan has two steps:

* *Reduction* (Martello and Toth): a set of up to three lengths that provably does at least as well as
  every other set with its longest member is fixed for as many sequences as it can fill. Two pieces that fill a
  sequence exactly are the usual case.
* *Best fit* for the rest, longest first: each piece goes where it leaves the least room.

The plan is a list of runs: "pieces 0 to 99 of length 700 go to sequences 40 to 139 at offset 3396".
Spark numbers the pieces of each length, in slices so that a frequent length is not one task's work, and
each piece looks up its run.
"""

from __future__ import annotations

import os
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.sources.storage import new_folder
from marketlake.sources.tables import read_table

SEQUENCE_TOKENS = 4096
#: Slices in which the pieces of one length are numbered.
_SLICES = 256
#: Distinct words after which a worker begins to forget; it holds up to twice as many.
_REMEMBERED = 600_000


#: What a byte belongs to within a word: a Latin letter, a digit, punctuation, or something that needs a closer look.
_LETTER, _DIGIT, _OTHER, _UNSURE, _SPACE = range(5)
_KINDS = np.full(256, _OTHER, np.uint8)
_KINDS[[*range(65, 91), *range(97, 123), *range(0x80, 0xC0), 0xC3, 0xC4, 0xC5]] = _LETTER
_KINDS[48:58], _KINDS[32] = _DIGIT, _SPACE
_KINDS[[ord("'"), 0xC2, *range(0xC6, 256)]] = _UNSURE
#: Among the two-byte Latin letters: the signs for times and divided by, and the capital I with a dot, whose small form has an accent.
_NO_LETTERS = [(0xC3, 0x97), (0xC3, 0xB7), (0xC4, 0xB0)]
#: Bytes that begin accents which join the letter before them.
_ACCENTS = b"\xcc", b"\xcd"


class WordTokenizer:
    """Token ids of texts, as little-endian 32-bit numbers, tokenised word by word.

    Works for tokenizers that split at white space and wherever letters, single digits and punctuation meet, mark the tokens that end
    such a part, and take A to Z for a to z. The ids of a text are then those of its words.
    Words come again and again, so most are looked up. Words that come up again while newer ones fill the
    memory are kept; the others are forgotten.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer, normalizers

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.for_normal_text = Tokenizer.from_file(path), Tokenizer.from_file(path)
        self.for_normal_text.normalizer = normalizers.Sequence([])
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def _learn(self, words: set[bytes]) -> None:
        if len(self.ids) > _REMEMBERED:
            self.older, self.ids = self.ids, {}
        # Set operations with a dictionary's keys would run through the whole dictionary each time.
        self.ids.update([(w, self.older[w]) for w in filter(self.older.__contains__, words)])
        new = list(filterfalse(self.ids.__contains__, words))
        for i in range(0, len(new), 500):
            self.ids.update(zip(new[i:i + 500], self._encoded_together(new[i:i + 500])))

    def _encoded(self, texts: list[bytes]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast([t.decode() for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encoded_together(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word, from one text of all words whose parts can be counted; each part has one token that ends it."""
        data = np.frombuffer(b" ".join(words), np.uint8)
        kind = _KINDS[data]
        for first, second in _NO_LETTERS:
            kind[:-1][(data[:-1] == first) & (data[1:] == second)] = _UNSURE
        word = np.cumsum(kind == _SPACE)
        if len(unsure := np.unique(word[kind == _UNSURE])):
            found, sure = dict(zip(unsure.tolist(), self._encoded([words[i] for i in unsure]))), np.delete(np.arange(len(words)), unsure)
            found |= zip(sure.tolist(), self._encoded_together([words[i] for i in sure]) if len(sure) else [])
            return [found[i] for i in range(len(words))]
        begins = (kind != _SPACE) & ((kind == _DIGIT) | (kind != np.concatenate([[_SPACE], kind[:-1]])))
        parts = np.cumsum(np.bincount(word[begins], minlength=len(words)))
        # Latin letters without accents of their own need no other normal form than small letters.
        ids = self.for_normal_text.encode(b" ".join(words).decode().lower(), add_special_tokens=False).ids
        ids = np.array(ids, "<u4").tobytes()
        ends = (np.flatnonzero(self.ends[np.frombuffer(ids, "<u4")]) + 1) * 4
        if len(ends) != parts[-1]:
            return self._encoded(words)
        last = ends[parts - 1].tolist()
        return [ids[a:b] for a, b in zip([0, *last], last)]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        split = []
        for text in texts:
            data = text.encode()
            # An accent may join a small letter but not its capital, so texts with accents keep their capitals.
            split.append((data if any(a in data for a in _ACCENTS) else data.lower()).split())
        missing: set[bytes] = set()
        for words in split:
            missing.update(filterfalse(self.ids.__contains__, words))
        if missing:
            self._learn(missing if len(self.ids) <= _REMEMBERED else set().union(*split))
        found = self.ids.__getitem__
        return (b"".join(map(found, words)) for words in split)


_tokenizers: dict[str, WordTokenizer] = {}


def _pieces(path: str, end_id: int, sequence_tokens: int):
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizers.get(path) or _tokenizers.setdefault(path, WordTokenizer(path))
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                out: dict[str, list] = {"doc_id": [], "piece": [], "start": [], "length": [], "ids": []}
                doc_ids, texts = (batch.column(i).slice(row, 256).to_pylist() for i in range(2))
                for doc_id, ids in zip(doc_ids, tokenizer.encode([text or "" for text in texts])):
                    ids += end
                    for nr, at in enumerate(range(0, len(ids), 4 * sequence_tokens)):
                        piece = ids[at:at + 4 * sequence_tokens]
                        for name, value in zip(out, (doc_id, nr, at // 4, len(piece) // 4, piece)):
                            out[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(v, t) for v, t in zip(out.values(), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))], names=list(out))

    return run


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int = 1, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids) of each document's tokens and ``end_id``, cut to the sequence length.

    ``ids`` holds little-endian unsigned 32-bit numbers. A NULL text is an empty one: its only token is
    ``end_id``. ``tokenizer_path`` names a file of the tokenizers library that all executors can read, of a
    tokenizer that splits at white space. Columns other than ``doc_id`` and ``text`` are not read.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _pieces(tokenizer_path, end_id, sequence_tokens), "doc_id long, piece int, start long, length long, ids binary")


class PackingPlan:
    """Where the pieces of each length go. ``runs`` has rows (length, first piece, first sequence, per sequence, offset)."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.capacity = capacity
        self.left = {n: c for n, c in counts.items() if c}
        self.lengths = sorted(self.left)
        self.used = dict.fromkeys(self.left, 0)
        self.runs: list[tuple[int, int, int, int, int]] = []
        self.sequences = 0
        self._fix_dominant_sets()
        self._best_fit()

    def _place(self, length: int, pieces: int, first_sequence: int, each: int, offset: int) -> None:
        self.runs.append((length, self.used[length], first_sequence, each, offset))
        self.used[length] += pieces
        self.left[length] -= pieces
        if not self.left[length]:
            del self.lengths[bisect_left(self.lengths, length)]

    def _longest(self, room: int, taken: tuple[int, ...]) -> int | None:
        """The longest piece left that fits into ``room`` besides the ones taken."""
        for i in range(bisect_right(self.lengths, room) - 1, -1, -1):
            if self.left[self.lengths[i]] > taken.count(self.lengths[i]):
                return self.lengths[i]
        return None

    def _shortest(self, count: int, taken: int) -> list[int]:
        found: list[int] = []
        for length in self.lengths:
            found += [length] * min(count - len(found), self.left[length] - (length == taken))
            if len(found) == count:
                break
        return found

    def _dominant(self, longest: int) -> tuple[int, ...] | None:
        """A set with ``longest`` that is at least as good as every other one, if that can be shown."""
        room = self.capacity - longest
        mate = self._longest(room, (longest,))
        if mate is None:
            return (longest,)
        if mate == room:
            return longest, mate
        short = self._shortest(3, longest)
        if len(short) < 2 or short[0] + short[1] > room:
            return longest, mate
        if len(short) == 3 and sum(short) <= room:
            return None
        # At most two more fit. One piece that is as long as any two that fit replaces them.
        if self._longest_pair(room, longest) <= mate:
            return longest, mate
        third = self._longest(room - mate, (longest, mate))
        if third is not None and third == self._longest(mate, (longest, mate)):
            return longest, mate, third
        return None

    def _longest_pair(self, room: int, taken: int) -> int:
        best = 0
        for first in reversed(self.lengths[:bisect_right(self.lengths, room)]):
            if 2 * first <= best:
                break
            if self.left[first] > (first == taken):
                second = self._longest(min(first, room - first), (taken, first))
                best = max(best, first + second) if second is not None else best
        return best

    def _fix_dominant_sets(self) -> None:
        for length in sorted(self.left, reverse=True):
            while self.left[length] and (chosen := self._dominant(length)):
                times = min(self.left[n] // chosen.count(n) for n in chosen)
                offset = 0
                for n in dict.fromkeys(chosen):
                    self._place(n, times * chosen.count(n), self.sequences, chosen.count(n), offset)
                    offset += n * chosen.count(n)
                self.sequences += times

    def _best_fit(self) -> None:
        open_by_room: dict[int, list[tuple[int, int]]] = {}
        rooms: list[int] = []

        def add(room: int, first: int, count: int) -> None:
            if count and room:
                if room not in open_by_room:
                    insort(rooms, room)
                    open_by_room[room] = []
                open_by_room[room].append((first, count))

        while self.lengths:
            length = self.lengths[-1]
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                first, count = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, first, count = self.capacity, self.sequences, -(-self.left[length] // (self.capacity // length))
                self.sequences += count
            each = room // length
            full = min(count, self.left[length] // each)
            if full:
                self._place(length, full * each, first, each, self.capacity - room)
                add(room - each * length, first, full)
            if full < count:
                if rest := min(self.left[length], each - 1):
                    self._place(length, rest, first + full, rest, self.capacity - room)
                add(room - rest * length, first + full, 1)
                add(room, first + full + 1, count - full - 1)


def _look_up(plan: PackingPlan):
    runs = np.array(sorted(plan.runs), np.int64).reshape(-1, 5)
    keys = (runs[:, 0] << 48) + runs[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = {name: batch.column(i) for i, name in enumerate(batch.schema.names)}
            length, nr = table["length"].to_numpy(), table.pop("piece_nr").to_numpy()
            _, first_piece, sequence, each, offset = runs[np.searchsorted(keys, (length << 48) + nr, "right") - 1].T
            table["sequence_id"] = pa.array(sequence + (nr - first_piece) // each)
            table["offset"] = pa.array(offset + (nr - first_piece) % each * length)
            yield pa.RecordBatch.from_pydict(table)

    return run


def packed(spark: SparkSession, pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``sequence_tokens`` tokens.

    Takes columns ``doc_id``, ``piece`` and ``length`` and any others. Sequences are filled without gaps from
    offset 0. The pieces are stored first, so they are made once.
    """
    folder = new_folder(spark, "packing")
    pieces.write.parquet(folder)
    pieces = spark.read.parquet(folder)
    sliced = pieces.withColumn("slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(_SLICES)))
    counts = sliced.groupBy("length", "slice").agg(F.count(F.lit(1)).alias("n"))
    counts.write.parquet(f"{folder}-counts")
    counts = spark.read.parquet(f"{folder}-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = PackingPlan(histogram, sequence_tokens)
    earlier = Window.partitionBy("length").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    begins = counts.select("length", "slice", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    by_slice = Window.partitionBy("length", "slice").orderBy("doc_id", "piece", *[c for c in ("start", "ids_crc32") if c in pieces.columns])
    numbered = sliced.join(begins, ["length", "slice"]).withColumn("piece_nr", F.col("begin") + F.row_number().over(by_slice) - 1)
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return numbered.select(*pieces.columns, "piece_nr").mapInArrow(_look_up(plan), schema)


def packed_documents(spark: SparkSession, docs: DataFrame, tokenizer_path: str, end_id: int = 1) -> DataFrame:
    """Where each piece of each document stands, with the CRC-32 of its token ids."""
    pieces = token_pieces(docs, tokenizer_path, end_id)
    return packed(spark, pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def sequences(packed_pieces: DataFrame) -> DataFrame:
    """(sequence_id, ids): the token ids of whole sequences, from packed pieces that carry their ``ids``."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda ids, part: F.concat(ids, part["ids"]))
    return packed_pieces.groupBy("sequence_id").agg(joined.alias("ids"))


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens."""
    return packed_documents(spark, read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

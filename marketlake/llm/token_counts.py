"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

Two machines in a row count the tokens of a text without ever listing them:

* The *splitter* cuts a text into the pieces that a tokenizer encodes on their own (a word with its space, a
  number, punctuation, white space). It has eight states. A long text is cut into chunks, each chunk's map from
  entry state to exit state is worked out at once for all chunks, and the maps are composed by a parallel
  prefix scan, which tells the state in which each chunk begins.
* The *counter* reads a piece byte by byte. Each transition carries the change in the number of tokens. It rests on
  a property of byte-pair encoding: the encoding of a prefix ends in the one token that fits the
  encoding of what precedes it, and whether two tokens fit side by side depends on these two alone. A state
  holds what can still matter: the tokens that end where a longer token may begin. States are compiled when a
  text first needs them and kept in a table, so all pieces of a batch take each step together.
"""

from __future__ import annotations

import json
import os
import sys
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marketlake.llm.wordarrays import runs, text_bytes
from marketlake.sources.tables import read_table

#: Compiled states a worker keeps before it starts anew (under 1 KB each).
_STATES = 300_000
_CHUNK = 64

# States of the splitter: nothing open, or what the open piece consists of. After AFTER_SPACE any text joins the
# space; ONE_MORE and TWO_MORE await the letters of a contraction.
NONE, LETTERS, NUMBERS, OTHERS, BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)
# Symbols: a letter, number or other character; white space before more white space or the end; the last
# white space before other text, if it is not or is a space; an apostrophe before one or two letters that it
# contracts with. The same plus 8 begins a text. STAY fills up the last chunk.
LETTER, NUMBER, OTHER, BLANK, LAST_BLANK, LAST_SPACE, CONTRACTS_ONE, CONTRACTS_TWO = range(8)
STAY = 16


def _splitter() -> tuple[np.ndarray, np.ndarray]:
    """(next state, whether a piece begins) for each state and symbol."""
    step, begins = np.zeros((8, 17), np.uint8), np.zeros((8, 17), bool)
    opened = [LETTERS, NUMBERS, OTHERS, BLANKS, NONE, AFTER_SPACE, ONE_MORE, TWO_MORE]
    for state in range(8):
        for symbol in range(8):
            joins = state == opened[symbol] and symbol <= BLANK or state == AFTER_SPACE
            step[state, symbol], begins[state, symbol] = opened[symbol], not joins
            step[state, symbol + 8], begins[state, symbol + 8] = opened[symbol], True
            if symbol >= CONTRACTS_ONE and state in (OTHERS, AFTER_SPACE):
                step[state, symbol], begins[state, symbol] = OTHERS, False
            if state in (ONE_MORE, TWO_MORE):
                step[state, symbol], begins[state, symbol] = NONE if state == ONE_MORE else ONE_MORE, False
        step[state, STAY] = state
    return step, begins


_STEP, _BEGINS = _splitter()


def _classes() -> np.ndarray:
    """LETTER, NUMBER, OTHER, LAST_BLANK or LAST_SPACE for every code point."""
    first_letters = "".join(unicodedata.category(chr(i))[0] for i in range(sys.maxunicode + 1))
    kinds = np.frombuffer(first_letters.encode(), np.uint8)
    table = np.full(len(kinds), OTHER, np.uint8)
    table[kinds == ord("L")], table[kinds == ord("N")] = LETTER, NUMBER
    table[[*range(9, 14), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]] = LAST_BLANK
    table[32] = LAST_SPACE
    return table


def _symbols(points: np.ndarray, first: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The splitter's symbol for each code point; ``first`` marks those that begin a text."""
    symbol = classes[points]
    text = np.zeros(len(points) + 3, bool)
    text[:-3] = (symbol < LAST_BLANK)
    follows = text[1:-2].copy()
    follows[:-1] &= ~first[1:]
    symbol[(symbol >= LAST_BLANK) & ~follows] = BLANK
    marks = np.flatnonzero((points == 39) & follows)
    if len(marks):
        after = np.append(points, [0, 0])
        one, two = after[marks + 1], after[marks + 2]
        two = np.where(np.append(first, [True, True])[marks + 2], 0, two)
        symbol[marks[np.isin(one, [ord(c) for c in "stmd"])]] = CONTRACTS_ONE
        pair = np.zeros(len(marks), bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        symbol[marks[pair]] = CONTRACTS_TWO
    return symbol + 8 * first.astype(np.uint8)


def piece_starts(symbols: np.ndarray) -> np.ndarray:
    """Positions where pieces begin.

    The text is cut into chunks. All chunks' maps from entry to exit state are made side by side, then
    composed by a prefix scan in as many steps as the number of chunks has binary digits.
    """
    chunks = np.full(-(-max(1, len(symbols)) // _CHUNK) * _CHUNK, STAY, np.uint8)
    chunks[:len(symbols)] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(-1, _CHUNK).T).astype(np.int16)
    flat, width = _STEP.ravel().astype(np.int16) * 17, 17
    maps = np.tile(np.arange(8, dtype=np.int16) * width, (chunks.shape[1], 1))
    for column in chunks:
        maps = flat.take(maps + column[:, None])
    maps //= width
    shift = 1
    while shift < len(maps):
        maps[shift:] = np.take_along_axis(maps[shift:], maps[:-shift].astype(np.int64), axis=1)
        shift *= 2
    state = np.zeros(len(maps), np.int16)
    state[1:] = maps[:-1, NONE] * width
    begins = np.empty(chunks.shape, bool)
    for i, column in enumerate(chunks):
        begins[i] = _BEGINS.ravel().take(state + column)
        state = flat.take(state + column)
    return np.flatnonzero(begins.T.ravel()[:len(symbols)])


class Transitions:
    """A growing hash table from (state, byte) to (next state, change), looked up for whole arrays."""

    def __init__(self, bits: int = 16):
        self.bits, self.used = bits, 0
        self.keys = np.full(1 << bits, -1, np.int64)
        self.next, self.change = np.zeros(1 << bits, np.int32), np.zeros(1 << bits, np.int16)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Where each key is, or the free slot where it belongs."""
        at = ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)
        held = self.keys.take(at)
        off = np.flatnonzero((held != keys) & (held >= 0))
        while len(off):
            at[off] = (at[off] + 1) & ((1 << self.bits) - 1)
            held = self.keys[at[off]]
            off = off[(held != keys[off]) & (held >= 0)]
        return at

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(next state, change, whether it is there) of each key."""
        at = self._slots(keys)
        return self.next.take(at), self.change.take(at), self.keys.take(at) == keys

    def add(self, key: int, next_state: int, change: int) -> None:
        if 2 * self.used >= len(self.keys):
            old, full = self, np.flatnonzero(self.keys >= 0)
            grown = Transitions(self.bits + 1)
            for k, n, c in zip(old.keys[full].tolist(), old.next[full].tolist(), old.change[full].tolist()):
                grown.add(k, n, c)
            self.__dict__.update(grown.__dict__)
        at = (key * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) >> (64 - self.bits)
        while self.keys[at] >= 0:
            at = (at + 1) & ((1 << self.bits) - 1)
        self.keys[at], self.next[at], self.change[at] = key, next_state, change
        self.used += 1


class TokenCounter:
    """Counts the tokens that a byte-level byte-pair vocabulary gives for texts."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        self.special = [t["content"] for t in content["added_tokens"]]
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
        ids = {bytes(map(byte_of.__getitem__, token)): i for token, i in content["model"]["vocab"].items() if token not in self.special}
        self.ids, self.text = ids, {i: token for token, i in ids.items()}
        self.begun = {token[:n] for token in ids for n in range(1, len(token))}
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            a, b = (bytes(map(byte_of.__getitem__, part)) for part in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[ids[a], ids[b]] = rank, ids[a + b]
        self.fitting: dict[tuple[int, int], bool] = {}
        self.classes = _classes()
        self._forget()

    def _forget(self) -> None:
        self.states: list[tuple] = [(b"", ((0, -1, 0),))]
        self.numbers = {self.states[0]: 0}
        self.transitions = Transitions()

    def _fits(self, a: int, b: int) -> bool:
        """Whether the encoding of both tokens' bytes is these two tokens; a of -1 stands for a piece's start."""
        if (a, b) not in self.fitting:
            parts = [self.ids[bytes([x])] for x in (self.text[a] if a >= 0 else b"") + self.text[b]]
            while len(parts) > 1:
                rank, at = min((self.merges.get(pair, (len(self.merges), 0))[0], i) for i, pair in enumerate(zip(parts, parts[1:])))
                if rank == len(self.merges):
                    break
                parts[at:at + 2] = [self.merges[parts[at], parts[at + 1]][1]]
            self.fitting[a, b] = parts == ([a, b] if a >= 0 else [b])
        return self.fitting[a, b]

    def _compile(self, state: int, byte: int) -> None:
        """Work out one transition.

        A state holds the longest end of what was read that begins a token, and for each place where a token
        may have begun its distance, the token that ends there and the tokens up to there less those up to now.
        """
        end, places = self.states[state]
        longer = end + bytes([byte])
        for distance, token, count in places:
            new = self.ids.get(longer[len(end) - distance:])
            if new is not None and self._fits(token, new):
                change = count + 1
                break
        else:
            raise ValueError("the vocabulary lacks a byte")
        open_places = [(d + 1, t, c - change) for d, t, c in places if longer[len(end) - d:] in self.begun]
        key = (longer[len(longer) - max((d for d, _, _ in open_places), default=0):], (*open_places, (0, new, 0)))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.transitions.add(state * 256 + byte, self.numbers[key], change)

    def _count_pieces(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        order = np.argsort(-length, kind="stable")
        start, length = start[order], length[order]
        state, total = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        active = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), "left")
        for i, n in enumerate(active):
            at = state[:n] * 256 + data[start[:n] + i]
            found, change, known = self.transitions.find(at)
            if not known.all():
                for key in np.unique(at[~known]).tolist():
                    self._compile(*divmod(key, 256))
                found, change, known = self.transitions.find(at)
            total[:n] += change
            state[:n] = found
        out = np.empty(len(total), np.int64)
        out[order] = total
        return out

    def count(self, texts: pa.Array) -> np.ndarray:
        """Tokens of each text of a large_string array without NULLs."""
        owner, extra = np.arange(len(texts)), np.zeros(len(texts), np.int64)
        for special in self.special:
            if pc.any(pc.match_substring(texts, special)).as_py():
                parts = pc.split_pattern(texts, special)
                lengths = np.diff(parts.offsets.to_numpy())
                np.add.at(extra, owner, lengths - 1)
                owner, texts = np.repeat(owner, lengths), parts.flatten()
        if len(self.states) > _STATES:
            self._forget()
        data, offsets = text_bytes(texts)
        begin = np.flatnonzero((data & 0xC0) != 0x80)
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        first = np.zeros(len(points), bool)
        first[np.searchsorted(begin, offsets[:-1][np.diff(offsets) > 0])] = True
        start = begin[piece_starts(_symbols(points, first, self.classes))]
        tokens = self._count_pieces(data, start, np.diff(np.append(start, len(data))))
        return extra + np.bincount(owner[np.searchsorted(offsets, start, "right") - 1], tokens, len(extra)).astype(np.int64)


_counters: dict[str, TokenCounter] = {}


def _counted(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counters.get(path) or _counters.setdefault(path, TokenCounter(path))
        for batch in batches:
            tokens = [counter.count(texts) for _, texts in runs(batch.column(1))]
            yield pa.RecordBatch.from_pydict({"whole": batch.column(0), "n_tokens": pa.array(np.concatenate([*tokens, np.zeros(0, np.int64)]))})

    return run


def with_token_counts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """(whole, n_tokens): every row as a struct of its columns other than ``text``, with its number of tokens.

    ``vocabulary_path`` names a byte-level byte-pair vocabulary in the tokenizers library's format, which all
    executors can read. No tokens are added at the ends; special tokens that stand in a text count as one
    each. A NULL text is an empty one and has none.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"], F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    rows = docs.select(whole.alias("whole"), "text")
    return rows.mapInArrow(_counted(vocabulary_path), StructType([rows.schema["whole"], StructField("n_tokens", LongType())]))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than 1024 tokens."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    counted = with_token_counts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.select("whole.doc_id", "whole.n_bytes", "n_tokens", (F.col("n_tokens") > 1024).alias("over_limit"))

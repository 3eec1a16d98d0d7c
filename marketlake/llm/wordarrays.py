"""Words of whole Arrow string columns as numpy arrays.

A column's texts lie back to back in one UTF-8 buffer. Words are found and hashed on that
buffer at once, so no Python object is made per word. Separators are single bytes below 128;
in UTF-8 such a byte is always a character of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space between words: space and the control characters 9 to 13.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True

#: Everything in ASCII but letters and digits.
NOT_ALPHANUMERIC = np.zeros(256, bool)
NOT_ALPHANUMERIC[:128] = [not chr(i).isalnum() for i in range(128)]

#: Texts are worked on in runs of about this many bytes, so memory doesn't grow with the batch.
RUN_BYTES = 1 << 20

_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (the finaliser of splitmix64); one to one."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)
_LOWER_BYTE = _BYTE.copy()
_LOWER_BYTE[65:91] = _BYTE[97:123]


class _Powers:
    """Powers of an odd number and of its inverse modulo 2**64, made once per process."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 2 * len(self.up))
            for name, factor in (("up", self.base), ("down", self.inverse)):
                values = np.full(size, factor, np.uint64)
                values[0] = 1
                setattr(self, name, np.multiply.accumulate(values))
        return self.up[:n], self.down[:n]


_OVER_BYTES = _Powers(0xD6E8FEB86659FD93)
_OVER_WORDS = _Powers(0xA0761D6478BD642F)


def runs(column: pa.Array, limit: int = RUN_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) in runs of about ``limit`` bytes; a NULL text is an empty one."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    ends = np.cumsum(pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64))
    first = 0
    while first < len(column):
        done = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, done + limit, "right")))
        yield first, column.slice(first, last - first)
        first = last


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a large_string array without NULLs; offsets begin at 0."""
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


class Words:
    """The words of a run of texts.

    ``start`` and ``end`` hold byte positions in ``data``; the words of text i are those from
    ``first[i]`` to ``first[i + 1]``.
    """

    def __init__(self, column: pa.Array, separators: np.ndarray = SPACE):
        self.data, self.offsets = text_bytes(column)
        inside = np.zeros(len(self.data) + 2, bool)
        np.logical_not(separators[self.data], out=inside[1:-1])
        begins = inside[1:-1] & ~inside[:-2]
        ends = inside[1:-1] & ~inside[2:]
        cuts = self.offsets[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(self.data))]
        begins[cuts] = inside[1:-1][cuts]
        ends[cuts - 1] = inside[1:-1][cuts - 1]
        self.start, self.end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        self.first = np.searchsorted(self.start, self.offsets)

    def hashes(self, ignore_case: bool = False) -> np.ndarray:
        """A 64-bit hash of each word; with ``ignore_case``, A to Z count as a to z."""
        up, down = _OVER_BYTES.get(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((_LOWER_BYTE if ignore_case else _BYTE)[self.data] * up[:-1], out=total[1:])
        return mix((total[self.end] - total[self.start]) * down[self.start])


def windows(words: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(hash, first word) of every run of ``size`` consecutive words of one text."""
    counts = np.diff(first)
    starts = np.ones(len(words), bool)
    tails = np.minimum(counts, size - 1)
    last = np.repeat(first[1:], tails) - 1 - _within(tails)
    starts[last] = False
    at = np.flatnonzero(starts)
    total, down = running_hashes(words)
    return mix((total[at + size] - total[at]) * down[at]), at


def running_hashes(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(total, scale) with which ``(total[j] - total[i]) * scale[i]`` is a hash of words i to j, wherever they stand."""
    up, down = _OVER_WORDS.get(len(words) + 1)
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * up[:-1], out=total[1:])
    return total, down


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... within each of several runs of the given lengths."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)

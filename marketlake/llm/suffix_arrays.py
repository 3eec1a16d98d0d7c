"""Suffix arrays over the words of several texts, and binary search in them.

Words are 64-bit hashes. Two suffixes are compared by how many words they share, which a binary search over hashes of
word runs finds without reading the words one by one. Every search takes a whole array of suffixes at once.
"""

from __future__ import annotations

import numpy as np

from marketlake.llm.wordarrays import running_hashes


class Texts:
    """Texts that lie back to back in ``words``; text i has the words from ``first[i]`` to ``first[i + 1]``."""

    def __init__(self, words: np.ndarray, first: np.ndarray):
        self.words, self.first = words, first
        self.end = np.repeat(first[1:], np.diff(first))
        self.total, self.scale = running_hashes(words)

    def run(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        return (self.total[at + length] - self.total[at]) * self.scale[at]


def shared_words(a: Texts, a_at: np.ndarray, b: Texts, b_at: np.ndarray, most: np.ndarray | int) -> np.ndarray:
    """How many words the suffixes of ``a`` and ``b`` that begin at the given words share, up to ``most``."""
    low = np.zeros(len(a_at), np.int64)
    high = np.minimum(np.minimum(a.end[a_at] - a_at, b.end[b_at] - b_at), most)
    while (low < high).any():
        middle = (low + high + 1) // 2
        same = a.run(a_at, middle) == b.run(b_at, middle)
        low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
    return low


def suffix_array(texts: Texts, depth: int) -> np.ndarray:
    """The words of all texts in the order of the suffixes that begin there, compared over ``depth`` words or more.

    Suffixes end with their text. The sorted length doubles from step to step.
    """
    rank = np.unique(texts.words, return_inverse=True)[1].astype(np.int64) + 1
    place, done = np.arange(len(rank)), 1
    order = np.argsort(rank, kind="stable")
    while done < depth and len(rank) and rank[order[-1]] < len(rank):
        after = place + done
        following = np.where(after < texts.end, rank[np.minimum(after, len(rank) - 1)], 0)
        key = rank * (len(rank) + 1) + following
        order = np.argsort(key, kind="stable")
        key = key[order]
        rank[order] = np.cumsum(np.concatenate([[True], key[1:] != key[:-1]]))
        done *= 2
    return order


def places(texts: Texts, order: np.ndarray, sought: Texts, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first, last + 1) place in the suffix array of the suffixes that begin with ``size`` words of ``sought`` from ``at`` on.

    If there are none, both are the place where such a suffix would stand.
    """
    found = []
    for past_equal in (False, True):
        low, high = np.zeros(len(at), np.int64), np.full(len(at), len(order), np.int64)
        open_ = np.flatnonzero(low < high)
        while len(open_):
            middle = (low[open_] + high[open_]) // 2
            suffix, mine, length = order[middle], at[open_], size[open_]
            shared = shared_words(texts, suffix, sought, mine, length)
            equal = shared == length
            ended = suffix + shared == texts.end[suffix]
            differ = ~(equal | ended)
            smaller = ended & ~equal
            smaller[differ] = texts.words[(suffix + shared)[differ]] < sought.words[(mine + shared)[differ]]
            right = smaller | (equal & past_equal)
            low[open_] = np.where(right, middle + 1, low[open_])
            high[open_] = np.where(right, high[open_], middle)
            open_ = open_[low[open_] < high[open_]]
        found.append(low)
    return found[0], found[1]

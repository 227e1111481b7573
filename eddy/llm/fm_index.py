"""A compressed full-text index over sequences of words: counts and finds passages by searching backwards."""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Where the symbols of a sequence go when it is sorted stably, one packed bit vector per bit of the symbols."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for shift in reversed(range(max(1, int(symbols.max()).bit_length()))):
            ones = (symbols >> shift & 1).astype(bool)
            packed = np.packbits(ones, bitorder="little")
            blocks = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
            before = np.append(0, np.bitwise_count(blocks)).cumsum().astype("i4")
            self._levels.append((shift, blocks, before, len(symbols) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        #: Where each symbol's first occurrence ends up.
        self.first = np.zeros(int(symbols.max()) + 1, "i8")
        starts = np.flatnonzero(np.diff(symbols, prepend=-1))
        self.first[symbols[starts]] = starts

    def count(self, symbols: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its end."""
        at = ends
        for shift, blocks, before, zeros in self._levels:
            block = at >> 6
            mask = (np.uint64(1) << (at & 63).astype("u8")) - np.uint64(1)
            ones = before[block] + np.bitwise_count(blocks[block] & mask)
            at = np.where(symbols >> shift & 1, zeros + ones, at - ones)
        return at - self.first[symbols]


class PassageIndex:
    """An FM-index of texts, each owned by a number, for passages of ``length`` words.

    Texts are arrays of positive word numbers. Suffixes are sorted by their
    first ``length`` words, which is as far as a search looks.
    """

    def __init__(self, texts: list[np.ndarray], owners: np.ndarray, length: int):
        self._length = length
        sizes = np.array([len(t) + 1 for t in texts])
        self.starts = np.append(0, sizes.cumsum())
        words = np.zeros(self.starts[-1], "i8")  # a 0 ends each text
        for start, text in zip(self.starts, texts):
            words[start:start + len(text)] = text
        self.words, n = words, len(words)
        rank, size = words, 1
        while True:
            step = min(size, length - size)
            key = rank * (n + 1)
            key[:n - step] += rank[step:]
            order = np.argsort(key, kind="stable")
            new = np.diff(key[order], prepend=-1) != 0
            if size + step == length:
                break
            rank = np.empty(n, "i8")
            rank[order] = new.cumsum()
            size += step
        # Rows of the sorted suffixes that agree in ``length`` words form a group.
        self._edges = np.append(np.flatnonzero(new), n)
        self._group = new.cumsum() - 1
        self._earliest = np.minimum.reduceat(np.repeat(owners, sizes)[order], self._edges[:-1])
        before = words[order - 1]
        self._tree = WaveletTree(before)
        self._smaller = np.append(0, np.bincount(before).cumsum())

    def earliest(self) -> np.ndarray:
        """For each place of the indexed texts, the smallest owner of the passage that starts there.

        All texts are searched side by side from their ends. Once ``length``
        words match, the last one is given up for each further one. Every
        text is in the index itself, so a search never runs dry. Places
        where no whole passage starts get the largest number.
        """
        found = np.full(len(self.words), np.iinfo("i8").max)
        at, end = self.starts[1:] - 1, self.starts[:-1]
        low, high, depth = np.zeros(len(at), "i8"), np.full(len(at), len(self.words)), 0
        while True:
            going = at > end
            at, end, low, high = at[going] - 1, end[going], low[going], high[going]
            if not len(at):
                return found
            word, depth = self.words[at], depth + 1
            low, high = (self._smaller[word] + self._tree.count(word, edge) for edge in (low, high))
            if depth >= self._length:
                group = self._group[low]
                low, high = self._edges[group], self._edges[group + 1]
                found[at] = self._earliest[group]

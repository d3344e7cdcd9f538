"""An FM-index over word sequences: a wavelet matrix searched backwards.

The index keeps the Burrows-Wheeler transform of a sequence of word numbers as
one bit vector per bit of the alphabet, with a running count for each 64 bits,
and the owner (smallest document) of every row. Suffixes are sorted by their
first ``depth`` words only, which is all that searches of up to that length need.
"""

from __future__ import annotations

import numpy as np


class WordIndex:
    """``symbols``: word numbers from 1, with 0 between texts; ``owners``: a document for each position."""

    def __init__(self, symbols: np.ndarray, owners: np.ndarray, depth: int):
        self.symbols = symbols
        rank = symbols.astype(np.int64)
        width = 1
        while width < depth:
            _, rank = np.unique(rank * (int(rank.max()) + 1) + np.roll(rank, -width), return_inverse=True)
            width *= 2
        order = np.argsort(rank, kind="stable")
        last = symbols[order - 1]
        self.owners = owners[order]
        self.starts = np.r_[0, np.cumsum(np.bincount(symbols))]
        self.levels = []
        for shift in range(int(symbols.max()).bit_length() - 1, -1, -1):
            bits = (last >> shift) & 1
            packed = np.packbits(np.r_[bits.astype(np.uint8), np.zeros(64 + -len(bits) % 64, np.uint8)],
                                 bitorder="little").view(np.uint64)
            counts = np.r_[0, np.cumsum(np.bitwise_count(packed).astype(np.int64))]
            self.levels.append((shift, packed, counts, len(bits) - int(bits.sum())))
            last = np.r_[last[bits == 0], last[bits == 1]]
        every = np.arange(len(self.starts) - 1)
        self.offsets = self.starts[:-1] - self._descend(every, np.zeros(len(every), np.int64))

    def _descend(self, words: np.ndarray, rows: np.ndarray) -> np.ndarray:
        for shift, packed, counts, zeros in self.levels:
            block = rows >> 6
            below = (np.uint64(1) << (rows & 63).astype(np.uint64)) - np.uint64(1)
            ones = counts[block] + np.bitwise_count(packed[block] & below)
            rows = np.where((words >> shift) & 1, zeros + ones, rows - ones)
        return rows

    def extend(self, words: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with ``word`` followed by what the rows ``low:high`` begin with."""
        return self.offsets[words] + self._descend(words, low), self.offsets[words] + self._descend(words, high)

    def matching_statistics(self, ends: np.ndarray, threshold: int) -> tuple[np.ndarray, np.ndarray]:
        """How far the words before each end also stand elsewhere, and the smallest owner.

        For each position in ``ends`` (exclusive), backward search adds one word
        at a time and stops when a single row is left, which is the position's
        own. Returns the number of words matched elsewhere, at most
        ``threshold``, and for matches of that length the smallest owner of all
        their places (for others the position's largest possible value).
        """
        length = np.zeros(len(ends), np.int64)
        first = np.full(len(ends), np.iinfo(np.int64).max)
        live = np.arange(len(ends))
        words = self.symbols[ends - 1]
        low, high = self.starts[words], self.starts[words + 1]
        for matched in range(1, threshold + 1):
            more = high - low > 1
            live, low, high = live[more], low[more], high[more]
            length[live] = matched
            if matched < threshold and len(live):
                low, high = self.extend(self.symbols[ends[live] - 1 - matched], low, high)
        if len(live):
            rows, back = np.unique(low, return_inverse=True)
            stops = np.zeros(len(rows), np.int64)
            stops[back] = high
            padded = np.r_[self.owners, np.iinfo(np.int64).max]
            first[live] = np.minimum.reduceat(padded, np.c_[rows, stops].ravel())[::2][back]
        return length, first

"""An FM-index over a sequence of numbers, searched for many patterns at once with numpy.

The sequence is sorted by its suffixes and kept as its Burrows-Wheeler transform, in a
wavelet matrix: one bit vector per bit of a symbol, with running counts of the ones.
Backward search narrows the range of suffixes that start with a pattern, from its last
symbol to its first.  Places are found from a sample of suffix positions.
"""

from __future__ import annotations

import numpy as np


class BitVector:
    """Bits with a constant-time count of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.zeros(len(self.words) + 1, np.int32)
        np.cumsum(np.bitwise_count(self.words), out=self.before[1:])

    def ones(self, end: np.ndarray) -> np.ndarray:
        """How many of the first ``end`` bits are set."""
        word, bit = end >> 6, (end & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) == 1


class WaveletMatrix:
    """Ranks and values of a sequence of numbers below ``symbols``."""

    def __init__(self, values: np.ndarray, symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(symbols - 1).bit_length()))):
            ones = (values >> bit) & 1 == 1
            self.levels.append((bit, BitVector(ones), int(len(values) - np.count_nonzero(ones))))
            values = np.concatenate([values[~ones], values[ones]])
        self.starts = self._follow(np.arange(symbols), np.zeros(symbols, np.int64))

    def _follow(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, vector, zeros in self.levels:
            ones = vector.ones(at)
            at = np.where((symbol >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before ``end``."""
        return self._follow(symbol, end) - self.starts[symbol]

    def value_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at a position, and how often it occurs before."""
        symbol = np.zeros(len(at), np.int64)
        for bit, vector, zeros in self.levels:
            one, ones = vector.get(at), vector.ones(at)
            symbol |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return symbol, at - self.starts[symbol]


def sort_suffixes(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in sorted order.  Zeros are separators: each counts as
    smaller than the next one, so no comparison goes on beyond it.

    Suffixes are sorted by their first 1, 2, 4, ... symbols; only those that are still equal
    to another one are sorted again."""
    n = len(text)
    separators = text == 0
    keys = text.astype(np.int64) + np.count_nonzero(separators)
    keys[separators] = np.arange(np.count_nonzero(separators))
    order = np.argsort(keys, kind="stable")
    ranks = np.empty(n + 1, np.int64)
    ranks[n] = -1
    new = np.ones(n, bool)
    new[1:] = keys[order[1:]] != keys[order[:-1]]
    first = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    ranks[order] = first
    length = 1
    open_ = order[~(new & np.append(new[1:], True))]
    while len(open_):
        keys = ranks[open_] * (n + 1) + ranks[np.minimum(open_ + length, n)] + 1
        by_key = np.argsort(keys, kind="stable")
        open_, keys = open_[by_key], keys[by_key]
        group = keys // (n + 1)
        place = np.arange(len(open_))
        new_group, new = np.ones(len(open_), bool), np.ones(len(open_), bool)
        new_group[1:], new[1:] = group[1:] != group[:-1], keys[1:] != keys[:-1]
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        ranks[open_] = group + np.maximum.accumulate(np.where(new, place, 0)) - group_start
        open_ = open_[~(new & np.append(new[1:], True))]
        length *= 2
    out = np.empty(n, np.int64)
    out[ranks[:n]] = np.arange(n)
    return out


class FmIndex:
    """Index of ``text``, numbers from 1 to ``symbols - 1`` with zeros between its parts.
    ``text`` must end with a zero.  One in ``sampled`` suffix positions is kept."""

    def __init__(self, text: np.ndarray, symbols: int, sampled: int = 16):
        suffixes = sort_suffixes(text)
        before = text[suffixes - 1]
        self.size = len(text)
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=symbols))])
        self.transform = WaveletMatrix(before, symbols)
        kept = (suffixes % sampled == 0) | (before == 0)  # no step leads over a separator
        self.is_kept = BitVector(kept)
        self.positions = suffixes[kept]

    def search(self, patterns: np.ndarray, lengths: np.ndarray, least: int = 1) -> tuple[np.ndarray, np.ndarray]:
        """Range of the suffixes that start with each pattern.  A row of ``patterns`` holds
        ``lengths`` symbols, then anything; the range is empty if the pattern is absent.  A
        search ends early, with fewer than ``least`` suffixes, once no more are left."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size)
        for back in range(1, patterns.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (high - low >= least))
            symbol = patterns[live, lengths[live] - back]
            low[live] = self.first[symbol] + self.transform.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.transform.rank(symbol, high[live])
        return low, np.maximum(low, high)

    def locate(self, suffix: np.ndarray) -> np.ndarray:
        """Position in the text of each suffix, by stepping back to a kept one."""
        out, steps = np.zeros(len(suffix), np.int64), 0
        waiting, at = np.arange(len(suffix)), suffix
        while len(waiting):
            known = self.is_kept.get(at)
            out[waiting[known]] = self.positions[self.is_kept.ones(at[known])] + steps
            waiting, at = waiting[~known], at[~known]
            symbol, rank = self.transform.value_and_rank(at)
            at = self.first[symbol] + rank
            steps += 1
        return out

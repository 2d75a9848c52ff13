"""A full-text index of one shard of word ids: Burrows-Wheeler transform, wavelet ranks, sampled positions.

``PhraseIndex`` answers "where does this phrase occur" for many phrases at once.  Id 0 separates runs of words; no
phrase crosses it.  Memory is a few bytes per word of the shard.
"""

from __future__ import annotations

import numpy as np

SAMPLE_EVERY = 8  # every eighth text position is kept; others are found by stepping back through the text


class BitRank:
    """Bits with constant-time counts of the ones before a position."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, dtype=bool)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])

    def ones_before(self, at: np.ndarray) -> np.ndarray:
        word, bit = at >> 6, (at & 63).astype(np.uint64)
        return self.before[word] + np.bitwise_count(self.words[word] & ((np.uint64(1) << bit) - np.uint64(1)))

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)).astype(np.int64) & 1


class WaveletMatrix:
    """Ranks of any symbol in a sequence, one bit vector per binary digit of the symbols."""

    def __init__(self, symbols: np.ndarray, sigma: int):
        self.levels = []
        for digit in reversed(range(max(1, int(sigma - 1).bit_length()))):
            ones = (symbols >> digit) & 1 == 1
            self.levels.append((digit, BitRank(ones), int(len(symbols) - ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.starts = self.descend(np.arange(sigma), np.zeros(sigma, dtype=np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for digit, bits, zeros in self.levels:
            ones = bits.ones_before(at)
            at = np.where((symbol >> digit) & 1 == 1, zeros + ones, at - ones)
        return at

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often ``symbol`` occurs before position ``at``."""
        return self.descend(symbol, at) - self.starts[symbol]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        symbol = np.zeros(len(at), dtype=np.int64)
        for digit, bits, zeros in self.levels:
            bit, ones = bits.get(at), bits.ones_before(at)
            at = np.where(bit == 1, zeros + ones, at - ones)
            symbol |= bit << digit
        return symbol, at - self.starts[symbol]


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order, by prefix doubling.

    Each separator counts as a symbol of its own, so comparisons end at the next separator.
    """
    n = len(text)
    separators = text == 0
    rank = np.where(separators, np.cumsum(separators) - 1, text + int(separators.sum())).astype(np.int64)
    width = 1
    while True:
        after = np.zeros(n, dtype=np.int64)
        after[: n - width] = rank[width:] + 1
        key = rank * (max(n, int(rank.max())) + 2) + after
        order = np.argsort(key, kind="stable")
        changed = np.concatenate([[0], np.cumsum(np.diff(key[order]) != 0)])
        rank = np.empty(n, dtype=np.int64)
        rank[order] = changed
        if changed[-1] == n - 1:
            return order
        width *= 2


class PhraseIndex:
    """``text``: word ids below ``sigma``, with 0 as the separator; the first and last id must be 0."""

    def __init__(self, text: np.ndarray, sigma: int):
        order = suffix_order(text)
        self.size = len(text)
        self.ranks = WaveletMatrix(text[order - 1].astype(np.int64), sigma)
        counts = np.bincount(text, minlength=sigma)
        self.first = np.concatenate([[0], np.cumsum(counts)[:-1]])
        sampled = (order % SAMPLE_EVERY == 0) | (text[order - 1] == 0)  # stepping back can't cross a separator
        self.sampled, self.samples = BitRank(sampled), order[sampled]

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The suffix range of each phrase; rows of ``phrases`` are aligned to the right."""
        low = np.zeros(len(phrases), dtype=np.int64)
        high = np.full(len(phrases), self.size, dtype=np.int64)
        for back in range(1, phrases.shape[1] + 1):
            live = np.flatnonzero((lengths >= back) & (low < high))
            symbol = phrases[live, -back]
            low[live] = self.first[symbol] + self.ranks.rank(symbol, low[live])
            high[live] = self.first[symbol] + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes: step back until a sampled one."""
        rows, found = rows.copy(), np.empty(len(rows), dtype=np.int64)
        open_, steps = np.arange(len(rows)), 0
        while len(open_):
            done = self.sampled.get(rows[open_]) == 1
            ready = open_[done]
            found[ready] = self.samples[self.sampled.ones_before(rows[ready])] + steps
            open_ = open_[~done]
            symbol, rank = self.ranks.symbol_and_rank(rows[open_])
            rows[open_] = self.first[symbol] + rank
            steps += 1
        return found

    def occurrences(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(phrase number, text position) of every occurrence of every phrase."""
        low, high = self.search(phrases, lengths)
        count = np.maximum(high - low, 0)
        which = np.repeat(np.arange(len(phrases)), count)
        offset = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count)
        return which, self.locate(low[which] + offset)

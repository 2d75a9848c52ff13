"""Re-Pair grammar compression of id sequences with random access.

Frequent pairs of neighbouring ids are replaced by new symbols, again and again.  A grammar holds the pair of each new
symbol, how many ids it expands to, and the sequence that is left.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

LEAST_COUNT = 16  # a rarer pair gets no symbol
LEAST_GAIN = 0.02  # the share of the sequence that a round must save for another one to follow
COUNTERS = 1 << 22


@dataclass
class Grammar:
    base: int  # ids from here on are symbols
    rules: np.ndarray  # the pair behind each symbol
    lengths: np.ndarray  # how many ids each symbol stands for
    sequence: np.ndarray

    def expand(self) -> np.ndarray:
        """The whole sequence of ids."""
        return _expand(self.sequence, self.base, self.rules)

    def read(self, start: int, count: int) -> np.ndarray:
        """``count`` ids from position ``start``; expands only the symbols that cover them."""
        sizes = np.where(self.sequence >= self.base, self.lengths[np.maximum(self.sequence - self.base, 0)] if len(self.lengths) else 1, 1)
        ends = np.cumsum(sizes)
        first, last = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, start + count, side="left")
        skipped = int(ends[first] - sizes[first]) if first < len(ends) else 0
        return _expand(self.sequence[first : last + 1], self.base, self.rules)[start - skipped : start - skipped + count]


def _expand(sequence: np.ndarray, base: int, rules: np.ndarray) -> np.ndarray:
    while len(sequence) and (symbols := sequence >= base).any():
        at = np.cumsum(symbols + 1) - symbols - 1  # where each entry begins after this step
        out = np.empty(int(at[-1] + symbols[-1] + 1), dtype=sequence.dtype)
        pairs = rules[sequence[symbols] - base]
        out[at[~symbols]] = sequence[~symbols]
        out[at[symbols]], out[at[symbols] + 1] = pairs[:, 0], pairs[:, 1]
        sequence = out
    return sequence


def _frequent(sequence: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The frequent pairs, packed into one number each, and for each position the pair's place among them or -1."""
    hashed = (sequence[:-1].astype(np.uint32) * np.uint32(2654435761) + sequence[1:].astype(np.uint32) * np.uint32(40503)) & np.uint32(COUNTERS - 1)
    maybe = np.flatnonzero(np.bincount(hashed, minlength=COUNTERS)[hashed] >= LEAST_COUNT)
    packed = sequence[maybe].astype(np.int64) << 32 | sequence[maybe + 1]
    pairs, which, counts = np.unique(packed, return_inverse=True, return_counts=True)
    often = counts >= LEAST_COUNT
    place = np.full(len(sequence), -1, dtype=np.int32)
    place[maybe] = np.where(often, np.cumsum(often) - 1, -1)[which]
    return pairs[often], place


def compress(ids: np.ndarray, base: int) -> Grammar:
    """The grammar of ``ids``, all of which are below ``base``."""
    sequence = ids.astype(np.int32)
    rules, lengths = [np.zeros((0, 2), dtype=np.int32)], np.zeros(0, dtype=np.int64)
    while len(sequence) > LEAST_COUNT:
        pairs, place = _frequent(sequence)
        taken = place >= 0
        starts = np.flatnonzero(taken & ~np.concatenate([[False], taken[:-1]]))
        at = np.flatnonzero(taken)
        run = starts[np.searchsorted(starts, at, side="right") - 1] if len(at) else at
        at = at[(at - run) % 2 == 0]  # of overlapping pairs every other one
        if not len(at):
            break
        used, symbol = np.unique(place[at], return_inverse=True)
        new = np.stack([pairs[used] >> 32, pairs[used] & 0xFFFFFFFF], axis=1).astype(np.int32)
        size = lambda s: np.where(s >= base, lengths[np.maximum(s - base, 0)] if len(lengths) else 1, 1)
        first = base + len(lengths)
        lengths = np.concatenate([lengths, size(new[:, 0]) + size(new[:, 1])])
        rules.append(new)
        before = len(sequence)
        sequence[at] = first + symbol
        keep = np.ones(before, dtype=bool)
        keep[at + 1] = False
        sequence = sequence[keep]
        if before - len(sequence) < LEAST_GAIN * before:
            break
    return Grammar(base, np.concatenate(rules), lengths, sequence)

"""Signature trees: set similarity search over bitmaps that prunes whole groups of pairs at once.

A set's signature has one bit for each hash bucket that holds an element.  A tree node keeps the OR of its members'
signatures and their range of sizes.  Two trees are walked together; a pair of nodes is dropped when no two of their
members can overlap enough.
"""

from __future__ import annotations

import numpy as np

FANOUT = 8


def signature_bits(size: int) -> int:
    """Width of the signature of a set: at least two bits for each element, a power of two."""
    return max(64, 1 << (2 * size - 1).bit_length())


def signature(hashes: np.ndarray) -> bytes:
    width = signature_bits(len(hashes))
    bits = np.zeros(width, dtype=bool)
    bits[(hashes & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def folded(signatures: list[bytes]) -> np.ndarray:
    """All signatures at the width of the narrowest, as rows of 64-bit words."""
    width = min(map(len, signatures)) // 8
    return np.stack([np.bitwise_or.reduce(np.frombuffer(s, dtype=np.uint64).reshape(-1, width), axis=0) for s in signatures])


class Level:
    """One level of a tree: for each node the OR of its members' bits, least size, most shared elements, and group."""

    def __init__(self, bits, low, high, hidden, group):
        self.bits, self.low, self.high, self.hidden, self.group = bits, low, high, hidden, group

    def above(self) -> "Level":
        at = np.arange(0, len(self.low), FANOUT)
        least, most = np.minimum.reduceat(self.group, at), np.maximum.reduceat(self.group, at)
        return Level(np.bitwise_or.reduceat(self.bits, at, axis=0), np.minimum.reduceat(self.low, at),
                     np.maximum.reduceat(self.high, at), np.maximum.reduceat(self.hidden, at),
                     np.where((least == most) & (least >= 0), least, -1))


def tree(signatures: np.ndarray, sizes: np.ndarray, most: np.ndarray, groups: np.ndarray) -> list[Level]:
    """Levels from the members up to a single node.

    ``most`` bounds how many elements a member can share with any other; members of one group are not paired.
    """
    hidden = sizes - np.bitwise_count(signatures).sum(axis=1)  # elements that share a bit with another
    levels = [Level(signatures, sizes, most, hidden, groups)]
    while len(levels[-1].low) > 1:
        levels.append(levels[-1].above())
    return levels


def similar_pairs(levels: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of members (i < j) of different groups whose Jaccard similarity may reach ``percent``."""
    a = b = np.zeros(1, dtype=np.int64)
    for depth in reversed(range(len(levels))):
        x = levels[depth]
        if depth < len(levels) - 1:  # the children of the pairs that were left
            step = np.arange(FANOUT)
            a, b = (np.broadcast_to(v, (len(a), FANOUT, FANOUT)).ravel() for v in (
                (a[:, None] * FANOUT + step)[:, :, None], (b[:, None] * FANOUT + step)[:, None, :]))
            inside = (a <= b) & (b < len(x.low))
            a, b = a[inside], b[inside]
        keep = []
        for begin in range(0, len(a), 65536):
            i, j = a[begin : begin + 65536], b[begin : begin + 65536]
            common = np.bitwise_count(x.bits[i] & x.bits[j]).sum(axis=1, dtype=np.int64)
            most = np.minimum(common + np.minimum(x.hidden[i], x.hidden[j]), np.minimum(x.high[i], x.high[j]))
            fits = (100 + percent) * most >= percent * (x.low[i] + x.low[j])
            keep.append(fits & ((x.group[i] != x.group[j]) | (x.group[i] < 0)))
        kept = np.concatenate(keep) if keep else np.zeros(0, dtype=bool)
        a, b = a[kept], b[kept]
    return a[a < b], b[a < b]

"""Word-shingle sets of texts as arrays of 64-bit hashes."""

from __future__ import annotations

import numpy as np
import xxhash

from listlens.llm.shared import LOWER

CACHED_WORDS = 400_000
SEED = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """Remembers the hashes of words; starts anew when it holds very many."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.uint64, count=len(words))


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every bit of the input over the whole hash."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` word hashes; runs of different widths don't collide by design."""
    out = np.full(len(words) - width + 1, np.uint64(width), dtype=np.uint64)
    for i in range(width):
        out = mix(out * SEED + words[i : len(words) - width + 1 + i]) if i % 4 == 3 else out * SEED + words[i : len(words) - width + 1 + i]
    return mix(out)


def shingle_set(text: bytes | None, hashes: WordHashes, width: int) -> np.ndarray:
    """Sorted distinct shingle hashes; a text of fewer words is one shingle, one without words has none."""
    words = hashes.of((text or b"").translate(LOWER).split())
    return np.unique(window_hashes(words, min(width, len(words)))) if len(words) else words

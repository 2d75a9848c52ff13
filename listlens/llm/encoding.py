"""Fast token ids for the vocabulary files of the ``tokenizers`` library.

``tiktoken`` merges bytes several times faster and gives the same ids for ordinary Latin text.  Texts with any other
character go through the ``tokenizers`` library itself, so the ids are those of the library for every text.
"""

from __future__ import annotations

import json
import re
from functools import cached_property

import numpy as np
import tiktoken

# Characters for which both libraries agree on letters, digits, blanks and lower case, and which no normaliser changes.
PLAIN = re.compile("[\t\n\r -~¡-įĲ-ſ‐-‧€]*")
SPECIAL = re.compile(r"<\|\w+\|>")
BYTE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Words, endings after an apostrophe, single digits and runs of signs of a plain text in lower case.
LETTERS, DIGITS = "a-zªµºß-öø-ſ", "0-9²³¹¼½¾"
WORD_PIECE = re.compile(f"[{LETTERS}]+|'(?:[stmd]|re|ve|ll)|[{DIGITS}]|[^\\s{LETTERS}{DIGITS}]+")
WORD_END = "</w>"
LONG_TEXT = 1_000_000


def _byte_alphabet() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable bytes are themselves, others follow."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(0x100)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + place): b for place, b in enumerate(others)}


class TextEncoder:
    """Token ids of texts, from the JSON text of a byte-level vocabulary with or without marked word ends.

    ``parse_special`` says whether the names of special tokens in a text stand for these tokens or are ordinary text.
    """

    def __init__(self, vocabulary: str, parse_special: bool = False):
        parsed = json.loads(vocabulary)
        self._vocabulary, self._parse_special = vocabulary, parse_special
        self._word_ends = parsed["model"].get("end_of_word_suffix") == WORD_END
        tokens = parsed["model"]["vocab"]
        self.size = max([*tokens.values(), *(t["id"] for t in parsed["added_tokens"])]) + 1  # ids are below this
        alphabet = _byte_alphabet()
        added = {t["content"] for t in parsed["added_tokens"]}
        ranks = {}
        for token, rank in tokens.items():
            if token not in added:
                ended = self._word_ends and token.endswith(WORD_END)
                ranks[bytes(alphabet[c] for c in token.removesuffix(WORD_END if ended else "")) + b"\n" * ended] = rank
        if self._word_ends:  # a line break marks the end of a word here, and always merges with the byte before it
            ranks[b"\n"] = self.size
        pattern = r"[^\n]+\n" if self._word_ends else BYTE_PATTERN
        self._merges = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})

    @cached_property
    def _library(self):
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(self._vocabulary)
        tokenizer.encode_special_tokens = not self._parse_special
        return tokenizer

    def encode(self, text: str) -> np.ndarray:
        """The ids of ``text`` as unsigned 32-bit integers."""
        if not PLAIN.fullmatch(text) or self._parse_special and SPECIAL.search(text):
            return np.array(self._library.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        if self._word_ends:
            text = "\n".join(WORD_PIECE.findall(text.lower())) + "\n"
        if len(text) > LONG_TEXT:  # slower, but without a Python object for each id
            return self._merges.encode_to_numpy(text, disallowed_special=())
        return np.array(self._merges.encode_ordinary(text), dtype=np.uint32)

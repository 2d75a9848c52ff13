"""Fast token ids against the tokenizers library.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from listlens.llm.encoding import PLAIN, TextEncoder


@pytest.mark.parametrize("parse_special", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_library(name, parse_special):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        vocabulary = file.read()
    encoder, library = TextEncoder(vocabulary, parse_special), Tokenizer.from_str(vocabulary)
    library.encode_special_tokens = not parse_special
    assert encoder.size == library.get_vocab_size()
    plain = [chr(c) for c in range(0x2100) if PLAIN.fullmatch(chr(c))]
    texts = ["", " ", "long " * 9_000, "Long, " * 200_000, *(f"a{c}b 1{c}2 '{c} \n{c} \n" for c in plain)]
    rng = random.Random(3)
    pieces = [*"aeiou tns'  \n\t\r.,12ABCÉÜß<|>_", "'re", "'LL", " <|endoftext|> ", "ΑΣ", "日本", "́", "\x1c", " ", "İ", "🙂"]
    texts += ["".join(rng.choice(pieces if rng.random() < 0.9 else plain) for _ in range(rng.randrange(30))) for _ in range(3_000)]
    assert [encoder.encode(t).tolist() for t in texts] == [library.encode(t, add_special_tokens=False).ids for t in texts]

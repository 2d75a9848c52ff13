"""Token shards: exact round trips against the tokenizer itself.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from listlens.llm import token_files as K
from listlens.llm.grammar import compress

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("kind", ["random", "copies", "one id", "short", "empty"])
def test_grammar_round_trip(kind):
    rng = np.random.default_rng(2)
    ids = {"random": rng.integers(0, 40, 20_000), "copies": np.tile(rng.integers(0, 900, 700), 60),
           "one id": np.full(9_999, 7), "short": np.array([1, 2, 1]), "empty": np.zeros(0, dtype=np.int64)}[kind]
    packed = compress(ids, 1_000)
    assert (packed.expand() == ids).all() and len(packed.expand()) == len(ids)
    assert kind != "copies" or len(packed.sequence) + 2 * len(packed.rules) < len(ids) / 4
    for start in (0, len(ids) // 3, max(0, len(ids) - 5)):
        assert (packed.read(start, 50) == ids[start : start + 50]).all()


def test_files_match_the_tokenizer(spark, monkeypatch):
    monkeypatch.setattr(K, "SHARD_IDS", 300)
    rng = random.Random(4)
    pieces = ["The", "it's", "Ünïcode", "éa", "́x", "42", "a--b", "<|endoftext|>", "ΑΣ", "日本 語", "\x1c", " ", " ", "'S", "\x0b", "'", "ll"]
    texts = [rng.choice([" ", "\n", "\t ", "\r\n", ""]).join(rng.choices(pieces, k=rng.randrange(40))) for _ in range(80)]
    texts += [None, "", " ", "long " * 5_000]
    rows = [(i * 7 - 90, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(random.Random(1).sample(rows, len(rows)), "doc_id long, text string, start int").repartition(5)
    tokenizer, start, expected = Tokenizer.from_file(FILE), 0, []
    for doc_id, text, _ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, K.token_digests(docs, FILE).collect())) == expected


def test_odd_tables(spark):
    assert K.token_digests(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0
    rows = [(2, "b"), (None, "x"), (2, "a"), (2, "a")]
    got = K.token_digests(spark.createDataFrame(rows, "doc_id long, text string"), FILE).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in got] == [(None, 0), (2, 2), (2, 4), (2, 6)]

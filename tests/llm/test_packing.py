"""Packed sequences: every token in exactly one place, and hardly any padding.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from listlens.llm.packing import pack_documents, packed_documents, packed_sequences, place_lengths

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@settings(max_examples=200, deadline=None)
@given(st.dictionaries(st.integers(1, 16), st.integers(0, 30), max_size=16))
def test_places_cover_every_chunk_once(histogram):
    sequences = {}
    tokens = {(length, rank, at) for length, n in histogram.items() for rank in range(n) for at in range(length)}
    for length, first, n, cut_at, cut_length, sequence, at in place_lengths(histogram, 16):
        for k in range(n):
            held = sequences.setdefault(sequence + k, set())
            for i in range(cut_length):
                tokens.remove((length, first + k, cut_at + i))
                assert at + i < 16 and at + i not in held
                held.add(at + i)
    assert not tokens
    assert all(held == set(range(len(held))) for held in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))
    assert 16 * len(sequences) - sum(map(len, sequences.values())) < 16


def test_few_rows_for_many_chunks():
    rng = random.Random(5)
    small = place_lengths({length: rng.randrange(1_000) for length in range(1, 1025)}, 1024)
    large = place_lengths({length: rng.randrange(10**10) for length in range(1, 1025)}, 1024)
    assert len(small) < 10_000 and len(large) < 10_000


@pytest.mark.parametrize("partitions", [1, 7])
def test_sequences_hold_all_documents(spark, partitions):
    rng = random.Random(partitions)
    texts = [" ".join(rng.choices(["tree", "Haus", "señor", "42", "<|endoftext|>", "日本"], k=rng.randrange(60))) for _ in range(150)]
    rows = [(i, t, 0) for i, t in enumerate([*texts, None, "", "word " * 3_000, texts[0]])] + [(3, "again", 1), (None, "no id", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start int").repartition(partitions)
    pieces = pack_documents(docs, FILE, size=64)
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    expected = sorted((doc_id is None, doc_id, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0]) for doc_id, t, _ in rows)
    got = {}
    for r in pieces.orderBy("doc_tokens", "start").collect():
        got.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, np.frombuffer(r.ids, "<u4").tolist()))
    assert {k: sorted(sum((ids for _, ids in v), [])) for k, v in got.items()} == {
        (doc_id, len(ids)): sorted(ids) for _, doc_id, ids in expected}
    for (_, n), parts in got.items():
        position = 0
        for start, ids in sorted(parts):
            assert start == position
            position += len(ids)
        assert position == n
    whole = packed_sequences(pieces, size=64, pad_id=9).collect()
    used = [r.ends[-1] for r in whole]
    assert sum(used) == sum(len(ids) for *_, ids in expected) and sum(64 - u for u in used) < 64
    for r in whole:
        assert len(r.ids) == 4 * (r.ends[-1] if r.ends[-1].bit_count() == 1 else 64)
        assert not np.any(np.frombuffer(r.ids, "<u4")[r.ends[-1]:] != 9)


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), FILE).count() == 0


def test_given_documents(spark, sf001):
    rows = packed_documents(spark, sf001)
    by_sequence = rows.groupBy("sequence_id").agg({"length": "sum"}).toPandas()["sum(length)"]
    assert by_sequence.max() == 1024 and (1024 - by_sequence).sum() < 1024
    assert rows.select("doc_id").distinct().count() == spark.read.parquet(f"{sf001}/documents.parquet").count()

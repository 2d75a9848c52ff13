"""Benchmark passages against a plain word-by-word search.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from listlens.llm import decontamination as D


def brute(text, items, width=10):
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, phrase in items:
        w = words(phrase)
        for i in range(max(1, len(w) - width + 1) if w else 0):
            part = w[i : i + width]
            for at in range(len(own) - len(part) + 1):
                if own[at : at + len(part)] == part:
                    hit.update(range(at, at + len(part)))
                    found.add(item)
    return len(own), len(hit), sorted(x for x in found if x is not None)


@pytest.mark.parametrize("block", [10**9, 40])
def test_matches_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(D, "BLOCK_BYTES", block)
    rng = random.Random(3)
    some = lambda n: " ".join(rng.choice(["ab", "Cd", "é", "x9", "zz"]) for _ in range(n))
    items = [(i, some(rng.choice([4, 11, 14]))) for i in range(12)] + [(None, some(12)), (3, "only"), (50, None), (51, "")]
    texts = [some(rng.randrange(60)) + rng.choice([" ", "-\n", ", "]) + rng.choice(items[:12])[1] + "!" + some(3)
             for _ in range(40)] + [None, "", "...", "only", "ONLY, only", items[0][1] * 300]
    docs = spark.createDataFrame([(i % 30, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, found string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = D.find_benchmark_passages(docs, bench).collect()
    assert len(got) == len(texts)
    expected = {t: brute(t, items) for t in texts}
    for r in got:
        assert (r.found.n_words, r.found.n_hit, r.found.items) == expected[r.text], r.text


def test_cut_removes_exactly_the_spans(spark):
    phrase = " ".join(f"w{i}" for i in range(12))
    rows = [(1, f"Before, {phrase}; after.", 5), (2, "clean text", 10), (3, None, None), (4, phrase, 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    bench = spark.createDataFrame([(7, phrase.upper())], "item_id long, text string")
    got = {r.doc_id: (r.text, r.n_chars) for r in D.cut_benchmark_passages(docs, bench).collect()}
    assert got == {1: ("Before, ; after.", 16), 2: ("clean text", 10), 3: (None, None), 4: ("", 0)}


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert D.find_benchmark_passages(docs, none).first().found.n_hit == 0
    assert D.find_benchmark_passages(docs.limit(0), none).count() == 0

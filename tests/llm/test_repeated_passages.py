"""Removed passages against a direct search over all windows.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from listlens.llm.repeated_passages import remove_repeated_passages


def brute(rows, width):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in rows]
    first = {}
    for i, w in words:
        for k in range(len(w) - width + 1):
            first[tuple(w[k : k + width])] = min(i, first.get(tuple(w[k : k + width]), i))
    out = []
    for (i, w), (_, t) in zip(words, rows):
        gone = {k + j for k in range(len(w) - width + 1) if first[tuple(w[k : k + width])] < i for j in range(width)}
        out.append((i, len(w), len(gone), None if t is None else " ".join(x for k, x in enumerate(w) if k not in gone)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("width", [13, 3])
def test_matches_direct_search(spark, width):
    rng = random.Random(width)
    some = lambda n: [rng.choice("aAbé") + rng.choice("xy") for _ in range(n)]
    shared = [some(n) for n in (2, 12, 13, 14, 40)]
    texts = []
    for _ in range(50):
        words = some(rng.randrange(20)) + rng.choice(shared) + some(rng.randrange(9)) + rng.choice(shared)
        texts.append(rng.choice([" ", "\n", " \t "]).join(words))
    texts += [None, "", "  ", texts[3], texts[3], "x " * 50, "x " * 60, " ".join(shared[4])]
    rng.shuffle(texts)
    rows = [(i - 5, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(*r, "old") for r in rows], "doc_id long, text string, n_words string")
    got = remove_repeated_passages(docs.repartition(4), width).select("doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(map(tuple, got), key=repr) == brute(rows, width)


def test_odd_rows(spark):
    said = " ".join(f"w{i}" for i in range(20))
    rows = [(None, said), (3, said), (3, said), (3, "short"), (8, said + " end")]
    got = remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_removed, r.text) for r in got) == sorted(
        [(0, 0, said), (3, 0, said), (3, 0, said), (3, 0, "short"), (8, 20, "end")])
    assert remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0

"""Near-duplicate groups against all pairs compared directly.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from listlens.llm import near_duplicates as N
from listlens.llm import signature_tree as S


def brute(rows, width=5, percent=80):
    sets = {}
    for i, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    name = {i: i for i in sets}
    def root(i):
        return i if name[i] == i else root(name[i])
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((root(i), root(j)))
                name[b] = a
    return {i: (len(s), root(i)) for i, s in sets.items()}


@pytest.mark.parametrize("common, block", [(1_000_000, 4096), (50, 8)])
def test_matches_all_pairs(spark, monkeypatch, common, block):
    monkeypatch.setattr(N, "COMMON", common)
    monkeypatch.setattr(N, "BLOCK", block)
    rng = random.Random(5)
    some = lambda n: [rng.choice("abcdefghijklmnop") + rng.choice("xyz") for _ in range(n)]
    passage, texts = some(30), []
    for _ in range(12):
        base = some(rng.choice([3, 8, 60, 120])) + passage * rng.randrange(2)
        for _ in range(rng.choice([1, 2, 9])):
            copy = list(base)
            for _ in range(rng.randrange(4)):
                copy[rng.randrange(len(copy))] = "new" + str(rng.randrange(99))
            texts.append(" ".join(copy))
    texts += [None, "", " \n ", "one", "ONE", "one two", texts[0], texts[0].upper(), " ".join(passage), " ".join(passage)]
    rng.shuffle(texts)
    rows = [(i * 3, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n int").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in N.near_duplicate_groups(docs).collect()}
    assert got == brute([r[:2] for r in rows])


def test_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert N.near_duplicate_groups(empty).count() == 0
    rows = [(None, "lone words"), (None, "a b c d e f"), (4, "a b c d e f"), (4, "other text here"), (9, "other text here")]
    got = N.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in got) == [
        (0, 1, 0), (0, 2, 4), (4, 1, 4), (4, 2, 4), (9, 1, 4)]


def test_tree_keeps_every_similar_pair():
    rng = np.random.default_rng(1)
    sets = []
    for _ in range(40):
        base = rng.integers(0, 2**63, rng.integers(80, 120)).astype(np.uint64)
        sets += [np.unique(np.concatenate([base[k:], rng.integers(0, 2**63, k).astype(np.uint64)])) for k in (0, 4, 9, 20)]
    sizes = np.array(list(map(len, sets)))
    a, b = S.similar_pairs(S.tree(S.folded([S.signature(s) for s in sets]), sizes, sizes, np.arange(len(sets))), 80)
    found = set(zip(a.tolist(), b.tolist()))
    common = lambda i, j: len(np.intersect1d(sets[i], sets[j]))
    similar = {(i, j) for i in range(160) for j in range(i + 1, 160)
               if 100 * common(i, j) >= 80 * (sizes[i] + sizes[j] - common(i, j))}
    assert len(similar) > 40 and similar <= found and len(found) < 2_000

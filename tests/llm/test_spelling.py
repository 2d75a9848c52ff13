"""Spelling variants against a comparison of all pairs.  All words are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from listlens.llm import spelling as S


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(words: list[str | None], least_length: int, least_count: int) -> set[tuple]:
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= least_length and n >= least_count}
    forms, rows = {}, []
    for word, n in counts.items():
        found = sorted((-m, other) for other, m in counts.items() if near(word, other))
        if found and -found[0][0] >= 2 * n:
            forms[word] = found[0][1]
        rows.append((word, n, len(found)))

    def root(word):
        return root(forms[word]) if word in forms else word

    return {(w, forms.get(w), root(w), n, k, counts.get(forms.get(w))) for w, n, k in rows}


@pytest.mark.parametrize("least_length, letters", [(1, "ab"), (2, "abé"), (5, "aběz")])
def test_same_as_all_pairs(spark, monkeypatch, least_length, letters):
    monkeypatch.setattr(S, "LARGE_GROUP", 40)
    rng = random.Random(least_length)
    pool = ["".join(rng.choices(letters, k=rng.randrange(1, 9))) for _ in range(500)]
    pool += ["", None, "a" * 3_000, "a" * 3_001, "a" * 1_500 + "b" + "a" * 1_500]
    words = [w for w in pool for _ in range(1 + int(rng.paretovariate(0.8)) % 60)]
    frame = spark.createDataFrame([(w, 1) for w in words], "word string, n int").repartition(6)
    assert set(map(tuple, S.spelling_variants(frame, least_length, 2).collect())) == variants(words, least_length, 2)


def test_long_chains_reach_their_root(spark):
    words = [("abcde" + "x" * i, 2**i) for i in range(12)]
    frame = spark.createDataFrame(words, "word string, n int").selectExpr("word", "explode(sequence(1, n)) AS copy")
    assert {r.root for r in S.spelling_variants(frame, least_count=1).collect()} == {words[-1][0]}


def test_words_of_documents(spark):
    docs = spark.createDataFrame([(1, "Don't Élan-élan, ÄX×y z1z"), (2, None), (3, ""), (None, "no id")], "doc_id long, text string")
    assert [tuple(r) for r in S.document_words(docs).collect()] == [
        (1, w) for w in ("don", "t", "Élan", "élan", "Äx×y", "z", "z")] + [(None, "no"), (None, "id")]


def test_empty_table(spark):
    assert S.spelling_variants(spark.createDataFrame([], "word string")).count() == 0

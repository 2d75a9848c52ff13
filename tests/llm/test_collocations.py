"""Collocations against a plain count of all phrases.  All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from listlens.llm import collocations as C

UPPER = {c: c + 32 for c in range(65, 91)}


def collocations(rows: list[tuple], least: int, covered: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", *words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = set()
    for (lang, *words), a in counts.items():
        if len(words) < 2 or a < least:
            continue
        longer = [n for (other, *w), n in counts.items() if other == lang and n >= least and len(w) > len(words)
                  and any(w[i : i + len(words)] == words for i in range(len(w)))]
        if any(100 * n >= covered * a for n in longer):
            continue
        cuts = [(10**6 * a * a // (l * r), k, l, r) for k in range(1, len(words))
                for l, r in [(counts[lang, *words[:k]], counts[lang, *words[k:]])]]
        score, _, l, r = min(cuts)
        found.add((lang, " ".join(words), a, l, r, totals[lang], score))
    return found


@pytest.mark.parametrize("partitions, bits", [(1, 1 << 27), (9, 1 << 27), (9, 1 << 15)])
def test_same_as_a_plain_count(spark, monkeypatch, partitions, bits):
    monkeypatch.setattr(C, "BITS", bits)  # few bits mark phrases that are no candidates, too
    rng = random.Random(partitions)
    words = ["New", "york", "the", "The", "of", "a", "Éa", "éa", "x y", "city.", "hot,dog", "\t", "", "tea\r\n", *(f"w{i}" for i in range(150))]
    rows = [(rng.choice(["en", "de", None, "und"]), " ".join(rng.choices(words, k=rng.randrange(90), weights=[9] * 14 + [1] * 150)))
            for _ in range(400)]
    rows += [("en", None), ("en", ""), ("fr", "ha " * 5_000), *[("en", "copied line of text")] * 30]
    frame = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n int").repartition(partitions)
    for least, covered in ((10, 50), (3, 80)):
        assert set(map(tuple, C.collocations(frame, least, covered).collect())) == collocations(rows, least, covered)


def test_counts_in_small_slices(monkeypatch):
    for name, size in (("SLICE", 7), ("KNOWN_WORDS", 20), ("HELD", 50), ("BITS", 1 << 15)):
        monkeypatch.setattr(C, name, size)
    rng = random.Random(8)
    texts = [" ".join(rng.choices([f"w{i}" for i in range(60)] + ["end.", ""], k=rng.randrange(50))) for _ in range(60)]
    everything = SimpleNamespace(value=np.full(C.BITS // 8, 255, dtype=np.uint8))
    expected, got = Counter(), Counter()
    for piece in re.split("[.]", ".".join(texts)):
        words = piece.split()
        expected[None] += len(words)
        expected.update(" ".join(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for batch in C._count(everything)(iter([pa.RecordBatch.from_pydict({"lang": ["en"] * 60, "text": texts})])):
        for row in batch.to_pylist():
            got[row["phrase"]] += row["n"]
    assert got == expected


def test_large_counts_stay_exact(spark, monkeypatch):
    n = 4_000_000_007
    counts = spark.createDataFrame([("en", "a b", n), ("en", "a", n + 2), ("en", "b", n + 1), ("en", None, 3 * n)], "lang string, phrase string, n long")
    monkeypatch.setattr(C, "phrase_counts", lambda *_: counts)
    assert [r.score for r in C.collocations(counts).collect()] == [10**6 * n * n // ((n + 1) * (n + 2))]


def test_first_of_each_language(spark):
    rows = [(lang, f"p{i:03d}", i % 5, 1, 1, 9, i % 7) for lang in ("en", "de") for i in range(300)]
    frame = spark.createDataFrame(rows, "lang string, phrase string, a long, l long, r long, n long, score long")
    got = {(r.lang, r["rank"]): r.phrase for r in C.top_collocations(frame, 40).collect()}
    best = sorted((r for r in rows if r[0] == "en"), key=lambda r: (-r[6], -r[2], r[1]))
    assert got == {(lang, k + 1): best[k][1] for lang in ("en", "de") for k in range(40)}


def test_empty_table(spark):
    assert C.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0

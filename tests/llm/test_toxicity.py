"""Lexicon matching against plain edit distances, and held-out accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

from pyspark.sql import functions as F

from listlens.llm import toxicity as X


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_lookup_is_edit_distance():
    entries, rng = ["abcab", "caab", "bbbbbb", "cc*"], random.Random(1)
    lexicon = X.Lexicon(entries)
    for _ in range(5_000):
        word = "".join(rng.choices("abcd", k=rng.randrange(1, 8)))
        exact = word in entries or word.startswith("cc")
        edited = any(len(e) >= 5 and distance(word, e) == 1 for e in entries[:3])
        assert lexicon.match(word) == ("exact" if exact else "edited" if edited else None), word


def test_quotation_is_weaker():
    lexicon = X.Lexicon(["villain"])
    assert X.evidence('They wrote "you villain" on it.', lexicon)[0] == "quoted"
    assert X.evidence("You Villain! They wrote on it.", lexicon)[0] == "exact"
    assert X.evidence("You vi1lain", lexicon)[0] == "edited"


def test_held_out_accuracy(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = spark.read.parquet(f"{data}/labels.parquet")
    judged = X.document_toxicity(spark, data).where("held_out").join(labels, "doc_id")
    right, toxic, caught = judged.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int")), F.sum("toxic"),
                                      F.sum(F.col("toxic") * F.col("predicted"))).first()
    assert right > 0.98 and caught > 0.85 * toxic  # about a tenth of the toxic labels are on texts without any such word


def test_odd_rows(spark):
    model = X.Model(["villain"], frozenset(), {"exact": 0.9, "edited": 0.6, "quoted": 0.3, "none": 0.01})
    docs = spark.createDataFrame([(None, None, "a"), (1, "", "b"), (1, "villain", "c")], "doc_id long, text string, score string")
    assert sorted(r.score for r in X.score_toxicity(docs, model).collect()) == [0.01, 0.01, 0.9]
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert X.score_toxicity(docs, X.fit_toxicity(docs, none)).where("score >= 0.5").count() == 0


def test_words_below_a_learned_beginning_match_with_an_edit(spark):
    texts = [f"a{i} villain b{i}" for i in range(6)] + [f"a{i} villa{i}s b{i}" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lexicon = X.Lexicon(X.fit_toxicity(docs, docs.select("doc_id", F.lit(1).alias("toxic"))).entries)
    assert [lexicon.match(w) for w in ("villany", "villain", "1illain", "million")] == ["exact", "exact", "edited", None]


def test_earlier_quotations_do_not_shift_later_ones():
    lexicon = X.Lexicon(["villain"])
    long = "This is said at length, " * 5
    assert X.evidence(f'"{long}", she said. You villain! Then he wrote "go away".', lexicon)[0] == "exact"
    assert X.evidence(f'"{long}", she said. "You villain!" he read.\nA villain" there', lexicon)[:2] == ("exact", 1)
    assert X.evidence("«O villain», „my villain“ and “a villain”", lexicon)[:2] == ("quoted", 3)
    assert X.evidence('"' * 50_001 + "villain" + "“" * 50_000, lexicon)[0] == "exact"

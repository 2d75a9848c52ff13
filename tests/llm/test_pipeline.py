"""The whole pipeline on a corpus with enough labels to learn from."""

from __future__ import annotations

import os

import corpus_pipeline
from listlens.llm.shared import stored, table


def test_stages_keep_clean_documents(spark):
    data = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    docs = table(spark, data, "documents")
    counts = [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        after = stored(stage(spark, docs, data), "test")
        assert name == "token files" or after.columns == docs.columns
        counts.append(after.count())
        docs = after
    assert counts[0] > counts[1] > 0.7 * counts[0] and counts[1] >= counts[2] > 0.6 * counts[1] and counts[2] == counts[3] > counts[4] == counts[5] > 0


def test_one_row_of_each_group_stays(spark):
    """All texts are made up for the test."""
    a, b, c = (" ".join(f"{letter}{i}" for i in range(60)) for letter in "abc")
    rows = [(1, a), (1, a), (2, a + " more"), (None, a), (None, b), (None, b), (None, b + " more"), (3, c)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text[0]) for r in kept) == [(0, "b"), (1, "a"), (3, "c")]

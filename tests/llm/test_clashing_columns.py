"""Columns of the documents that are named like those that an operator uses on the way.  All texts are made up for the tests."""

from __future__ import annotations

import corpus_pipeline
import pytest
from pyspark.sql import functions as F

from listlens.llm import decontamination, line_templates, repeated_passages
from listlens.llm.shared import set_aside

NAMES = ["found", "Before", "dropped", "repeated", "own_id", "row", "score", "found_"]


@pytest.fixture
def docs(spark):
    phrase = " ".join(f"w{i}" for i in range(20))
    rows = [(1, phrase + " one"), (2, phrase + " two"), (3, "quite another text")]
    return spark.createDataFrame(rows, "doc_id long, text string").select("*", *(F.lit(n).alias(n) for n in NAMES))


def kept(result):
    return {tuple(r) for r in result.select(*NAMES).collect()}


def test_columns_come_back(docs, monkeypatch):
    bench = docs.select(F.col("doc_id").alias("item_id"), "text").where("item_id < 3")
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 10)  # a block for each item
    results = [decontamination.cut_benchmark_passages(docs, bench), line_templates.drop_repeated_templates(docs),
               repeated_passages.remove_repeated_passages(docs), corpus_pipeline.drop_near_duplicates(docs.sparkSession, docs, "")]
    for result in results:
        assert kept(result) == {tuple(NAMES)}
        assert set(docs.columns) <= set(result.columns)
    assert {r.text for r in results[0].collect()} == {"", "quite another text"}


def test_names_that_differ_in_case(docs):
    aside, restore = set_aside(docs, "found", "before")
    assert not {"found", "before"} & {c.lower() for c in aside.columns}
    assert restore(aside).columns == docs.columns

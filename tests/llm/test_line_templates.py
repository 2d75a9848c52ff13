"""Dropped lines on small documents.  All texts are made up for the tests."""

from __future__ import annotations

from listlens.llm.line_templates import drop_repeated_templates


def test_templates_across_documents(spark):
    rows = [
        (1, "Posted on day 12 by the user anna\nonly here\n\ntwice\ntwice"),
        (2, "Posted on day 7 by the user bert\nanother line"),
        (3, "Posted on a rainy day by nobody\nonly  here\nanother line"),
        (4, None), (5, ""), (None, "only here"), (6, "twice\nnew " + "x " * 5_000), (6, "twice"),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, n_lines int").repartition(3)
    got = sorted(((r.doc_id or 0, r.n_lines, r.n_dropped, r.text) for r in drop_repeated_templates(docs).collect()), key=repr)
    assert got == sorted([
        (1, 5, 0, rows[0][1]), (2, 2, 1, "another line"), (3, 3, 2, "Posted on a rainy day by nobody"), (4, 0, 0, None), (5, 0, 0, ""),
        (0, 1, 0, "only here"), (6, 2, 1, "new " + "x " * 5_000), (6, 1, 1, "")], key=repr)
    assert drop_repeated_templates(docs.limit(0)).count() == 0


def test_leading_tokens_do_not_count_as_similar(spark):
    rows = [(1, "She said to them\nShe said to her aunt\nIt rained on day 12\nWe went to town and bought some bread"),
            (2, "She said to him\nShe said to her uncle\nIt rained on day 7\nWe went to bed and slept until noon")]
    got = drop_repeated_templates(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.text for r in got] == [rows[0][1], "She said to him\nShe said to her uncle\nWe went to bed and slept until noon"]

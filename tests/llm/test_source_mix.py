"""Source budgets and selection against plain Python."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from listlens.llm.source_mix import leaf_budgets, mix_sources


def test_shortage_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame([("a", "x", 10), ("a", "y", 500), ("b", "z", 500), ("c", "z", 20)], "level_0 string, level_1 string, tokens long")
    got = {(r.level_0, r.level_1): r.budget for r in leaf_budgets(leaves, 2, [{}, {}], 300, 1).collect()}
    assert got == {("a", "x"): 10, ("a", "y"): 130, ("b", "z"): 140, ("c", "z"): 20}
    got = {(r.level_0, r.level_1): r.budget for r in leaf_budgets(leaves, 2, [{"b": 3}, {}], 90, 2).collect()}
    assert got == {("a", "x"): 9, ("a", "y"): 9, ("b", "z"): 54, ("c", "z"): 18}


def test_selection_fills_budgets(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 30)), rng.choice(["en"] * 20 + ["de", None]), 5) for i in range(600)]
    rows += [(None, "w w", "en", 1), (700, None, "de", 1), (3, rows[3][1], rows[3][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, epoch int")
    size = lambda lang: sum(len((r[1] or "").split()) for r in rows if r[2] == lang)
    total = sum(map(size, ("en", "de", None)))
    picked = mix_sources(docs, [F.col("lang")], [{"de": 1, "en": 1}], share=0.6, max_epochs=2).collect()
    small = {lang: 2 * size(lang) for lang in ("de", None)}
    budgets = {**small, "en": int(0.6 * total - sum(small.values()))}
    for lang, budget in budgets.items():
        used = sum(len((r.text or "").split()) for r in picked if r.lang == lang)
        assert budget - 2 < used <= budget
    assert len({(r.doc_id, r.epoch, r.text) for r in picked}) >= len(picked) - 2
    again = mix_sources(docs.repartition(7), [F.col("lang")], [{"de": 1, "en": 1}], share=0.6, max_epochs=2).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, picked))
    assert mix_sources(docs.limit(0), [F.col("lang")], [{}]).count() == 0


def test_long_documents_are_cut_where_the_budget_ends(spark):
    """One source has a single document a little over its budget, the other a very long one among short ones."""
    rows = [(0, "w " * 100, "single")] + [(i, "w " * 10, "mixed") for i in range(1, 21)] + [(21, "w " * 1_000, "mixed")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for seed in range(4):
        picked = mix_sources(docs, [F.col("source")], [{}], share=160 / 1_300, seed=seed).collect()
        used = {s: sum(len(r.text.split()) for r in picked if r.source == s) for s in ("single", "mixed")}
        assert used == {"single": 80, "mixed": 80}


def test_takes_a_prefix_of_each_order(spark):
    """Also of documents that are all longer than the budget, that have no id, or whose columns have any names."""
    rows = [(i, f" {i}\t" + " ".join(f"w{k}" for k in range(499)), "long", i, i, i, i) for i in range(4)]
    rows += [(None, f"text {i} of ten words " + "w " * 5, "unnamed", 1, 2, 3, 4) for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, limit int, epochs int, level_0 int, draw int")
    for seed in range(3):
        picked = mix_sources(docs, [F.col("source")], [{}], share=480 / 2_500, seed=seed).collect()
        assert [sum(len(r.text.split()) for r in picked if r.source == s) for s in ("long", "unnamed")] == [240, 240]
        (long,) = [r for r in picked if r.source == "long"]
        assert rows[long.doc_id][1].startswith(long.text) and tuple(long)[3:7] == rows[long.doc_id][3:]

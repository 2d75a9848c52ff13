"""Keyed tables: merges, repeated and stopped commits, compaction.  All rows are made up for the tests."""

from __future__ import annotations

import random
from datetime import datetime

import pytest

from listlens.operators.upsert import ORDER_COLUMNS, latest_rows
from listlens.sources import keyed
from listlens.sources.keyed import KeyedTable
from listlens.sources.schemas import ANIME_CATALOG
from listlens.sources.tables import TableStore
from support import rows_of

SCHEMA = "anime_id long, studio string, genre string"
INCOMING = f"{SCHEMA}, {ORDER_COLUMNS[0]} timestamp, {ORDER_COLUMNS[1]} long, {ORDER_COLUMNS[2]} long"


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    return KeyedTable(TableStore(spark, str(tmp_path / "store")), "anime_catalog", ANIME_CATALOG)


def line(key: int, text: str | None, order: int) -> tuple:
    return key, text, "Action", datetime(2024, 1, 1 + order), order, 2


@pytest.mark.parametrize("few", [0, 1000])
def test_same_as_applying_lines_one_by_one(spark, table, monkeypatch, few):
    monkeypatch.setattr(keyed, "FEW_CHANGES", few)
    monkeypatch.setattr(keyed, "MOST_COMMITS", 4)  # so that some of the merges write a new base
    rng = random.Random(6)
    expected = {k: (None, f"seed{k}") for k in range(40)}
    seed = spark.createDataFrame([(k, text, "Action") for k, (_, text) in expected.items()], SCHEMA)
    batches = [[line(rng.randrange(60), rng.choice(["x", "y", None]), order) for _ in range(5)] for order in rng.sample(range(20), 6)]
    for batch in [*batches, batches[2]]:
        table.merge(spark.createDataFrame(batch, INCOMING), seed=seed)
        for key, text, _, _, order, _ in batch:
            now = expected.get(key, (None, None))
            if now[0] is None or (order, text is not None, text or "") > (now[0], now[1] is not None, now[1] or ""):
                expected[key] = (order, text)
    assert {k: text for k, text, _ in rows_of(table.rows())} == {k: text for k, (_, text) in expected.items()}
    some = spark.createDataFrame([(3,), (99,), (45,)], "anime_id long")
    assert {r[0] for r in rows_of(table.rows_for(some))} == {3, 45} & expected.keys()
    assert len(table._commits()) <= 4


def test_a_merge_writes_only_its_rows(spark, table):
    table.create(spark.range(1_000).selectExpr("id AS anime_id", "'s' AS studio", "'g' AS genre"))
    table.merge(spark.createDataFrame([line(1, "new", 1)], INCOMING))
    assert [(c.base, c.rows) for c in table._commits()] == [(True, 1_000), (False, 1)]
    plan = table.rows()._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan  # the base is joined to the broadcast changes where it lies


def test_a_stopped_merge_changes_nothing(spark, table, monkeypatch):
    table.merge(spark.createDataFrame([line(1, "old", 1)], INCOMING))
    delivery = spark.createDataFrame([(2, datetime(2024, 1, 3))], "batch_id long, arrived_at timestamp")
    with monkeypatch.context() as stopped:
        stopped.setattr(table.store, "append", lambda *_: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError, match="stopped"):
            table.merge(spark.createDataFrame([line(1, "new", 2)], INCOMING), deliveries=delivery)
    assert rows_of(table.rows()) == [(1, "old", "Action")] and table.applied_deliveries().isEmpty()
    table.merge(spark.createDataFrame([line(1, "new", 2)], INCOMING), deliveries=delivery)
    table.compact()
    assert rows_of(table.rows()) == [(1, "new", "Action")] and table.applied_deliveries().count() == 1


def test_empty_tables(spark, table):
    assert not table.exists()
    table.merge(spark.createDataFrame([], INCOMING), seed=spark.createDataFrame([], SCHEMA))
    assert table.exists() and table.rows().isEmpty() and table.rows().columns == ["anime_id", "studio", "genre"]


def test_loads_replace_rows_but_yield_to_later_lines(spark, table):
    table.merge(spark.createDataFrame([line(1, "line", 5)], INCOMING))
    dump = spark.createDataFrame([(1, "dump", None), (2, None, "Drama"), (2, "twice", "Drama")], SCHEMA)
    table.load(dump)
    before = len(table._commits())
    table.load(dump)
    assert len(table._commits()) == before
    assert sorted(rows_of(table.rows())) == [(1, "dump", None), (2, "twice", "Drama")]
    table.merge(spark.createDataFrame([line(1, "line", 5), line(2, "next", 6)], INCOMING))
    assert sorted(rows_of(table.rows())) == [(1, "dump", None), (2, "next", "Action")]


def test_many_changes_shuffle_the_base_once(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "FEW_CHANGES", 1)
    monkeypatch.setattr(keyed, "COMPACTED_SHARE", 9)
    table.merge(spark.createDataFrame([line(k, "x", 1) for k in range(4)], INCOMING), seed=spark.createDataFrame([(1, "s", "Action")], SCHEMA))
    plan = table.rows()._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 1 and table.rows().count() == 4


def test_a_new_table_shuffles_only_the_keys_of_its_rows(spark, table, monkeypatch):
    whole = []
    monkeypatch.setattr(keyed, "latest_rows", lambda rows, *names: whole.append(rows) or latest_rows(rows, *names))
    rows = spark.createDataFrame([(1, "a", None), (2, "b", "Drama")], SCHEMA)
    table.load(rows)
    assert not whole and sorted(rows_of(table.rows())) == [(1, "a", None), (2, "b", "Drama")]
    assert [c.base for c in table._commits()] == [True]  # nothing is left to be merged


@pytest.mark.parametrize("fill", ["create", "load"])
def test_a_new_table_has_one_row_per_key(spark, table, fill):
    getattr(table, fill)(spark.createDataFrame([(1, "a", None), (1, "b", None), (None, "a", None), (None, "c", None), (2, None, "x")], SCHEMA))
    assert sorted(rows_of(table.rows()), key=str) == [(1, "b", None), (2, None, "x"), (None, "c", None)]
    assert sum(spark.read.parquet(f"{folder}/rows").count() for folder in keyed.WRITTEN if folder.startswith(table.store.root)) == 3


def test_only_the_named_columns_are_merged(spark, table, monkeypatch):
    monkeypatch.setattr(keyed, "FEW_CHANGES", 0)
    monkeypatch.setattr(keyed, "COMPACTED_SHARE", 9)
    table.merge(spark.createDataFrame([line(1, "new", 1)], INCOMING), seed=spark.createDataFrame([(1, "s", "Drama"), (2, "t", "x")], SCHEMA))
    some = table.rows("anime_id", "studio")
    assert sorted(rows_of(some)) == [(1, "new"), (2, "t")]
    steps = some._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert not [step for step in steps if "genre" in step and "Relation" not in step]

"""Export parsing, quarantine, audit and upserts against a plain-Python,
line-by-line implementation of the same rules."""

from __future__ import annotations

import re
from datetime import datetime, timezone

import pandas as pd
import pytest
from pyspark.sql import functions as F

from support import rows_of
from listlens.plans import ingest
from listlens.sources.exports import CATALOG_EXPORT, LIST_EXPORT
from listlens.sources.schemas import ANIME_LISTS
from listlens.sources.tables import TableStore

FIELD = r'(?:"(?:[^"]|"")*"|[^",]*)'
INTEGER = re.compile(r"-?[0-9]+")


def _ts(v):
    return v.to_pydatetime().replace(tzinfo=None) if hasattr(v, "to_pydatetime") else v


def load_lines(data_dir, table):
    df = pd.read_parquet(f"{data_dir}/{table}.parquet")
    df = df.drop_duplicates(["batch_id", "arrived_at", "line_no"])
    df["arrived_at"] = df["arrived_at"].dt.tz_convert(timezone.utc).dt.tz_localize(None)
    df["exported_at"] = df["exported_at"].dt.tz_convert(timezone.utc).dt.tz_localize(None)
    return df


def parse(data_dir, table, layout):
    """(valid rows, rejected keys, per-delivery info) by brute force."""
    df = load_lines(data_dir, table)
    headers = {}
    for r in df[df.line_no == 1].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        headers[(r.batch_id, _ts(r.arrived_at))] = text.lstrip("﻿") if text.startswith("﻿") else text
    valid, rejected = [], []
    for r in df[df.line_no > 1].itertuples():
        text = r.line[:-1] if r.line.endswith("\r") else r.line
        if text == "":
            continue
        key = (r.batch_id, _ts(r.arrived_at), r.line_no)
        header = headers.get(key[:2])
        names = header.split(",") if header is not None else None
        ok = names is not None and sorted(names) == sorted(layout.columns)
        if ok and re.fullmatch(f"{FIELD}(?:,{FIELD})*", text):
            raw = re.findall(f",({FIELD})", "," + text)
            if len(raw) == len(names):
                vals = {}
                for name, f in zip(names, raw):
                    v = f[1:-1].replace('""', '"') if f.startswith('"') else f
                    vals[name] = None if v == "" else v
                for c in layout.integers:
                    v = vals[c]
                    if v is None:
                        ok = ok and c not in layout.required
                    elif INTEGER.fullmatch(v) and -2**63 <= int(v) < 2**63:
                        vals[c] = int(v)
                    else:
                        ok = False
                if ok:
                    valid.append(key + tuple(vals[c] for c in layout.columns))
                    continue
        rejected.append(key)
    return df, valid, rejected


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_list_lines_parse_like_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, valid, rejected = parse(data_dir, "list_export_lines", LIST_EXPORT)
    got = rows_of(ingest.load_list_exports(spark, data_dir))
    assert sorted(got, key=str) == sorted(valid, key=str)
    got_rej = [tuple(r[:3]) for r in rows_of(ingest.list_export_rejects(spark, data_dir))]
    assert sorted(got_rej, key=str) == sorted(rejected, key=str)
    assert len(rejected) > 0


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_catalog_lines_parse_like_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, valid, rejected = parse(data_dir, "catalog_export_lines", CATALOG_EXPORT)
    got = rows_of(ingest.load_catalog_exports(spark, data_dir))
    assert sorted(got, key=str) == sorted(valid, key=str)
    got_rej = [tuple(r[:3]) for r in rows_of(ingest.catalog_export_rejects(spark, data_dir))]
    assert sorted(got_rej, key=str) == sorted(rejected, key=str)


def brute_manifest(df, valid, rejected):
    deliveries = df.groupby(["batch_id", "arrived_at"]).agg(exported_at=("exported_at", "min")).reset_index()
    out = {}
    for d in deliveries.itertuples():
        key = (d.batch_id, _ts(d.arrived_at))
        v = sum(1 for r in valid if r[:2] == key)
        j = sum(1 for r in rejected if r[:2] == key)
        earlier = deliveries[deliveries.arrived_at < d.arrived_at]
        redelivery = bool((earlier.batch_id == d.batch_id).any())
        late = bool((earlier[earlier.batch_id != d.batch_id].exported_at > d.exported_at).any())
        out[key] = (v + j, v, j, redelivery, late)
    return out


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_manifest_like_brute_force(spark, request, which):
    data_dir = request.getfixturevalue(which)
    df, valid, rejected = parse(data_dir, "list_export_lines", LIST_EXPORT)
    expected = brute_manifest(df, valid, rejected)
    got = {(r["batch_id"], r["arrived_at"]): (r["data_lines"], r["valid_lines"], r["rejected_lines"],
                                              r["redelivery"], r["late"])
           for r in ingest.list_export_manifest(spark, data_dir).collect()}
    assert got == expected
    cdf, cvalid, crejected = parse(data_dir, "catalog_export_lines", CATALOG_EXPORT)
    cexpected = brute_manifest(cdf, cvalid, crejected)
    cgot = {(r["batch_id"], r["arrived_at"]): (r["data_lines"], r["valid_lines"], r["rejected_lines"],
                                               r["redelivery"], r["late"])
            for r in ingest.catalog_export_manifest(spark, data_dir).collect()}
    assert cgot == cexpected


def sequential_merge(stored_rows, valid, ncols):
    """Apply valid lines one by one in delivery and line order."""
    table = {r[0]: tuple(r) for r in stored_rows}
    outcomes = {}
    for line in sorted(valid, key=lambda r: (r[1], r[0], r[2])):
        key = line[3]
        values = tuple(line[3:3 + ncols])
        before = table.get(key)
        kind = "inserted" if before is None else ("unchanged" if before == values else "updated")
        counts = outcomes.setdefault(line[:2], {"inserted": 0, "updated": 0, "unchanged": 0})
        counts[kind] += 1
        table[key] = values
    return table, outcomes


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_upserts_and_merge_summary_like_sequential_apply(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, valid, _ = parse(data_dir, "list_export_lines", LIST_EXPORT)
    stored = pd.read_parquet(f"{data_dir}/anime_lists.parquet")
    stored_rows = [tuple(None if pd.isna(v) else (int(v) if isinstance(v, float) else v) for v in r)
                   for r in stored.itertuples(index=False)]
    table, outcomes = sequential_merge(stored_rows, valid, 7)
    got = rows_of(ingest.upsert_list_entries(spark, data_dir))
    assert sorted(got, key=str) == sorted(table.values(), key=str)
    # Running it again applies nothing new and changes nothing.
    again = rows_of(ingest.upsert_list_entries(spark, data_dir))
    assert sorted(again, key=str) == sorted(got, key=str)
    summary = {(r["batch_id"], r["arrived_at"]): {"inserted": r["inserted"], "updated": r["updated"],
                                                  "unchanged": r["unchanged"]}
               for r in ingest.list_merge_summary(spark, data_dir).collect()}
    assert summary == outcomes

    _, cvalid, _ = parse(data_dir, "catalog_export_lines", CATALOG_EXPORT)
    cstored = pd.read_parquet(f"{data_dir}/anime_catalog.parquet")
    crows = [tuple(None if pd.isna(v) else v for v in r) for r in cstored.itertuples(index=False)]
    ctable, _ = sequential_merge(crows, cvalid, 3)
    cgot = rows_of(ingest.upsert_catalog(spark, data_dir))
    assert sorted(cgot, key=str) == sorted(ctable.values(), key=str)


def test_delivered_lines_are_parsed_once(spark, tmp_path, monkeypatch):
    # Made-up lines: one valid entry, one malformed.
    at = datetime(2024, 1, 1)
    text = ["id,anime_id,my_score,my_status,user_id,gender,age", "1,2,3,4,5,Male,20", "x,2,3,4,5,Male,20"]
    lines = spark.createDataFrame([(1, "a.csv", at, at, n, line) for n, line in enumerate(text, 1)],
                                  "batch_id long, file_name string, exported_at timestamp, arrived_at timestamp, line_no long, line string")
    parsed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(reason):
        parsed.add(1)
        return reason

    parse = ingest.classify_lines
    monkeypatch.setattr(ingest, "classify_lines", lambda *of: parse(*of).where("kind = 'data'").withColumn("reason", counted("reason")))
    table = ingest.list_table(TableStore(spark, str(tmp_path)))
    ingest.apply_deliveries(table, lines, LIST_EXPORT, spark.createDataFrame([], ANIME_LISTS))
    assert parsed.value == 2
    assert [tuple(r) for r in table.rows().collect()] == [(1, 2, 3, 4, 5, "Male", 20)]
    assert [(r.line_no, r.line) for r in table.rejects().collect()] == [(3, text[2])]

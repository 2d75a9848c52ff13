"""Helpers shared by the tests: DuckDB views over a table folder and row comparison."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("anime_lists", "anime_catalog", "list_export_lines", "catalog_export_lines", "analysis_requests", "site_accounts",
          "site_list_records")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 4)
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-5):
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    a_sorted = sorted(actual, key=lambda r: _key([_norm(x) for x in r]))
    e_sorted = sorted(expected, key=lambda r: _key([_norm(x) for x in r]))
    for a, e in zip(a_sorted, e_sorted):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)


def assert_matches_sql(df, sql: str, data_dir: str, rel: float = 1e-5):
    expected = duck(data_dir).execute(sql).fetchall()
    assert_same_rows(rows_of(df), [tuple(r) for r in expected], rel)

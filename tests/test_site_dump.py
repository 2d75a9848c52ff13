"""Jobs on the site dump.  All accounts and records below are made up for the tests."""

from __future__ import annotations

import os
from datetime import datetime

import pytest

from listlens.plans import site_dump
from listlens.plans.ingest import apply_deliveries, list_table
from listlens.sources import keyed
from listlens.sources.csv_files import read_list_csv, write_csv
from listlens.sources.exports import LIST_EXPORT
from listlens.sources.schemas import ANIME_LISTS, EXPORT_LINES, SITE_ACCOUNTS, SITE_LIST_RECORDS
from listlens.sources.tables import TableStore
from support import assert_matches_sql, rows_of


def accounts_of(spark, *rows):
    return spark.createDataFrame(list(rows), SITE_ACCOUNTS)


def records_of(spark, *rows):
    return spark.createDataFrame(list(rows), SITE_LIST_RECORDS)


@pytest.mark.parametrize("job, sql", [
    (site_dump.clean_site_dump, site_dump.CLEAN_SITE_DUMP_SQL),
    (site_dump.user_retention_by_month, site_dump.USER_RETENTION_BY_MONTH_SQL),
    (site_dump.erase_closed_accounts, site_dump.ERASE_CLOSED_ACCOUNTS_SQL),
])
def test_jobs_match_sql(spark, sf001, odd, job, sql):
    assert_matches_sql(job(spark, sf001), sql, sf001)
    assert not job(spark, odd).isEmpty()


@pytest.mark.parametrize("birth_date, last_day, age", [
    ("2000-02-29", datetime(2023, 2, 28, 23, 59), 22), ("2000-02-29", datetime(2023, 3, 1), 23), ("2000-02-29", datetime(2024, 2, 29), 24),
    ("1990-06-15", datetime(2024, 6, 15), 34), ("1990-06-16", datetime(2024, 6, 15), 33), ("2024-06-16", datetime(2024, 6, 15), None),
    ("1990-02-30", datetime(2024, 6, 15), None), ("1991-3-5", datetime(2024, 6, 15), None), ("1991-03-05\n", datetime(2024, 6, 15), None),
    (" 1991-03-05", datetime(2024, 6, 15), None), ("", datetime(2024, 6, 15), None), (None, datetime(2024, 6, 15), None),
])
def test_age_on_the_last_day(spark, birth_date, last_day, age):
    cleaned = site_dump.cleaned_lists(accounts_of(spark, (1, "", birth_date, None, None)), records_of(spark, (5, 1, 7, 8, 2, last_day)))
    assert rows_of(cleaned) == [(5, 7, 8, 2, 1, None, age)]


def test_cleaned_rows_survive_csv(spark, tmp_path):
    day = datetime(2024, 1, 1)
    accounts = accounts_of(spark, (1, ' said "x", \\ \n', "1990-01-01", None, None), (1, "later", None, day, None))
    records = records_of(spark, (5, 1, 7, 8, 2, day), (6, 1, 7, 9, 2, day), (4, 1, 8, None, 255, day), (9, 2, 7, 1, 1, day))
    cleaned = site_dump.cleaned_lists(accounts, records)
    write_csv(cleaned, str(tmp_path / "dump"))
    expected = [(4, 8, None, 255, 1, ' said "x", \\ \n', 34), (6, 7, 9, 2, 1, ' said "x", \\ \n', 34), (9, 7, 1, 1, 2, None, None)]
    assert sorted(rows_of(cleaned)) == sorted(rows_of(read_list_csv(spark, str(tmp_path / "dump")))) == expected
    assert site_dump.cleaned_lists(accounts, records.limit(0)).isEmpty()


def delivery(spark, batch: int, *lines: str):
    arrived = datetime(2024, 1, 1 + batch)
    rows = enumerate([",".join(ANIME_LISTS.fieldNames()), *lines], 1)
    return spark.createDataFrame([(batch, "f.csv", arrived, arrived, n, line) for n, line in rows], EXPORT_LINES)


def test_erased_entries_stay_away_and_leave_no_file(spark, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    table = list_table(store)
    stored = spark.createDataFrame([(1, 10, 5, 2, 100, "kept", 20), (2, 10, 5, 2, 200, "gone", 20), (3, 10, 5, 2, None, "kept", 20),
                                    (4, 10, 5, 2, 200, "gone", 20), (5, 10, 5, 2, 100, "kept", 20)], ANIME_LISTS)
    first = delivery(spark, 1, "4,10,6,2,100,kept,20", "5,10,6,2,200,gone,20", "6,10,6,2,200,gone,20", "x,bad")
    closed = accounts_of(spark, (200, None, None, None, datetime(2030, 1, 1)), (100, None, None, None, None), (None, None, None, None, datetime(2024, 1, 1)))
    for lines in (first, first, delivery(spark, 2, "7,10,6,2,200,gone,20")):
        apply_deliveries(table, lines, LIST_EXPORT, stored)
        assert site_dump.erase_accounts(table, closed) == []
        assert sorted(r[0] for r in rows_of(table.rows())) == [1, 3, 4]
        assert table.rejects().count() == 1
        folders = [d for d, _, files in os.walk(tmp_path / "store") if "rows" in d and any(f.endswith(".parquet") for f in files)]
        assert folders and {r[0] for d in folders for r in spark.read.parquet(d).select("gender").collect()} == {"kept"}
    monkeypatch.setattr(keyed, "WRITTEN", set())  # as in a later run, which removes no file of this one
    base = table._commits()[0].folder
    assert base in site_dump.erase_accounts(table, closed) and spark.read.parquet(f"{base}/rows").count() == 3


def test_retention_counts_each_account_once_a_month(spark):
    accounts = accounts_of(spark, (1, None, None, datetime(2023, 12, 31, 23), None), (2, None, None, datetime(2023, 12, 1), datetime(2024, 1, 1)),
                           (3, None, None, None, None))
    days = [(1, datetime(2023, 12, 31)), (1, datetime(2024, 2, 1)), (1, datetime(2024, 2, 9)), (2, datetime(2024, 2, 1)),
            (2, datetime(2023, 11, 1)), (3, datetime(2024, 2, 1)), (4, datetime(2024, 2, 1))]
    records = records_of(spark, *[(n, user, 7, 8, 2, day) for n, (user, day) in enumerate(days)])
    got = rows_of(site_dump.retention(accounts, records).selectExpr("string(cohort_month)", "months_after", "accounts", "active", "share"))
    assert sorted(got) == [("2023-12-01", 0, 2, 1, 0.5), ("2023-12-01", 2, 2, 2, 1.0)]

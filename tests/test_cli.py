"""Imports and analyses started from the command line.  All titles and entries are made up for the tests."""

from __future__ import annotations

import csv
import subprocess
import sys

import pytest

from listlens import cli
from listlens.plans.analyses import JOB_NAMES, analysis_plan
from listlens.plans.ingest import catalog_table, list_table
from listlens.sources.schemas import RESULT_SCHEMAS
from listlens.sources.tables import TableStore
from support import assert_matches_sql, assert_same_rows, rows_of

TEXTS = ['two\nlines', 'crlf\r\nend', 'lone\rreturn', '"', '""', 'a "quoted, one"', "back\\slash\\", '\\"', ",", " blank ", "\t", "Ünï 日本 🎌", "#", "NULL", "0"]
TITLES = [(i, t, TEXTS[-1 - i]) for i, t in enumerate(TEXTS)] + [(100, None, "Drama"), (-5, "x", None)]
ENTRIES = [(i, i % 5, i % 11, 2, i // 3, ["Male", "Female", None][i % 3], 20 + i % 4) for i in range(40)] + [(2**40, None, None, None, None, None, None)]


def dump(folder, rows, columns, *orders):
    folder.mkdir()
    for part, order in enumerate(orders):
        with open(folder / f"{part}.csv", "w", newline="", encoding="utf-8") as file:
            out = csv.writer(file, lineterminator="\n")
            out.writerow(order)
            out.writerows([dict(zip(columns, row))[c] for c in order] for row in rows[part :: len(orders)])
    return str(folder)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    names = ["anime_id", "studio", "genre"]
    entry_names = ["id", "anime_id", "my_score", "my_status", "user_id", "gender", "age"]
    arguments = ["import", "--store", str(tmp_path / "store"), "--lists", dump(tmp_path / "lists", ENTRIES, entry_names, entry_names, entry_names[::-1]),
                 "--catalog", dump(tmp_path / "titles", TITLES, names, names, names[::-1], ["studio", "anime_id", "genre"])]
    first, store = rows_of(cli.run(spark, arguments)), TableStore(spark, str(tmp_path / "store"))
    commits = len(list_table(store)._commits()), len(catalog_table(store)._commits())
    assert rows_of(cli.run(spark, arguments)) == first  # a second load changes nothing
    assert (len(list_table(store)._commits()), len(catalog_table(store)._commits())) == commits
    assert ("anime_catalog", "anime_id", len(TITLES), "-5", "100") in first
    assert ("anime_catalog", "studio", len(TITLES) - 1, min(TEXTS), max(*TEXTS, "x")) in first
    assert ("anime_lists", "id", 41, "0", str(2**40)) in first
    return store


def test_dumps_are_loaded_value_for_value(store):
    assert sorted(rows_of(catalog_table(store).rows())) == sorted(TITLES)
    assert sorted(rows_of(list_table(store).rows()), key=lambda r: r[0]) == ENTRIES


@pytest.mark.parametrize("source, result", [("json", "orc"), ("csv", "json")])
def test_every_job_in_other_formats(spark, store, tmp_path, source, result):
    entries, titles = list_table(store).rows(), catalog_table(store).rows().where("anime_id >= 4")
    extra = {"csv": ["--source-option", "header=true", "--source-option", 'escape="', "--source-option", "multiLine=true"]}.get(source, [])
    for name, df in (("anime_lists", entries), ("anime_catalog", titles)):
        df.write.format(source).option("header", True).option("quoteAll", True).option("escape", '"').save(f"{tmp_path}/in/{name}")
    arguments = ["--source-format", source, "--source-option", f"path={tmp_path}/in/{{table}}", *extra,
                 "--result-format", result, "--result-option", f"path={tmp_path}/out/{{table}}"]
    for job in JOB_NAMES:
        (report,) = rows_of(cli.run(spark, ["analyze", job.upper(), "--studio", "#", *arguments]))
        ran = "studio_portfolio_analysis" if job == "genre_analysis" else job
        got = spark.read.schema(RESULT_SCHEMAS[job]).format(result).load(f"{tmp_path}/out/{job}")
        assert report == (ran, "#" if ran != job else None, job, got.count())
        assert_same_rows(rows_of(got), rows_of(analysis_plan(ran, entries, titles, "#")))


def test_unknown_jobs_write_nothing(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown"):
        cli.run(spark, ["analyze", " age_analysis", "--store", str(tmp_path / "store")])
    assert not (tmp_path / "store").exists()


def test_starts_as_a_program(tmp_path):
    done = subprocess.run([sys.executable, "-m", "listlens", "analyze", "no_such_job", "--store", str(tmp_path)], capture_output=True, text=True, timeout=300)
    assert done.returncode and "unknown analysis job: 'no_such_job'" in done.stderr


def test_submitted_analysis(spark, sf001):
    assert_matches_sql(cli.submitted_analysis(spark, sf001), cli.SUBMITTED_ANALYSIS_SQL, sf001)

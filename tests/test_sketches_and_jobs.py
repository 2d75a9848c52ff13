"""Sketch accuracy against exact counts, and the two job runners."""

from __future__ import annotations

import math
from datetime import datetime

import pytest

from support import assert_matches_sql, duck, rows_of
from listlens.plans import jobs, sketches
from listlens.plans.analyses import GENDER_ANALYSIS_SQL, GENRE_ANALYSIS_SQL
from listlens.sources.schemas import ANIME_LISTS
from listlens.sources.tables import TableStore


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_distinct_user_estimates(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    exact = dict(con.execute(
        "SELECT gender, count(DISTINCT user_id) FROM anime_lists GROUP BY gender").fetchall())
    got = dict(rows_of(sketches.approx_users_by_gender(spark, data_dir)))
    assert set(got) == set(exact)
    for g, n in exact.items():
        assert abs(got[g] - n) <= 0.05 * n, (g, got[g], n)
    exact_t = dict(con.execute("SELECT anime_id, count(DISTINCT user_id) FROM anime_lists "
                               "WHERE anime_id IS NOT NULL GROUP BY anime_id").fetchall())
    got_t = dict(rows_of(sketches.approx_distinct_users_per_title(spark, data_dir)))
    assert set(got_t) == set(exact_t)
    for t, n in exact_t.items():
        assert abs(got_t[t] - n) <= max(0.05 * n, 2 if n < 40 else 0), (t, got_t[t], n)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_median_estimate_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    scores = {}
    for t, s in duck(data_dir).execute(
            "SELECT anime_id, my_score FROM anime_lists WHERE anime_id IS NOT NULL AND my_score IS NOT NULL").fetchall():
        scores.setdefault(t, []).append(s)
    got = {r[0]: (r[1], r[2]) for r in rows_of(sketches.approx_median_score_per_title(spark, data_dir))}
    assert set(got) == set(scores)
    for t, values in scores.items():
        values.sort()
        n = len(values)
        scored, median = got[t]
        assert scored == n
        positions = [i + 1 for i, v in enumerate(values) if v == median]
        target, slack = math.ceil(n / 2), math.ceil(0.01 * n)
        assert positions and min(positions) - slack <= target <= max(positions) + slack, (t, median)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_heavy_titles(spark, request, which):
    data_dir = request.getfixturevalue(which)
    con = duck(data_dir)
    total = con.execute("SELECT count(*) FROM anime_lists").fetchone()[0]
    exact = {t: n / total for t, n in con.execute(
        "SELECT anime_id, count(*) FROM anime_lists WHERE anime_id IS NOT NULL GROUP BY anime_id").fetchall()}
    got = dict(rows_of(sketches.approx_heavy_titles(spark, data_dir)))
    for t, share in exact.items():
        if share >= 0.01:
            assert t in got
        if share < 0.009:
            assert t not in got
    for t, share in got.items():
        assert abs(share - exact[t]) <= 0.001


def test_requests_resolve_and_run_in_order(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    from listlens.plans.common import catalog, lists
    from listlens.sources.tables import read_input
    requests = read_input(spark, sf001, "analysis_requests")
    resolved = jobs.run_requests(store, requests, lists(spark, sf001), catalog(spark, sf001))
    assert_matches_sql(resolved, jobs.RUN_ANALYSIS_REQUESTS_SQL, sf001)
    # The last accepted request per table decides what the table holds.
    last = {}
    for r in requests.orderBy("requested_at", "request_id").collect():
        job = r["job"].lower()
        if job in ("gender_analysis", "genre_analysis"):
            last[job] = r["studio"] if job == "genre_analysis" else None
    if "gender_analysis" in last:
        assert_matches_sql(store.read("gender_analysis"), GENDER_ANALYSIS_SQL, sf001)
    if "genre_analysis" in last and not last["genre_analysis"]:
        assert_matches_sql(store.read("genre_analysis"), GENRE_ANALYSIS_SQL, sf001)


def test_refresh_is_repeatable(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    first = sorted(rows_of(jobs.refresh(spark, sf001, store)))
    again = sorted(rows_of(jobs.refresh(spark, sf001, store)))
    assert first == again
    assert [t for t, _ in first] == sorted(jobs.RESULT_TABLES)


def test_repeated_requests_share_a_run(spark, tmp_path, monkeypatch):
    # Made-up requests: many for few analyses, the last one for a studio.
    titles = spark.createDataFrame([(1, "A", "x, y"), (2, "B", "y")], "anime_id long, studio string, genre string")
    entries = spark.createDataFrame([(1, 1, 5, 2, 7, "Male", 20), (2, 2, 6, 2, 7, "Female", 30)], ANIME_LISTS)
    rows = [(n, datetime(2024, 1, 1 + n), job, studio) for n, (job, studio) in enumerate(
        [("genre_analysis", "A"), ("GENRE_ANALYSIS", None), ("gender_analysis", "A"), (" age_analysis", None)] * 4 + [("genre_analysis", "B")])]
    requests = spark.createDataFrame(rows, "request_id long, requested_at timestamp, job string, studio string")
    store, replaced, replace = TableStore(spark, str(tmp_path / "store")), [], TableStore.replace
    monkeypatch.setattr(TableStore, "replace", lambda self, name, df: replaced.append(name) or replace(self, name, df))
    assert jobs.run_requests(store, requests, entries, titles).count() == 17
    assert replaced == ["genre_analysis", "gender_analysis", "genre_analysis"]
    assert rows_of(store.read("genre_analysis")) == [("y", 1)] and rows_of(store.read("gender_analysis")) == [("Male", 100.0)]
    assert not store.exists("age_analysis")

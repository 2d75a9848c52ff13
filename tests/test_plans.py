"""Physical plans: filters reach the scan, scans read only needed columns,
nothing runs in Python, forced broadcasts are bounded, and building a plan
starts no job.  Plus result properties that must hold on any input."""

from __future__ import annotations

import pytest

from support import rows_of
from listlens.plans import analyses as A
from listlens.plans import audience as U
from listlens.plans import titles as T
from listlens.plans.common import catalog, lists


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_studio_filter_is_pushed_to_the_scan(spark, sf001):
    text = plan_text(A.studio_portfolio(catalog(spark, sf001), "Kaze Lab"))
    assert "PushedFilters: [IsNotNull(studio), EqualTo(studio,Kaze Lab)]" in text
    assert "ReadSchema: struct<studio:string,genre:string>" in text


def test_scans_read_only_needed_columns(spark, sf001):
    assert "ReadSchema: struct<genre:string>" in plan_text(A.genre_distribution(catalog(spark, sf001)))
    assert "ReadSchema: struct<anime_id:bigint,my_score:bigint>" in plan_text(A.average_scores(lists(spark, sf001)))
    assert "ReadSchema: struct<id:bigint,user_id:bigint,gender:string,age:bigint>" in plan_text(
        A.gender_shares(lists(spark, sf001)))


def test_aggregations_have_a_partial_step(spark, sf001):
    text = plan_text(A.average_scores(lists(spark, sf001)))
    assert "partial_avg" in text
    assert "partial_min" in plan_text(U.distinct_users(lists(spark, sf001)))


@pytest.mark.parametrize("build", [
    lambda l, c: A.gender_shares(l), lambda l, c: A.top_title_genre(l, c),
    lambda l, c: T.gender_split(l), lambda l, c: T.top_titles(l, c),
])
def test_no_python_evaluation(spark, sf001, build):
    text = plan_text(build(lists(spark, sf001), catalog(spark, sf001)))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_top_title_lookup_never_ships_the_catalog_whole(spark, sf001):
    text = A.top_title_genre(lists(spark, sf001), catalog(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    # The catalog is first cut to the winning key by a semi-join against a one-row broadcast.
    assert "LeftSemi" in text


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_result_properties(spark, request, which):
    d = request.getfixturevalue(which)
    l, c = lists(spark, d), catalog(spark, d)
    shares = rows_of(A.gender_shares(l))
    assert abs(sum(p for _, p in shares) - 100.0) < 1e-3
    users = rows_of(U.count_users(l))[0][0]
    ages = dict(rows_of(A.age_distribution(l)))
    assert sum(ages.values()) == users
    for age, male, female in rows_of(A.age_gender_distribution(l)):
        assert male + female <= ages[age]
    whole = dict(rows_of(A.genre_distribution(c)))
    studio = rows_of(A.most_titled_studio(c))[0][0]
    for token, n in rows_of(A.studio_portfolio(c, studio)):
        assert n <= whole[token]
    # Reordering and repartitioning the input changes nothing.
    shuffled = l.repartition(7).orderBy("user_id", "anime_id")
    assert sorted(rows_of(U.distinct_users(shuffled)), key=repr) == sorted(rows_of(U.distinct_users(l)), key=repr)

"""The seven stored analyses against their expected-result SQL and hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from support import assert_matches_sql, assert_same_rows, rows_of
from listlens.plans import analyses as A
from listlens.sources.schemas import ANIME_CATALOG, ANIME_LISTS
from listlens.sources.tables import TableStore

CASES = [
    ("gender_analysis", A.gender_analysis, A.GENDER_ANALYSIS_SQL),
    ("age_analysis", A.age_analysis, A.AGE_ANALYSIS_SQL),
    ("age_gender_analysis", A.age_gender_analysis, A.AGE_GENDER_ANALYSIS_SQL),
    ("anime_score_analysis", A.anime_score_analysis, A.ANIME_SCORE_ANALYSIS_SQL),
    ("anime_genre_analysis", A.anime_genre_analysis, A.ANIME_GENRE_ANALYSIS_SQL),
    ("genre_analysis", A.genre_analysis, A.GENRE_ANALYSIS_SQL),
    ("studio_portfolio_analysis", A.studio_portfolio_analysis, A.STUDIO_PORTFOLIO_ANALYSIS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_expected_sql(spark, request, which, name, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


# A small hand-built list: repeated users, a zero and a NULL score, a third
# gender value, a title missing from the catalog (99) and a repeated
# (user, title) pair.
LIST_ROWS = [
    (1, 10, 8, 2, 1, "Male", 20), (2, 20, 6, 2, 1, "Male", 20), (3, 30, 0, 6, 1, "Male", 20),
    (4, 10, 10, 2, 2, "Female", 20), (5, 20, 7, 1, 2, "Female", 20), (6, 10, 0, 6, 3, "Male", 25),
    (7, 40, 9, 2, 3, "Male", 25), (8, 10, 7, 2, 4, "Female", 31), (9, 20, None, 1, 5, "Non-Binary", 42),
    (10, 10, 9, 2, 6, "Male", 20), (11, 99, 5, 4, 7, "Male", 25), (12, 30, 5, 3, 7, "Male", 25),
    (13, 30, 5, 2, 7, "Male", 25),
]
# Catalog: 0, 1 and 2 blanks after commas, a co-production, a studio that
# differs only by case, a NULL studio and a NULL genre.
CATALOG_ROWS = [
    (10, "North", "Action, Adventure,Comedy"), (20, "North", "Action,  Drama"), (30, "South", "Slice of Life"),
    (40, "North, South", "Comedy, Drama"), (50, "north", "Action"), (60, None, "Comedy"), (70, "North", None),
]


@pytest.fixture()
def small(spark):
    return spark.createDataFrame(LIST_ROWS, ANIME_LISTS), spark.createDataFrame(CATALOG_ROWS, ANIME_CATALOG)


def plan(name, small, studio=None):
    entries, titles = small
    return A.analysis_plan(name, entries, titles, studio)


def test_small_golden_rows(small):
    assert_same_rows(rows_of(plan("gender_analysis", small)),
                     [("Male", 57.142857), ("Female", 28.571428), ("Non-Binary", 14.285714)])
    assert_same_rows(rows_of(plan("age_analysis", small)), [(20, 3), (25, 2), (31, 1), (42, 1)])
    assert_same_rows(rows_of(plan("age_gender_analysis", small)), [(20, 2, 1), (25, 2, 0), (31, 0, 1), (42, 0, 0)])
    assert_same_rows(rows_of(plan("anime_score_analysis", small)),
                     [(10, 6.8), (20, 6.5), (30, 3.3333333), (40, 9.0), (99, 5.0)])
    assert rows_of(plan("anime_genre_analysis", small)) == [(10, "Action, Adventure,Comedy")]
    assert_same_rows(rows_of(plan("genre_analysis", small)),
                     [("Action", 3), ("Adventure", 1), ("Comedy", 3), ("Drama", 2), ("Slice of Life", 1)])
    assert_same_rows(rows_of(plan("studio_portfolio_analysis", small, "North")),
                     [("Action", 2), ("Adventure", 1), ("Comedy", 1), ("Drama", 1)])


def test_first_row_wins_and_null_keys(spark, small):
    entries, titles = small
    extra = spark.createDataFrame(
        [(14, 40, 9, 2, 1, "Female", 21),   # user 1 again with other attributes: lowest id wins
         (15, 40, 9, 2, 8, None, 20),       # NULL gender is its own group
         (16, 40, 9, 2, None, "Male", 50),  # NULL users form one user
         (17, 40, 9, 2, None, "Male", 51),
         (18, 50, None, 1, 9, "Male", None)],
        ANIME_LISTS)
    e = entries.unionByName(extra)
    assert_same_rows(rows_of(A.analysis_plan("age_gender_analysis", e, titles)),
                     [(20, 2, 1), (25, 2, 0), (31, 0, 1), (42, 0, 0), (50, 1, 0), (None, 1, 0)])
    shares = dict(rows_of(A.analysis_plan("gender_analysis", e, titles)))
    assert pytest.approx(shares[None], rel=1e-6) == 10.0
    assert pytest.approx(sum(shares.values()), rel=1e-6) == 100.0
    scores = dict(rows_of(A.analysis_plan("anime_score_analysis", e, titles)))
    assert scores[50] is None


def test_top_title_lookup_cases(spark, small):
    entries, titles = small
    # Titles 10, 20 and 30 tie at three rows once rows 8 and 10 go: lowest id wins.
    tied = entries.where("id NOT IN (8, 10)")
    assert rows_of(A.analysis_plan("anime_genre_analysis", tied, titles)) == [(10, "Action, Adventure,Comedy")]
    no_ten = titles.where("anime_id <> 10")
    assert rows_of(A.analysis_plan("anime_genre_analysis", entries, no_ten)) == [
        (10, "Genre not found for the specified animeId")]
    null_genre = spark.createDataFrame([(10, "North", None)], ANIME_CATALOG)
    assert rows_of(A.analysis_plan("anime_genre_analysis", entries, null_genre)) == [(10, None)]
    empty = spark.createDataFrame([], ANIME_LISTS)
    assert rows_of(A.analysis_plan("anime_genre_analysis", empty, titles)) == []


def test_genre_split_edges(spark):
    entries = spark.createDataFrame([], ANIME_LISTS)
    titles = spark.createDataFrame([(1, "S", " A ,B,,B, "), (2, "S", ""), (3, "S", "X,\tY\x0bZ")], ANIME_CATALOG)
    assert_same_rows(rows_of(A.analysis_plan("genre_analysis", entries, titles)),
                     [(" A ", 1), ("B", 2), ("", 3), ("X", 1), ("Y\x0bZ", 1)])
    assert rows_of(A.analysis_plan("studio_portfolio_analysis", entries, titles, "Nobody")) == []


def test_runner_replaces_only_its_table(spark, small, tmp_path):
    entries, titles = small
    store = TableStore(spark, str(tmp_path / "store"))
    A.run_analysis(store, entries, titles, "GENRE_ANALYSIS")
    A.run_analysis(store, entries, titles, "genre_analysis", "North")
    assert len(rows_of(store.read("genre_analysis"))) == 4
    A.run_analysis(store, entries, titles, "age_analysis")
    assert len(rows_of(store.read("genre_analysis"))) == 4
    with pytest.raises(ValueError):
        A.run_analysis(store, entries, titles, " genre_analysis")
    assert [Row(**r.asDict()) for r in store.read("age_analysis").collect()]

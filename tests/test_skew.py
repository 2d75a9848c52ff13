"""Hot keys: one user and one title each holding about a third of all rows.

The rows are made up for the test: a NULL user with a long list that
repeats titles, a hot title listed by everyone, and ordinary users."""

from __future__ import annotations

import itertools
from collections import defaultdict

from support import rows_of
from listlens.plans import analyses as A
from listlens.plans import audience as U
from listlens.plans import titles as T
from listlens.sources.schemas import ANIME_LISTS


def build_rows():
    rows, next_id = [], 1
    genders = ["Male", "Female", None, "male"]
    # 300 ordinary users with short lists; each also lists the hot title 1.
    for u in range(300):
        for t in (1, 2 + u % 7, 10 + u % 13):
            rows.append((next_id, t, u % 11, 2, 1000 + u, genders[u % 4], 18 + u % 5))
            next_id += 1
    # The NULL user: a third of all rows, titles repeated, attributes disagreeing.
    for k in range(450):
        rows.append((next_id, 1 + k % 30, 7, 2, None, genders[k % 4], 30 + k % 3))
        next_id += 1
    # A heavy real user listing 60 distinct titles, split over several chunks.
    for t in range(1, 61):
        rows.append((next_id, t, 9, 2, 5000, "Female", 40))
        next_id += 1
    return rows


def brute(rows):
    first = {}
    for r in sorted(rows, key=lambda r: r[0]):
        first.setdefault(r[4], r)
    genders = defaultdict(int)
    for r in first.values():
        genders[r[5]] += 1
    audience = defaultdict(set)
    for r in rows:
        audience[r[1]].add(r[4])
    return first, genders, audience


def test_hot_user_and_title(spark):
    rows = build_rows()
    entries = spark.createDataFrame(rows, ANIME_LISTS).repartition(5)
    first, genders, audience = brute(rows)
    assert rows_of(U.count_users(entries)) == [(len(first),)]
    shares = dict(rows_of(A.gender_shares(entries)))
    for g, n in genders.items():
        assert abs(shares[g] - 100.0 * n / len(first)) < 1e-4
    split = {r[0]: (r[1], r[2], r[3]) for r in rows_of(T.gender_split(entries))}
    for t, who in audience.items():
        male = sum(1 for u in who if first[u][5] == "Male")
        female = sum(1 for u in who if first[u][5] == "Female")
        assert split[t] == (len(who), male, female)

"""Groups of copied lists against a comparison of all pairs of users.  Made-up records come on top of the stored ones."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime

import pytest

from listlens.plans.copied_lists import copied_lists
from listlens.sources.schemas import SITE_LIST_RECORDS
from listlens.sources.tables import read_input
from support import rows_of


def expected_groups(records, min_pairs=10, min_likeness=0.8):
    current = {}
    for r in records:
        key = r.user_id, r.anime_id
        current[key] = max(current.get(key, (datetime.min, -1, None)), (r.updated_at, r.record_id, r.my_score), key=lambda v: v[:2])
    lists = defaultdict(set)
    for (user, title), (_, _, score) in current.items():
        lists[user].add((title, score))
    lists = {u: s for u, s in lists.items() if len(s) >= min_pairs}
    group = {u: u for u in lists}
    users = sorted(lists)
    for n, a in enumerate(users):
        for b in users[n + 1:]:
            both = len(lists[a] & lists[b])
            if both / (len(lists[a]) + len(lists[b]) - both) >= min_likeness and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {u: low if g == high else g for u, g in group.items()}
    sizes = defaultdict(int)
    for g in group.values():
        sizes[g] += 1
    return sorted((u, g, sizes[g]) for u, g in group.items() if sizes[g] > 1)


def test_stored_lists(spark, sf001):
    records = read_input(spark, sf001, "site_list_records")
    expected = expected_groups(records.collect())
    assert expected and sorted(rows_of(copied_lists(records))) == expected


@pytest.mark.parametrize("likeness", [0.8, 0.55])
def test_chains_of_changed_copies(spark, likeness):
    rng, rows = random.Random(3), []
    lists = [{t: rng.choice([None, 7, 8]) for t in rng.sample(range(40), rng.randint(9, 16))} for _ in range(12)]
    for _ in range(110):  # copies of copies, each with up to three changes
        copy = dict(rng.choice(lists))
        for _ in range(rng.randint(0, 3)):
            copy.pop(rng.choice(list(copy))) if len(copy) > 9 and rng.random() < 0.5 else copy.update({rng.randrange(40): 9})
        lists.append(copy)
    for user, scores in enumerate(lists):
        rows += [(len(rows) + n, user, title, score, 2, datetime(2024, 1, 1)) for n, (title, score) in enumerate(scores.items())]
    records = spark.createDataFrame(rows, SITE_LIST_RECORDS)
    assert sorted(rows_of(copied_lists(records, min_likeness=likeness))) == expected_groups(records.collect(), min_likeness=likeness)
    assert copied_lists(records.limit(0)).isEmpty()

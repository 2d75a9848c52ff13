"""Entry history, set-back entries and the import preview."""

from __future__ import annotations

import pytest

from listlens.plans import history, preview
from listlens.plans.analyses import JOB_NAMES, analysis_plan
from listlens.plans.common import catalog, lists
from listlens.plans.ingest import merged_rows
from listlens.sources.exports import CATALOG_EXPORT, LIST_EXPORT
from listlens.sources.tables import read_input
from support import assert_matches_sql, assert_same_rows, rows_of


def test_history_matches_sql(spark, sf001):
    assert_matches_sql(history.list_entry_history(spark, sf001), history.LIST_ENTRY_HISTORY_SQL, sf001)
    assert_matches_sql(history.stale_list_entries(spark, sf001), history.STALE_LIST_ENTRIES_SQL, sf001)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_last_versions_are_the_merged_table(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = read_input(spark, data_dir, "list_export_lines")
    merged = merged_rows(lists(spark, data_dir), lines, LIST_EXPORT, "id")
    versions = history.entry_versions(lists(spark, data_dir), lines)
    assert_same_rows(rows_of(versions.where("valid_to IS NULL").select(*merged.columns)), rows_of(merged))
    # Merging the set-back entries gives each exported entry its newest values.
    stale = history.set_back_entries(lines)
    assert stale.where("newest_exported_at <= applied_exported_at").isEmpty()


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_preview_compares_all_results(spark, request, which):
    data_dir = request.getfixturevalue(which)
    before = lists(spark, data_dir), catalog(spark, data_dir)
    after = (merged_rows(before[0], read_input(spark, data_dir, "list_export_lines"), LIST_EXPORT, "id"),
             merged_rows(before[1], read_input(spark, data_dir, "catalog_export_lines"), CATALOG_EXPORT, "anime_id"))
    expected = []
    for job in JOB_NAMES:
        old, new = ({r[0]: r for r in analysis_plan(job, *tables).collect()} for tables in (before, after))
        for key in old.keys() | new.keys():
            change = "added" if key not in old else "removed" if key not in new else "changed"
            for measure in analysis_plan(job, *before).columns[1:]:
                a, b = (side[key][measure] if key in side else None for side in (old, new))
                if change != "changed" or a != b:
                    values = (None, None, a, b) if job == "anime_genre_analysis" else (a, b, None, None)
                    expected.append((job, None if key is None else str(key), measure, change, *values))
    got = rows_of(preview.preview_refresh(spark, data_dir))
    assert_same_rows(got, [tuple(float(v) if i in (4, 5) and v is not None else v for i, v in enumerate(r)) for r in expected])
    assert expected

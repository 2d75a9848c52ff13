"""Export jobs against the independent DuckDB expected-result SQL."""

from __future__ import annotations

import pytest

from support import assert_matches_sql
from listlens.plans import export_sql as X
from listlens.plans import ingest, jobs, studios
from listlens.sources.tables import TableStore
from listlens.streaming import queries as SQ

CASES = {
    "load_list_exports": (ingest.load_list_exports, X.LOAD_LIST_EXPORTS_SQL),
    "load_catalog_exports": (ingest.load_catalog_exports, X.LOAD_CATALOG_EXPORTS_SQL),
    "list_export_manifest": (ingest.list_export_manifest, X.LIST_EXPORT_MANIFEST_SQL),
    "catalog_export_manifest": (ingest.catalog_export_manifest, X.CATALOG_EXPORT_MANIFEST_SQL),
    "list_merge_summary": (ingest.list_merge_summary, X.LIST_MERGE_SUMMARY_SQL),
    "upsert_list_entries": (ingest.upsert_list_entries, X.UPSERT_LIST_ENTRIES_SQL),
    "upsert_catalog": (ingest.upsert_catalog, X.UPSERT_CATALOG_SQL),
    "title_score_trend": (ingest.title_score_trend, X.TITLE_SCORE_TREND_SQL),
    "studio_portfolio_all_requests": (studios.studio_portfolio_all_requests, studios.STUDIO_PORTFOLIO_ALL_REQUESTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_export_job_matches_sql(spark, request, which, name):
    data_dir = request.getfixturevalue(which)
    job, sql = CASES[name]
    assert_matches_sql(job(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_stream_jobs_match_sql(spark, request, which):
    data_dir = request.getfixturevalue(which)
    assert_matches_sql(SQ.stream_title_line_counts(spark, data_dir), X.STREAM_TITLE_LINE_COUNTS_SQL, data_dir)
    assert_matches_sql(SQ.stream_hourly_export_counts(spark, data_dir), X.STREAM_HOURLY_EXPORT_COUNTS_SQL, data_dir)
    assert_matches_sql(SQ.stream_gender_share(spark, data_dir), X.STREAM_GENDER_SHARE_SQL, data_dir)
    assert_matches_sql(SQ.stream_top_title_genre(spark, data_dir), X.STREAM_TOP_TITLE_GENRE_SQL, data_dir)
    assert_matches_sql(SQ.stream_list_ingest(spark, data_dir), X.UPSERT_LIST_ENTRIES_SQL, data_dir)
    assert_matches_sql(SQ.stream_catalog_ingest(spark, data_dir), X.UPSERT_CATALOG_SQL, data_dir)


def test_refresh_matches_sql(spark, sf001, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    assert_matches_sql(jobs.refresh(spark, sf001, store), X.REFRESH_ALL_ANALYSES_SQL, sf001)

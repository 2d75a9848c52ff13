"""Schemas of the input tables, the export files and the result tables.

Every schema is declared; nothing is inferred.  The first column of each
keyed table is its key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per entry on a user's list; key id.
ANIME_LISTS = _schema(
    ("id", LongType()),
    ("anime_id", LongType()),
    ("my_score", LongType()),
    ("my_status", LongType()),
    ("user_id", LongType()),
    ("gender", StringType()),
    ("age", LongType()),
)
LIST_COLUMNS = [f.name for f in ANIME_LISTS.fields]

# One row per title; key anime_id.
ANIME_CATALOG = _schema(
    ("anime_id", LongType()),
    ("studio", StringType()),
    ("genre", StringType()),
)
CATALOG_COLUMNS = [f.name for f in ANIME_CATALOG.fields]

# Raw export files, one row per physical line.
EXPORT_LINES = _schema(
    ("batch_id", LongType()),
    ("file_name", StringType()),
    ("exported_at", TimestampType()),
    ("arrived_at", TimestampType()),
    ("line_no", LongType()),
    ("line", StringType()),
)

# Queued job invocations.
ANALYSIS_REQUESTS = _schema(
    ("request_id", LongType()),
    ("requested_at", TimestampType()),
    ("job", StringType()),
    ("studio", StringType()),
)

# Raw site dump: accounts, and every saved change of a title on a user's list.
SITE_ACCOUNTS = _schema(
    ("user_id", LongType()),
    ("gender", StringType()),
    ("birth_date", StringType()),
    ("joined_at", TimestampType()),
    ("closed_at", TimestampType()),
)
SITE_LIST_RECORDS = _schema(
    ("record_id", LongType()),
    ("user_id", LongType()),
    ("anime_id", LongType()),
    ("my_score", LongType()),
    ("my_status", LongType()),
    ("updated_at", TimestampType()),
)

INPUT_SCHEMAS = {
    "anime_lists": ANIME_LISTS,
    "anime_catalog": ANIME_CATALOG,
    "list_export_lines": EXPORT_LINES,
    "catalog_export_lines": EXPORT_LINES,
    "analysis_requests": ANALYSIS_REQUESTS,
    "site_accounts": SITE_ACCOUNTS,
    "site_list_records": SITE_LIST_RECORDS,
}

# The six stored analysis results.
RESULT_SCHEMAS = {
    "gender_analysis": _schema(("gender", StringType()), ("percentage", FloatType())),
    "age_analysis": _schema(("age", LongType()), ("count", LongType())),
    "age_gender_analysis": _schema(("age", LongType()), ("male", LongType()), ("female", LongType())),
    "anime_score_analysis": _schema(("anime_id", LongType()), ("average_score", FloatType())),
    "anime_genre_analysis": _schema(("anime_id", LongType()), ("anime_genre", StringType())),
    "genre_analysis": _schema(("genre_name", StringType()), ("count", LongType())),
}

# Quarantined export lines.
REJECTS = _schema(
    ("batch_id", LongType()),
    ("arrived_at", TimestampType()),
    ("line_no", LongType()),
    ("file_name", StringType()),
    ("line", StringType()),
    ("reason", StringType()),
)

"""Shared input readers and SQL fragments for the plans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listlens.sources.tables import read_input


def lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored list table (one row per list entry)."""
    return read_input(spark, data_dir, "anime_lists")


def catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored title catalog (one row per title)."""
    return read_input(spark, data_dir, "anime_catalog")


# Expected-result SQL (DuckDB) for one row per user: attributes from the user's
# lowest-id row, all NULL user_id rows forming one user.
USERS_CTE = """
users AS (
  SELECT user_id, gender, age, entries FROM (
    SELECT user_id, gender, age,
           count(*) OVER (PARTITION BY user_id) AS entries,
           row_number() OVER (PARTITION BY user_id ORDER BY id) AS rn
    FROM anime_lists) WHERE rn = 1
)"""

# Expected-result SQL (DuckDB) splitting genre text into tokens, one row per
# occurrence, with the same separator as the Spark plans.
TOKENS_CTE = r"""
tokens AS (
  SELECT anime_id, studio, unnest(regexp_split_to_array(genre, ',[ \t\n\x0B\f\r]*')) AS genre_name
  FROM anime_catalog WHERE genre IS NOT NULL
)"""

# Distinct tokens per title.
TITLE_TOKENS_CTE = TOKENS_CTE + """,
title_tokens AS (SELECT DISTINCT anime_id, genre_name FROM tokens)"""

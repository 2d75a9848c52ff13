"""Keeping one whole row per key.

``min(struct(order, values...))`` per key is a repeatable choice -- the row
with the lowest order value -- computed with partial aggregation, so each
input partition ships at most one row per key to the shuffle even when one
key holds a large share of all rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_row_by_key(df: DataFrame, key: str | list[str], order: str, values: list[str], count_as: str | None = None) -> DataFrame:
    """One row per distinct key (NULL keys form one group) holding the
    ``values`` of the row with the lowest ``order``; optionally the number of
    rows of the key as ``count_as``."""
    keys = [key] if isinstance(key, str) else list(key)
    aggs = [F.min(F.struct(order, *values)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [*keys, *[F.col(f"_first.{v}").alias(v) for v in values]]
    if count_as:
        cols.append(count_as)
    return out.select(*cols)


def users(lists: DataFrame) -> DataFrame:
    """One row per user of the list table: user_id, gender, age, entries.

    Users are the distinct user_id values, all NULL user_id rows forming one
    user.  Gender and age come together from the user's row with the lowest
    entry id; entries counts all of the user's rows.
    """
    return first_row_by_key(lists, "user_id", "id", ["gender", "age"], count_as="entries")

"""Top-k selections and ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_by_count(counts: DataFrame, key: str, count: str, n: int = 1) -> DataFrame:
    """The ``n`` groups with the highest count; ties go to the lowest key and
    a NULL key loses every tie.

    Sort plus limit plans as a distributed top-k: every partition keeps its
    best ``n`` rows and only those are merged.
    """
    return counts.orderBy(F.desc(count), F.asc_nulls_last(key)).limit(n)


def rank_within(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """Number rows 1, 2, 3... within each group by ``order`` and keep ranks
    up to ``n``.

    Meant for pre-aggregated input, where a group holds one row per
    candidate rather than raw rows.
    """
    window = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(window)).where(F.col(name) <= n)


def dense_rank_of_counts(counts: DataFrame, count: str, name: str = "rank") -> DataFrame:
    """Dense rank of every row by ``count`` descending: 1 + the number of
    distinct greater counts.

    Only the distinct count values are ranked -- far fewer than the keys
    (at most about sqrt(2 x rows)) -- and the ranks are joined back.
    """
    values = counts.select(count).distinct()
    ranked = values.withColumn(name, F.dense_rank().over(Window.orderBy(F.desc(count))).cast("long"))
    return counts.join(ranked, count, "inner")

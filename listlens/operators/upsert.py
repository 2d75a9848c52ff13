"""Keyed upserts: the last applied row of each key wins.

Rows carry an application order -- here (arrived_at, batch_id, line_no) of
the export line that wrote them, NULL for rows that were already stored.
The merge keeps, per key, the row with the greatest order, so applying the
same lines twice, or in a different micro-batch split, gives the same
table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER_COLUMNS = ["_arrived_at", "_batch_id", "_line_no"]


def with_line_order(rows: DataFrame) -> DataFrame:
    """Tag parsed export rows with their application order."""
    return (rows.withColumnRenamed("arrived_at", "_arrived_at")
            .withColumnRenamed("batch_id", "_batch_id")
            .withColumnRenamed("line_no", "_line_no"))


def as_stored(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Already-stored rows: ordered before any export line."""
    return rows.select(*columns, F.lit(None).cast("timestamp").alias("_arrived_at"),
                       F.lit(None).cast("long").alias("_batch_id"), F.lit(None).cast("long").alias("_line_no"))


def _row(key: str, columns: list[str]) -> F.Column:
    """Order and values of a row, to be compared as a whole."""
    return F.struct(*ORDER_COLUMNS, *[c for c in columns if c != key])


def _unpacked(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    return rows.select(*[F.col(c) if c == key else F.col(f"_row.{c}") for c in [*columns, *ORDER_COLUMNS]])


def latest_rows(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """One row per key: the one with the greatest order, of equal ones the one with the greatest values.

    NULL orders sort first, so a stored row survives only when no line
    names its key.  The whole row wins, NULL fields included.
    """
    return _unpacked(rows.groupBy(key).agg(F.max(_row(key, columns)).alias("_row")), key, columns)


def upsert_by_key(existing: DataFrame, incoming: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """The latest row of each key across both inputs, in one aggregation with partial merging."""
    both = [df.select(*columns, *ORDER_COLUMNS) for df in (existing, incoming)]
    return latest_rows(both[0].unionByName(both[1]), key, columns)


def apply_changes(base: DataFrame, changes: DataFrame, key: str, columns: list[str], tasks: int | None = None) -> DataFrame:
    """:func:`upsert_by_key` for a ``base`` with one row per key.

    The base is joined to the changes instead of being aggregated: while
    the changes are small enough to be broadcast, none of its rows is shuffled.
    With a number of ``tasks``, which many changes need, they are merged by one full join, which shuffles the base once.
    """
    if tasks:
        base, changes = (df.select(*columns, *ORDER_COLUMNS).repartition(tasks, key) for df in (base, changes))
    latest = latest_rows(changes, key, columns)
    new = latest.select(key, _row(key, columns).alias("_new"))
    if tasks:
        stored = F.when(F.col("_stored"), _row(key, columns))
        both = base.withColumn("_stored", F.lit(True)).join(new, key, "full_outer")
        return _unpacked(both.select(key, F.greatest(stored, "_new").alias("_row")), key, columns)
    updated = base.join(new, key, "left")
    updated = updated.select(key, F.greatest(_row(key, columns), "_new").alias("_row"))
    known = base.select(key).join(latest.select(key), key, "left_semi")
    added = latest.join(known, key, "left_anti").select(*columns, *ORDER_COLUMNS)
    return _unpacked(updated, key, columns).unionByName(added)

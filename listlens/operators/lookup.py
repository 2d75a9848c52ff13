"""Key lookups that tell "no such key" apart from "key with a NULL value"."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Text stored when a looked-up title is not in the catalog.
GENRE_NOT_FOUND = "Genre not found for the specified animeId"


def lookup_with_default(keys: DataFrame, table: DataFrame, on: str, value: str, default: str,
                        name: str | None = None, matched: str | None = None, bounded_keys: bool = False) -> DataFrame:
    """Left-join ``table.value`` onto ``keys`` by ``on``.

    A key with a matching row gets that row's value, NULL included; a key
    without one gets ``default``.  A NULL key matches nothing.  ``matched``
    names an optional boolean column telling the two cases apart.

    ``table`` must hold at most one row per key.  With ``bounded_keys`` the
    caller promises ``keys`` has a handful of rows: the table is then first
    cut down to those keys with a semi-join against a broadcast of them, and
    the cut table is broadcast in turn, so the full table is never shipped.
    """
    name = name or value
    table = table.select(on, value).withColumn("_matched", F.lit(True))
    if bounded_keys:
        wanted = F.broadcast(keys.select(on))
        table = F.broadcast(table.join(wanted, on, "left_semi"))
    joined = keys.join(table, on, "left")
    cols = [c for c in keys.columns]
    out = joined.select(
        *cols,
        F.when(F.col("_matched"), F.col(value)).otherwise(F.lit(default)).alias(name),
        *([F.coalesce(F.col("_matched"), F.lit(False)).alias(matched)] if matched else []),
    )
    return out

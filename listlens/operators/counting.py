"""Grouped counts, shares of a total and fixed-column pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.numbers import ratio_percent


def count_by_key(df: DataFrame, *keys: str, name: str = "count") -> DataFrame:
    """Rows per distinct key tuple, NULL being a value of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def percent_of_total(groups: DataFrame, count_col: str, name: str = "percentage", within: list[str] | None = None) -> DataFrame:
    """Add each group's count as a percentage of the sum of all counts
    (of the groups sharing ``within``, when given).

    ``groups`` is already aggregated, so the window sees one row per group,
    not the input rows.
    """
    window = Window.partitionBy(*(within or []))
    return groups.withColumn(name, ratio_percent(F.col(count_col), F.sum(count_col).over(window)))


def pivot_counts(df: DataFrame, row: str | list[str], column: str, values: dict[str, object]) -> DataFrame:
    """Long rows to one count column per listed value of ``column``.

    ``values`` maps output column names to the value they count.  The
    columns are fixed whatever values occur, a value with no row counts 0,
    and rows with unlisted values count in no column.  One pass, no value
    discovery job.
    """
    rows = [row] if isinstance(row, str) else list(row)
    return df.groupBy(*rows).agg(
        *[F.count_if(F.col(column) == F.lit(value)).alias(name) for name, value in values.items()]
    )

"""Numeric helpers shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_percent(part: Column, total: Column) -> Column:
    """part / total x 100 in double precision: division first, then the
    multiplication, unrounded.  NULL when total is 0."""
    return F.try_divide(part.cast("double"), total.cast("double")) * F.lit(100.0)


def narrow_to_float(value: Column) -> Column:
    """A double result as stored: a 32-bit float."""
    return value.cast("float")

"""Delivered CSV export files, stored one row per physical line.

A delivery -- one (batch_id, arrived_at) -- is one file.  Line 1 is its
header, which after a leading byte-order mark names the table's columns in
some order; data lines bind their fields by those names.  Identical line
rows (same batch, arrival and line number) are copies and count once.

Each non-empty data line is either valid, giving one typed row, or
rejected with a short reason; none is dropped silently.  Everything here is
built-in column expressions, so parsing runs inside whole-stage code
generation, and the only shuffles are the copy removal and the join of data
lines to their delivery's header (one row per file).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.csv_lines import field_value, is_integer_text, is_well_formed, raw_fields, strip_bom, strip_one_cr
from listlens.sources.schemas import CATALOG_COLUMNS, LIST_COLUMNS

DELIVERY = ["batch_id", "arrived_at"]


@dataclass(frozen=True)
class ExportLayout:
    """Columns of one exported table and which of them are integers."""

    columns: tuple[str, ...]
    integers: tuple[str, ...]
    required: tuple[str, ...]


LIST_EXPORT = ExportLayout(
    columns=tuple(LIST_COLUMNS),
    integers=("id", "anime_id", "my_score", "my_status", "user_id", "age"),
    required=("id",),
)
CATALOG_EXPORT = ExportLayout(columns=tuple(CATALOG_COLUMNS), integers=("anime_id",), required=("anime_id",))


def distinct_lines(lines: DataFrame) -> DataFrame:
    """Drop copies: rows equal in batch, arrival and line number are
    identical copies, so a hash aggregation over whole rows removes them
    (with a partial step, and without sorting the lines)."""
    return lines.distinct()


def classify_lines(lines: DataFrame, layout: ExportLayout) -> DataFrame:
    """Every distinct line with its kind ('header', 'empty' or 'data'), and
    for data lines a rejection ``reason`` (NULL when valid) plus the typed
    values of the layout's columns.

    The parse runs in stages -- fields, then each column's text, then the
    checks -- so every field is extracted once per line and the generated
    code stays small.
    """
    n = len(layout.columns)
    base = distinct_lines(lines).withColumn("_text", strip_one_cr(F.col("line")))
    headers = base.where(F.col("line_no") == 1).select(
        *DELIVERY, F.split(strip_bom(F.col("_text")), ",", -1).alias("_header"))
    joined = base.join(headers, DELIVERY, "left")

    header = F.col("_header")
    header_ok = (F.size(header) == n) & (F.size(F.array_distinct(header)) == n)
    for c in layout.columns:
        header_ok = header_ok & F.array_contains(header, c)
    kind = (F.when(F.col("line_no") == 1, "header")
            .when(F.col("_text") == "", "empty")
            .otherwise("data"))
    keep = [*DELIVERY, "line_no", "file_name", "exported_at", "line"]
    staged = joined.select(
        *keep, kind.alias("kind"), header.isNull().alias("_no_header"), header_ok.alias("_header_ok"),
        is_well_formed(F.col("_text")).alias("_well"), raw_fields(F.col("_text")).alias("_fields"),
        *[F.array_position(header, c).cast("int").alias(f"_pos_{c}") for c in layout.columns])
    staged = staged.select(
        *keep, "kind", "_no_header", "_header_ok", "_well", F.size("_fields").alias("_n"),
        *[field_value(F.try_element_at(F.col("_fields"), F.col(f"_pos_{c}"))).alias(f"_v_{c}")
          for c in layout.columns])

    reason = (F.when(F.col("_no_header"), "no header line in this delivery")
              .when(~F.col("_header_ok"), "header does not name the expected columns")
              .when(~F.col("_well"), "unclosed or misplaced quote")
              .when(F.col("_n") != n, F.format_string(f"%d fields, expected {n}", F.col("_n"))))
    for c in layout.required:
        reason = reason.when(F.col(f"_v_{c}").isNull(), f"{c} is empty")
    for c in layout.integers:
        v = F.col(f"_v_{c}")
        reason = reason.when(v.isNotNull() & ~is_integer_text(v), f"{c} is not an integer")
    typed = [
        (F.col(f"_v_{c}").try_cast("bigint") if c in layout.integers else F.col(f"_v_{c}")).alias(c)
        for c in layout.columns
    ]
    # The outcome leaves through a one-row generator: a later filter on
    # ``reason`` then stays above it instead of being pushed down and
    # inlining the whole parse once per reference.
    outcome = F.struct(F.col("kind").alias("kind"), F.when(F.col("kind") == "data", reason).alias("reason"), *typed)
    return staged.select(*keep, F.inline(F.array(outcome)))


def valid_rows(classified: DataFrame, layout: ExportLayout) -> DataFrame:
    """One typed row per valid data line, keyed by (batch_id, arrived_at, line_no)."""
    ok = classified.where((F.col("kind") == "data") & F.col("reason").isNull())
    return ok.select(*DELIVERY, "line_no", *layout.columns)


def rejected_rows(classified: DataFrame) -> DataFrame:
    """The quarantine: every rejected data line, raw text unchanged."""
    bad = classified.where((F.col("kind") == "data") & F.col("reason").isNotNull())
    return bad.select(*DELIVERY, "line_no", "file_name", "line", "reason")


def max_of_strictly_earlier(df: DataFrame, order_col: str, value_col: str, out: str) -> DataFrame:
    """Add ``out`` = max of ``value_col`` over rows whose ``order_col`` is
    strictly smaller (NULL when there are none).

    Computed per hour of ``order_col``: a window inside each hour, plus the
    running max of earlier hours taken over the per-hour maxima -- one row
    per hour of the time span -- so no task ever sees all rows.
    """
    t = df.withColumn("_hour", F.date_trunc("hour", F.col(order_col))).withColumn(
        "_t", F.unix_micros(F.col(order_col)))
    within = Window.partitionBy("_hour").orderBy("_t").rangeBetween(Window.unboundedPreceding, -1)
    t = t.withColumn("_in_hour", F.max(value_col).over(within))
    hours = t.groupBy("_hour").agg(F.max(value_col).alias("_hour_max"))
    earlier = Window.orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.select("_hour", F.max("_hour_max").over(earlier).alias("_before"))
    t = t.join(hours, "_hour", "left")
    return t.withColumn(out, F.greatest("_in_hour", "_before")).drop("_hour", "_t", "_in_hour", "_before")


def manifest(classified: DataFrame, with_header: bool = False) -> DataFrame:
    """One audit row per delivery: data/valid/rejected line counts, whether
    the batch arrived before (redelivery) and whether a file exported later
    had already arrived (late)."""
    is_data = F.col("kind") == "data"
    # File name and export time are the same on every line of a delivery, so
    # they group with it; every aggregate is then hash-based.
    per_delivery = classified.groupBy(*DELIVERY, "file_name", "exported_at").agg(
        F.count_if(is_data).alias("data_lines"),
        F.count_if(is_data & F.col("reason").isNull()).alias("valid_lines"),
        F.count_if(is_data & F.col("reason").isNotNull()).alias("rejected_lines"),
    )
    if with_header:
        headers = classified.where(F.col("kind") == "header").select(
            *DELIVERY, strip_bom(strip_one_cr(F.col("line"))).alias("header"))
        per_delivery = per_delivery.join(headers, DELIVERY, "left")
    first_arrival = F.min("arrived_at").over(Window.partitionBy("batch_id"))
    per_delivery = per_delivery.withColumn("redelivery", first_arrival < F.col("arrived_at"))
    per_delivery = max_of_strictly_earlier(per_delivery, "arrived_at", "exported_at", "_prior_export")
    per_delivery = per_delivery.withColumn(
        "late", F.coalesce(F.col("_prior_export") > F.col("exported_at"), F.lit(False)))
    cols = ["batch_id", "arrived_at", "file_name", "exported_at"]
    if with_header:
        cols.append("header")
    return per_delivery.select(*cols, "data_lines", "valid_lines", "rejected_lines", "redelivery", "late")

"""Export-file ingestion: parse, quarantine, audit and merge by key.

The list table and the catalog are each fed by delivered CSV files (see
:mod:`listlens.sources.exports`).  Deliveries apply in order of arrival,
then batch id, and each file's lines in line order; a line inserts its key
or replaces the key's whole row.  So the last applied line wins, even from
a file exported earlier that arrived later.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.functions.dates import utc_day
from listlens.operators.upsert import as_stored, upsert_by_key, with_line_order
from listlens.plans.common import catalog, lists
from listlens.sources.exports import (
    CATALOG_EXPORT,
    LIST_EXPORT,
    ExportLayout,
    classify_lines,
    manifest,
    rejected_rows,
    valid_rows,
)
from listlens.sources.keyed import KeyedTable
from listlens.sources.schemas import ANIME_CATALOG, ANIME_LISTS, LIST_COLUMNS
from listlens.sources.tables import TableStore, read_input, session_store


def merged_rows(stored: DataFrame, lines: DataFrame, layout: ExportLayout, key: str) -> DataFrame:
    """The keyed table after applying every valid line of ``lines``."""
    columns = list(layout.columns)
    incoming = with_line_order(valid_rows(classify_lines(lines, layout), layout))
    return upsert_by_key(as_stored(stored, columns), incoming, key, columns).select(*columns)


def merge_outcomes(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """Per delivery: valid list lines that inserted, changed or left an entry
    unchanged, each judged against the state just before it.

    The state before a line is the previous line of the same id in
    application order, or the stored row; a window per id (a handful of
    rows each) finds it.
    """
    values = [c for c in LIST_COLUMNS if c != "id"]
    lines_rows = valid_rows(classify_lines(lines, LIST_EXPORT), LIST_EXPORT).withColumn("_line", F.lit(True))
    # Only stored rows whose id some line names can change an outcome.
    stored = stored.join(lines_rows.select("id").distinct(), "id", "left_semi")
    stored_rows = stored.select(
        F.lit(None).cast("long").alias("batch_id"), F.lit(None).cast("timestamp").alias("arrived_at"),
        F.lit(None).cast("long").alias("line_no"), *LIST_COLUMNS, F.lit(False).alias("_line"))
    events = stored_rows.unionByName(lines_rows)
    order = Window.partitionBy("id").orderBy(
        F.asc_nulls_first("arrived_at"), F.asc_nulls_first("batch_id"), F.asc_nulls_first("line_no"))
    prev = {c: F.lag(c).over(order) for c in values}
    existed = F.lag(F.lit(1)).over(order).isNotNull()
    same = F.lit(True)
    for c in values:
        same = same & prev[c].eqNullSafe(F.col(c))
    judged = events.select(
        "batch_id", "arrived_at", "_line",
        F.when(~existed, "inserted").when(same, "unchanged").otherwise("updated").alias("_outcome"))
    return judged.where("_line").groupBy("batch_id", "arrived_at").agg(
        F.count_if(F.col("_outcome") == "inserted").alias("inserted"),
        F.count_if(F.col("_outcome") == "updated").alias("updated"),
        F.count_if(F.col("_outcome") == "unchanged").alias("unchanged"),
    )


def score_trend(lines: DataFrame) -> DataFrame:
    """Mean score per title and month of export (UTC).

    A file's line counts once however often the file was delivered, as it
    stands in the earliest delivery.  Entries exported in several files count
    in each of them.
    """
    parsed = classify_lines(lines, LIST_EXPORT).select(
        "batch_id", "line_no", "arrived_at", "kind", "reason", "exported_at", "anime_id", "my_score")
    first = parsed.groupBy("batch_id", "line_no").agg(
        F.min(F.struct("arrived_at", "kind", "reason", "exported_at", "anime_id", "my_score")).alias("line")).select("line.*")
    valid = first.where((F.col("kind") == "data") & F.col("reason").isNull())
    return valid.groupBy("anime_id", F.trunc(utc_day("exported_at"), "month").alias("month")).agg(
        F.avg("my_score").cast("float").alias("average_score"))


def apply_deliveries(table: KeyedTable, lines: DataFrame, layout: ExportLayout, seed: DataFrame) -> None:
    """Merge the valid lines of not-yet-applied deliveries into ``table``
    (starting from ``seed`` when the table does not exist yet), together with
    the record of these deliveries and their rejected lines."""
    table.create(seed)
    pending = lines.join(table.applied_deliveries(), ["batch_id", "arrived_at"], "left_anti")
    if pending.isEmpty():
        return
    # Parsed once for the valid and the refused lines; only the latter need their text.
    classified = classify_lines(pending, layout).where("kind = 'data'").withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line"))).persist()
    table.merge(with_line_order(valid_rows(classified, layout)), deliveries=pending.select("batch_id", "arrived_at").distinct(),
                rejects=rejected_rows(classified))
    classified.unpersist()


def list_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "anime_lists", ANIME_LISTS)


def catalog_table(store: TableStore) -> KeyedTable:
    return KeyedTable(store, "anime_catalog", ANIME_CATALOG)


def refresh_keyed_tables(spark: SparkSession, data_dir: str, store: TableStore) -> tuple[KeyedTable, KeyedTable]:
    """Seed the store's keyed tables from the stored inputs when missing and
    apply every delivered export file to them."""
    entries, titles = list_table(store), catalog_table(store)
    apply_deliveries(entries, read_input(spark, data_dir, "list_export_lines"), LIST_EXPORT, lists(spark, data_dir))
    apply_deliveries(titles, read_input(spark, data_dir, "catalog_export_lines"), CATALOG_EXPORT, catalog(spark, data_dir))
    return entries, titles


# ------------------------------------------------------------- entry points


def _list_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "list_export_lines")


def _catalog_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "catalog_export_lines")


def load_list_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entry rows of every valid list export line."""
    return valid_rows(classify_lines(_list_lines(spark, data_dir), LIST_EXPORT), LIST_EXPORT)


def load_catalog_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed title rows of every valid catalog export line."""
    return valid_rows(classify_lines(_catalog_lines(spark, data_dir), CATALOG_EXPORT), CATALOG_EXPORT)


def list_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed list export data line with its reason."""
    return rejected_rows(classify_lines(_list_lines(spark, data_dir), LIST_EXPORT))


def catalog_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every malformed catalog export data line with its reason."""
    return rejected_rows(classify_lines(_catalog_lines(spark, data_dir), CATALOG_EXPORT))


def list_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivered list export file."""
    return manifest(classify_lines(_list_lines(spark, data_dir), LIST_EXPORT))


def catalog_export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One audit row per delivered catalog export file, with its header."""
    return manifest(classify_lines(_catalog_lines(spark, data_dir), CATALOG_EXPORT), with_header=True)


def list_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered list file: lines that inserted, updated or left an entry unchanged."""
    return merge_outcomes(lists(spark, data_dir), _list_lines(spark, data_dir))


def title_score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per title and export month, from the delivered list exports."""
    return score_trend(_list_lines(spark, data_dir))


def upsert_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid list export lines into the keyed list table and return it."""
    store = session_store(spark, data_dir)
    table = list_table(store)
    apply_deliveries(table, _list_lines(spark, data_dir), LIST_EXPORT, lists(spark, data_dir))
    return table.rows()


def upsert_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all valid catalog export lines into the keyed catalog and return it."""
    store = session_store(spark, data_dir)
    table = catalog_table(store)
    apply_deliveries(table, _catalog_lines(spark, data_dir), CATALOG_EXPORT, catalog(spark, data_dir))
    return table.rows()

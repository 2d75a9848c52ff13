"""Streaming jobs over the export files of a data folder.

Each job streams ``<data_dir>/<table>.parquet`` (any later file matching the
same name pattern is picked up as it lands), keeps its progress in a
checkpoint below the run's store, processes everything that has arrived
and returns its result.  Running a job again resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators.counting import percent_of_total
from listlens.operators.dedup import users
from listlens.operators.lookup import GENRE_NOT_FOUND, lookup_with_default
from listlens.operators.ranking import top_by_count
from listlens.plans.common import catalog, lists
from listlens.plans.ingest import catalog_table, list_table
from listlens.sources.exports import CATALOG_EXPORT, LIST_EXPORT
from listlens.sources.schemas import RESULT_SCHEMAS
from listlens.sources.tables import TableStore, conform, session_store
from listlens.streaming.exports import (
    BatchBinder,
    counted_upsert_handler,
    user_count_handler,
    current_counts,
    export_line_stream,
    hourly_count_handler,
    hourly_totals,
    run_stream,
    title_line_count_handler,
    title_line_totals,
    upsert_handler,
)

LIST_FILES = "list_export_lines*.parquet"
CATALOG_FILES = "catalog_export_lines*.parquet"


def _checkpoint(store: TableStore, job: str) -> str:
    return f"{store.root}/_checkpoints/{job}"


def ingest_list_stream(spark: SparkSession, source: str, store: TableStore, seed: DataFrame, job: str = "stream_list_ingest",
                       after=None, file_glob: str = LIST_FILES, max_files_per_trigger: int | None = None):
    """Stream list export files from ``source`` into the store's keyed list table."""
    table = list_table(store)
    binder = BatchBinder(store, f"{job}_state", LIST_EXPORT)
    handler = upsert_handler(table, LIST_EXPORT, seed, binder, f"{job}_rejects",
                             after=(lambda epoch: after(table)) if after else None)
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    return table


def ingest_catalog_stream(spark: SparkSession, source: str, store: TableStore, seed: DataFrame,
                          job: str = "stream_catalog_ingest", file_glob: str = CATALOG_FILES,
                          max_files_per_trigger: int | None = None):
    """Stream catalog export files from ``source`` into the store's keyed catalog."""
    table = catalog_table(store)
    binder = BatchBinder(store, f"{job}_state", CATALOG_EXPORT)
    handler = upsert_handler(table, CATALOG_EXPORT, seed, binder, f"{job}_rejects")
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    return table


def count_title_lines_stream(spark: SparkSession, source: str, store: TableStore, job: str = "stream_title_line_counts",
                             file_glob: str = LIST_FILES, max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid exported lines per title, each (batch, line) counted once across deliveries."""
    binder = BatchBinder(store, f"{job}_state", LIST_EXPORT)
    handler = title_line_count_handler(store, LIST_EXPORT, binder, job)
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    return title_line_totals(store, job)


def count_hourly_lines_stream(spark: SparkSession, source: str, store: TableStore,
                              job: str = "stream_hourly_export_counts", file_glob: str = LIST_FILES,
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Valid exported lines and files per export hour, deliveries over a day late dropped."""
    binder = BatchBinder(store, f"{job}_state", LIST_EXPORT)
    handler = hourly_count_handler(store, LIST_EXPORT, binder, job)
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    return hourly_totals(store, job)


# ------------------------------------------------------------- entry points


def stream_list_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert arriving list export files into the keyed list table."""
    store = session_store(spark, data_dir)
    return ingest_list_stream(spark, data_dir, store, lists(spark, data_dir)).rows()


def stream_catalog_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Continuously upsert arriving catalog export files into the keyed catalog."""
    store = session_store(spark, data_dir)
    return ingest_catalog_stream(spark, data_dir, store, catalog(spark, data_dir)).rows()


def stream_title_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of valid exported lines per title, each file line once."""
    return count_title_lines_stream(spark, data_dir, session_store(spark, data_dir))


def stream_hourly_export_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid exported lines per export hour, late files dropped."""
    return count_hourly_lines_stream(spark, data_dir, session_store(spark, data_dir))


def gender_share_stream(spark: SparkSession, source: str, store: TableStore, seed: DataFrame,
                        job: str = "stream_gender_share", file_glob: str = LIST_FILES,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream list export files into the keyed list table and keep
    gender_analysis current from users-per-gender counts that each
    micro-batch changes only for the users it touches."""
    table = list_table(store)
    binder = BatchBinder(store, f"{job}_state", LIST_EXPORT)
    prefix = f"{job}_counts"

    def refresh(epoch: int | None = None) -> None:
        counts = current_counts(store, prefix, "gender", "string").withColumnRenamed("rows", "users")
        shares = percent_of_total(counts, "users").select("gender", F.col("percentage").cast("float"))
        store.replace("gender_analysis", conform(shares, RESULT_SCHEMAS["gender_analysis"]))

    handler = user_count_handler(table, LIST_EXPORT, seed, binder, f"{job}_rejects", "gender", prefix,
                                 after=refresh)
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    if not store.exists(f"{prefix}_base"):
        start = table.rows() if table.exists() else seed
        store.replace(f"{prefix}_base", users(start).groupBy("gender").agg(F.count(F.lit(1)).alias("rows")))
    refresh()
    return store.read("gender_analysis")


def stream_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """gender_analysis kept current as export files update the list table."""
    return gender_share_stream(spark, data_dir, session_store(spark, data_dir), lists(spark, data_dir))


def top_title_genre_stream(spark: SparkSession, source: str, store: TableStore, seed: DataFrame, titles: DataFrame,
                           job: str = "stream_top_title_genre", file_glob: str = LIST_FILES,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream list export files into the keyed list table and keep
    anime_genre_analysis current from per-title row counts maintained by
    change records, so no micro-batch rescans or reshuffles the whole table."""
    table = list_table(store)
    binder = BatchBinder(store, f"{job}_state", LIST_EXPORT)
    prefix = f"{job}_counts"

    def refresh(epoch: int | None = None) -> None:
        counts = current_counts(store, prefix, "anime_id").withColumnRenamed("rows", "entries")
        top = top_by_count(counts, "anime_id", "entries", 1).select("anime_id")
        result = lookup_with_default(top, titles, "anime_id", "genre", GENRE_NOT_FOUND, name="anime_genre",
                                     bounded_keys=True)
        store.replace("anime_genre_analysis", conform(result, RESULT_SCHEMAS["anime_genre_analysis"]))

    handler = counted_upsert_handler(table, LIST_EXPORT, seed, binder, f"{job}_rejects", "anime_id", prefix,
                                     after=refresh)
    run_stream(export_line_stream(spark, source, file_glob, max_files_per_trigger), handler, _checkpoint(store, job))
    if not store.exists(f"{prefix}_base"):
        start = table.rows() if table.exists() else seed
        store.replace(f"{prefix}_base", start.groupBy("anime_id").agg(F.count(F.lit(1)).alias("rows")))
    refresh()
    return store.read("anime_genre_analysis")


def stream_top_title_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """anime_genre_analysis kept current as export files update the list table."""
    store = session_store(spark, data_dir)
    return top_title_genre_stream(spark, data_dir, store, lists(spark, data_dir), catalog(spark, data_dir))

"""Job runners: queued analysis requests and the full refresh.

``run_analysis_requests`` resolves every queued invocation first -- unknown
names are refused before anything is written -- and then runs the accepted
ones, each replacing only its own result table.  Requests for the same
analysis share one run, and the tables end as after running all in order.

``refresh_all_analyses`` applies every delivered export file to the keyed
list and catalog tables, stores them, and rebuilds the six result tables
from the stored, merged tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators.dedup import users
from listlens.plans.analyses import JOB_NAMES, run_analysis
from listlens.plans.common import catalog, lists
from listlens.plans.ingest import refresh_keyed_tables
from listlens.plans.studios import requested_portfolios
from listlens.sources.schemas import RESULT_SCHEMAS
from listlens.sources.tables import TableStore, conform, read_input, session_store, staged

# Analyses that only look at users' gender and age.
USER_JOBS = ("gender_analysis", "age_analysis", "age_gender_analysis")


def resolve_requests(requests: DataFrame) -> DataFrame:
    """request_id, analysis, studio and result_table of every request.

    The job name is lower-cased, never trimmed; unknown names resolve to
    NULL analysis and table.  ``genre_analysis`` with a non-empty studio is
    the studio portfolio (writing genre_analysis); other jobs ignore the
    studio.
    """
    job = F.lower(F.col("job"))
    known = job.isin(*JOB_NAMES)
    with_studio = (job == "genre_analysis") & F.col("studio").isNotNull() & (F.col("studio") != "")
    analysis = (F.when(~known, F.lit(None).cast("string"))
                .when(with_studio, "studio_portfolio_analysis")
                .otherwise(job))
    return requests.select(
        "request_id", "requested_at",
        analysis.alias("analysis"),
        F.when(known & with_studio, F.col("studio")).alias("studio"),
        F.when(known, job).alias("result_table"),
        job.alias("_job"),
    )


def user_rows(entries: DataFrame) -> DataFrame:
    """A stored list table with one row per user, on which the analyses in ``USER_JOBS`` give the same as on ``entries``."""
    return staged(users(entries).select(F.lit(0).cast("long").alias("id"), "user_id", "gender", "age"), "users")


def run_requests(store: TableStore, requests: DataFrame, entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Run the accepted requests; return the resolution.

    The input is the same for all requests, so each analysis runs once, however often it is requested, and the portfolios of all
    requested studios are counted in one pass.  Analyses run in the (requested_at, request_id) order of their last request, so
    every result table ends with the output of the last request for it.
    """
    resolved = resolve_requests(requests)
    accepted = resolved.where(F.col("analysis").isNotNull())
    last = accepted.groupBy("analysis").agg(F.max(F.struct("requested_at", "request_id", "_job", "studio")).alias("last"))
    runs = last.orderBy("last.requested_at", "last.request_id").select("analysis", "last._job", "last.studio").collect()
    people = user_rows(entries) if any(run.analysis in USER_JOBS for run in runs) else None
    for run in runs:
        if run.analysis == "studio_portfolio_analysis":
            portfolios = staged(requested_portfolios(accepted, titles), "portfolios")
            store.replace(run["_job"], conform(portfolios.where(F.col("studio") == run.studio), RESULT_SCHEMAS[run["_job"]]))
        else:
            run_analysis(store, people if run.analysis in USER_JOBS else entries, titles, run["_job"])
    return resolved.select("request_id", "analysis", "studio", "result_table")


RESULT_TABLES = JOB_NAMES


def refresh(spark: SparkSession, data_dir: str, store: TableStore) -> DataFrame:
    """Merge export files into the stored keyed tables, then rebuild the six
    result tables from them; one row per result table with its row count."""
    entries_table, titles_table = refresh_keyed_tables(spark, data_dir, store)
    entries, titles = staged(entries_table.rows(), "entries"), staged(titles_table.rows(), "titles")  # merged once for all
    people = user_rows(entries)
    for job in RESULT_TABLES:
        run_analysis(store, people if job in USER_JOBS else entries, titles, job)
    counts = [store.read(t).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("result_table"), "rows")
              for t in RESULT_TABLES]
    return reduce(DataFrame.unionByName, counts)


# ------------------------------------------------------------- entry points


def run_analysis_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve and run every queued analysis request."""
    store = session_store(spark, data_dir)
    return run_requests(store, read_input(spark, data_dir, "analysis_requests"),
                        lists(spark, data_dir), catalog(spark, data_dir))


def refresh_all_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all export files, then rebuild all six result tables."""
    return refresh(spark, data_dir, session_store(spark, data_dir))


# ----------------------------------------------------------- expected-result SQL

RUN_ANALYSIS_REQUESTS_SQL = """
SELECT request_id,
       CASE WHEN lower(job) NOT IN ('gender_analysis', 'age_analysis', 'age_gender_analysis', 'anime_score_analysis',
                                    'anime_genre_analysis', 'genre_analysis') THEN NULL
            WHEN lower(job) = 'genre_analysis' AND studio IS NOT NULL AND studio <> '' THEN 'studio_portfolio_analysis'
            ELSE lower(job) END AS analysis,
       CASE WHEN lower(job) = 'genre_analysis' AND studio IS NOT NULL AND studio <> '' THEN studio END AS studio,
       CASE WHEN lower(job) IN ('gender_analysis', 'age_analysis', 'age_gender_analysis', 'anime_score_analysis',
                                'anime_genre_analysis', 'genre_analysis') THEN lower(job) END AS result_table
FROM analysis_requests"""

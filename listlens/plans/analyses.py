"""The seven stored analyses and the job that runs one by name.

Each analysis is a lazy plan over the list table and/or the catalog, shaped
to its result table's schema.  ``run_analysis`` resolves a job name, runs
the plan and replaces exactly one result table; no rows of an earlier run
survive.

=========================  ==========================  =====================
analysis                   reads                       result table
=========================  ==========================  =====================
gender_analysis            lists                       gender_analysis
age_analysis               lists                       age_analysis
age_gender_analysis        lists                       age_gender_analysis
anime_score_analysis       lists                       anime_score_analysis
anime_genre_analysis       lists, catalog              anime_genre_analysis
genre_analysis             catalog                     genre_analysis
studio_portfolio_analysis  catalog, studio             genre_analysis
=========================  ==========================  =====================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.functions.genres import explode_tokens
from listlens.operators.counting import count_by_key, pivot_counts
from listlens.operators.dedup import users
from listlens.operators.lookup import GENRE_NOT_FOUND, lookup_with_default
from listlens.operators.ranking import top_by_count
from listlens.plans.audience import gender_shares
from listlens.plans.common import TOKENS_CTE, USERS_CTE, catalog, lists
from listlens.sources.schemas import RESULT_SCHEMAS
from listlens.sources.tables import TableStore, conform, session_store


def age_distribution(entries: DataFrame) -> DataFrame:
    """Distinct users per exact age; NULL age is its own row."""
    return count_by_key(users(entries), "age")


def age_gender_distribution(entries: DataFrame) -> DataFrame:
    """Users per exact age that are exactly 'Male' or 'Female', zero-filled.

    An age held only by other or NULL genders still has a row (0, 0), and a
    NULL age stays NULL.
    """
    return pivot_counts(users(entries), "age", "gender", {"male": "Male", "female": "Female"})


def average_scores(entries: DataFrame) -> DataFrame:
    """Mean of the non-NULL scores of all rows of each title, stored as float."""
    return entries.groupBy("anime_id").agg(F.avg("my_score").cast("float").alias("average_score"))


def most_listed_title(entries: DataFrame) -> DataFrame:
    """One row: the title with the most list rows and that count."""
    return top_by_count(count_by_key(entries, "anime_id", name="entries"), "anime_id", "entries", 1)


def top_title_genre(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """The genre text of the most-listed title, unsplit.

    A catalog row with a NULL genre gives NULL; no catalog row gives the
    fixed not-found text.  The one winning key is broadcast to cut the
    catalog down before the lookup, so the catalog is never shipped whole.
    """
    top = most_listed_title(entries).select("anime_id")
    return lookup_with_default(top, titles, "anime_id", "genre", GENRE_NOT_FOUND,
                               name="anime_genre", bounded_keys=True)


def genre_distribution(titles: DataFrame) -> DataFrame:
    """Occurrences of each genre token over the given titles."""
    return count_by_key(explode_tokens(titles.select("genre")), "genre_name")


def studio_titles(titles: DataFrame, studio: str) -> DataFrame:
    """Titles whose studio text equals ``studio`` exactly (pushed to the scan)."""
    return titles.where(F.col("studio") == F.lit(studio))


def studio_portfolio(titles: DataFrame, studio: str) -> DataFrame:
    return genre_distribution(studio_titles(titles, studio))


# Job names as the runner accepts them, after lower-casing.
JOB_NAMES = (
    "gender_analysis",
    "age_analysis",
    "age_gender_analysis",
    "anime_score_analysis",
    "anime_genre_analysis",
    "genre_analysis",
)


def resolve_job(job: str | None, studio: str | None) -> tuple[str, str, str | None]:
    """(analysis, result table, studio used) for a job name as typed.

    The name is lower-cased but not trimmed.  ``genre_analysis`` with a
    non-empty studio runs the studio portfolio; with none it covers the
    whole catalog.  Unknown names raise ``ValueError`` before anything runs.
    """
    name = (job or "").lower()
    if name not in JOB_NAMES:
        raise ValueError(f"unknown analysis job: {job!r}")
    if name == "genre_analysis" and studio:
        return "studio_portfolio_analysis", "genre_analysis", studio
    return name, name, None


def analysis_plan(analysis: str, entries: DataFrame, titles: DataFrame, studio: str | None = None) -> DataFrame:
    """The lazy plan of one analysis, conformed to its result table."""
    if analysis == "gender_analysis":
        df = gender_shares(entries)
        table = "gender_analysis"
    elif analysis == "age_analysis":
        df, table = age_distribution(entries), "age_analysis"
    elif analysis == "age_gender_analysis":
        df, table = age_gender_distribution(entries), "age_gender_analysis"
    elif analysis == "anime_score_analysis":
        df, table = average_scores(entries), "anime_score_analysis"
    elif analysis == "anime_genre_analysis":
        df, table = top_title_genre(entries, titles), "anime_genre_analysis"
    elif analysis == "genre_analysis":
        df, table = genre_distribution(titles), "genre_analysis"
    elif analysis == "studio_portfolio_analysis":
        if not studio:
            raise ValueError("studio_portfolio_analysis needs a non-empty studio")
        df, table = studio_portfolio(titles, studio), "genre_analysis"
    else:
        raise ValueError(f"unknown analysis: {analysis!r}")
    return conform(df, RESULT_SCHEMAS[table])


def run_analysis(store: TableStore, entries: DataFrame, titles: DataFrame, job: str, studio: str | None = None) -> DataFrame:
    """Run one job by name and replace its result table; return the table."""
    analysis, table, used = resolve_job(job, studio)
    return store.replace(table, analysis_plan(analysis, entries, titles, used))


def most_titled_studio(titles: DataFrame) -> DataFrame:
    """One row: the non-NULL studio text with the most titles, ties to the
    text sorting first."""
    counts = count_by_key(titles.where(F.col("studio").isNotNull()), "studio", name="titles")
    return counts.orderBy(F.desc("titles"), F.asc("studio")).limit(1).select("studio")


# ------------------------------------------------------------- entry points


def _run(spark: SparkSession, data_dir: str, job: str, studio: str | None = None) -> DataFrame:
    store = session_store(spark, data_dir)
    return run_analysis(store, lists(spark, data_dir), catalog(spark, data_dir), job, studio)


def gender_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of distinct users per gender; replaces gender_analysis."""
    return _run(spark, data_dir, "gender_analysis")


def age_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per exact age; replaces age_analysis."""
    return _run(spark, data_dir, "age_analysis")


def age_gender_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male and female users per age; replaces age_gender_analysis."""
    return _run(spark, data_dir, "age_gender_analysis")


def anime_score_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score per title; replaces anime_score_analysis."""
    return _run(spark, data_dir, "anime_score_analysis")


def anime_genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre text of the most-listed title; replaces anime_genre_analysis."""
    return _run(spark, data_dir, "anime_genre_analysis")


def genre_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre token counts over the whole catalog; replaces genre_analysis."""
    return _run(spark, data_dir, "genre_analysis")


def studio_portfolio_analysis(spark: SparkSession, data_dir: str, studio: str | None = None) -> DataFrame:
    """Genre token counts over one studio's titles; replaces genre_analysis.

    Without an explicit studio, the catalog's most-titled studio is used.
    """
    titles = catalog(spark, data_dir)
    if studio is None:
        row = most_titled_studio(titles).first()
        studio = row["studio"] if row else None
    store = session_store(spark, data_dir)
    if not studio:
        return store.replace("genre_analysis", spark.createDataFrame([], RESULT_SCHEMAS["genre_analysis"]))
    return run_analysis(store, lists(spark, data_dir), titles, "genre_analysis", studio)


# ----------------------------------------------------------- expected-result SQL

GENDER_ANALYSIS_SQL = f"""WITH {USERS_CTE}
SELECT gender, CAST(CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM users) * 100 AS FLOAT) AS percentage
FROM users GROUP BY gender"""

AGE_ANALYSIS_SQL = f"WITH {USERS_CTE} SELECT age, count(*) AS \"count\" FROM users GROUP BY age"

AGE_GENDER_ANALYSIS_SQL = f"""WITH {USERS_CTE}
SELECT age, count(*) FILTER (WHERE gender = 'Male') AS male, count(*) FILTER (WHERE gender = 'Female') AS female
FROM users GROUP BY age"""

ANIME_SCORE_ANALYSIS_SQL = "SELECT anime_id, CAST(avg(my_score) AS FLOAT) AS average_score FROM anime_lists GROUP BY anime_id"

ANIME_GENRE_ANALYSIS_SQL = """
SELECT t.anime_id,
       CASE WHEN c.anime_id IS NULL THEN 'Genre not found for the specified animeId' ELSE c.genre END AS anime_genre
FROM (SELECT anime_id FROM anime_lists GROUP BY anime_id ORDER BY count(*) DESC, anime_id ASC NULLS LAST LIMIT 1) t
LEFT JOIN anime_catalog c ON c.anime_id = t.anime_id"""

GENRE_ANALYSIS_SQL = f"WITH {TOKENS_CTE} SELECT genre_name, count(*) AS \"count\" FROM tokens GROUP BY genre_name"

STUDIO_PORTFOLIO_ANALYSIS_SQL = f"""WITH {TOKENS_CTE},
chosen AS (SELECT studio FROM anime_catalog WHERE studio IS NOT NULL GROUP BY studio
           ORDER BY count(*) DESC, studio LIMIT 1)
SELECT genre_name, count(*) AS "count" FROM tokens WHERE studio = (SELECT studio FROM chosen) GROUP BY genre_name"""

"""Title reports: popularity, scores, statuses and catalog coverage.

Entry counts are aggregated per title before anything is joined to the
catalog, so joins see one row per title rather than one per list entry.
Where users matter (distinct users per title), (user, title) pairs are
de-duplicated with partial aggregation first and the users' attributes are
joined on user_id with NULL-safe equality, since all NULL user_id rows form
one user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.operators.clustering import clustered
from listlens.operators.counting import count_by_key, percent_of_total, pivot_counts
from listlens.operators.dedup import users
from listlens.operators.lookup import GENRE_NOT_FOUND, lookup_with_default
from listlens.operators.ranking import top_by_count
from listlens.plans.analyses import most_listed_title
from listlens.plans.common import USERS_CTE, catalog, lists


def null_safe_user_join(left: DataFrame, people: DataFrame, cols: list[str]) -> DataFrame:
    """Attach user attributes ``cols`` to ``left`` by user_id, NULL matching NULL."""
    right = people.select(F.col("user_id").alias("_uid"), *cols)
    joined = left.join(right, left["user_id"].eqNullSafe(right["_uid"]), "inner")
    return joined.drop("_uid")


def user_title_pairs(entries: DataFrame) -> DataFrame:
    """Distinct (user_id, anime_id) pairs of rows with a non-NULL title."""
    return entries.where(F.col("anime_id").isNotNull()).select("user_id", "anime_id").distinct()


def titles_by_user(entries: DataFrame) -> DataFrame:
    """user_id, gender, anime_id: each distinct title of each user, with the gender of the user's earliest entry.

    All rows of a user are in one partition, so that grouping them further by user shuffles nothing.
    """
    people = clustered(entries.select("user_id", "id", "gender", "anime_id"), "user_id").groupBy("user_id").agg(
        F.min(F.struct("id", "gender")).alias("_first"), F.collect_set("anime_id").alias("_titles"))
    return people.select("user_id", F.col("_first.gender").alias("gender"), F.explode("_titles").alias("anime_id"))


def title_entries(entries: DataFrame) -> DataFrame:
    """anime_id, entries: all rows per title (NULL its own row)."""
    return count_by_key(entries, "anime_id", name="entries")


def listed_title_entries(entries: DataFrame) -> DataFrame:
    return count_by_key(entries.where(F.col("anime_id").isNotNull()), "anime_id", name="entries")


def top_titles(entries: DataFrame, titles: DataFrame, n: int = 100) -> DataFrame:
    """The n most-listed titles with rank, entries and catalog genre text."""
    top = top_by_count(listed_title_entries(entries), "anime_id", "entries", n)
    # At most n rows remain, so numbering them in one partition is cheap.
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("entries"), F.asc("anime_id"))).cast("int"))
    with_genre = lookup_with_default(ranked, titles, "anime_id", "genre", None, bounded_keys=True)
    return with_genre.select("rank", "anime_id", "entries", "genre")


def popularity_ranks(entries: DataFrame) -> DataFrame:
    """Dense rank of every listed title by entries, and its share of all
    rows with a title.

    Ranks and the total come from the distinct entry counts, a table far
    smaller than the titles, which is then joined back.
    """
    counts = listed_title_entries(entries)
    values = counts.groupBy("entries").agg(F.count(F.lit(1)).alias("_titles"))
    all_values = Window.partitionBy()
    values = values.select(
        "entries",
        F.dense_rank().over(Window.orderBy(F.desc("entries"))).cast("long").alias("rank"),
        F.sum(F.col("entries") * F.col("_titles")).over(all_values).alias("_total"),
    )
    joined = counts.join(values, "entries", "inner")
    return joined.select("anime_id", "entries", "rank",
                         (F.col("entries").cast("double") / F.col("_total")).alias("share"))


def score_histogram(entries: DataFrame) -> DataFrame:
    return count_by_key(entries, "anime_id", "my_score", name="entries")


def orphan_entries(entries: DataFrame, titles: DataFrame) -> DataFrame:
    """Per title id missing from the catalog: its rows and distinct users."""
    per_title = entries.where(F.col("anime_id").isNotNull()).groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("entries"),
        (F.count_distinct("user_id") + F.max(F.col("user_id").isNull().cast("long"))).alias("users"),
    )
    return per_title.join(titles.select("anime_id"), "anime_id", "left_anti")


def titles_without_entries(entries: DataFrame, titles: DataFrame) -> DataFrame:
    listed = entries.where(F.col("anime_id").isNotNull()).select("anime_id").distinct()
    return titles.join(listed, "anime_id", "left_anti").select("anime_id", "studio", "genre")


def repeated_pairs(entries: DataFrame) -> DataFrame:
    grouped = entries.where(F.col("anime_id").isNotNull()).groupBy("user_id", "anime_id").agg(
        F.count(F.lit(1)).alias("entries"), F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    return grouped.where(F.col("entries") > 1)


def scores_outside_scale(entries: DataFrame) -> DataFrame:
    bad = F.col("my_score").isNull() | ~F.col("my_score").between(0, 10)
    return entries.where(bad).select("id", "user_id", "anime_id", "my_score")


# The five documented list status codes.
STATUS_CODES = (1, 2, 3, 4, 6)


def status_matrix(entries: DataFrame) -> DataFrame:
    return pivot_counts(entries, "anime_id", "my_status", {f"status_{c}": c for c in STATUS_CODES})


def status_shares(entries: DataFrame) -> DataFrame:
    return percent_of_total(count_by_key(entries, "my_status", name="entries"), "entries")


def genre_lookup(entries: DataFrame, titles: DataFrame) -> DataFrame:
    listed = entries.where(F.col("anime_id").isNotNull()).select("anime_id").distinct()
    return lookup_with_default(listed, titles, "anime_id", "genre", GENRE_NOT_FOUND, matched="in_catalog")


def gender_split(entries: DataFrame) -> DataFrame:
    """Distinct users per title, and how many are exactly 'Male' / 'Female'."""
    pairs = null_safe_user_join(user_title_pairs(entries), users(entries), ["gender"])
    return pairs.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("gender") == "Male").alias("male"),
        F.count_if(F.col("gender") == "Female").alias("female"),
    )


def mean_audience_age(entries: DataFrame) -> DataFrame:
    pairs = null_safe_user_join(user_title_pairs(entries), users(entries), ["age"])
    return pairs.groupBy("anime_id").agg(
        F.count(F.lit(1)).alias("users"), F.count("age").alias("aged"), F.avg("age").alias("mean_age"))


# ------------------------------------------------------------- entry points


def entries_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries per title, every row counted."""
    return title_entries(lists(spark, data_dir))


def top_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single most-listed title and its entry count."""
    return most_listed_title(lists(spark, data_dir))


def top_100_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most-listed titles with entries and genre text."""
    return top_titles(lists(spark, data_dir), catalog(spark, data_dir), 100)


def title_popularity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense popularity rank and share of every listed title."""
    return popularity_ranks(lists(spark, data_dir))


def title_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per (title, score) pair."""
    return score_histogram(lists(spark, data_dir))


def orphan_title_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries naming a title missing from the catalog, per title id."""
    return orphan_entries(lists(spark, data_dir), catalog(spark, data_dir))


def unlisted_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog titles on no user's list."""
    return titles_without_entries(lists(spark, data_dir), catalog(spark, data_dir))


def repeated_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user, title) pairs entered more than once."""
    return repeated_pairs(lists(spark, data_dir))


def invalid_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose score is missing or outside 0..10."""
    return scores_outside_scale(lists(spark, data_dir))


def status_counts_per_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries per title for each known status code, zero-filled."""
    return status_matrix(lists(spark, data_dir))


def status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries and percentage of all entries per status code."""
    return status_shares(lists(spark, data_dir))


def title_genre_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre text of every listed title, with the not-found text and a catalog flag."""
    return genre_lookup(lists(spark, data_dir), catalog(spark, data_dir))


def title_gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per title and how many are male or female."""
    return gender_split(lists(spark, data_dir))


def title_mean_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean age of the distinct users listing each title."""
    return mean_audience_age(lists(spark, data_dir))


# ----------------------------------------------------------- expected-result SQL

ENTRIES_PER_TITLE_SQL = "SELECT anime_id, count(*) AS entries FROM anime_lists GROUP BY anime_id"

TOP_TITLE_SQL = """SELECT anime_id, count(*) AS entries FROM anime_lists GROUP BY anime_id
ORDER BY entries DESC, anime_id ASC NULLS LAST LIMIT 1"""

TOP_100_TITLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.entries DESC, t.anime_id) AS INTEGER) AS rank, t.anime_id, t.entries, c.genre
FROM (SELECT anime_id, count(*) AS entries FROM anime_lists WHERE anime_id IS NOT NULL GROUP BY anime_id
      ORDER BY entries DESC, anime_id LIMIT 100) t
LEFT JOIN anime_catalog c ON c.anime_id = t.anime_id"""

TITLE_POPULARITY_RANK_SQL = """
SELECT anime_id, entries, dense_rank() OVER (ORDER BY entries DESC) AS rank,
       CAST(entries AS DOUBLE) / sum(entries) OVER () AS share
FROM (SELECT anime_id, count(*) AS entries FROM anime_lists WHERE anime_id IS NOT NULL GROUP BY anime_id)"""

TITLE_SCORE_HISTOGRAM_SQL = "SELECT anime_id, my_score, count(*) AS entries FROM anime_lists GROUP BY anime_id, my_score"

ORPHAN_TITLE_ENTRIES_SQL = """
SELECT anime_id, count(*) AS entries,
       count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS users
FROM anime_lists l WHERE anime_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM anime_catalog c WHERE c.anime_id = l.anime_id)
GROUP BY anime_id"""

UNLISTED_TITLES_SQL = """
SELECT anime_id, studio, genre FROM anime_catalog c
WHERE NOT EXISTS (SELECT 1 FROM anime_lists l WHERE l.anime_id = c.anime_id)"""

REPEATED_LIST_ENTRIES_SQL = """
SELECT user_id, anime_id, count(*) AS entries, min(id) AS first_id, max(id) AS last_id
FROM anime_lists WHERE anime_id IS NOT NULL GROUP BY user_id, anime_id HAVING count(*) > 1"""

INVALID_SCORES_SQL = """
SELECT id, user_id, anime_id, my_score FROM anime_lists
WHERE my_score IS NULL OR my_score < 0 OR my_score > 10"""

STATUS_COUNTS_PER_TITLE_SQL = """
SELECT anime_id,
       count(*) FILTER (WHERE my_status = 1) AS status_1, count(*) FILTER (WHERE my_status = 2) AS status_2,
       count(*) FILTER (WHERE my_status = 3) AS status_3, count(*) FILTER (WHERE my_status = 4) AS status_4,
       count(*) FILTER (WHERE my_status = 6) AS status_6
FROM anime_lists GROUP BY anime_id"""

STATUS_SHARE_SQL = """
SELECT my_status, count(*) AS entries, CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM anime_lists) * 100 AS percentage
FROM anime_lists GROUP BY my_status"""

TITLE_GENRE_LOOKUP_SQL = """
SELECT l.anime_id,
       CASE WHEN c.anime_id IS NULL THEN 'Genre not found for the specified animeId' ELSE c.genre END AS genre,
       c.anime_id IS NOT NULL AS in_catalog
FROM (SELECT DISTINCT anime_id FROM anime_lists WHERE anime_id IS NOT NULL) l
LEFT JOIN anime_catalog c ON c.anime_id = l.anime_id"""

_PAIRS_CTE = USERS_CTE + """,
pairs AS (SELECT DISTINCT user_id, anime_id FROM anime_lists WHERE anime_id IS NOT NULL),
audience AS (SELECT p.anime_id, p.user_id, u.gender, u.age FROM pairs p JOIN users u
             ON p.user_id IS NOT DISTINCT FROM u.user_id)"""

TITLE_GENDER_SPLIT_SQL = f"""WITH {_PAIRS_CTE}
SELECT anime_id, count(*) AS users, count(*) FILTER (WHERE gender = 'Male') AS male,
       count(*) FILTER (WHERE gender = 'Female') AS female
FROM audience GROUP BY anime_id"""

TITLE_MEAN_AGE_SQL = f"""WITH {_PAIRS_CTE}
SELECT anime_id, count(*) AS users, count(age) AS aged, avg(age) AS mean_age FROM audience GROUP BY anime_id"""

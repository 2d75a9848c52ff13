"""Audience reports: who the users are, from the list table alone.

A user is a distinct user_id; all rows with a NULL user_id form one user.
Each user takes gender and age from its row with the lowest entry id, so a
user whose rows disagree is still counted once, with one whole row's
attributes.  Gender text is compared exactly: 'male', 'Male ' and 'Male'
are three values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators.clustering import clustered
from listlens.operators.counting import count_by_key, percent_of_total
from listlens.operators.dedup import users
from listlens.plans.common import USERS_CTE, lists


def user_profiles(entries: DataFrame) -> DataFrame:
    """One row per user: attributes of its lowest-id row plus the number of
    rows, of non-NULL scores and their sum -- all in one aggregation."""
    first = F.min(F.struct("id", "gender", "age")).alias("_first")
    return entries.groupBy("user_id").agg(
        first,
        F.count(F.lit(1)).alias("entries"),
        F.count("my_score").alias("scored"),
        F.sum("my_score").alias("score_sum"),
    ).select("user_id", "_first.gender", "_first.age", "entries", "scored", "score_sum")


def distinct_users(entries: DataFrame) -> DataFrame:
    """user_id, gender, age and entries of every user."""
    return users(entries)


def count_users(entries: DataFrame) -> DataFrame:
    """One row: the number of distinct users, NULL ids counting as one."""
    has_null = F.coalesce(F.max(F.col("user_id").isNull().cast("long")), F.lit(0))
    return entries.agg((F.count_distinct("user_id") + has_null).alias("users"))


def users_by_age_and_gender(entries: DataFrame) -> DataFrame:
    return count_by_key(users(entries), "age", "gender", name="users")


def users_rollup(entries: DataFrame) -> DataFrame:
    """(age, gender) counts with per-age subtotals and a grand total.

    ``grouping_id`` tells subtotal rows apart from real NULL ages and genders.
    """
    rolled = users(entries).rollup("age", "gender").agg(
        F.count(F.lit(1)).alias("users"), F.grouping_id().alias("_level")
    )
    level = (F.when(F.col("_level") == 0, "age_gender")
             .when(F.col("_level") == 1, "age")
             .otherwise("all"))
    return rolled.select(level.alias("level"), "age", "gender", "users")


def mean_score_by(entries: DataFrame, attribute: str) -> DataFrame:
    """Users per attribute value and the mean of all non-NULL scores on
    their rows (whatever attribute those rows carry)."""
    per_user = user_profiles(entries)
    return per_user.groupBy(attribute).agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("scored").alias("scored"),
        (F.sum("score_sum").cast("double") / F.sum("scored")).alias("average_score"),
    ).select(attribute, "users", F.coalesce("scored", F.lit(0)).alias("scored"), "average_score")


def attribute_conflicts(entries: DataFrame) -> DataFrame:
    """Users whose rows carry more than one gender or age (NULL is a value)."""
    def distinct_values(c: str):
        return F.size(F.collect_set(c)) + F.max(F.col(c).isNull().cast("int"))

    per_user = entries.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"),
        distinct_values("gender").cast("long").alias("genders"),
        distinct_values("age").cast("long").alias("ages"),
    )
    return per_user.where((F.col("genders") > 1) | (F.col("ages") > 1))


def list_sizes(entries: DataFrame) -> DataFrame:
    sizes = entries.groupBy("user_id").agg(F.count(F.lit(1)).alias("list_size"))
    return count_by_key(sizes, "list_size", name="users")


def entries_and_titles_per_user(entries: DataFrame) -> DataFrame:
    return clustered(entries.select("user_id", "anime_id"), "user_id").groupBy("user_id").agg(
        F.count(F.lit(1)).alias("entries"), F.count_distinct("anime_id").alias("titles")
    )


def mean_score_per_user_plan(entries: DataFrame) -> DataFrame:
    return entries.groupBy("user_id").agg(
        F.count("my_score").alias("scored"), F.avg("my_score").alias("mean_score")
    )


def gender_shares(entries: DataFrame) -> DataFrame:
    """Each gender's share of all users in percent, as a 32-bit float."""
    groups = count_by_key(users(entries), "gender", name="users")
    return percent_of_total(groups, "users").select(
        "gender", F.col("percentage").cast("float").alias("percentage")
    )


# ---------------------------------------------------------------- entries


def dedup_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user with the attributes of its earliest list entry."""
    return distinct_users(lists(spark, data_dir))


def user_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct users, NULL user ids counting as one."""
    return count_users(lists(spark, data_dir))


def age_gender_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per (age, gender) pair, in long form."""
    return users_by_age_and_gender(lists(spark, data_dir))


def age_gender_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users per (age, gender), per age and in total, in one table."""
    return users_rollup(lists(spark, data_dir))


def score_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list score of the users of each exact age."""
    return mean_score_by(lists(spark, data_dir), "age")


def score_by_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean list score of the users of each gender value."""
    return mean_score_by(lists(spark, data_dir), "gender")


def user_attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users whose rows disagree on gender or age."""
    return attribute_conflicts(lists(spark, data_dir))


def list_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users have lists of each size."""
    return list_sizes(lists(spark, data_dir))


def entries_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries and distinct titles per user."""
    return entries_and_titles_per_user(lists(spark, data_dir))


def mean_score_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's mean list score and number of non-NULL scores."""
    return mean_score_per_user_plan(lists(spark, data_dir))


# ----------------------------------------------------------- expected-result SQL

DEDUP_USERS_SQL = f"WITH {USERS_CTE} SELECT user_id, gender, age, entries FROM users"

USER_COUNT_SQL = "SELECT count(DISTINCT user_id) + coalesce(max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END), 0) AS users FROM anime_lists"

AGE_GENDER_COUNTS_SQL = f"WITH {USERS_CTE} SELECT age, gender, count(*) AS users FROM users GROUP BY age, gender"

AGE_GENDER_ROLLUP_SQL = f"""WITH {USERS_CTE}
SELECT 'age_gender' AS level, age, gender, count(*) AS users FROM users GROUP BY age, gender
UNION ALL SELECT 'age', age, NULL, count(*) FROM users GROUP BY age
UNION ALL SELECT 'all', NULL, NULL, count(*) FROM users"""

_USER_SCORES_CTE = USERS_CTE + """,
user_scores AS (
  SELECT u.user_id, u.gender, u.age, count(l.my_score) AS scored, sum(l.my_score) AS score_sum
  FROM users u JOIN anime_lists l ON u.user_id IS NOT DISTINCT FROM l.user_id
  GROUP BY u.user_id, u.gender, u.age)"""

SCORE_BY_AGE_SQL = f"""WITH {_USER_SCORES_CTE}
SELECT age, count(*) AS users, CAST(sum(scored) AS BIGINT) AS scored,
       CAST(sum(score_sum) AS DOUBLE) / nullif(sum(scored), 0) AS average_score
FROM user_scores GROUP BY age"""

SCORE_BY_GENDER_SQL = f"""WITH {_USER_SCORES_CTE}
SELECT gender, count(*) AS users, CAST(sum(scored) AS BIGINT) AS scored,
       CAST(sum(score_sum) AS DOUBLE) / nullif(sum(scored), 0) AS average_score
FROM user_scores GROUP BY gender"""

USER_ATTRIBUTE_CONFLICTS_SQL = """
SELECT user_id, count(*) AS entries,
       count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) AS genders,
       count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) AS ages
FROM anime_lists GROUP BY user_id
HAVING count(DISTINCT gender) + max(CASE WHEN gender IS NULL THEN 1 ELSE 0 END) > 1
    OR count(DISTINCT age) + max(CASE WHEN age IS NULL THEN 1 ELSE 0 END) > 1"""

LIST_SIZE_HISTOGRAM_SQL = """
SELECT list_size, count(*) AS users FROM (SELECT user_id, count(*) AS list_size FROM anime_lists GROUP BY user_id)
GROUP BY list_size"""

ENTRIES_PER_USER_SQL = "SELECT user_id, count(*) AS entries, count(DISTINCT anime_id) AS titles FROM anime_lists GROUP BY user_id"

MEAN_SCORE_PER_USER_SQL = "SELECT user_id, count(my_score) AS scored, avg(my_score) AS mean_score FROM anime_lists GROUP BY user_id"


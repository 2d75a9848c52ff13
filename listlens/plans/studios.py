"""Studio reports.  A studio is its exact, whole text: case, blanks and
co-productions such as 'A, B' are values of their own."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.functions.genres import explode_tokens
from listlens.operators.counting import count_by_key
from listlens.plans.common import TOKENS_CTE, USERS_CTE, catalog, lists
from listlens.plans.genres import entry_totals_per_title
from listlens.plans.titles import titles_by_user
from listlens.sources.tables import read_input


def folded_studio(studio: str = "studio") -> Column:
    """Studio text without surrounding whitespace (by Unicode rules), lower-cased."""
    return F.lower(F.regexp_replace(F.col(studio), r"(?U)^\s+|\s+$", ""))


def name_variants(titles: DataFrame) -> DataFrame:
    """Distinct studio texts whose folded form is shared with another text.

    Counted per exact text first, so the window over a folded form sees one
    row per distinct text.
    """
    per_text = count_by_key(titles.where(F.col("studio").isNotNull()), "studio", name="titles")
    per_text = per_text.withColumn("folded", folded_studio())
    shared = per_text.withColumn("_texts", F.count(F.lit(1)).over(Window.partitionBy("folded")))
    return shared.where(F.col("_texts") > 1).select("folded", "studio", "titles")


def requested_portfolios(requests: DataFrame, titles: DataFrame) -> DataFrame:
    """Genre token counts of every studio that a request names, in one pass over the catalog."""
    named = requests.where("studio != ''").select("studio").distinct()
    tokens = explode_tokens(titles.select("studio", "genre").join(named, "studio", "left_semi"))
    return tokens.groupBy("studio", "genre_name").agg(F.count(F.lit(1)).alias("count"))


def studio_scores(entries: DataFrame, titles: DataFrame) -> DataFrame:
    per_title = entry_totals_per_title(entries).join(titles.select("anime_id", "studio"), "anime_id")
    return per_title.groupBy("studio").agg(
        F.sum("entries").alias("entries"),
        (F.sum("score_sum").cast("double") / F.sum("scored")).alias("average_score"),
    )


def studio_audience(entries: DataFrame, titles: DataFrame) -> DataFrame:
    studios = titles.where(F.col("studio").isNotNull()).select("anime_id", "studio")
    studio_users = titles_by_user(entries).join(studios, "anime_id").select("studio", "gender", "user_id").distinct()
    return studio_users.groupBy("studio").agg(
        F.count(F.lit(1)).alias("users"),
        F.count_if(F.col("gender") == "Male").alias("male"),
        F.count_if(F.col("gender") == "Female").alias("female"),
    )


# ------------------------------------------------------------- entry points


def studio_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Studio texts differing only in case or surrounding blanks."""
    return name_variants(catalog(spark, data_dir))


def studio_average_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries and mean list score per studio text."""
    return studio_scores(lists(spark, data_dir), catalog(spark, data_dir))


def studio_audience_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users, male and female, listing each studio's titles."""
    return studio_audience(lists(spark, data_dir), catalog(spark, data_dir))


# ----------------------------------------------------------- expected-result SQL

STUDIO_NAME_VARIANTS_SQL = r"""
WITH per_text AS (
  SELECT lower(regexp_replace(studio, '^\s+|\s+$', '', 'g')) AS folded, studio, count(*) AS titles
  FROM anime_catalog WHERE studio IS NOT NULL GROUP BY studio)
SELECT folded, studio, titles FROM per_text
WHERE folded IN (SELECT folded FROM per_text GROUP BY folded HAVING count(*) > 1)"""

STUDIO_AVERAGE_SCORE_SQL = """
SELECT c.studio, count(*) AS entries, avg(l.my_score) AS average_score
FROM anime_lists l JOIN anime_catalog c ON c.anime_id = l.anime_id GROUP BY c.studio"""

STUDIO_AUDIENCE_GENDER_SQL = f"""WITH {USERS_CTE},
studio_users AS (SELECT DISTINCT c.studio, l.user_id FROM anime_lists l
                 JOIN anime_catalog c ON c.anime_id = l.anime_id WHERE c.studio IS NOT NULL)
SELECT s.studio, count(*) AS users, count(*) FILTER (WHERE u.gender = 'Male') AS male,
       count(*) FILTER (WHERE u.gender = 'Female') AS female
FROM studio_users s JOIN users u ON s.user_id IS NOT DISTINCT FROM u.user_id GROUP BY s.studio"""


def studio_portfolio_all_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genre token counts for every studio named in the analysis requests."""
    return requested_portfolios(read_input(spark, data_dir, "analysis_requests"), catalog(spark, data_dir))


STUDIO_PORTFOLIO_ALL_REQUESTS_SQL = f"""WITH {TOKENS_CTE}
SELECT studio, genre_name, count(*) AS "count" FROM tokens
WHERE studio <> '' AND studio IN (SELECT studio FROM analysis_requests) GROUP BY studio, genre_name"""

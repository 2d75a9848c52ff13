"""Jobs on the raw site dump: accounts, and every saved change of a title on a user's list."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.functions.dates import date_from_text, full_years, utc_day
from listlens.operators.dedup import first_row_by_key
from listlens.plans.common import lists
from listlens.plans.export_sql import UPSERT_LIST_ENTRIES_SQL
from listlens.plans.ingest import apply_deliveries, list_table
from listlens.session import run_folder
from listlens.sources.csv_files import write_csv
from listlens.sources.exports import LIST_EXPORT
from listlens.sources.keyed import KeyedTable
from listlens.sources.schemas import ANIME_LISTS
from listlens.sources.tables import TableStore, conform, read_input, session_store, staged


def current_records(records: DataFrame) -> DataFrame:
    """Each user's latest record of each title; of those saved at the same time, the one with the highest id.

    Records are shuffled by user alone, so that later steps by user need no other shuffle.
    """
    latest = records.repartition("user_id").groupBy("user_id", "anime_id").agg(
        F.max(F.struct("updated_at", "record_id", "my_score", "my_status")).alias("latest"))
    return latest.select("user_id", "anime_id", "latest.*")


def cleaned_lists(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """The list table that a site dump stands for: current records with their user's gender and age on the dump's last day.

    Empty gender text is NULL, and so is the age of users whose birth date is no date up to that day.  Users without an account
    have neither.  Of repeated accounts the one opened first counts.
    """
    last_day = records.agg(utc_day(F.max("updated_at"))).scalar()
    born = date_from_text("birth_date")
    users = first_row_by_key(accounts, "user_id", "joined_at", ["gender", "birth_date"]).select(
        "user_id", F.nullif("gender", F.lit("")).alias("gender"), F.when(born <= last_day, full_years(born, last_day)).alias("age"))
    entries = current_records(records).withColumnRenamed("record_id", "id").join(users, "user_id", "left")
    return conform(entries, ANIME_LISTS)


def retention(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Of the accounts opened in each month, how many saved a record in that month and in each later one (UTC).

    Only months with such accounts have rows.  Accounts without an opening time are left out.
    """
    opened = accounts.where("joined_at IS NOT NULL").groupBy("user_id").agg(
        F.trunc(utc_day(F.min("joined_at")), "month").alias("cohort_month"))
    months = records.select("user_id", F.trunc(utc_day("updated_at"), "month").alias("month")).distinct()
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    active = months.join(opened, "user_id").where("month >= cohort_month").groupBy(
        "cohort_month", after.alias("months_after")).agg(F.count("*").alias("active"))
    sizes = opened.groupBy("cohort_month").agg(F.count("*").alias("accounts"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "months_after", "accounts", "active", (F.col("active") / F.col("accounts")).alias("share"))


def erase_accounts(table: KeyedTable, accounts: DataFrame) -> list[str]:
    """Remove every entry of a closed account from the list table; returns folders of earlier runs that are still to be deleted."""
    return table.erase("user_id", accounts.where("closed_at IS NOT NULL").select("user_id").distinct())


# ------------------------------------------------------------- entry points


def _dump(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_input(spark, data_dir, "site_accounts"), read_input(spark, data_dir, "site_list_records")


def clean_site_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the site dump, write it as CSV files ready for the import, and return its rows."""
    rows = staged(cleaned_lists(*_dump(spark, data_dir)), "site-dump")
    write_csv(rows, f"{run_folder(spark)}/site-dump-{uuid.uuid4().hex[:12]}")
    return rows


def user_retention_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each month's new accounts that are active in the months after."""
    return retention(*_dump(spark, data_dir))


def erase_closed_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all delivered list exports to a stored list table, erase the entries of closed accounts, and return what is left.

    The table is this job's own, so that other jobs of the session still find all entries in theirs.
    """
    table = list_table(TableStore(spark, session_store(spark, data_dir).path("open_accounts")))
    apply_deliveries(table, read_input(spark, data_dir, "list_export_lines"), LIST_EXPORT, lists(spark, data_dir))
    erase_accounts(table, read_input(spark, data_dir, "site_accounts"))
    return table.rows()


# ----------------------------------------------------------- expected-result SQL

CLEAN_SITE_DUMP_SQL = r"""WITH latest AS (
  SELECT *, row_number() OVER (PARTITION BY user_id, anime_id ORDER BY updated_at DESC, record_id DESC) AS place FROM site_list_records
), last_day AS (SELECT max(updated_at)::TIMESTAMP::DATE AS today FROM site_list_records),
born AS (
  SELECT user_id, nullif(gender, '') AS gender, today,
         CASE WHEN regexp_full_match(birth_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(birth_date AS DATE) END AS birthday
  FROM site_accounts, last_day
)
SELECT record_id AS id, anime_id, my_score, my_status, user_id, gender,
       CASE WHEN birthday <= today THEN year(today) - year(birthday) - (strftime(today, '%m%d') < strftime(birthday, '%m%d'))::INT END AS age
FROM latest LEFT JOIN born USING (user_id) WHERE place = 1"""

USER_RETENTION_BY_MONTH_SQL = """WITH opened AS (
  SELECT user_id, date_trunc('month', joined_at::TIMESTAMP)::DATE AS cohort_month FROM site_accounts WHERE joined_at IS NOT NULL
), sizes AS (SELECT cohort_month, count(*) AS accounts FROM opened GROUP BY ALL),
active AS (
  SELECT cohort_month, datediff('month', cohort_month, updated_at::TIMESTAMP) AS months_after, count(DISTINCT user_id) AS active
  FROM site_list_records JOIN opened USING (user_id) GROUP BY ALL
)
SELECT cohort_month, months_after, accounts, active, active / accounts AS share
FROM active JOIN sizes USING (cohort_month) WHERE months_after >= 0"""

ERASE_CLOSED_ACCOUNTS_SQL = f"""SELECT * FROM ({UPSERT_LIST_ENTRIES_SQL}) merged
WHERE NOT EXISTS (SELECT 1 FROM site_accounts a WHERE a.user_id = merged.user_id AND a.closed_at IS NOT NULL)"""

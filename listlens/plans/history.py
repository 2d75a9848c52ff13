"""What the export files did to the list entries over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.plans.common import lists
from listlens.plans.export_sql import LIST_PARSED
from listlens.sources.exports import LIST_EXPORT, classify_lines
from listlens.sources.schemas import LIST_COLUMNS
from listlens.sources.tables import read_input

APPLIED = ["arrived_at", "batch_id", "line_no"]
VALUES = [c for c in LIST_COLUMNS if c != "id"]


def _valid_lines(lines: DataFrame) -> DataFrame:
    valid = classify_lines(lines, LIST_EXPORT).where((F.col("kind") == "data") & F.col("reason").isNull())
    return valid.select(*APPLIED, "exported_at", *LIST_COLUMNS)


def entry_versions(stored: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per state that an entry has had: as stored, then after each applied line that changed it.

    ``valid_to`` is when the next version came, NULL for the current one.  A line equal to the state before it is no version;
    a return to an earlier state is a new one.  Of stored rows with the same id only the one with the greatest values counts.
    All states of an id (a handful) are compared in one window, for which the tables are shuffled once.
    """
    no_line = {"arrived_at": "timestamp", "batch_id": "long", "line_no": "long", "exported_at": "timestamp"}
    before = stored.select(*[F.lit(None).cast(kind).alias(name) for name, kind in no_line.items()], *LIST_COLUMNS)
    states = before.unionByName(_valid_lines(lines)).withColumn("state", F.struct(*VALUES))
    order = Window.partitionBy("id").orderBy(*APPLIED, "state")
    from_table = F.col("arrived_at").isNull()
    repeated = from_table & F.coalesce(F.lead(from_table).over(order), F.lit(False))
    judged = states.select("*", repeated.alias("repeated"), F.lag(F.struct("state")).over(order).alias("previous"))
    changed = from_table | F.col("previous").isNull() | ~F.col("previous.state").eqNullSafe(F.col("state"))
    versions = judged.where(~F.col("repeated") & changed)
    return versions.select(
        "id", F.row_number().over(order).cast("long").alias("version"), *VALUES, "exported_at", F.col("arrived_at").alias("valid_from"),
        F.lead("arrived_at").over(order).alias("valid_to"))


def set_back_entries(lines: DataFrame) -> DataFrame:
    """Entries whose last applied line is older than another of their lines, with the newer values that it overwrote."""
    valid = _valid_lines(lines)
    state = F.struct(*VALUES).alias("state")
    last = valid.groupBy("id").agg(F.max(F.struct(*APPLIED, "exported_at", state)).alias("applied"),
                                   F.max(F.struct("exported_at", *APPLIED, state)).alias("newest"))
    stale = last.where((F.col("newest.exported_at") > F.col("applied.exported_at")) & ~F.col("newest.state").eqNullSafe(F.col("applied.state")))
    return stale.select("id", F.col("applied.exported_at").alias("applied_exported_at"),
                        F.col("newest.exported_at").alias("newest_exported_at"), "newest.state.*")


# ------------------------------------------------------------- entry points


def list_entry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dated history of every list entry."""
    return entry_versions(lists(spark, data_dir), read_input(spark, data_dir, "list_export_lines"))


def stale_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """List entries that a late or repeated export file has set back."""
    return set_back_entries(read_input(spark, data_dir, "list_export_lines"))


# ----------------------------------------------------------- expected-result SQL

_ROW = ", ".join(VALUES)

LIST_ENTRY_HISTORY_SQL = f"""WITH {LIST_PARSED},
states AS (
  SELECT id, {_ROW}, NULL::TIMESTAMPTZ AS exported_at, NULL::TIMESTAMPTZ AS arrived_at, NULL::BIGINT AS batch_id, NULL::BIGINT AS line_no
  FROM anime_lists
  UNION ALL SELECT id, {_ROW}, exported_at, arrived_at, batch_id, line_no FROM parsed WHERE valid
),
judged AS (
  SELECT *, lag(row({_ROW})) OVER applied IS DISTINCT FROM row({_ROW}) OR row_number() OVER applied = 1 AS changed
  FROM states WINDOW applied AS (PARTITION BY id ORDER BY arrived_at NULLS FIRST, batch_id NULLS FIRST, line_no NULLS FIRST)
)
SELECT id, row_number() OVER applied AS version, {_ROW}, CAST(exported_at AS TIMESTAMP) AS exported_at,
       CAST(arrived_at AS TIMESTAMP) AS valid_from, CAST(lead(arrived_at) OVER applied AS TIMESTAMP) AS valid_to
FROM judged WHERE changed
WINDOW applied AS (PARTITION BY id ORDER BY arrived_at NULLS FIRST, batch_id NULLS FIRST, line_no NULLS FIRST)"""

STALE_LIST_ENTRIES_SQL = f"""WITH {LIST_PARSED},
placed AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY arrived_at DESC, batch_id DESC, line_no DESC) AS from_last,
         row_number() OVER (PARTITION BY id ORDER BY exported_at DESC, arrived_at DESC, batch_id DESC, line_no DESC) AS from_newest
  FROM parsed WHERE valid
)
SELECT n.id, CAST(a.exported_at AS TIMESTAMP) AS applied_exported_at, CAST(n.exported_at AS TIMESTAMP) AS newest_exported_at,
       {", ".join(f"n.{c}" for c in VALUES)}
FROM placed n JOIN placed a ON a.id = n.id AND a.from_last = 1
WHERE n.from_newest = 1 AND n.exported_at > a.exported_at
  AND ({" OR ".join(f"n.{c} IS DISTINCT FROM a.{c}" for c in VALUES)})"""

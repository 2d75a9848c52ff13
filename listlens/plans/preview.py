"""A trial import: what the analyses would say after the delivered export files, without storing any of it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.plans.analyses import JOB_NAMES, analysis_plan
from listlens.plans.common import catalog, lists
from listlens.plans.ingest import merged_rows
from listlens.sources.exports import CATALOG_EXPORT, LIST_EXPORT
from listlens.sources.tables import read_input, staged


def changed_values(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Compare two results of the same columns, the first of which is their key.

    One row per measure (another column) of a key that only one side has, or with another value there; NULL equals NULL.
    Numbers and texts stand in columns of their own.
    """
    key, *measures = before.columns
    sides = {side: df.select(F.col(key).alias(f"{side}_key"), F.struct(*measures).alias(side)) for side, df in (("before", before), ("after", after))}
    both = sides["before"].join(sides["after"], F.col("before_key").eqNullSafe(F.col("after_key")), "full_outer")
    change = F.when(F.col("before").isNull(), "added").when(F.col("after").isNull(), "removed").otherwise("changed")

    def value(side: str, measure: str, text: bool) -> F.Column:
        is_text = before.schema[measure].dataType.typeName() == "string"
        kind = "string" if text else "double"
        return F.col(f"{side}.{measure}").cast(kind) if is_text == text else F.lit(None).cast(kind)

    rows = F.array(*[F.struct(
        F.lit(m).alias("measure"), change.alias("change"),
        *[value(side, m, text).alias(f"{side}_{'text' if text else 'value'}") for text in (False, True) for side in ("before", "after")],
        F.col(f"before.{m}").eqNullSafe(F.col(f"after.{m}")).alias("same")) for m in measures])
    found = both.select(F.lit(name).alias("result_table"), F.coalesce("before_key", "after_key").cast("string").alias("result_key"),
                        F.inline(rows))
    return found.where((F.col("change") != "changed") | ~F.col("same")).drop("same")


def preview(entries: DataFrame, titles: DataFrame, new_entries: DataFrame, new_titles: DataFrame) -> DataFrame:
    """Every value in the six analysis results that differs between the two states of the tables."""
    return reduce(DataFrame.unionByName, [
        changed_values(analysis_plan(job, entries, titles), analysis_plan(job, new_entries, new_titles), job) for job in JOB_NAMES])


def preview_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value in the analysis results that applying the delivered export files would change."""
    entries, titles = lists(spark, data_dir), catalog(spark, data_dir)
    new_entries = merged_rows(entries, read_input(spark, data_dir, "list_export_lines"), LIST_EXPORT, "id")
    new_titles = merged_rows(titles, read_input(spark, data_dir, "catalog_export_lines"), CATALOG_EXPORT, "anime_id")
    # Each of the analyses reads the merged tables: they are merged once, into a folder of this run.
    return preview(entries, titles, staged(new_entries, "previewed-lists"), staged(new_titles, "previewed-catalog"))

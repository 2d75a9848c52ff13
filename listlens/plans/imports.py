"""Loading complete CSV dumps into the keyed list and catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.plans.ingest import catalog_table, list_table
from listlens.sources.csv_files import read_csv_table
from listlens.sources.tables import TableStore


def column_audit(df: DataFrame, name: str) -> DataFrame:
    """One row per column of ``df``: how many values it has, and the least and the greatest as text.

    Integers compare as numbers, text by code point.
    """
    audits = [F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                       F.min(c).cast("string").alias("lowest"), F.max(c).cast("string").alias("highest")) for c in df.columns]
    return df.agg(F.array(*audits).alias("audits")).select(F.inline("audits"))


def import_csv_dumps(store: TableStore, lists_path: str, catalog_path: str) -> DataFrame:
    """Load the CSV files at both paths into the keyed tables of ``store``, and audit every column of these.

    Missing tables are created.  A loaded row replaces the one with its key; loading the same files again changes nothing.
    """
    audits = []
    for table, path in ((list_table(store), lists_path), (catalog_table(store), catalog_path)):
        table.load(read_csv_table(store.spark, path, table.schema, table.key))
        audits.append(column_audit(table.rows(), table.name))
    return audits[0].unionByName(audits[1])

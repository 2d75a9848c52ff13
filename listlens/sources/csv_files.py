"""Bulk loading of CSV files with a header into the typed keyed tables.

Fields bind by the header name of their own file, not by position, so files
whose columns come in another order load correctly, also in one folder.
Integer columns must hold base-10 integers; a malformed row or a NULL key
fails the load (the job raises) instead of loading silently.  Quoted fields
may contain commas and line breaks, and doubled quotes read as one quote.
Text is kept exactly, surrounding blanks included; empty text is NULL.

Large files are read by several tasks.  Only a file in which a record spans
lines is read by one task from its start to its end.
"""

from __future__ import annotations

import csv
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from listlens.functions.csv_lines import is_integer_text
from listlens.sources.schemas import ANIME_CATALOG, ANIME_LISTS


def files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """The CSV files at ``path`` by their first line; only names and headers reach the driver."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        "value", F.col("_metadata.file_path").alias("file"), F.monotonically_increasing_id().alias("place"))
    first = lines.groupBy("file").agg(F.min_by("value", "place").alias("header"))
    return {r["header"]: r["files"] for r in first.groupBy("header").agg(F.collect_list("file").alias("files")).collect()}


def files_with_long_records(spark: SparkSession, path: str) -> set[str]:
    """The CSV files at ``path`` in which a record may span lines: those with a line that leaves a quote open."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"))
    return {r["file"] for r in lines.where(quotes % 2 == 1).select("file").distinct().collect()}


def read_csv_table(spark: SparkSession, path: str, schema: StructType, key: str) -> DataFrame:
    """Typed rows of the CSV file(s) at ``path``, bound by header name.

    Files with the same header are read together, as text columns named by
    it; each declared column is then taken by name and typed.  Missing
    columns, extra columns in a row, non-integer text in an integer column
    and NULL keys all fail the job.
    """
    parts = []
    long_records = files_with_long_records(spark, path)
    for header, files in files_by_header(spark, path).items():
        names = next(csv.reader([header.removeprefix("\ufeff")]), [])
        missing = [f.name for f in schema.fields if f.name not in names]
        if missing:
            raise ValueError(f"CSV header lacks columns {missing}: {files[0]}")
        for whole in (False, True):
            some = [f for f in files if (f in long_records) == whole]
            if some:
                raw = (spark.read.schema(StructType([StructField(n, StringType()) for n in names]))
                       .option("header", True).option("escape", '"').option("mode", "FAILFAST").option("multiLine", whole)
                       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                       .csv(path).where(F.col("_metadata.file_path").isin(some)))
                parts.append(_typed(raw, schema, key))
    if not parts:
        raise ValueError(f"no CSV header found: {path}")
    return reduce(DataFrame.unionByName, parts)


def _typed(raw: DataFrame, schema: StructType, key: str) -> DataFrame:
    cols = []
    for field in schema.fields:
        text = F.col(f"`{field.name}`")
        if isinstance(field.dataType, LongType):
            bad = text.isNotNull() & ~is_integer_text(text)
            value = F.when(bad, F.raise_error(F.concat(F.lit(f"not an integer in {field.name}: "), text))).otherwise(
                text.try_cast("bigint"))
        else:
            value = text.cast(field.dataType)
        if field.name == key:
            value = F.when(text.isNull(), F.raise_error(F.lit(f"NULL key {key}"))).otherwise(value)
        cols.append(value.alias(field.name))
    return raw.select(*cols)


def read_list_csv(spark: SparkSession, path: str) -> DataFrame:
    """A list-entry CSV export as typed anime_lists rows."""
    return read_csv_table(spark, path, ANIME_LISTS, "id")


def read_catalog_csv(spark: SparkSession, path: str) -> DataFrame:
    """A catalog CSV export as typed anime_catalog rows."""
    return read_csv_table(spark, path, ANIME_CATALOG, "anime_id")


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as new CSV files with a header, from which :func:`read_csv_table` reads the same rows."""
    (df.write.option("header", True).option("escape", '"').option("quoteAll", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def create_source_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database and the two typed input tables when missing."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name, schema in (("anime_lists", ANIME_LISTS), ("anime_catalog", ANIME_CATALOG)):
        ddl = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({ddl}) USING parquet "
                  f"LOCATION '{location.rstrip('/')}/{name}'")

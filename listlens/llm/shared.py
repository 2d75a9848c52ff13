"""Helpers shared by the corpus operators: reading inputs, stored intermediate tables, ASCII word rules."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from listlens.session import run_folder

#: Maps A-Z to a-z and leaves every other byte of UTF-8 text alone.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Also turns every ASCII byte that is neither a letter nor a digit into a blank.
LOWER_ALNUM = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LOWER)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back: later steps do not repeat its work, also not after a
    lost executor.  Each call writes a folder of its own."""
    spark = df.sparkSession
    path = f"{run_folder(spark)}/llm/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def set_aside(documents: DataFrame, *names: str) -> tuple[DataFrame, Callable[[DataFrame], DataFrame]]:
    """``documents`` with spare names for its columns called like one of ``names``, and a function that gives them back theirs.

    Operators use it for columns that they only need on the way.
    """
    taken, own = {c.lower() for c in documents.columns}, {}
    for column in documents.columns:
        if column.lower() in names:
            spare = column + "_"
            while spare.lower() in taken:
                spare += "_"
            taken.add(spare.lower())
            own[spare] = column
            documents = documents.withColumnRenamed(column, spare)
    return documents, lambda result: result.withColumnsRenamed(own)

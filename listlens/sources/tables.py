"""Reading input tables and storing result tables.

Input tables are read with their declared schema from ``<data_dir>/<name>.parquet``
(or any Spark format and path a deployment passes).  Result tables live in a
:class:`TableStore`: a base path plus a format.  Replacing a table first
computes the new rows into a staging folder and only then overwrites the
table from there, so a failed computation leaves the previous table intact,
and a table can be replaced by a plan that reads it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from listlens.session import run_folder
from listlens.sources.schemas import INPUT_SCHEMAS


def read_input(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Scan one input table with its declared schema.

    Columns are bound by name and cast to the declared types, so a file whose
    physical types are narrower (say int32 ids) still yields the declared ones.
    """
    schema = INPUT_SCHEMAS[name]
    suffix = f".{fmt}" if fmt in ("parquet", "orc") else ""
    df = spark.read.format(fmt).load(f"{data_dir.rstrip('/')}/{name}{suffix}")
    return conform(df, schema)


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Pick, order and type columns by name to fit ``schema``."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class TableStore:
    """Named tables under one base path, in one Spark file format.

    A deployment that keeps results elsewhere passes its own format and
    options; the default is Parquet.
    """

    def __init__(self, spark: SparkSession, root: str, fmt: str = "parquet", options: dict | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt
        self.options = dict(options or {})

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _staging_path(self, name: str) -> str:
        return f"{self.root}/_staging/{name}"

    def exists(self, name: str) -> bool:
        return self.exists_path(self.path(name))

    def exists_path(self, path: str) -> bool:
        """Whether something is stored there.  A folder without readable files, as a stopped overwrite may leave, raises."""
        try:
            self.spark.read.format(self.fmt).options(**self.options).load(path).schema
            return True
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":
                return False
            raise

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.format(self.fmt).options(**self.options)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.path(name))

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """The table with its declared ``schema``, without rows when it is missing."""
        return self.read(name, schema) if self.exists(name) else self.spark.createDataFrame([], schema)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Replace table ``name`` with the rows of ``df``; return the stored table.

        The rows are computed once, into the staging folder; the table is then
        overwritten by a plain copy of the staged files.  Only this table is
        touched.
        """
        staging = self._staging_path(name)
        df.write.format(self.fmt).options(**self.options).mode("overwrite").save(staging)
        staged = self.spark.read.format(self.fmt).options(**self.options).load(staging)
        staged.write.format(self.fmt).options(**self.options).mode("overwrite").save(self.path(name))
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> None:
        df.write.format(self.fmt).options(**self.options).mode("append").save(self.path(name))


class ExternalTables:
    """Tables in any format that Spark reads and writes.

    Options go to Spark as they are, except that ``{table}`` in a value stands for the table's name:
    ``{"path": "/data/{table}.parquet"}``, or the keyspace and table of a database connector.
    """

    def __init__(self, spark: SparkSession, fmt: str, options: dict[str, str]):
        self.spark = spark
        self.fmt = fmt
        self.options = dict(options)

    def _options(self, name: str) -> dict[str, str]:
        return {key: value.replace("{table}", name) for key, value in self.options.items()}

    def read(self, name: str, schema: StructType) -> DataFrame:
        """The table ``name`` with the columns of ``schema``, by name."""
        reader = self.spark.read.format(self.fmt).options(**self._options(name))
        if self.fmt == "json":  # its files don't name columns that hold no value
            reader = reader.schema(schema)
        return conform(reader.load(), schema)

    def replace(self, name: str, df: DataFrame) -> None:
        """Replace the table ``name``; the rows are computed before it is touched."""
        staged(df, name).write.format(self.fmt).options(**self._options(name)).mode("overwrite").save()


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder below the shared checkpoint root and read it back."""
    path = f"{run_folder(df.sparkSession)}/staged/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def session_store(spark: SparkSession, data_dir: str) -> TableStore:
    """The store the ``(spark, data_dir)`` job entry points write to.

    One per application run and input folder, below the shared checkpoint
    root, so runs never see each other's tables.
    """
    import hashlib

    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:10]
    return TableStore(spark, f"{run_folder(spark)}/store-{tag}")

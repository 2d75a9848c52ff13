"""A keyed table in a :class:`TableStore`: a base and the changes since.

A merge only writes its own rows, however large the table is.  Reading
applies the changes to the base; once they reach a quarter of the base, or
very many merges have followed each other, a new base is written.  So the
work of all merges together stays in proportion to their rows.

Each merge is one commit.  Its rows, the deliveries it applied and the
lines it refused are written to a folder of their own first, and count from
the moment the commit's single row is in the table's log.  A merge that
stops before leaves the table as it was and can be repeated; repeating a
finished one changes nothing, as rows keep their application order.  One
writer at a time may merge into a table.

Erasing rows writes what is left as a new base and empties the earlier
files that this process wrote.  Files of earlier runs are never removed, but
named to the caller.
"""

from __future__ import annotations

import uuid
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from listlens.operators.upsert import ORDER_COLUMNS, apply_changes, as_stored, latest_rows
from listlens.sources.schemas import REJECTS
from listlens.sources.tables import TableStore, conform

LOG = "number long, base boolean, folder string, rows long"
ORDER = [StructField(name, kind) for name, kind in zip(ORDER_COLUMNS, (TimestampType(), LongType(), LongType()))]
DELIVERIES = StructType([StructField("batch_id", LongType()), StructField("arrived_at", TimestampType())])
COMPACTED_SHARE = 0.25  # changes per base row from which on a new base is written
MOST_COMMITS = 50
FEW_CHANGES = 100_000  # up to so many changed rows are joined to the base without shuffling it
PART_ROWS = 500_000  # rows that one task brings together by key
WRITTEN: set[str] = set()  # the folders of all commits that this process has begun


class KeyedTable:
    def __init__(self, store: TableStore, name: str, schema: StructType):
        """The table ``name`` with the columns of ``schema``, the first of which is its key."""
        self.store = store
        self.name = name
        self.schema = schema
        self.columns = schema.fieldNames()
        self.key = self.columns[0]
        self._parts = {"rows": StructType([*schema.fields, *ORDER]), "deliveries": DELIVERIES, "rejects": REJECTS}

    # ------------------------------------------------------------- commits

    def _commits(self) -> list:
        """The latest base and the changes since, oldest first: at most ``MOST_COMMITS`` short rows."""
        log = self.store.read_or_empty(f"{self.name}_log", LOG)
        base = log.where("base").agg(F.max("number").alias("latest"))
        return sorted(log.join(F.broadcast(base), F.col("number") >= F.col("latest")).drop("latest").collect())

    def _read(self, part: str, commits: list) -> DataFrame:
        schema = self._parts[part]
        if not commits:
            return self.store.spark.createDataFrame([], schema)
        return self.store.spark.read.format(self.store.fmt).schema(schema).load([f"{c.folder}/{part}" for c in commits])

    def _write(self, number: int, **parts: DataFrame | None) -> tuple[str, int]:
        """Write the parts of a commit to a new folder; returns it and its number of rows."""
        spark, fmt = self.store.spark, self.store.fmt
        folder = f"{self.store.path(self.name)}/{number}-{uuid.uuid4().hex[:12]}"
        WRITTEN.add(folder)
        for part, schema in self._parts.items():
            rows = parts.get(part)
            rows = spark.createDataFrame([], schema) if rows is None else conform(rows, schema)
            rows.write.format(fmt).save(f"{folder}/{part}")
        return folder, spark.read.format(fmt).schema(self._parts["rows"]).load(f"{folder}/rows").count()

    def _log(self, number: int, base: bool, folder: str, rows: int) -> None:
        self.store.append(f"{self.name}_log", self.store.spark.createDataFrame([(number, base, folder, rows)], LOG).coalesce(1))

    def _commit(self, base: bool, number: int, **parts: DataFrame | None) -> None:
        folder, rows = self._write(number, **parts)
        if base or rows or parts.get("deliveries"):  # else nothing has changed
            self._log(number, base, folder, rows)

    def _fill(self, number: int, rows: DataFrame, **parts: DataFrame) -> None:
        """Commit ``rows`` that come without an order as the base of a table without rows.

        They are written as they come, and only their keys are shuffled to look for repeated ones.  If there are any, the rows are
        written once more with one row per key.
        """
        folder, count = self._write(number, rows=as_stored(rows, self.columns), **parts)
        if count:
            written = self.store.spark.read.format(self.store.fmt).schema(self._parts["rows"]).load(f"{folder}/rows")
            tasks = ceil(count / PART_ROWS)
            if not written.select(self.key).repartition(tasks, self.key).groupBy(self.key).count().where("count > 1").isEmpty():
                single = latest_rows(written.repartition(tasks, self.key), self.key, self.columns)
                repeating = folder
                folder, count = self._write(number, rows=single, **parts)
                self._empty(repeating)
        if count or number == 0:
            self._log(number, True, folder, count)

    def _empty(self, folder: str) -> None:
        """Leave no row in a folder that this process wrote."""
        self.store.spark.createDataFrame([], self._parts["rows"]).write.format(self.store.fmt).mode("overwrite").save(f"{folder}/rows")

    # ------------------------------------------------------------- reading

    def exists(self) -> bool:
        return bool(self._commits())

    def _current(self, commits: list, keys: DataFrame | None = None, columns: list[str] | None = None) -> DataFrame:
        base, changes = self._read("rows", commits[:1]), self._read("rows", commits[1:])
        if keys is not None:
            base, changes = (df.join(keys.select(self.key), self.key, "left_semi") for df in (base, changes))
        changed = sum(c.rows for c in commits[1:])
        if changed == 0:
            return base
        tasks = None if changed <= FEW_CHANGES else ceil((commits[0].rows + changed) / PART_ROWS)
        return apply_changes(base, changes, self.key, columns or self.columns, tasks)

    def rows(self, *columns: str) -> DataFrame:
        """The table with its public columns, or only with those named, the key among them."""
        wanted = list(columns) or self.columns
        return self._current(self._commits(), columns=wanted).select(*wanted)

    def rows_for(self, keys: DataFrame, *columns: str) -> DataFrame:
        """Current rows of the given keys, with all or the named columns as in :meth:`rows`."""
        wanted = list(columns) or self.columns
        return self._current(self._commits(), keys, wanted).select(*wanted)

    def applied_deliveries(self) -> DataFrame:
        """(batch_id, arrived_at) of every delivery merged so far."""
        return self._read("deliveries", self._commits())

    def rejects(self) -> DataFrame:
        """The refused lines of all merged deliveries."""
        return self._read("rejects", self._commits())

    # ------------------------------------------------------------- writing

    def create(self, seed: DataFrame | None = None) -> None:
        """Create the table when it is missing: empty, or with the rows of ``seed``, which come before any line."""
        if not self.exists():
            self._fill(0, self.store.spark.createDataFrame([], self.schema) if seed is None else seed)

    def merge(self, incoming: DataFrame, seed: DataFrame | None = None, deliveries: DataFrame | None = None,
              rejects: DataFrame | None = None) -> None:
        """Upsert ``incoming`` (public columns plus the order columns).

        A missing table is created first, from ``seed`` if given.  ``deliveries`` and
        ``rejects`` are recorded in the same commit.
        """
        self.create(seed)
        self._commit(False, self._commits()[-1].number + 1, rows=incoming, deliveries=deliveries, rejects=rejects)
        self._compact_if_due()

    def load(self, rows: DataFrame) -> None:
        """Upsert rows that come without an order, such as a dump; they count as applied right after the current ones.

        Of rows with the same key the one with the greatest values is taken.  Rows that the table already holds write nothing.
        """
        self.create()
        commits = self._commits()
        if not any(c.rows for c in commits):
            self._fill(commits[-1].number + 1, rows, deliveries=self._read("deliveries", commits), rejects=self._read("rejects", commits))
            return
        tasks = ceil(sum(c.rows for c in commits) / PART_ROWS)
        new = latest_rows(as_stored(rows, self.columns).repartition(tasks, self.key), self.key, self.columns)
        values = F.struct(*self.columns[1:])
        current = self._current(commits).select(F.col(self.key).alias("_key"), values.alias("_old"),
                                                *[F.col(c).alias(f"_old{c}") for c in ORDER_COLUMNS])
        joined = new.join(current, F.col(self.key) == F.col("_key"), "left")
        changed = joined.where(F.col("_key").isNull() | ~values.eqNullSafe(F.col("_old")))
        arrived, batch, line = (F.col(f"_old{c}") for c in ORDER_COLUMNS)
        after = [arrived.alias(ORDER_COLUMNS[0]), batch.alias(ORDER_COLUMNS[1]),
                 F.when(F.col("_key").isNotNull(), F.coalesce(line, F.lit(0)) + 1).alias(ORDER_COLUMNS[2])]
        self._commit(False, commits[-1].number + 1, rows=changed.select(*self.columns, *after))
        self._compact_if_due()

    def _compact_if_due(self) -> None:
        base, *changes = self._commits()
        if len(changes) >= MOST_COMMITS or sum(c.rows for c in changes) > COMPACTED_SHARE * base.rows:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a new base.  Earlier folders stay for those who are still reading them."""
        commits = self._commits()
        self._commit(True, commits[-1].number + 1, rows=self._current(commits), deliveries=self._read("deliveries", commits),
                     rejects=self._read("rejects", commits))

    def erase(self, column: str, values: DataFrame) -> list[str]:
        """Remove the rows whose ``column`` is among ``values`` (a column of that name) from the table.

        NULL is among no values.  Applied deliveries stay recorded, so applying them again brings no row back.  Earlier files that
        this process wrote are emptied; whoever reads them meanwhile has to start again.  Returns the folders that other runs
        wrote: they may still hold erased rows until their owner deletes them.
        """
        commits = self._commits()
        earlier = [folder for folder in WRITTEN if folder.startswith(f"{self.store.path(self.name)}/")]
        kept = self._current(commits).join(values.select(column), column, "left_anti")
        self._commit(True, commits[-1].number + 1, rows=kept, deliveries=self._read("deliveries", commits),
                     rejects=self._read("rejects", commits))
        for folder in earlier:
            self._empty(folder)
        logged = self.store.read(f"{self.name}_log", LOG).select("folder").collect()
        return sorted({r.folder for r in logged} - WRITTEN)

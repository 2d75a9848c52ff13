"""Continuous ingestion of arriving export files with Structured Streaming.

Export lines are read as a file stream (new files in a folder, in arrival
order) and each micro-batch is handled in ``foreachBatch``.  Progress lives
in the query's checkpoint below the shared checkpoint root, so a stopped
query resumes where it left off.

Every write a micro-batch makes is idempotent, so a batch replayed after a
failure changes nothing:

* keyed upserts keep each row's application order, so re-merging the same
  lines is a no-op (:mod:`listlens.sources.keyed`);
* quarantined lines, header lines, counted-line keys and partial counts are
  written to a folder of their own per epoch, in overwrite mode;
* "seen before" checks look only at epochs strictly before the current one.

A delivery's header line (line 1) is kept in the store, so data lines bind
to their header even when a micro-batch boundary falls inside a delivery.
Data lines whose header has not arrived yet wait: each epoch stores what it
leaves waiting, and the next one starts from that, so a replayed epoch sees
the same waiting lines as the first time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators.dedup import first_row_by_key
from listlens.operators.upsert import with_line_order
from listlens.sources.exports import DELIVERY, ExportLayout, classify_lines, max_of_strictly_earlier, valid_rows
from listlens.sources.keyed import KeyedTable
from listlens.sources.schemas import EXPORT_LINES, REJECTS
from listlens.sources.tables import TableStore, staged

NO_HEADER = "no header line in this delivery"
LINE_COLUMNS = [f.name for f in EXPORT_LINES.fields]


def export_line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of export-line rows from the Parquet files, or folders of part files, that match in ``folder``."""
    reader = spark.readStream.schema(EXPORT_LINES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{folder}/{file_glob}")


class BatchBinder:
    """Header and pending-line state of one stream, kept in a store.

    Each epoch writes its header lines (one row per delivery) and all lines
    that still wait for their header after it, in folders of its own.
    """

    def __init__(self, store: TableStore, prefix: str, layout: ExportLayout):
        self.store = store
        self.prefix = prefix
        self.layout = layout

    def classify(self, batch: DataFrame, epoch: int) -> DataFrame:
        """Classify the batch's lines together with the headers of earlier
        epochs and the lines still waiting for theirs."""
        headers = read_epochs(self.store, f"{self.prefix}_headers", EXPORT_LINES, before=epoch).select(*LINE_COLUMNS)
        lines = batch.select(*LINE_COLUMNS).unionByName(headers)
        if epoch > 0:
            left = self.store.spark.read.format(self.store.fmt).schema(EXPORT_LINES)
            lines = lines.unionByName(left.load(epoch_path(self.store, f"{self.prefix}_pending", epoch - 1)))
        return classify_lines(lines, self.layout)

    def commit(self, batch: DataFrame, classified: DataFrame, epoch: int) -> None:
        """Remember this batch's headers and the lines still lacking one."""
        write_epoch(self.store, f"{self.prefix}_headers", epoch,
                    batch.where(F.col("line_no") == 1).select(*LINE_COLUMNS))
        waiting = classified.where(F.col("reason") == NO_HEADER).select(*LINE_COLUMNS)
        write_epoch(self.store, f"{self.prefix}_pending", epoch, waiting)


def epoch_path(store: TableStore, name: str, epoch: int) -> str:
    return f"{store.path(name)}/epoch={epoch}"


def write_epoch(store: TableStore, name: str, epoch: int, df: DataFrame) -> None:
    df.write.format(store.fmt).mode("overwrite").save(epoch_path(store, name, epoch))


def read_epochs(store: TableStore, name: str, schema, before: int | None = None) -> DataFrame:
    """All per-epoch parts of ``name`` (those before ``before`` if given)."""
    if not store.exists(name):
        return store.spark.createDataFrame([], schema).withColumn("epoch", F.lit(0).cast("long"))
    df = store.read(name)
    return df.where(F.col("epoch") < before) if before is not None else df


def quarantine(store: TableStore, name: str, epoch: int, classified: DataFrame) -> None:
    bad = classified.where((F.col("kind") == "data") & F.col("reason").isNotNull() & (F.col("reason") != NO_HEADER))
    write_epoch(store, name, epoch, bad.select(*DELIVERY, "line_no", "file_name", "line", "reason"))


def quarantined(store: TableStore, name: str) -> DataFrame:
    """The stream's quarantine: each rejected line once."""
    return read_epochs(store, name, REJECTS).drop("epoch").dropDuplicates(["batch_id", "arrived_at", "line_no"])


def run_stream(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               available_now: bool = True):
    """Run ``handler`` on every micro-batch; with ``available_now`` process
    what has arrived and stop, otherwise return the running query."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


def upsert_handler(table: KeyedTable, layout: ExportLayout, seed: DataFrame, binder: BatchBinder,
                   rejects_name: str, after: Callable[[int], None] | None = None):
    """foreachBatch handler: parse, quarantine and upsert one micro-batch,
    then run ``after`` (for example, refresh a result table)."""
    store = table.store

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        classified = binder.classify(batch, epoch).persist()
        table.merge(with_line_order(valid_rows(classified, layout)), seed=seed)
        quarantine(store, rejects_name, epoch, classified)
        binder.commit(batch, classified, epoch)
        if after is not None:
            after(epoch)
        classified.unpersist()
        batch.unpersist()

    return handle


def counted_upsert_handler(table: KeyedTable, layout: ExportLayout, seed: DataFrame, binder: BatchBinder,
                           rejects_name: str, count_by: str, prefix: str,
                           after: Callable[[int], None] | None = None):
    """Like :func:`upsert_handler`, and also keeps the table's row count per
    ``count_by`` value current without rescanning the table.

    The first batch stores the counts of the starting table.  Each batch
    then records the before-image of the rows whose keys it touches (read
    from their buckets only, and reused if the batch is replayed), merges,
    and writes the count changes between before- and after-image to its
    epoch folder.  Current counts are the starting counts plus all changes.
    """
    store = table.store
    key = table.key

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        classified = binder.classify(batch, epoch).persist()
        incoming = with_line_order(valid_rows(classified, layout)).persist()
        existed = table.exists()
        if not store.exists(f"{prefix}_base"):
            start = table.rows() if existed else seed
            store.replace(f"{prefix}_base", start.groupBy(count_by).agg(F.count(F.lit(1)).alias("rows")))
        keys = incoming.select(key).distinct()
        if not store.exists_path(epoch_path(store, f"{prefix}_before", epoch)):
            before = table.rows_for(keys) if existed else seed.join(keys, key, "left_semi")
            write_epoch(store, f"{prefix}_before", epoch, before.select(key, count_by))
        before = store.spark.read.format(store.fmt).load(epoch_path(store, f"{prefix}_before", epoch))
        table.merge(incoming, seed=seed)
        now = table.rows_for(keys)
        change = (now.groupBy(count_by).agg(F.count(F.lit(1)).alias("rows"))
                  .unionByName(before.groupBy(count_by).agg((-F.count(F.lit(1))).alias("rows")))
                  .groupBy(count_by).agg(F.sum("rows").alias("rows")))
        write_epoch(store, f"{prefix}_changes", epoch, change)
        quarantine(store, rejects_name, epoch, classified)
        binder.commit(batch, classified, epoch)
        if after is not None:
            after(epoch)
        incoming.unpersist()
        classified.unpersist()
        batch.unpersist()

    return handle


def user_count_handler(table: KeyedTable, layout: ExportLayout, seed: DataFrame, binder: BatchBinder,
                       rejects_name: str, attribute: str, prefix: str,
                       after: Callable[[int], None] | None = None):
    """Upsert handler that keeps the number of users per value of a user
    attribute current (the attribute of each user's lowest-id row).

    Only users touched by the batch can change: those of the rows being
    replaced and those named by the incoming lines.  Their attribute counts
    are taken from the table restricted to them before the merge (stored
    per epoch and reused if the batch is replayed) and again after it; the
    difference is the batch's change.  The first batch counts all users once
    and takes its own from them.  Only the columns that tell users'
    attributes are read.
    """
    store = table.store
    key = table.key
    columns = [key, "user_id", attribute]

    def touched(rows: DataFrame, affected: DataFrame) -> DataFrame:
        return rows.join(affected, rows["user_id"].eqNullSafe(affected["_uid"]), "left_semi")

    def people_of(rows: DataFrame) -> DataFrame:
        return first_row_by_key(rows, "user_id", key, [attribute])

    def counted(people: DataFrame) -> DataFrame:
        return people.groupBy(attribute).agg(F.count(F.lit(1)).alias("rows"))

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        classified = binder.classify(batch, epoch).persist()
        incoming = with_line_order(valid_rows(classified, layout)).persist()
        table.create(seed)
        people = None
        if not store.exists(f"{prefix}_base"):
            people = staged(people_of(table.rows(*columns)), "users")
            store.replace(f"{prefix}_base", counted(people))
        before_path = epoch_path(store, f"{prefix}_before", epoch)
        load = lambda path: store.spark.read.format(store.fmt).load(path)
        affected = lambda: load(epoch_path(store, f"{prefix}_users", epoch)).withColumnRenamed("user_id", "_uid")
        if not store.exists_path(before_path):
            replaced = table.rows_for(incoming.select(key).distinct(), key, "user_id")
            write_epoch(store, f"{prefix}_users", epoch, replaced.select("user_id").unionByName(incoming.select("user_id")).distinct())
            mine = touched(people, affected()) if people is not None else people_of(touched(table.rows(*columns), affected()))
            write_epoch(store, f"{prefix}_before", epoch, counted(mine))
        before = load(before_path)
        table.merge(incoming)
        now = counted(people_of(touched(table.rows(*columns), affected())))
        change = (now.unionByName(before.select(attribute, (-F.col("rows")).alias("rows")))
                  .groupBy(attribute).agg(F.sum("rows").alias("rows")))
        write_epoch(store, f"{prefix}_changes", epoch, change)
        quarantine(store, rejects_name, epoch, classified)
        binder.commit(batch, classified, epoch)
        if after is not None:
            after(epoch)
        incoming.unpersist()
        classified.unpersist()
        batch.unpersist()

    return handle


def current_counts(store: TableStore, prefix: str, count_by: str, count_type: str = "long") -> DataFrame:
    """Starting counts plus every recorded change, values with no rows dropped."""
    base = store.read(f"{prefix}_base").select(count_by, "rows")
    changes = read_epochs(store, f"{prefix}_changes", f"{count_by} {count_type}, rows long").select(count_by, "rows")
    total = base.unionByName(changes).groupBy(count_by).agg(F.sum("rows").alias("rows"))
    return total.where(F.col("rows") > 0)


# ------------------------------------------------------- counted file lines

COUNTED_KEYS = "batch_id long, line_no long"


def newly_counted(store: TableStore, name: str, epoch: int, lines: DataFrame) -> DataFrame:
    """Lines whose (batch_id, line_no) no earlier epoch counted, once each."""
    seen = read_epochs(store, name, COUNTED_KEYS, before=epoch).select("batch_id", "line_no")
    return lines.dropDuplicates(["batch_id", "line_no"]).join(seen, ["batch_id", "line_no"], "left_anti")


def title_line_count_handler(store: TableStore, layout: ExportLayout, binder: BatchBinder, prefix: str):
    """Per epoch: valid entry lines per anime_id among lines never counted before."""

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        classified = binder.classify(batch, epoch).where(F.col("kind") == "data").persist()
        decided = classified.where(F.col("reason").isNull() | (F.col("reason") != NO_HEADER))
        fresh = newly_counted(store, f"{prefix}_counted", epoch, decided).persist()
        write_epoch(store, f"{prefix}_counted", epoch, fresh.select("batch_id", "line_no"))
        per_title = fresh.where(F.col("reason").isNull()).groupBy("anime_id").agg(F.count(F.lit(1)).alias("lines"))
        write_epoch(store, f"{prefix}_counts", epoch, per_title)
        binder.commit(batch, classified, epoch)
        fresh.unpersist()
        classified.unpersist()
        batch.unpersist()

    return handle


def title_line_totals(store: TableStore, prefix: str) -> DataFrame:
    parts = read_epochs(store, f"{prefix}_counts", "anime_id long, lines long")
    return parts.groupBy("anime_id").agg(F.sum("lines").cast("long").alias("lines"))


LATE_AFTER = "24 hours"


def hourly_count_handler(store: TableStore, layout: ExportLayout, binder: BatchBinder, prefix: str):
    """Per epoch: lines of on-time deliveries never counted before, per export hour.

    A delivery is late when its export time is more than a day before the
    latest export time among deliveries that arrived strictly earlier --
    including those of earlier epochs, kept in a per-epoch delivery table.
    """

    def handle(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        deliveries = batch.groupBy(*DELIVERY).agg(F.min("exported_at").alias("exported_at"))
        earlier = read_epochs(store, f"{prefix}_deliveries", "batch_id long, arrived_at timestamp, exported_at timestamp",
                              before=epoch).drop("epoch")
        everything = earlier.withColumn("_now", F.lit(False)).unionByName(deliveries.withColumn("_now", F.lit(True)))
        judged = max_of_strictly_earlier(everything, "arrived_at", "exported_at", "_prior").where("_now")
        late = F.coalesce(F.col("exported_at") < F.col("_prior") - F.expr(f"INTERVAL {LATE_AFTER}"), F.lit(False))
        on_time = judged.where(~late).select(*DELIVERY, "exported_at")
        write_epoch(store, f"{prefix}_deliveries", epoch, deliveries)

        classified = binder.classify(batch, epoch).persist()
        lines = classified.where(F.col("reason").isNull() | (F.col("reason") != NO_HEADER))
        lines = lines.where(F.col("kind") != "empty").join(on_time.select(*DELIVERY), DELIVERY, "left_semi")
        fresh = newly_counted(store, f"{prefix}_counted", epoch, lines).persist()
        write_epoch(store, f"{prefix}_counted", epoch, fresh.select("batch_id", "line_no"))
        valid = (F.col("kind") == "data") & F.col("reason").isNull()
        per_file = fresh.groupBy("batch_id").agg(
            F.date_trunc("hour", F.min("exported_at")).alias("hour"), F.count_if(valid).alias("valid_lines"))
        write_epoch(store, f"{prefix}_hours", epoch, per_file)
        binder.commit(batch, classified, epoch)
        fresh.unpersist()
        classified.unpersist()
        batch.unpersist()

    return handle


def hourly_totals(store: TableStore, prefix: str) -> DataFrame:
    parts = read_epochs(store, f"{prefix}_hours", "batch_id long, hour timestamp, valid_lines long")
    return parts.groupBy("hour").agg(F.count_distinct("batch_id").alias("files"),
                                     F.sum("valid_lines").cast("long").alias("valid_lines"))

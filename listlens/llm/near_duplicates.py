"""Groups of near-duplicate documents: an exact Jaccard join on word-shingle sets, closed over chains of links.

1. Documents with equal sets form classes; one document stands for each class.
2. Two sets that are similar enough share an element among the first fifth of each in any common order.  Elements that
   few documents hold come first in that order, so common passages rarely bring documents together.
3. Of the documents that share an element, each is compared with a leader, the one with the most shared elements.  This joins most of every
   large group of copies with a number of comparisons that grows with the group, not with its square.
4. Signature trees then compare, for each shared element, the documents that are still in different groups.

Candidates of both steps are checked on the whole sets, so the result is exact up to collisions of 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.shared import stored, table
from listlens.llm.shingles import WordHashes, shingle_set
from listlens.llm.signature_tree import folded, signature, similar_pairs, tree
from listlens.operators.components import components

COMMON = 1_000_000  # a shingle is common from this share of all occurrences: at most so many are common
CHUNK = 4_000_000  # shingles that a task counts at a time
BLOCK = 4_096  # members of a tree; a larger group is compared in blocks
BROADCAST_IDS = 2_000_000  # up to so many ids are sent to every task, else the join shuffles


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, bytes | None]]:
    for batch in batches:
        text = batch.column(1).cast(pa.large_binary())
        for begin in range(0, batch.num_rows, 500):
            yield from zip(batch.column(0).slice(begin, 500).to_pylist(), text.slice(begin, 500).to_pylist())


def _profiler(width: int):
    """doc_id, set size and digest; the last row of each chunk also has the shingles that were common in it."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, ids, sets, held = WordHashes(), [], [], 0

        def rows() -> pa.RecordBatch:
            shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
            often = counts >= max(2, held // COMMON)
            blank = [[] for _ in ids[1:]]
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n": pa.array(map(len, sets), pa.int64()),
                "digest": pa.array([_digest(s) for s in sets], pa.int64()),
                "shingles": pa.array([*blank, shingles[often].view(np.int64)], pa.list_(pa.int64())),
                "counts": pa.array([*blank, counts[often]], pa.list_(pa.int64()))})

        for doc_id, text in _texts(batches):
            ids.append(doc_id)
            sets.append(shingle_set(text, hashes, width))
            held += len(sets[-1])
            if held >= CHUNK:
                yield rows()
                ids, sets, held = [], [], 0
        if ids:
            yield rows()

    return profile


def _digest(values: np.ndarray) -> int:
    return int(np.uint64(xxhash.xxh3_64_intdigest(values.tobytes())).astype(np.int64))


def _prefixer(width: int, percent: int, common):
    """doc_id, set size, the elements of which a similar set must share one, and the signature."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, (shingles, ranks) = WordHashes(), common.value
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            ids, sizes, first, signatures = zip(*rows)
            return pa.RecordBatch.from_pydict({
                "doc_id": pa.array(ids, pa.int64()), "n": pa.array(sizes, pa.int64()),
                "prefix": pa.array(first, pa.list_(pa.int64())), "signature": pa.array(signatures, pa.binary())})

        for doc_id, text in _texts(batches):
            own = shingle_set(text, hashes, width)
            if not len(own) or doc_id is None:
                continue
            length = len(own) - -(-len(own) * percent // 100) + 1
            at = np.minimum(np.searchsorted(shingles, own), len(shingles) - 1)
            is_common = shingles[at] == own
            first = own[~is_common][:length]
            if len(first) < length:
                often = own[is_common][np.argsort(ranks[at[is_common]], kind="stable")]
                first = np.concatenate([first, often[: length - len(first)]])
            rows.append((doc_id, len(own), first.view(np.int64), signature(own)))
            if len(rows) == 2_000:
                yield batch()
                rows = []
        if rows:
            yield batch()

    return prefixes


def _setter(width: int):
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for doc_id, text in _texts(batches):
            yield pa.RecordBatch.from_pydict({
                "doc_id": pa.array([doc_id], pa.int64()),
                "shingles": pa.array([shingle_set(text, hashes, width).tobytes()], pa.binary())})

    return sets


def _may_be_similar(percent: int):
    """Keeps pairs whose signatures leave room for enough overlap."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for n, m, *both in zip(*(batch.column(c).to_pylist() for c in ("a_n", "b_n", "a_signature", "b_signature"))):
                fits = 100 * min(n, m) >= percent * max(n, m)
                if fits:
                    x, y = folded(both)
                    hidden = min(n - int(np.bitwise_count(x).sum()), m - int(np.bitwise_count(y).sum()))
                    fits = (100 + percent) * (int(np.bitwise_count(x & y).sum()) + hidden) >= percent * (n + m)
                kept.append(fits)
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return keep


def _is_similar(percent: int):
    """Keeps pairs whose sets are similar."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch.column("a_shingles"), batch.column("b_shingles")):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (x, y))
                common = len(x) + len(y) - len(np.unique(np.concatenate([x, y])))
                kept.append(100 * common >= percent * (len(x) + len(y) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return keep


def _tree_pairs(percent: int):
    """Candidate pairs of one group of documents that share a shingle.

    A similar pair is found at its first common shingle at the latest, where the elements ``after`` it must suffice.
    """

    def pairs(group: pa.Table) -> pa.Table:
        group = group.sort_by([("n", "ascending"), ("lead", "ascending")])
        _, groups = np.unique(group.column("component").to_numpy(), return_inverse=True)
        levels = tree(folded(group.column("signature").to_pylist()), *(group.column(c).to_numpy() for c in ("n", "after")), groups)
        a, b = similar_pairs(levels, percent)
        ids = group.column("doc_id").to_numpy()
        return pa.table({"a": ids[a], "b": ids[b]})

    return pairs


def _verified(pairs: DataFrame, documents: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole shingle sets are similar."""
    pairs = stored(pairs.distinct(), "candidates")
    ids = pairs.select(F.col("a").alias("doc_id")).union(pairs.select("b")).distinct()
    if ids.count() <= BROADCAST_IDS:
        ids = F.broadcast(ids)
    sets = stored(documents.join(ids, "doc_id", "left_semi").mapInArrow(_setter(width), "doc_id long, shingles binary"), "sets")
    side = lambda x: sets.select(F.col("doc_id").alias(x), F.col("shingles").alias(f"{x}_shingles"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select("a", "b", "a_shingles", "b_shingles").mapInArrow(
        _is_similar(percent), "a long, b long")


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id of every row of ``documents``.

    A document's set holds its distinct runs of ``width`` words (A-Z in lower case, split at ASCII white space); a
    shorter text is a single run.  Documents link when their sets' Jaccard similarity is ``percent`` or more; a component
    is named by its smallest doc_id.  NULL, empty and blank texts have no shingles and link with nothing.  Rows that repeat a
    doc_id count as one document whose links are those of all its texts.  A row without a doc_id belongs to the
    component of its equals, and has none if there are none.  Other columns are ignored.
    """
    spark = documents.sparkSession
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    profile = stored(documents.mapInArrow(
        _profiler(width), "doc_id long, n long, digest long, shingles array<long>, counts array<long>"), "profile")
    total = profile.agg(F.sum("n")).first()[0] or 0
    common = (profile.where(F.size("shingles") > 0).select(F.explode(F.arrays_zip("shingles", "counts")).alias("x"))
              .groupBy("x.shingles").agg(F.sum("x.counts").alias("n")).where(F.col("n") >= max(2, total // COMMON))).toArrow()
    shingles, counts = common.column(0).to_numpy().view(np.uint64), common.column(1).to_numpy()
    if not len(shingles):
        shingles, counts = np.zeros(1, dtype=np.uint64), np.zeros(1, dtype=np.int64)
    order = np.argsort(shingles)
    shared = spark.sparkContext.broadcast((shingles[order], counts[order]))
    classes = profile.where("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("first"))
    firsts = classes.select(F.col("first").alias("doc_id"))
    sets = stored(documents.mapInArrow(
        _prefixer(width, percent, shared), "doc_id long, n long, prefix array<long>, signature binary")
        .join(firsts, "doc_id", "left_semi"), "prefixes")

    same = Window.partitionBy("shingle")
    meeting = sets.select("doc_id", "n", F.posexplode("prefix").alias("place", "shingle")).select(
        "*", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most")).where("least < most")
    meeting = stored(meeting.select("shingle", "doc_id", "n", (F.col("n") - F.col("place")).alias("after")), "meeting")
    # What copies were made from shares more of its shingles than any of them, as each copy has changes of its own.
    shares = meeting.groupBy("doc_id").agg((F.count("*") / F.first("n")).alias("share"))
    meeting = meeting.join(shares, "doc_id").withColumn("leader", F.max(F.struct("share", "doc_id", "n", "after")).over(same))
    # A similar pair has room for enough shared elements after the first that it shares.
    fits = (100 + percent) * F.least("after", "leader.after") >= percent * (F.col("n") + F.col("leader.n"))
    leads = (F.col("doc_id") == F.col("leader.doc_id")) & (F.col("n") == F.col("leader.n")) & (F.col("after") == F.col("leader.after"))
    meeting = stored(meeting.select(
        "shingle", "doc_id", "n", "after", F.col("leader.doc_id").alias("leader"), fits.alias("fits"), leads.alias("leads")), "led")
    signed = lambda x: sets.select(F.col("doc_id").alias(x), F.col("n").alias(f"{x}_n"), F.col("signature").alias(f"{x}_signature"))
    stars = (meeting.where("fits and doc_id != leader").select(F.greatest("doc_id", "leader").alias("a"), F.least("doc_id", "leader").alias("b"))
             .distinct().join(signed("a"), "a").join(signed("b"), "b").mapInArrow(_may_be_similar(percent), "a long, b long"))
    links = stored(_verified(stars, documents, width, percent), "links")
    joined = stored(components(links).withColumnsRenamed({"node": "doc_id"}), "joined")

    placed = meeting.where("not leads").join(joined, "doc_id", "left")
    placed = stored(placed.select("shingle", "doc_id", "n", "after", F.coalesce("component", "doc_id").alias("component")), "placed")
    open_ = placed.groupBy("shingle").agg(
        F.count("*").alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.sum("after").alias("after"),
        F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    # The same documents meet but once, at the first of the shingles that they share.
    open_ = open_.groupBy("members", "mark").agg(F.max_by("shingle", "after").alias("shingle"))
    blocks = F.ceil(F.col("members") / BLOCK).cast("int")
    own = F.pmod(F.hash("doc_id"), blocks)
    size_class = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / percent + 0.01)))  # similar sets are one class apart at most
    # Equal classes meet in their own, so that in the next one a document needs room to match a larger one.
    larger = (100 + percent) * F.col("after") >= 2 * percent * F.col("n")
    classes_met = F.when(larger, F.array(size_class, size_class + 1)).otherwise(F.array(size_class))
    least_partner = F.greatest(100 * F.col("least"), percent * F.col("n"))
    group = ["shingle", "size_class", "block"]
    together = Window.partitionBy(*group)
    groups = (placed.join(open_, "shingle").select(
        "shingle", "doc_id", "n", "component", "after", F.explode(classes_met).alias("size_class"),
        F.transform(F.sequence(F.lit(0), blocks - 1), lambda x: F.struct(F.least(x, own), F.greatest(x, own))).alias("blocks"))
        .withColumn("block", F.explode("blocks")).drop("blocks")
        .withColumns({"low": F.min("component").over(together), "high": F.max("component").over(together), "least": F.min("n").over(together)})
        .where((F.col("low") < F.col("high")) & (100 * (100 + percent) * F.col("after") >= percent * (100 * F.col("n") + least_partner)))
        .drop("low", "high", "least", "n")
        .join(sets.select("doc_id", "n", "signature", F.element_at("prefix", 1).alias("lead")), "doc_id"))
    rest = groups.groupBy(*group).applyInArrow(_tree_pairs(percent), "a long, b long")
    links = links.union(_verified(rest, documents, width, percent))
    joined = components(links).withColumnsRenamed({"node": "first"})
    named = classes.join(joined, "first", "left").select(
        F.col("n"), F.col("digest"), F.coalesce("component", "first").alias("component"))
    return profile.select("doc_id", "n", "digest").join(named, ["n", "digest"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: five-word shingles, similarity 0.8."""
    return near_duplicate_groups(table(spark, data_dir, "documents"))

"""Substring dedup: remove passages that an earlier document has already said.

Candidates are found level by level.  Each ``width``-word window is represented by one of its shorter windows (the one
with the smallest hash, so equal windows choose alike).  Only windows whose short one repeats across documents are looked
at again with twice the length, until the full width is reached or nothing is left.  A level moves one small row for each
chosen short window, about a fifth of all words at the first level, and the text itself is shuffled once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listlens.llm.shared import set_aside, table
from listlens.llm.shingles import WordHashes, window_hashes

FIRST_LENGTH = 4  # words; doubled at each level


def _chosen(hashes: np.ndarray, width: int, length: int) -> np.ndarray:
    """For each window of ``width`` words, the start of the window of ``length`` words that stands for it."""
    per_window = width - length + 1
    choices = np.lib.stride_tricks.sliding_window_view(hashes, per_window)
    return choices.argmin(axis=1) + np.arange(len(choices))


def _level(width: int, length: int, before: int | None):
    """doc_id and the distinct hashes of the windows of ``length`` that stand for a window not yet ruled out."""

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, found = [], []
            texts = batch.column("text").cast(pa.large_binary())
            repeated = batch.column("repeated") if before is not None else None
            for i, doc_id in enumerate(batch.column("doc_id").to_pylist()):
                if doc_id is None or (repeated is not None and not repeated[i].is_valid):
                    continue
                words = hashes.of((texts[i].as_py() or b"").split())
                if len(words) < width:
                    continue
                grams = window_hashes(words, length)
                chosen = _chosen(grams, width, length)
                if repeated is not None:
                    shorter = window_hashes(words, before)
                    chosen = chosen[_is_among(shorter, repeated[i])[_chosen(shorter, width, before)]]
                ids.append(doc_id)
                found.append(np.unique(grams[chosen]).view(np.int64))
            yield pa.RecordBatch.from_pydict({"doc_id": pa.array(ids, pa.int64()), "hashes": pa.array(found, pa.list_(pa.int64()))})

    return windows


def _is_among(hashes: np.ndarray, repeated: pa.Scalar) -> np.ndarray:
    return np.isin(hashes.view(np.int64), repeated.values.to_numpy(zero_copy_only=False))


def _remover(width: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for raw, repeated in zip(batch.column("text").cast(pa.large_binary()), batch.column("repeated")):
                raw = raw.as_py()
                words = (raw or b"").split()
                n_words.append(len(words))
                if repeated.is_valid and len(words) >= width:
                    at = np.flatnonzero(_is_among(window_hashes(hashes.of(words), width), repeated))
                    depth = np.zeros(len(words) + 1, dtype=np.int64)
                    depth[at] += 1
                    depth[at + width] -= 1
                    words = [w for w, n in zip(words, np.cumsum(depth).tolist()) if not n]
                n_removed.append(n_words[-1] - len(words))
                kept.append(None if raw is None else b" ".join(words).decode())
            columns = {name: batch.column(name) for name in batch.schema.names if name != "repeated"}
            columns |= {"text": pa.array(kept, pa.string()), "n_words": pa.array(n_words, pa.int64()),
                        "n_removed": pa.array(n_removed, pa.int64())}
            yield pa.RecordBatch.from_pydict(columns)

    return remove


def _per_document(windows: DataFrame, condition) -> DataFrame:
    """The hashes for which ``condition`` holds, given the smallest and largest id of the documents that have them."""
    same = Window.partitionBy("hash")
    rows = windows.select("doc_id", F.explode("hashes").alias("hash")).select(
        "doc_id", "hash", F.min("doc_id").over(same).alias("least"), F.max("doc_id").over(same).alias("most"))
    return rows.where(condition).groupBy("doc_id").agg(F.collect_list("hash").alias("repeated"))


def remove_repeated_passages(documents: DataFrame, width: int = 13) -> DataFrame:
    """``documents`` without the words of every ``width``-word window that also starts in a document with a smaller id.

    Words are split at ASCII white space and compared as they are; the words that stay are joined by single blanks.
    Windows are judged on the input texts.  Adds ``n_words`` (before) and ``n_removed``; columns of these names are
    replaced.  All rows stay.  NULL texts stay NULL and have no words.  Rows without an id keep all their words and
    take none from others.  Repeated rows with the same id do not remove each other's words.
    """
    documents, restore = set_aside(documents.drop("n_words", "n_removed"), "repeated")
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    # Every level joins the texts dealt out in this same way, so that Spark shuffles them once.
    documents = documents.repartition("doc_id")
    texts = documents.select("doc_id", "text")
    fields = "doc_id long, hashes array<long>"
    length, before, repeated = min(FIRST_LENGTH, width), None, None
    while True:
        source = texts if repeated is None else texts.join(repeated, "doc_id", "left")
        windows = source.mapInArrow(_level(width, length, before), fields)
        if length == width:
            break
        repeated = _per_document(windows, F.expr("least < most"))
        length, before = min(2 * length, width), length
    repeated = _per_document(windows, F.expr("least < doc_id"))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_words", T.LongType()), T.StructField("n_removed", T.LongType())])
    return restore(documents.join(repeated, "doc_id", "left").mapInArrow(_remover(width), schema))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of what is kept."""
    cleaned = remove_repeated_passages(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

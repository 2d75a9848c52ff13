"""Tokenized corpora as files of grammar-compressed id shards.

Documents are encoded in ascending order of their ids.  Each row of the written Parquet table is one shard: its ids as a
grammar, and for each document in it the id and the number of tokens.  ``read_tokens`` gives the documents back.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.encoding import TextEncoder
from listlens.llm.grammar import Grammar, compress
from listlens.llm.shared import stored, table

SHARD_IDS = 1_000_000  # ids of a shard, unless a single document has more
SHARD = ("part int, number int, n_ids long, base int, doc_ids array<long>, counts array<long>, rules binary, "
         "lengths binary, sequence binary")
ARROW_SHARD = pa.schema([
    ("part", pa.int32()), ("number", pa.int32()), ("n_ids", pa.int64()), ("base", pa.int32()),
    ("doc_ids", pa.list_(pa.int64())), ("counts", pa.list_(pa.int64())),
    ("rules", pa.binary()), ("lengths", pa.binary()), ("sequence", pa.binary())])


def _writer(tokenizer, end_id: int):
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = TextEncoder(tokenizer.value, parse_special=True), TaskContext.get().partitionId(), 0
        doc_ids, ids, held = [], [], 0

        def shard() -> pa.RecordBatch:
            packed = compress(np.concatenate(ids), encoder.size)
            row = (part, number, held, packed.base, doc_ids, list(map(len, ids)), packed.rules.astype("<i4").tobytes(),
                   packed.lengths.astype("<i8").tobytes(), packed.sequence.astype("<i4").tobytes())
            return pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip(row, ARROW_SHARD)], schema=ARROW_SHARD)

        for batch in batches:
            for begin in range(0, batch.num_rows, 200):
                some = batch.slice(begin, 200)
                doc_ids += some.column(0).to_pylist()
                new = [np.append(encoder.encode(t or ""), np.uint32(end_id)) for t in some.column(1).to_pylist()]
                ids += new
                held += sum(map(len, new))
                if held >= SHARD_IDS:
                    yield shard()
                    doc_ids, ids, held, number = [], [], 0, number + 1
        if ids:
            yield shard()

    return shards


def write_tokens(documents: DataFrame, tokenizer_file: str, end_id: int, path: str | None = None) -> DataFrame:
    """Encode ``documents`` (doc_id, text) and write them as id shards; returns the written table.

    Every document ends with ``end_id``; NULL and empty texts have only that id.  Rows with the same id follow each other
    in the order of their texts, rows without an id come first.  Other columns are ignored.  Without a ``path`` the table
    goes to the session's shared folder.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").mapInArrow(_writer(tokenizer, end_id), SHARD)
    if path is None:
        return stored(shards, "tokens")
    shards.write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            ids = Grammar(row["base"], np.frombuffer(row["rules"], "<i4").reshape(-1, 2),
                          np.frombuffer(row["lengths"], "<i8"), np.frombuffer(row["sequence"], "<i4")).expand()
            ends = np.cumsum(row["counts"])
            starts = ends - row["counts"]
            for begin in range(0, len(ends), 500):
                part = slice(begin, begin + 500)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(row["doc_ids"][part], pa.int64()), "start": pa.array(row["start"] + starts[part], pa.int64()),
                    "ids": pa.array([ids[a:b].astype("<u4").tobytes() for a, b in zip(starts[part], ends[part])], pa.binary())})


def read_tokens(shards: DataFrame) -> DataFrame:
    """doc_id, start (the number of ids before the document) and ids (little-endian, 32 bits each) of every document."""
    sizes = shards.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    parts = sizes.select("part", (F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")).alias("before"))
    inside = F.sum("n_ids").over(Window.partitionBy("part").orderBy("number")) - F.col("n_ids")
    starts = shards.select("part", "number", "n_ids").select("part", "number", inside.alias("inside")).join(parts, "part")
    starts = starts.select("part", "number", (F.col("before") + F.col("inside")).alias("start"))
    return shards.join(F.broadcast(starts), ["part", "number"]).mapInArrow(_reader, "doc_id long, start long, ids binary")


def token_digests(documents: DataFrame, tokenizer_file: str, end_id: int = 1) -> DataFrame:
    """Write the documents' tokens and read them back: position, length and checksum of every document."""
    tokens = read_tokens(write_tokens(documents, tokenizer_file, end_id))
    return tokens.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def tokenized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids of the 49k word vocabulary in the folder that TOKENIZER_DIR names."""
    return token_digests(table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))

"""Packing documents into training sequences of one size.

Documents are encoded and cut into chunks of at most one sequence.  Only the histogram of chunk lengths comes to the
driver: lengths are placed longest first, each into the emptiest open sequences that have room (shortest pack first), and
sequences that are filled alike are counted together.  A chunk is cut further only where the sequences that are already
open have room for all that is left, so less than one sequence of padding remains in the whole corpus.  The chunks then
find their places by their rank among the chunks of the same length.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.encoding import TextEncoder
from listlens.llm.shared import stored, table

SIZE = 1024
CHUNK = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64()), ("length", pa.int32()),
                   ("part", pa.int32()), ("place", pa.int64()), ("ids", pa.binary())])
BATCH = 2_000  # chunks sent on together
PLACES = "length int, first long, n long, cut_at int, cut_length int, sequence long, at int"


def place_lengths(histogram: dict[int, int], size: int) -> list[tuple[int, int, int, int, int, int, int]]:
    """Places for ``histogram[length]`` chunks of each length in sequences of ``size`` tokens.

    Rows (length, first, n, cut_at, cut_length, sequence, at): of the ``n`` chunks of ``length`` from rank ``first`` on, the
    ``cut_length`` tokens from ``cut_at`` on go to position ``at`` of the sequences from number ``sequence`` on, one each.
    The number of rows depends on ``size`` alone, not on the number of chunks.
    """
    waiting = defaultdict(list, {length: [(length, 0, 0, n)] for length, n in histogram.items() if n})
    opened = defaultdict(list)  # by their room: (first sequence, how many)
    left, room, sequences, places = sum(length * n for length, n in histogram.items()), 0, 0, []
    for length in range(size, 0, -1):
        while waiting[length]:
            whole, first, cut_at, n = waiting[length].pop()
            widest = max((r for r, packs in opened.items() if packs), default=0)
            if widest < length and left > room:  # more sequences are needed in any case
                taken = min(n, -((room - left) // size))
                opened[size].append((sequences, taken))
                sequences, room, widest = sequences + taken, room + taken * size, size
            sequence, packs = opened[widest].pop()
            taken, placed = min(n, packs), min(length, widest)
            places.append((whole, first, taken, cut_at, placed, sequence, size - widest))
            left, room = left - taken * placed, room - taken * placed
            if packs > taken:
                opened[widest].append((sequence + taken, packs - taken))
            if widest > placed:
                opened[widest - placed].append((sequence, taken))
            if n > taken:
                waiting[length].append((whole, first + taken, cut_at, n - taken))
            if length > placed:
                waiting[length - placed].append((whole, first, cut_at + placed, taken))
    return places


def _chunks(vocabulary, end_id: int, size: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen, rows = TextEncoder(vocabulary.value), TaskContext.get().partitionId(), defaultdict(int), []

        def sent() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), CHUNK)], schema=CHUNK)

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.append(encoder.encode(text.as_py() or ""), np.uint32(end_id)).astype("<u4")
                for start in range(0, len(ids), size):
                    chunk = ids[start : start + size]
                    rows.append((doc_id.as_py(), start, len(ids), len(chunk), part, seen[len(chunk)], chunk.tobytes()))
                    seen[len(chunk)] += 1
                    if len(rows) == BATCH:
                        yield sent()
                        rows = []
        if rows:
            yield sent()

    return encode


def pack_documents(documents: DataFrame, vocabulary_file: str, end_id: int = 0, size: int = SIZE) -> DataFrame:
    """Pack the token ids of ``documents`` (doc_id, text) into sequences of at most ``size`` tokens.

    Every row is a document of its own, also with a repeated or missing doc_id; its ids end with ``end_id``, which is all
    there is for a NULL or empty text.  Returns one row per piece: doc_id, start (the document's ids before it), ids
    (little-endian, 32 bits each), doc_tokens (the document's length), sequence_id (from 0) and offset (the place in the
    sequence).  Other columns are ignored.
    """
    spark = documents.sparkSession
    with open(vocabulary_file, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    chunks = stored(texts.mapInArrow(_chunks(vocabulary, end_id, size), "doc_id long, start long, doc_tokens long, length int, "
                                     "part int, place long, ids binary"), "chunks")
    counts = chunks.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    counts = stored(counts.select("length", "part", "n", before.alias("before")), "lengths")
    histogram = {r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}  # ``size`` rows at most
    places = spark.createDataFrame(place_lengths(histogram, size), PLACES)
    ranked = chunks.join(counts.drop("n"), ["length", "part"]).withColumn("rank", F.col("before") + F.col("place"))
    placed = ranked.join(F.broadcast(places), "length").where("rank >= first AND rank < first + n")
    return placed.select("doc_id", (F.col("start") + F.col("cut_at")).alias("start"),
                         F.expr("substring(ids, 4 * cut_at + 1, 4 * cut_length)").alias("ids"), "doc_tokens",
                         (F.col("sequence") + F.col("rank") - F.col("first")).alias("sequence_id"), F.col("at").cast("long").alias("offset"))


def packed_sequences(pieces: DataFrame, size: int = SIZE, pad_id: int = 0) -> DataFrame:
    """The sequences that the pieces of ``pack_documents`` make up: sequence_id, ids, and ends (where each piece ends).

    A sequence is padded to ``size``, unless its length is a power of two.
    """
    inside = pieces.groupBy("sequence_id").agg(F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"))
    joined = F.aggregate("pieces", F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    ends = F.transform("pieces", lambda piece: (piece["offset"] + F.length(piece["ids"]) / 4).cast("long"))
    ids = inside.select("sequence_id", joined.alias("ids"), ends.alias("ends"))
    length = F.element_at("ends", -1)
    padded = F.rpad("ids", 4 * size, F.lit(pad_id.to_bytes(4, "little")))
    return ids.withColumn("ids", F.when(F.bit_count(length) == 1, F.col("ids")).otherwise(padded))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 1024 tokens, with its length and checksum."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_documents(table(spark, data_dir, "documents"), vocabulary)
    return pieces.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")

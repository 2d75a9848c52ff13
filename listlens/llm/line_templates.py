"""Line dedup: drop lines whose template an earlier document has already used.

A tree of fixed depth sorts lines by their number of tokens and their first tokens; tokens with digits count as variable
fields.  Under each leaf, lines that agree in most of their further tokens are generalised to one template.  A short line has
a leaf of its own, as one other word can change all it says.  Equal lines are merged before they are shuffled by leaf, so a
line that very many documents share is a single row there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import eq, itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listlens.llm.shared import set_aside, stored, table

LEADING = 3  # tokens that lead to a leaf
SHORT = 6  # tokens of a line that only matches lines with the same tokens, apart from those with digits
FIELD = "<*>"
HOLDS_DIGIT = re.compile("[0-9]").search
OUTPUT_ROWS = 10_000  # that a task gathers before it passes them on


def masked(line: str) -> list[str]:
    """The tokens of a line, with a placeholder for each that holds a digit."""
    tokens = line.split()
    return [FIELD if HOLDS_DIGIT(t) else t for t in tokens] if HOLDS_DIGIT(line) else tokens


def _number(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode()) - 2**63


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, list[str]]]:
    """Document, masked line and its tokens, once for each different line of a row."""
    for batch in batches:
        for doc_id, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text"))):
            for line, tokens in {" ".join(t): t for line in (text or "").split("\n") if (t := masked(line))}.items():
                yield doc_id, line, tokens


def _batches(rows: Iterator[tuple], **columns: pa.DataType) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, OUTPUT_ROWS)):
        yield pa.RecordBatch.from_pydict({n: pa.array(values, t) for (n, t), values in zip(columns.items(), zip(*part))})


def _split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = ((doc_id, _number(f"{len(t)} " + " ".join(t[:LEADING] if len(t) > SHORT else t)), line) for doc_id, line, t in _lines(batches))
    return _batches(rows, doc_id=pa.int64(), leaf=pa.int64(), line=pa.string())


def _numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return _batches(((doc_id, _number(line)) for doc_id, line, _ in _lines(batches)), doc_id=pa.int64(), line=pa.int64())


def _templates(similarity: float):
    """(line, first): the first document that uses the line's template; rows come sorted by leaf and line."""

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("leaf", "line", "first"))))
        for _, leaf in groupby(rows, itemgetter(0)):
            templates, members = [], []
            for _, line, first in leaf:
                tokens = line.split(" ")
                for number, (known, earliest) in enumerate(templates):
                    if sum(map(eq, known, tokens)) - LEADING >= similarity * (len(tokens) - LEADING):
                        templates[number] = [a if a == b else FIELD for a, b in zip(known, tokens)], min(earliest, first)
                        break
                else:
                    number = len(templates)
                    templates.append((tokens, first))
                members.append((_number(line), number))
            yield from ((line, templates[number][1]) for line, number in members)

    return lambda batches: _batches(merged(batches), line=pa.int64(), first=pa.int64())


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, n_lines, n_dropped = [], [], []
        for text, dropped in zip(*(batch.column(c).to_pylist() for c in ("text", "dropped"))):
            lines, gone = (text or "").split("\n"), set(dropped or ())
            kept = [x for x in lines if not (gone and (t := masked(x)) and _number(" ".join(t)) in gone)]
            n_lines.append(len(lines) if text else 0)
            n_dropped.append(len(lines) - len(kept))
            texts.append(None if text is None else "\n".join(kept))
        columns = {n: batch.column(n) for n in batch.schema.names if n != "dropped"}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string()), "n_lines": pa.array(n_lines, pa.int64()),
                                                    "n_dropped": pa.array(n_dropped, pa.int64())})


def drop_repeated_templates(documents: DataFrame, similarity: float = 0.7) -> DataFrame:
    """``documents`` without lines whose template also occurs in a document with a smaller id.

    similarity: the share of equal tokens, behind the leading ones, from which two lines have one template.
    Adds ``n_lines`` and ``n_dropped``; columns of these names are replaced.  All rows stay, and blank lines too.  NULL
    texts stay NULL.  Rows without an id keep all lines and take none from others; rows that repeat an id count as one document.
    """
    documents, restore = set_aside(documents.drop("n_lines", "n_dropped"), "dropped")
    documents = documents.withColumn("doc_id", F.col("doc_id").cast("long"))
    lines = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(_split, "doc_id long, leaf long, line string")
    merged = lines.groupBy("leaf", "line").agg(F.min("doc_id").alias("first")).repartition("leaf").sortWithinPartitions("leaf", "line")
    firsts = stored(merged.mapInArrow(_templates(similarity), "line long, first long"), "templates")
    own = documents.select("doc_id", "text").where("doc_id is not null").mapInArrow(_numbers, "doc_id long, line long")
    dropped = own.join(firsts, "line").where("first < doc_id").groupBy("doc_id").agg(F.collect_set("line").alias("dropped"))
    schema = T.StructType([*documents.schema.fields, T.StructField("n_lines", T.LongType()), T.StructField("n_dropped", T.LongType())])
    return restore(documents.join(dropped, "doc_id", "left").mapInArrow(_remove, schema))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of every document repeat templates of earlier ones, and a digest of the rest."""
    cleaned = drop_repeated_templates(table(spark, data_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))

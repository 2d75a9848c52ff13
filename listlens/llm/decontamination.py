"""Benchmark decontamination: find test-set passages in the training corpus and cut them out.

A window is ``width`` consecutive words of a benchmark item; an item with fewer words is one window.  Words are runs of
letters and digits (any non-ASCII character counts as one), compared with A-Z in lower case.

Every task builds full-text indexes over shards of its documents and searches all windows in them.  A window can only
occur inside a run of words that all appear in the benchmark, so each index holds those runs alone; nothing else is
skipped.  Benchmark windows reach the tasks in blocks of bounded size, one pass over the corpus for each block.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listlens.llm.phrase_index import PhraseIndex
from listlens.llm.shared import LOWER_ALNUM, set_aside, table

SHARD_WORDS = 4_000_000  # words of documents that one index covers, unless a single document has more
BLOCK_BYTES = 32_000_000  # benchmark text that is searched in one pass
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("items", T.ArrayType(T.LongType())),
    T.StructField("spans", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))),
])


class Windows:
    """The distinct windows of a block of benchmark items, as rows of word ids aligned to the right."""

    def __init__(self, items: list[tuple[int | None, str]], width: int):
        self.ids: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], set] = {}
        for item, text in items:
            words = [self.ids.setdefault(w, len(self.ids) + 1) for w in text.encode().translate(LOWER_ALNUM).split()]
            for i in range(max(1, len(words) - width + 1) if words else 0):
                owners.setdefault(tuple(words[i : i + width]), set()).add(item)
        self.owners = [sorted(x for x in s if x is not None) for s in owners.values()]
        self.lengths = np.array([len(w) for w in owners], dtype=np.int64)
        self.rows = np.zeros((len(owners), width), dtype=np.int64)
        for row, words in zip(self.rows, owners):
            row[width - len(words) :] = words
        self.shortest = int(self.lengths.min()) if owners else 0


def shard_hits(words: list[np.ndarray], windows: Windows) -> dict[int, tuple[set[int], np.ndarray]]:
    """For each document of a shard with an occurrence: its item ids, and which of its words are hit."""
    lengths = np.array([len(w) for w in words])
    starts = np.cumsum(lengths + 1) - lengths  # a separator stands before each document
    text = np.zeros(int(lengths.sum()) + len(words) + 1, dtype=np.int32)
    for at, w in zip(starts, words):
        text[at : at + len(w)] = w
    edges = np.flatnonzero(np.diff(text != 0)) + 1  # runs of known words begin and end here, in turn
    begins, ends = edges[::2], edges[1::2]
    long = ends - begins >= windows.shortest
    begins, ends = begins[long], ends[long]
    if not len(begins):
        return {}
    sizes = ends - begins + 1  # each run with its closing separator
    places = np.concatenate([[0], np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)])
    index = PhraseIndex(text[places], len(windows.ids) + 1)
    which, at = index.occurrences(windows.rows, windows.lengths)
    first = places[at]
    depth = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(depth, first, 1)
    np.add.at(depth, first + windows.lengths[which], -1)
    hit = np.cumsum(depth) > 0
    document = np.searchsorted(starts, first, side="right") - 1
    found: dict[int, tuple[set[int], np.ndarray]] = {}
    for d, w in np.unique(np.stack([document, which], axis=1), axis=0).tolist():
        if d not in found:
            found[d] = set(), hit[starts[d] : starts[d] + lengths[d]]
        found[d][0].update(windows.owners[w])
    return found


def character_spans(text: str, hit: np.ndarray) -> list[dict[str, int]]:
    """Merged spans of neighbouring hit words, as character offsets with an exclusive end."""
    spans: list[dict[str, int]] = []
    joined = False
    for is_hit, word in zip(hit.tolist(), WORD.finditer(text)):
        if is_hit and joined:
            spans[-1]["end"] = word.end()
        elif is_hit:
            spans.append({"start": word.start(), "end": word.end()})
        joined = is_hit
    return spans


def _searcher(shared):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows: Windows = shared.value
        kept: list[tuple[pa.RecordBatch, list[np.ndarray]]] = []
        held = 0

        def results() -> Iterator[pa.RecordBatch]:
            found = shard_hits([w for _, words in kept for w in words], windows)
            number = 0
            for batch, words in kept:
                text = batch.column(batch.schema.get_field_index("text"))
                rows = []
                for i, w in enumerate(words):
                    items, hit = found.get(number, (set(), None))
                    spans = [] if hit is None else character_spans(text[i].as_py(), hit)
                    n_hit = 0 if hit is None else int(hit.sum())
                    rows.append({"n_words": len(w), "n_hit": n_hit, "items": sorted(items), "spans": spans})
                    number += 1
                column = pa.array(rows, type=ARROW_FOUND)
                yield pa.RecordBatch.from_arrays([*batch.columns, column], [*batch.schema.names, "found"])

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                part = batch.slice(begin, 500)
                text = part.column(part.schema.get_field_index("text"))
                words = []
                for raw in text.cast(pa.large_binary()):
                    known = map(windows.ids.get, (raw.as_py() or b"").translate(LOWER_ALNUM).split())
                    words.append(np.array([x or 0 for x in known], dtype=np.int32))
                kept.append((part, words))
                held += sum(map(len, words))
                if held >= SHARD_WORDS:
                    yield from results()
                    kept, held = [], 0
        if kept:
            yield from results()

    return search


ARROW_FOUND = pa.struct([
    ("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.int64())),
    ("spans", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
])


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    """The benchmark's items in blocks of bounded size; the driver holds one partition at a time."""
    block, held = [], 0
    for item, text in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((item, text))
        held += len(text)
        if held >= BLOCK_BYTES:
            yield block
            block, held = [], 0
    yield block


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``documents`` with a column ``found``: n_words, n_hit, the items (ids, ascending) with a window in the text,
    and the merged spans of hit words in characters.

    A NULL or empty text has no words and no hits.  Repeated rows each get their own result.  A column of
    ``documents`` that is already named ``found`` is replaced.  Items without text are ignored; an item without an id
    marks words but is not listed.  An empty benchmark hits nothing.
    """
    documents, restore = set_aside(documents.drop("found"), "before")
    context = documents.sparkSession.sparkContext
    schema = T.StructType([*documents.schema.fields, T.StructField("found", FOUND)])
    marked = None
    for block in _blocks(benchmark):
        search = _searcher(context.broadcast(Windows(block, width)))
        if marked is None:
            marked = documents.mapInArrow(search, schema)
        else:
            again = T.StructType([*schema.fields[:-1], T.StructField("before", FOUND), schema.fields[-1]])
            marked = marked.withColumnRenamed("found", "before").mapInArrow(search, again)
            marked = marked.withColumn("found", _merged("before", "found")).drop("before")
    return restore(marked)


def _merged(a: str, b: str):
    """Results of two blocks of windows for the same document: items together, overlapping spans joined."""
    spans = F.array_sort(F.concat(f"{a}.spans", f"{b}.spans"))
    joined = F.aggregate(spans, F.array().cast(FOUND["spans"].dataType), lambda out, s: F.when(
        (F.size(out) > 0) & (F.element_at(out, -1)["end"] >= s["start"]),
        F.concat(F.slice(out, 1, F.greatest(F.size(out) - 1, F.lit(0))), F.array(F.struct(
            F.element_at(out, -1)["start"].alias("start"),
            F.greatest(F.element_at(out, -1)["end"], s["end"]).alias("end"))))).otherwise(F.concat(out, F.array(s))))
    return F.struct(
        F.col(f"{b}.n_words").alias("n_words"),
        F.aggregate(joined, F.lit(0).cast("long"), lambda n, s: n + F.regexp_count(
            F.substring(F.col("text"), (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")),
            F.lit(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"))).alias("n_hit"),
        F.array_sort(F.array_union(f"{a}.items", f"{b}.items")).alias("items"), joined.alias("spans"))


def cut_benchmark_passages(documents: DataFrame, benchmark: DataFrame, width: int = 10) -> DataFrame:
    """``documents`` with every hit span cut from ``text``; all rows and columns stay, ``n_chars`` follows the text."""
    documents, restore = set_aside(documents, "found")
    marked = find_benchmark_passages(documents, benchmark, width)
    spans, text = F.col("found.spans"), F.col("text")
    piece = lambda start, end: F.substring(text, (start + 1).cast("int"), (end - start).cast("int"))
    rest = F.transform(spans, lambda s, i: piece(
        F.when(i > 0, F.get(spans, i - 1)["end"]).otherwise(F.lit(0)), s["start"]))
    tail = piece(F.element_at(spans, -1)["end"], F.length(text))
    cut = F.when(F.size(spans) > 0, F.concat(F.array_join(rest, ""), tail)).otherwise(text)
    marked = marked.withColumn("text", cut).drop("found")
    if "n_chars" in documents.columns:
        marked = marked.withColumn("n_chars", F.when(F.col("text").isNotNull(), F.length("text").cast("long"))
                                   .otherwise(F.col("n_chars").cast("long")))
    return restore(marked.select(*documents.columns))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contamination of every document by ten-word benchmark windows."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    marked = find_benchmark_passages(documents, table(spark, data_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("found.items", lambda x: x.cast("string"))), ",")
    return marked.select(
        "doc_id", "found.n_words", "found.n_hit", F.size("found.items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"), (F.col("found.n_hit") > 0).alias("contaminated"))

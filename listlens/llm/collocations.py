"""Phrases whose words occur together far more often than apart.

A phrase that is frequent in the whole corpus is frequent enough in at least one of its equal shards: the least count there
is lowered to the shard's part.  So each shard is first mined completely, by hashes of its phrases.  The phrases frequent in any shard are
marked in a bitmap of fixed size, and a second pass counts these, and the few others that share a bit with them, exactly and
by their words.  Every occurrence of a phrase is counted in it, so the counts don't depend on the hashes.
"""

from __future__ import annotations

from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listlens.llm.shared import LOWER, stored, table

LONGEST = 3  # words of a phrase
SHARDS = 4
BITS = 1 << 27  # of the bitmap that marks candidates
MINED = np.uint64((1 << 40) - 1)  # the part of a hash that is counted: phrases that share it only add candidates
BITMAP_ROW = 1 << 15  # bits of each row that Spark's bitmap functions make
DOCUMENTS = 500  # documents taken together
SLICE = 200_000  # the same for words
KNOWN_WORDS = 500_000  # a task forgets the words that it has numbered beyond these
MINED_WORDS = 100_000  # the same while it only needs their hashes
HELD = 1_500_000  # phrases that a task gathers before it counts them
SENT = 50_000  # rows that a task sends on together
NUMBER = 21  # bits of a word's number: enough for KNOWN_WORDS and the new ones of a slice
SPREAD = 64  # parts in which the best phrases of a language are looked for
END = 0  # the number of the end of a piece
#: Lower case; tabs become blanks, and signs and line breaks that end a piece become line breaks.
PIECES = bytes(10 if chr(b) in ".,;:!?\n\v\f\r" else 32 if b == 9 else LOWER[b] for b in range(256))


class Vocabulary(dict):
    """Numbers words as they come and keeps a hash of each."""

    def __init__(self):
        super().__init__()
        self.names, self.hashes = [], array("Q")
        self[b"\n"]  # END

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.names)
        self.names.append(word)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _read(batches: Iterator[pa.RecordBatch], known_words: int) -> Iterator[tuple[str, np.ndarray, int, Vocabulary]]:
    """Numbered words of documents of one language, with an END after each piece, and how many of them phrases begin at.

    The words behind these only complete the last phrases.
    """
    vocabulary = Vocabulary()
    for batch in batches:
        for begin in range(0, batch.num_rows, DOCUMENTS):
            by_lang = {}
            for lang, text in zip(*(c.to_pylist() for c in batch.slice(begin, DOCUMENTS).columns)):
                by_lang.setdefault(lang, []).append(text or "")
            for lang, texts in by_lang.items():
                marked = "\n".join(texts).encode().translate(PIECES).replace(b"\n", b" \n ")
                words = [word for word in marked.split(b" ") if word]
                for first in range(0, len(words), SLICE):
                    if len(vocabulary) > known_words:
                        vocabulary = Vocabulary()
                    some = words[first : first + SLICE + LONGEST - 1]
                    numbers = np.fromiter(map(vocabulary.__getitem__, some), dtype=np.int64, count=len(some))
                    yield lang, numbers, min(SLICE, len(words) - first), vocabulary


def _hashed(lang: str, numbers: np.ndarray, vocabulary: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For one word, two words and so on: a hash of the phrase that begins at each place, and whether it is within a piece."""
    words = np.frombuffer(vocabulary.hashes, dtype=np.uint64)[numbers]
    hashes, inside = words ^ np.uint64(xxhash.xxh3_64_intdigest(lang)), numbers != END
    whole = inside
    yield hashes, whole
    for size in range(2, LONGEST + 1):
        mixed = (hashes[:-1] ^ hashes[:-1] >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15)
        hashes, whole = (mixed ^ mixed >> np.uint64(29)) + words[size - 1 :], whole[:-1] & inside[size - 1 :]
        yield hashes, whole


def _sent(columns: dict) -> Iterator[pa.RecordBatch]:
    """Small batches, so that the JVM needs little memory beside its heap."""
    yield from pa.table(columns).to_batches(max_chunksize=SENT)


def _mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes of all phrases with their counts, each task being part of one shard."""
    shard, held, size = TaskContext.get().partitionId() % SHARDS, [], 0

    def counted() -> Iterator[pa.RecordBatch]:
        phrases, n = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        return _sent({"shard": np.full(len(n), shard, np.int32), "phrase": phrases.view(np.int64), "n": n})

    for lang, numbers, begins, vocabulary in _read(batches, MINED_WORDS):
        for hashes, whole in _hashed(lang, numbers, vocabulary):
            held.append(hashes[:begins][whole[:begins]] & MINED)
            size += len(held[-1])
        if size >= HELD:
            yield from counted()
            size = 0
    if size:
        yield from counted()


def _candidates(texts: DataFrame, least_count: int) -> np.ndarray:
    """A bitmap with the bits of all phrases that may occur ``least_count`` times."""
    mined = texts.mapInArrow(_mine, "shard int, phrase long, n long").repartition("phrase")  # tasks have counted their part
    mined = mined.groupBy("shard", "phrase").agg(F.sum("n").alias("n"))
    frequent = mined.where(F.col("n") >= -(-least_count // SHARDS)).select((F.pmod("phrase", F.lit(BITS)) + 1).alias("bit"))
    rows = frequent.groupBy(F.bitmap_bucket_number("bit").alias("row")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).collect()  # 16 MB at most
    bitmap = np.zeros((BITS // BITMAP_ROW, BITMAP_ROW // 8), dtype=np.uint8)
    for row in rows:
        bitmap[row["row"] - 1] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bitmap.ravel()


def _count(bitmap):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marked, held, known, all_words = bitmap.value, defaultdict(list), None, Counter()

        def counted() -> Iterator[pa.RecordBatch]:
            names = pa.array(known.names, pa.binary()).cast(pa.string())
            for (lang, size), keys in held.items():
                phrases, n = np.unique(np.concatenate(keys), return_counts=True)
                keys.clear()
                words = [names.take(pa.array(phrases >> NUMBER * k & (1 << NUMBER) - 1)) for k in range(size)]
                yield from _sent({"lang": pa.repeat(pa.scalar(lang, pa.string()), len(n)), "n": n,
                                  "phrase": pc.binary_join_element_wise(*reversed(words), " ")})
            held.clear()

        for lang, numbers, begins, vocabulary in _read(batches, KNOWN_WORDS):
            if known and (vocabulary is not known or sum(len(keys) for parts in held.values() for keys in parts) >= HELD):
                yield from counted()
            known = vocabulary
            all_words[lang] += int((numbers[:begins] != END).sum())
            keys = 0
            for size, (hashes, whole) in enumerate(_hashed(lang, numbers, vocabulary), start=1):
                keys = numbers if size == 1 else keys[:-1] << NUMBER | numbers[size - 1 :]
                bit = (hashes & np.uint64(BITS - 1)).astype(np.int64)
                taken = whole & (marked[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)
                held[lang, size].append(keys[:begins][taken[:begins]])
        if known:
            yield from counted()
            yield pa.RecordBatch.from_pydict({"lang": pa.array(list(all_words), pa.string()), "n": pa.array(all_words.values(), pa.int64()),
                                              "phrase": pa.nulls(len(all_words), pa.string())})

    return count


def phrase_counts(documents: DataFrame, least_count: int = 10) -> DataFrame:
    """lang, phrase and n for every phrase of one to three words in ``documents`` (lang, text) that occurs ``least_count``
    times or more in its language; the row with a NULL phrase counts all words.

    A-Z count as a-z.  Phrases don't go across the signs . , ; : ! ? or line breaks.  Without a language it is ``und``; NULL
    texts are empty, and other columns are ignored.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bitmap = documents.sparkSession.sparkContext.broadcast(_candidates(texts, least_count))
    counted = texts.mapInArrow(_count(bitmap), "lang string, n long, phrase string").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least_count) | F.col("phrase").isNull())


def collocations(documents: DataFrame, least_count: int = 10, covered_percent: int = 50) -> DataFrame:
    """Score the phrases of two and three words that occur ``least_count`` times or more in their language.

    A phrase of count a that is cut into parts with the counts l and r scores 1,000,000 * a * a / (l * r), rounded down, at
    the cut where that is lowest.  A phrase is left out if a longer one that holds it has ``covered_percent`` of its count or
    more.  Returns lang, phrase, a, l, r, n (all words of the language) and score.
    """
    counts = stored(phrase_counts(documents, least_count), "phrases")
    known = counts.where("phrase IS NOT NULL")
    several = known.select("lang", "phrase", F.col("n").alias("a"), F.split("phrase", " ").alias("words")).where("size(words) > 1")
    part = lambda begin, size: f"array_join(slice(words, {begin}, {size}), ' ')"
    cuts = several.select("lang", "phrase", "a", F.expr(
        f"inline(transform(sequence(1, size(words) - 1), k -> struct(k, {part('1', 'k')} AS first, {part('k + 1', 'size(words)')} AS rest)))"))
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
    cuts = cuts.join(known.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    score = F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), exact["l"] * exact["r"])
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    inner = several.where("size(words) > 2").select("lang", F.col("a").alias("longer"), F.explode(F.expr(
        "flatten(transform(sequence(2, size(words) - 1), s -> transform(sequence(1, size(words) - s + 1), b -> "
        f"{part('b', 's')})))")).alias("phrase"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    free = lowest.join(inner, ["lang", "phrase"], "left").where(
        f"longer IS NULL OR 100 * longer < {covered_percent} * a")
    words = counts.where("phrase IS NULL").select("lang", "n")
    return free.join(words, "lang").select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def top_collocations(found: DataFrame, limit: int) -> DataFrame:
    """The first ``limit`` of each language by score, count and phrase, with their rank from 1."""
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = found.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(SPREAD)))  # no task sorts a whole language
    some = parts.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*best))).where(F.col("rank") <= limit)
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long"))
    return ranked.where(F.col("rank") <= limit).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest collocations of each language of the documents."""
    return top_collocations(collocations(table(spark, data_dir, "documents")), 2_000)

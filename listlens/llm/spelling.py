"""Groups of spelling variants: words that differ by one letter from a much more frequent word.

Two words that differ by one inserted, deleted or replaced letter share their first or their last half, so words are compared
only with those of the same half and about the same length.  The words of a block form a bit-sliced position index: for
every position and letter, a bitset of the words that have it there.  Each word runs through it letter by letter, with a
bitset of the words that agree so far and others of those that differ by one letter, for all words of the block at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.shared import stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = "[A-Za-zÀ-ÿ]+"
BLOCK = 4_096  # words that run through one index together
LARGE_GROUP = 20_000  # a group of more words is dealt to several tasks
POSITION = 1 << 21  # above all code points
NEAR = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("top_n", pa.int64()), ("top", pa.string())])


def document_words(documents: DataFrame) -> DataFrame:
    """doc_id and word for every run of Latin letters in ``documents`` (doc_id, text), A-Z in lower case; NULL has none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(RUN), 0)
    return documents.select("doc_id", F.explode(runs).alias("word"))


class PositionIndex:
    """Bitsets of words by position and letter; behind its end a word has letter 0."""

    def __init__(self, codes: np.ndarray):
        keys = np.arange(codes.shape[1]) * POSITION + codes
        self._keys, row = np.unique(keys, return_inverse=True)
        held = np.zeros((len(self._keys) + 1, -(-len(codes) // 64) * 64), dtype=bool)  # the last row is for letters not there
        held[row.reshape(codes.shape), np.arange(len(codes))[:, None]] = True
        self._held = np.packbits(held, axis=1).view(np.uint64)

    def at(self, position: int, letters: np.ndarray | int) -> np.ndarray:
        """For each of ``letters`` the words that have it at ``position``."""
        keys = np.atleast_1d(position * POSITION + letters)
        row = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return self._held[np.where(self._keys[row] == keys, row, -1)]

    def near(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (asked word, indexed word) at distance one; ``asked`` holds words of one length, a row of code points each."""
        same = np.full((len(asked), self._held.shape[1]), ~np.uint64(0))
        other, fewer, more = np.zeros((3, *same.shape), dtype=np.uint64)  # a letter replaced, missing or added so far
        length = asked.shape[1]
        for i in range(length):
            here, before, after = (self.at(p, asked[:, i]) for p in (i, i - 1, i + 1))
            other = other & here | same & ~here
            fewer = fewer & before | same
            more = (more | same) & after
            same &= here
        ends = [self.at(p, 0) for p in (length - 1, length, length + 1)]
        found = other & ends[1] | fewer & ends[0] | (more | same & ~ends[1]) & ends[2]
        row, cell = np.nonzero(found)
        bits = np.unpackbits(found[row, cell].view(np.uint8).reshape(-1, 8), axis=1)
        hit, bit = np.nonzero(bits)
        return row[hit], cell[hit] * 64 + bit


def _near_pairs(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all ordered pairs of ``words`` at distance one."""
    lengths = np.char.str_len(words)
    codes = words.view(np.uint32).reshape(len(words), -1).astype(np.int64)
    codes = np.pad(codes, ((0, 0), (0, 2 + int(lengths.max()) - codes.shape[1])))
    pairs = []
    for begin in range(0, len(words), BLOCK):
        index = PositionIndex(codes[begin : begin + BLOCK])
        for length in np.unique(lengths):
            places = np.flatnonzero(lengths == length)
            for first in range(0, len(places), BLOCK):
                some = places[first : first + BLOCK]
                row, found = index.near(codes[some, :length])
                pairs.append((some[row], found + begin))
    return np.concatenate([a for a, _ in pairs]), np.concatenate([b for _, b in pairs])


def _compared(rows: pa.Table) -> pa.RecordBatch:
    """Compares the words of each group with one another."""
    words = np.array(rows["word"].to_pylist(), dtype=str)
    a, b = _near_pairs(words)
    group, first = (np.unique(np.array(rows[c].to_pylist(), dtype=str), return_inverse=True)[1] for c in ("group", "first"))
    n, shorter, last, own, dealt = (rows[c].to_numpy() for c in ("n", "shorter", "last", "own", "dealt"))
    size = np.char.str_len(words)
    # A pair counts once: at the length of its shorter word, by its first half if that is shared, and in one of the tasks to
    # which a large group is dealt.
    once = (group[a] == group[b]) & (np.minimum(size[a], size[b]) == shorter[a]) & (~last[a] | (first[a] != first[b]))
    once &= ~dealt[a] | (own[a] != own[b])
    a, b = a[once], b[once]
    order = np.lexsort((words[b], -n[b], a))
    a, b = a[order], b[order]
    word, begin, near = np.unique(a, return_index=True, return_counts=True)
    top = b[begin]
    return pa.RecordBatch.from_arrays([pa.array(words[word].tolist(), pa.string()), pa.array(near, pa.int64()),
                                       pa.array(n[top], pa.int64()), pa.array(words[top].tolist(), pa.string())], schema=NEAR)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expects whole groups one after the other, by length; compares many small groups together."""

    def blocks(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        group, shorter = np.array(rows["group"].to_pylist(), dtype=object), rows["shorter"].to_numpy()
        starts = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        letters = np.cumsum(np.add.reduceat(shorter + 1, starts)) // (BLOCK * 16)
        doubled = np.log2(shorter[starts]).astype(int)  # words of very different lengths would waste memory
        cuts = starts[1:][(np.diff(letters) > 0) | (np.diff(doubled) > 0)]
        for begin, end in zip([0, *cuts], [*cuts, len(group)]):
            yield _compared(rows.slice(begin, end - begin))

    held = None
    for batch in batches:
        held = pa.concat_tables([*([held] if held else []), pa.Table.from_batches([batch])])
        if held.num_rows >= BLOCK:
            last = held["group"][-1].as_py()
            whole = next((i for i in range(held.num_rows - 1, 0, -1) if held["group"][i - 1].as_py() != last), 0)
            if whole:
                yield from blocks(held.slice(0, whole))
                held = held.slice(whole)
    if held:
        yield from blocks(held)


def near_words(words: DataFrame) -> DataFrame:
    """For each of ``words`` (word, n; each word once) that has others at distance one: word, n_near (how many), top_n and top
    (the most frequent of them; of equally frequent ones the first by code points)."""
    size = F.length("word")
    lengths = F.array_distinct(F.array(size, F.greatest(size - 1, F.lit(1))))
    halved = words.where("word != ''").select("word", "n", F.explode(lengths).alias("shorter"))
    first, rest = F.expr("left(word, shorter div 2)"), F.expr("right(word, shorter div 2)")
    halves = F.array(F.struct(F.lit(False).alias("last"), first.alias("half"), F.lit("").alias("first")),
                     F.struct(F.lit(True).alias("last"), rest.alias("half"), first.alias("first")))
    halved = halved.select("*", F.inline(halves))
    group = ["shorter", "last", "half"]
    sizes = halved.groupBy(*group).count().where(F.col("count") > LARGE_GROUP)
    shares = stored(sizes.select(*group, F.ceil(F.col("count") / LARGE_GROUP).cast("int").alias("shares")), "large-groups")
    shared = halved.join(shares, group, "left").withColumn("shares", F.coalesce("shares", F.lit(1)))
    shared = shared.withColumn("own", F.pmod(F.xxhash64("word"), "shares").cast("int"))
    shared = shared.withColumn("other", F.explode(F.expr("sequence(0, shares - 1)")))
    name = F.concat_ws("/", "shorter", "last", F.least("own", "other"), F.greatest("own", "other"), "half")
    tasks = shared.select("word", "n", "shorter", "last", "first", "own", (F.col("own") != F.col("other")).alias("dealt"), name.alias("group"))
    found = tasks.repartition("group").sortWithinPartitions("shorter", "group").mapInArrow(
        _near_words, "word string, n_near long, top_n long, top string")
    best = F.min(F.struct((-F.col("top_n")).alias("least"), "top")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", (-F.col("best.least")).alias("top_n"), "best.top")


def _roots(forms: DataFrame) -> DataFrame:
    """word and root: the last word that is reached from ``forms`` (word, form).  Each pass doubles the steps taken."""
    roots = stored(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "roots")
    while not roots.where("moved").isEmpty():
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = roots.join(onward, "root", "left")
        roots = stored(steps.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
    return roots.select("word", "root")


def spelling_variants(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Group the spellings in ``words`` (word; a row per occurrence) under the most usual one.

    Counts words of at least ``least_length`` letters that occur ``least_count`` times or more.  A word's form is its most
    frequent neighbour at distance one, if that is at least ``ratio`` times as frequent as the word.  Returns word, form, root
    (the last word on the way from form to form, or the word itself), n, n_near (neighbours) and form_n.  NULL is no word;
    other columns are ignored.
    """
    counted = words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n"))
    counted = stored(counted.where(F.col("n") >= least_count), "words")
    near = counted.join(near_words(counted), "word", "left").withColumn("usual", F.col("top_n") >= ratio * F.col("n"))
    near = stored(near.select("word", F.expr("if(usual, top, null)").alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                              F.expr("if(usual, top_n, null)").alias("form_n")), "near-words")
    roots = _roots(near.where("form IS NOT NULL"))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

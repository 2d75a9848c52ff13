"""Toxicity scores from a learned lexicon that also matches misspelled words.

The lexicon is learned from labelled documents: words, and beginnings of words, that toxic documents use and clean ones
don't.  All entries together form a trie; the automaton built over it follows every entry with at most one edit at once,
so a word is looked up in one pass over its letters.  A match inside quotation marks counts as a quotation, which is
weaker evidence than plain use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listlens.llm.shared import stored, table

MAX_LABELLED = 20_000  # labelled documents that the lexicon is learned from
LEAST_USES = 6  # toxic documents, told apart by the words around an entry
LEAST_FORMS = 8  # different words that share a beginning for it to be an entry
BEGINNINGS = range(4, 7)
EDITABLE = 5  # letters that a word needs for an edit to be allowed
CONTEXT = 80  # characters on either side of a word within which its quotation must begin and end
CACHED_WORDS = 400_000
WORD = re.compile(r"[^\W_]+")
QUOTATION = re.compile(r'"[^"\n]*"|“[^”\n]{0,300}”|«[^»\n]{0,300}»|„[^“\n]{0,300}“|‘[^’\n]{0,300}’')


class State:
    """A set of trie positions with the edits used to reach them."""

    def __init__(self, places: frozenset, verdict: str | None):
        self.places, self.verdict, self.after = places, verdict, {}


class Lexicon:
    """Words and beginnings (ending in ``*``) in a trie, with an automaton that is built as words are looked up."""

    def __init__(self, entries: list[str], harmless: frozenset[str] = frozenset()):
        self.harmless, self.children, self.ends = harmless, [{}], [set()]
        for entry in entries:
            at = 0
            for letter in entry.rstrip("*"):
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    self.ends.append(set())
                at = self.children[at][letter]
            self.ends[at].add("begins" if entry.endswith("*") else "long" if len(entry) >= EDITABLE else "word")
        self.states: dict[frozenset, State] = {}
        self.start, self.known = self._state({(0, 0)}), {}

    def _state(self, places: set[tuple[int, int]]) -> State:
        places = places | {(child, 1) for node, edits in places if not edits for child in self.children[node].values()}
        key = frozenset(places)
        if key not in self.states:
            ends = {(end, edits) for node, edits in key for end in self.ends[node]}
            verdict = "begins" if ("begins", 0) in ends else "exact" if ends & {("word", 0), ("long", 0)} else "edited" if ("long", 1) in ends else None
            self.states[key] = State(key, verdict)
        return self.states[key]

    def _step(self, state: State, letter: str) -> State:
        after = set()
        for node, edits in state.places:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if not edits:
                after |= {(node, 1), *((child, 1) for child in self.children[node].values())}
        state.after[letter] = found = self._state(after)
        return found

    def match(self, word: str) -> str | None:
        """exact, edited or None."""
        if word not in self.known:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            state = self.start
            for letter in word:
                state = state.after.get(letter) or self._step(state, letter)
                if not state.places or state.verdict == "begins":
                    break
            verdict = "exact" if state.verdict == "begins" else state.verdict
            self.known[word] = None if verdict == "edited" and word in self.harmless else verdict
        return self.known[word]


@dataclass
class Model:
    entries: list[str]
    harmless: frozenset[str] = frozenset()
    #: The chance that a document is toxic by its strongest evidence.
    chances: dict[str, float] = field(default_factory=dict)


def evidence(text: str, lexicon: Lexicon) -> tuple[str, int, set[str]]:
    """The strongest kind of evidence (exact, edited, quoted, none), how often a text has it, and its edited words."""
    text = text.lower()
    hits = {w: kind for w in set(WORD.findall(text)) if (kind := lexicon.match(w))}
    if not hits:
        return "none", 0, set()
    counts: Counter = Counter()
    quotations = QUOTATION.finditer(text)
    quotation = next(quotations, None)
    for found in WORD.finditer(text):
        if kind := hits.get(found[0]):
            while quotation and quotation.end() <= found.start():
                quotation = next(quotations, None)
            quoted = quotation and 0 < found.start() - quotation.start() <= CONTEXT and 0 < quotation.end() - found.end() <= CONTEXT
            counts["quoted" if quoted else kind] += 1
    kind = next(k for k in ("exact", "edited", "quoted") if counts[k])
    return kind, counts[kind], {w for w, k in hits.items() if k == "edited"}


def _terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and beginning of a document, with the word and its neighbours where it first occurs."""
    for batch in batches:
        for text in batch.column("text").to_pylist():
            words, seen = WORD.findall((text or "").lower()), {}
            for i, word in enumerate(words):
                for term in (word, *(word[:n] + "*" for n in BEGINNINGS if len(word) > n)):
                    if term not in seen:
                        seen[term] = word, " ".join(words[max(0, i - 2) : i + 3])
            yield pa.RecordBatch.from_pydict({"term": pa.array(seen, pa.string()), "word": pa.array((w for w, _ in seen.values()), pa.string()),
                                              "near": pa.array((n for _, n in seen.values()), pa.string())})


def _clean_counts(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, counts = shared.value, Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                words = set(WORD.findall((text or "").lower()))
                counts.update(terms & (words | {w[:n] + "*" for w in words for n in BEGINNINGS if len(w) > n}))
        yield pa.RecordBatch.from_pydict({"term": pa.array(counts.keys(), pa.string()), "n": pa.array(counts.values(), pa.int64())})

    return count


def _evidence_rows(entries: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(entries)
        for batch in batches:
            found = [evidence(t or "", lexicon) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "kind": pa.array((k for k, _, _ in found), pa.string()),
                                              "edited": pa.array((sorted(e) for _, _, e in found), pa.list_(pa.string()))})

    return rows


def fit_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = MAX_LABELLED) -> Model:
    """Learn a lexicon from ``documents`` (doc_id, text) whose ids have a label (doc_id, toxic 0 or 1).

    max_labelled: learn from at most so many labelled ids, drawn by a hash of the id.
    """
    context = documents.sparkSession.sparkContext
    drawn = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    drawn = F.broadcast(drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled))
    sample = stored(documents.select("doc_id", "text").join(drawn, "doc_id").select("text", "toxic"), "labelled")
    uses = sample.where("toxic = 1").mapInArrow(_terms, "term string, word string, near string").groupBy("term").agg(
        F.count_distinct("near").alias("uses"), F.count_distinct("word").alias("forms"))
    uses = {r.term: r.uses for r in uses.where(F.col("uses") >= LEAST_USES).where(
        ~F.endswith("term", F.lit("*")) | (F.col("forms") >= LEAST_FORMS)).toLocalIterator()}
    clean = sample.where("toxic = 0").mapInArrow(_clean_counts(context.broadcast(frozenset(uses))), "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
    clean = {r.term: r.n for r in clean.toLocalIterator()}
    telling = sorted((t for t in uses if 20 * clean.get(t, 0) <= uses[t]), key=lambda t: (not t.endswith("*"), len(t), t))
    entries: list[str] = []
    for term in telling:  # a beginning stands for all longer ones; words stay beside it, as only they match with an edit
        if not term.endswith("*") or not any(term.rstrip("*")[:n] + "*" in entries for n in BEGINNINGS):
            entries.append(term)
    seen = stored(sample.mapInArrow(_evidence_rows(entries), "toxic int, kind string, edited array<string>"), "evidence")
    edited = seen.select("toxic", F.explode("edited").alias("word")).groupBy("word").agg(F.min("toxic").alias("only_toxic")).collect()
    harmless = frozenset(r.word for r in edited if not r.only_toxic)
    counts = {(r.kind, r.toxic): r["count"] for r in seen.groupBy("kind", "toxic").count().collect()}
    chance = lambda toxic, clean_, a, b: (toxic + a) / (toxic + clean_ + a + b)
    of = lambda kind: (counts.get((kind, 1), 0), counts.get((kind, 0), 0))
    return Model(entries, harmless, {
        "exact": chance(*of("exact"), 4, 1), "quoted": chance(*of("quoted"), 1, 2), "none": chance(*of("none"), 0, 1),
        "edited": chance(len(edited) - len(harmless), len(harmless), 3, 2)})


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        lexicon = Lexicon(model.entries, model.harmless)
        for batch in batches:
            scores = []
            for text in batch.column(batch.schema.get_field_index("text")):
                kind, count, _ = evidence(text.as_py() or "", lexicon)
                chance = model.chances[kind]
                scores.append(chance + (1 - chance) * (1 - 0.8 ** (count - 1)) if kind == "exact" else chance)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*batch.schema.names, "score"])

    return score


def score_toxicity(documents: DataFrame, model: Model) -> DataFrame:
    """``documents`` with a ``score`` from 0 to 1, the chance that ``text`` is toxic.

    Only the text counts.  NULL and empty texts score like texts without any evidence.  A column named ``score`` is replaced.
    """
    documents = documents.drop("score")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return documents.mapInArrow(_scorer(shared), T.StructType([*documents.schema.fields, T.StructField("score", T.DoubleType())]))


def held_out():
    """A fifth of all ids, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def training_model(spark: SparkSession, data_dir: str) -> Model:
    return fit_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels").where(~held_out()))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    scored = score_toxicity(table(spark, data_dir, "documents").select("doc_id", "text"), training_model(spark, data_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))

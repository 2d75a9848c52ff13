"""Find credentials in documents with one combined automaton.

The automaton of all rules reads each text once and stops where any rule is met.  No rule's match can cross certain
bytes, such as a line break, so the stretch around that place is then matched rule by rule to get exact spans, and the
automaton goes on behind it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from listlens.llm.automata import Part, compile_patterns, literal
from listlens.llm.shared import table

UPPER, LOWER, DIGITS = (frozenset(range(ord(a), ord(b) + 1)) for a, b in ("AZ", "az", "09"))
VALUE = UPPER | LOWER | DIGITS | frozenset(b"+/_.=-")
BLANK, QUOTE, EQUALS = frozenset(b" "), frozenset(b"\"'"), frozenset(b":=")
INSIDE = VALUE | BLANK | QUOTE | EQUALS  # no match holds another byte

# The kinds in the order in which spans that start together are listed: the exact rule, the group whose length counts,
# and the least length.  The kinds after "hex" go beyond plain assignments and keys.
RULES = {
    "assign": (re.compile(rb"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 2, 6),
    "access": (re.compile(rb"AKIA[A-Z0-9]+"), 0, 20),
    "hex": (re.compile(rb"[0-9a-f]+"), 0, 24),
    "github": (re.compile(rb"gh[opsu]_[A-Za-z0-9]+"), 0, 40),
    "jwt": (re.compile(rb"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"), 0, 40),
    "private_key": (re.compile(rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 27),
}

#: What follows the first line of a private key: header lines, the key and its last line.  Line breaks may be escaped.
KEY_BODY = re.compile(rb"\s*+(?:[A-Za-z-]{1,40}: [^\r\n]*+\r?\n)*+[A-Za-z0-9+/=\\\s]*+-----END [A-Z ]*PRIVATE KEY-----")


def _patterns() -> list[list[Part]]:
    """For each rule, something that every match contains; a few more places to look at do no harm."""
    assigned = [(QUOTE, 0, 1), (BLANK, 0, None), (EQUALS, 1, 1), (BLANK, 0, None), (QUOTE, 0, 1), (VALUE, 6, 6)]
    names = ["password", "passwd", "secret", "token", "apikey", "api_key"]
    return [
        *([*literal(name, any_case=True), *assigned] for name in names),
        [*literal("AKIA"), (UPPER | DIGITS, 16, 16)],
        [(DIGITS | frozenset(b"abcdef"), 24, 24)],
        [*literal("gh"), (frozenset(b"opsu"), 1, 1), *literal("_")],
        [*literal(".eyJ")],
        [*literal("PRIVATE KEY-----")],
    ]


@lru_cache(maxsize=1)
def _scanner() -> tuple[list, list]:
    """The start state and the end state; a state is the list of the states that follow it for each byte."""
    transitions, final = compile_patterns(_patterns())
    states: list[list] = [[] for _ in final]
    for state, row in zip(states, transitions.tolist()):
        state.extend(states[i] for i in row)
    (end,) = (s for s, f in zip(states, final) if f)
    return states[0], end


CHUNK = 4_096


def byte_spans(text: bytes) -> list[tuple[int, int, str]]:
    """(start, end, kind) of all secrets, by start and then in the order of the rules."""
    start, end = _scanner()
    found, state, at = [], start, 0
    while at < len(text):
        entered = state
        chunk = text[at : at + CHUNK]
        for byte in chunk:
            state = state[byte]
        at += len(chunk)
        if state is not end:
            continue
        state, at = entered, at - len(chunk)
        for at, byte in enumerate(chunk, at):
            state = state[byte]
            if state is end:
                break
        left, right = at, at + 1
        while left and text[left - 1] in INSIDE:
            left -= 1
        while right < len(text) and text[right] in INSIDE:
            right += 1
        for kind, (rule, group, least) in RULES.items():
            found += [(left + m.start(), left + m.end(), kind) for m in rule.finditer(text[left:right]) if len(m[group]) >= least]
        state, at = start, right
    found = [(a, body.end(), kind) if kind == "private_key" and (body := KEY_BODY.match(text, b)) else (a, b, kind) for a, b, kind in found]
    order = {kind: i for i, kind in enumerate(RULES)}
    return sorted(found, key=lambda s: (s[0], order[s[2]]))


def _spans(text: bytes | None) -> list[dict]:
    spans = byte_spans(text or b"")
    if spans and not text.isascii():
        characters, at, passed = {}, 0, 0
        for edge in sorted({edge for a, b, _ in spans for edge in (a, b)}):
            passed += len(text[at:edge].decode())
            characters[edge], at = passed, edge
        spans = [(characters[a], characters[b], kind) for a, b, kind in spans]
    return [{"kind": kind, "start": a, "end": b} for a, b, kind in spans]


SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))
ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch.column(batch.schema.get_field_index("text")).cast(pa.large_binary())
        spans = pa.array((_spans(t.as_py()) for t in text), ARROW_SPANS)
        yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "secrets"])


def find_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``secrets``: kind, start and end (exclusive, in characters) of each secret in ``text``.

    Matches of one kind don't overlap; those of different kinds may.  NULL and empty texts have none.  Each row is judged
    alone, also repeated ones; a column that is already named ``secrets`` is replaced.
    """
    documents = documents.drop("secrets")
    return documents.mapInArrow(_scan, T.StructType([*documents.schema.fields, T.StructField("secrets", SPANS)]))


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the basic kinds of secrets in every document, and where they and all others are."""
    found = find_secrets(table(spark, data_dir, "documents").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(basic), 256).alias("base_sha256"),
                        listed("secrets").alias("spans"))

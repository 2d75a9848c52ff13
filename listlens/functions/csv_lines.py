"""Column expressions for parsing one physical CSV line.

A line is well formed when it is a comma-separated sequence of fields, each
either unquoted (no quotes, no commas) or wrapped in double quotes with any
inner quote doubled.  An unclosed quote, or a quote inside an unquoted field,
makes the line malformed.  The quantifiers are possessive, so long junk
lines are rejected in linear time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FIELD = r'(?:"(?:[^"]|"")*+"|[^",]*+)'
WELL_FORMED = rf"^{_FIELD}(?:,{_FIELD})*+\z"
# Every field preceded by a comma; applied to ',' + line so that no match is empty.
_FIELD_AFTER_COMMA = rf",({_FIELD})"
# Base-10 integer: optional leading minus, ASCII digits, no blanks.
INTEGER = r"^-?[0-9]+\z"
BYTE_ORDER_MARK = "﻿"


def strip_one_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    return F.regexp_replace(line, f"^{BYTE_ORDER_MARK}", "")


def is_well_formed(line: Column) -> Column:
    return line.rlike(WELL_FORMED)


def raw_fields(line: Column) -> Column:
    """array<string> of the fields of a well-formed line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_AFTER_COMMA), 1)


def field_value(raw: Column) -> Column:
    """A field's text: quotes removed, doubled quotes read as one; an empty
    field (quoted or not) is NULL."""
    quoted = raw.startswith('"')
    unquoted = F.when(quoted, F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), '""', '"')).otherwise(raw)
    return F.when(unquoted == "", F.lit(None).cast("string")).otherwise(unquoted)


def is_integer_text(value: Column) -> Column:
    """True when the text is a base-10 integer within 64 bits."""
    return value.rlike(INTEGER) & value.try_cast("bigint").isNotNull()

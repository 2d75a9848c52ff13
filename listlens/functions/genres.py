"""Genre text: a comma-separated list of genre tokens.

A genre text splits at every comma together with the run of whitespace
directly after it.  Whitespace here is space, tab and the line breaks LF,
VT, FF and CR.  Nothing else is trimmed and case is kept, so ' Action',
'Action' and 'action' are three tokens; empty tokens are kept as ''.  A NULL
text has no tokens, an empty text has one '' token, and 'A, ' has 'A' and ''.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Java regular expression for one separator: a comma and the whitespace run after it.
GENRE_SEPARATOR = r",[ \t\n\x0B\f\r]*"


def split_genres(genre: Column | str) -> Column:
    """array<string> of the tokens of a genre text, in list order; NULL stays NULL."""
    return F.split(F.col(genre) if isinstance(genre, str) else genre, GENRE_SEPARATOR, -1)


def explode_tokens(df: DataFrame, genre: str = "genre", token: str = "genre_name") -> DataFrame:
    """One row per token occurrence; rows with a NULL genre yield none."""
    others = [c for c in df.columns if c != genre]
    return df.select(*others, F.explode(split_genres(genre)).alias(token))


def explode_positions(df: DataFrame, genre: str = "genre", token: str = "token", position: str = "position") -> DataFrame:
    """One row per token with its 1-based position in the list."""
    others = [c for c in df.columns if c != genre]
    return df.select(*others, F.posexplode(split_genres(genre)).alias("_pos", token)).select(
        *others, (F.col("_pos") + 1).cast("int").alias(position), token
    )


def explode_distinct_tokens(df: DataFrame, genre: str = "genre", token: str = "genre_name") -> DataFrame:
    """One row per distinct token of each text: a token repeated within one
    title counts once for that title."""
    others = [c for c in df.columns if c != genre]
    return df.select(*others, F.explode(F.array_distinct(split_genres(genre))).alias(token))

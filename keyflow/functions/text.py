"""Tokenizers for record text.

Two rules exist because the jobs they serve count differently:

* words: lower-case with full Unicode case mapping, then take the runs of Unicode word
  characters (letters, marks, decimal digits, letter numbers, connector punctuation and join
  controls). Java's own word class also has symbols made from letters, such as circled ones.
* spaces: cut at each U+0020 only, keeping case, punctuation, tabs and carriage returns.

Both drop empty pieces by default. ``keep_empty=True`` reproduces ``String.split`` of the JVM:
a leading empty piece is kept, trailing ones are removed, and an empty input gives ``[""]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters, marks, decimal digits, letter numbers, connector punctuation and join controls.
WORD_CLASS = r"\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}\x{200C}\x{200D}"
WORD_RUN = f"[{WORD_CLASS}]+"
NON_WORD_RUN = f"[^{WORD_CLASS}]+"
# Trailing separators that String.split would discard.
TRAILING_NON_WORD = rf"(?<![^{WORD_CLASS}])[^{WORD_CLASS}]++\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize_words(c: Column | str, keep_empty: bool = False) -> Column:
    """Lower-cased Unicode words of a text column, in text order."""
    low = F.lower(_col(c))
    if not keep_empty:
        return F.regexp_extract_all(low, F.lit(WORD_RUN), 0)
    stripped = F.regexp_replace(low, TRAILING_NON_WORD, "")
    return (
        F.when(low == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, NON_WORD_RUN))
    )


def tokenize_spaces(c: Column | str, keep_empty: bool = False) -> Column:
    """Pieces of a text column between single spaces, case and punctuation kept."""
    text = _col(c)
    if not keep_empty:
        return F.array_remove(F.split(text, " "), "")
    stripped = F.regexp_replace(text, " +$", "")
    return (
        F.when(text == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, " "))
    )

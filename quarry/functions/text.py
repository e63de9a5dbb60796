"""Column expressions for splitting and normalising text.

Everything here returns a ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Only U+0020 separates tokens; tabs, no-break spaces and line breaks stay
# inside them.
TOKEN_SEPARATOR = " "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(text: Column | str) -> Column:
    """Space-separated tokens of ``text`` as ``ARRAY<STRING>``.

    The rule follows ``java.lang.String.split(" ")``: leading and inner empty
    tokens are kept, trailing ones are dropped, an empty text gives one empty
    token and a non-empty text of only spaces gives none. A null text gives
    an empty array.
    """
    t = _col(text)
    trimmed = F.rtrim(t)
    return (
        F.when(t.isNull(), F.array().cast("array<string>"))
        .when((t != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, TOKEN_SEPARATOR, -1))
    )


def decode_utf8(data: Column | str) -> Column:
    """Decode ``BINARY`` as UTF-8 text; invalid bytes become U+FFFD."""
    return F.make_valid_utf8(_col(data).cast("string"))


def code_points(text: Column | str) -> Column:
    """Length of ``text`` in Unicode code points."""
    return F.char_length(_col(text))


# Unicode white space as Java's regex engine defines it with UNICODE_CHARACTER_CLASS.
UNICODE_SPACE_RUN = r"(?U)\s+"
# Leading or trailing characters of Unicode general category P.
EDGE_PUNCTUATION = r"^\p{P}+|\p{P}+$"


def split_unicode_space(text: Column | str) -> Column:
    """Pieces of ``text`` between runs of Unicode white space, empties removed."""
    parts = F.split(_col(text), UNICODE_SPACE_RUN, -1)
    return F.filter(parts, lambda p: p != F.lit(""))


def strip_edge_punctuation(text: Column | str) -> Column:
    """Remove leading and trailing punctuation (Unicode category P)."""
    return F.regexp_replace(_col(text), EDGE_PUNCTUATION, "")

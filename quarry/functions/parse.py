"""Column expressions that read numbers and CSV fields out of raw text.

ANSI casts are strict and ``try_cast`` is looser than the rules wanted here
(it accepts ``inf`` and trims integers), so every cast is guarded by a
pattern that states exactly which texts are numbers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction) and an optional exponent, or NaN / Infinity, with surrounding
# control characters and spaces allowed (as java.lang.String.trim removes).
NUMBER_TEXT = (
    r"^[\x00-\x20]*[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN|Infinity)[\x00-\x20]*$"
)
# An integer: optional sign and ASCII digits, nothing else.
INTEGER_TEXT = r"^[+-]?[0-9]+$"

# One CSV field and the comma (or end of line) after it. A field starts at the
# start of the line or right after a separating comma; a quoted span (or an
# unterminated one running to the end) is consumed whole, so commas inside it
# never end a field. Possessive repeats keep fields of any length off the stack.
_CSV_FIELD = r'(?:^|(?<=,))((?:[^,"]++|"[^"]*+(?:"|$))*+)(?:,|$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number_text(text: Column | str) -> Column:
    """True when ``text`` reads as a double under :data:`NUMBER_TEXT`."""
    return F.coalesce(_col(text).rlike(NUMBER_TEXT), F.lit(False))


def parse_double(text: Column | str, default: float | None = 0.0) -> Column:
    """``text`` as DOUBLE, or ``default`` when it is not a number."""
    t = _col(text)
    value = F.when(is_number_text(t), F.trim(t).try_cast("double"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(float(default)))


def is_integer_text(text: Column | str) -> Column:
    """True when ``text`` is an optionally signed integer within 32 bits."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_TEXT) & t.try_cast("int").isNotNull(), F.lit(False))


def parse_int(text: Column | str, default: int | None = 0) -> Column:
    """``text`` as INT, or ``default`` when it is not a 32-bit integer."""
    t = _col(text)
    value = F.when(t.rlike(INTEGER_TEXT), t.try_cast("int"))
    if default is None:
        return value
    return F.coalesce(value, F.lit(int(default)))


def strict_int(text: Column | str, what: str = "value") -> Column:
    """``text`` as INT, failing the query when it is not a 32-bit integer."""
    t = _col(text)
    return F.when(is_integer_text(t), t.try_cast("int")).otherwise(
        F.raise_error(F.concat(F.lit(f"not an integer {what}: "), F.coalesce(t, F.lit("null"))))
    )


def csv_fields(line: Column | str) -> Column:
    """Fields of a CSV line as ``ARRAY<STRING>``.

    Commas inside double quotes do not split. A field wrapped in quotes loses
    them and a doubled quote inside it becomes one. Empty fields, a trailing
    one included, are kept as empty text.
    """
    raw = F.regexp_extract_all(_col(line), F.lit(_CSV_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            (F.length(f) >= 2) & f.startswith('"') & f.endswith('"'),
            F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"')),
        ).otherwise(f),
    )


def starts_with_digit(text: Column | str) -> Column:
    """True for a non-empty text whose first character is a decimal digit."""
    return F.coalesce(_col(text).rlike(r"^\p{Nd}"), F.lit(False))

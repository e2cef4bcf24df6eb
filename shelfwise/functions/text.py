"""Column expressions for cleaning text and coercing numbers.

All helpers return built-in Spark expressions, so they run inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A field of a ';'-separated line where double quotes toggle a quoted state
# in which ';' is text.  Each match starts at the separator in front of the
# field (the caller prepends one), so empty fields are kept.  Possessive
# quantifiers keep Java's matcher from deep recursion on long titles.
QUOTE_AWARE_FIELD = r';((?:[^;"]++|"[^"]*+"|"[^"]*+\z)*+)'

# Texts that are read as numbers.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
DECIMAL_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"
DIGITS_WITH_POINT_ZERO = r"^([0-9]+)(?:\.0)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters stripped from both ends of a field: space, tab,
# line feed, vertical tab, form feed and carriage return (Java's \s).
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_space(c) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def clean_text(c) -> Column:
    """Remove every double quote, strip surrounding white space; empty is null."""
    stripped = strip_space(F.translate(_col(c), '"', ""))
    return F.when(stripped != "", stripped)


def signed_long(c) -> Column:
    """The text as a bigint when it is an optional sign and digits, else null."""
    c = _col(c)
    return F.when(c.rlike(SIGNED_DIGITS), c.try_cast("bigint"))


def decimal_double(c) -> Column:
    """The text as a double when it is a plain decimal number such as 8 or 10.0.

    ``nan``, ``NA``, ``7d`` and exponents are not numbers here (a bare cast
    would accept ``nan`` and ``7d``).
    """
    c = _col(c)
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def year_int(c) -> Column:
    """Digits optionally followed by '.0' as an int; anything else is null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_WITH_POINT_ZERO),
                  F.regexp_extract(c, DIGITS_WITH_POINT_ZERO, 1).try_cast("int"))


def latin1_line(raw) -> Column:
    """Decode Latin-1 bytes and drop one trailing carriage return."""
    text = F.decode(_col(raw), "ISO-8859-1")
    return F.regexp_replace(text, r"\r\z", "")


def is_blank(c) -> Column:
    """True when the text is empty after stripping white space."""
    return strip_space(c) == ""


def quote_aware_fields(c, sep: str = ";") -> Column:
    """Split on ``sep`` (';' or ',') outside double quotes; quotes are kept in the fields."""
    return F.regexp_extract_all(F.concat(F.lit(sep), _col(c)), F.lit(QUOTE_AWARE_FIELD.replace(";", sep)), 1)


def naive_fields(c) -> Column:
    """Split on every ';', ignoring quotes."""
    return F.split(_col(c), ";", -1)


def book_number(c) -> Column:
    """An ISBN as its ten characters, however it was typed.

    Quotes, hyphens and white space go, a to z become upper case, and a valid
    13-digit number that starts with 978 becomes its 10-digit form.  Any other text
    stays as it then is; empty is null.
    """
    letters = "abcdefghijklmnopqrstuvwxyz"
    bare = F.translate(_col(c), letters + '"-' + WHITE_SPACE, letters.upper())
    digit = lambda place: F.substring(bare, place, 1).try_cast("int")
    long_sum = sum((digit(place) * (1 if place % 2 else 3) for place in range(2, 14)), digit(1))
    short_sum = sum((digit(place + 3) * place for place in range(2, 10)), digit(4))
    last = F.substring(F.lit("0123456789X"), short_sum % 11 + 1, F.lit(1))
    valid = bare.rlike("^978[0-9]{10}$") & (long_sum % 10 == 0)
    return F.when(valid, F.concat(F.substring(bare, 4, 9), last)).when(bare != "", bare)

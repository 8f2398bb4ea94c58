"""Checks and parses for numbers written as text.

Raw inputs carry junk (``12abc``, ``1,204``, `` 5``, Arabic-Indic digits), so every
parse is a pattern check followed by ``try_cast``: nothing throws under ANSI mode,
and a value that fails the check is null rather than silently coerced.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign and ASCII digits, nothing else (no spaces, no other digit scripts).
INTEGER_TEXT = "^[+-]?[0-9]+\\z"
# ASCII digits with an optional fraction and an optional exponent, e.g. 1000, 2.5, 1e3.
DECIMAL_NUMERAL = "^[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?\\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_integer_text(c: Column | str) -> Column:
    return _col(c).rlike(INTEGER_TEXT)


def int32_or_null(c: Column | str) -> Column:
    """The value as ``int`` if it is an optional sign plus ASCII digits within 32 bits."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("int"))


def int64_or_null(c: Column | str) -> Column:
    """The value as ``bigint`` if it is an optional sign plus ASCII digits within 64 bits."""
    col = _col(c)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast("bigint"))


def is_decimal_numeral(c: Column | str) -> Column:
    return _col(c).rlike(DECIMAL_NUMERAL)


def numeral_or_null(c: Column | str) -> Column:
    """The value as ``double`` if it is a decimal numeral, else null."""
    col = _col(c)
    return F.when(col.rlike(DECIMAL_NUMERAL), col.try_cast("double"))


def meets_short_guard(c: Column | str) -> Column:
    """At least two characters and a leading ASCII digit.

    This is the catalog jobs' guard on numeric fields: a one-digit value, or one that
    does not start with a digit, is not read at all.
    """
    col = _col(c)
    return F.coalesce((F.length(col) >= 2) & col.rlike("^[0-9]"), F.lit(False))


def guarded_numeral(c: Column | str) -> Column:
    """A double if the value meets the guard and is a decimal numeral, else null."""
    col = _col(c)
    return F.when(meets_short_guard(col), numeral_or_null(col))

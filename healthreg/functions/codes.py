"""Reading the registry's text codes.

Every registry column arrives as text. Codes are compared as exact text in
joins, but some rules read them as numbers: the managing state, integer
columns of the serving tables, weekly hours. These helpers state those rules
once, as built-in expressions that stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading and trailing white space (space, tab, CR, LF, VT, FF).
OUTER_WS = r"^\s+|\s+$"
# An optional sign followed by ASCII digits.
SIGNED_DIGITS = r"^[+-]?[0-9]+$"
# ASCII digits only.
DIGITS = r"^[0-9]+$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: str | Column) -> Column:
    """The text without outer white space (NULL stays NULL)."""
    return F.regexp_replace(_col(c), OUTER_WS, "")


def int_code(c: str | Column) -> Column:
    """Integer value of a code such as the managing state.

    Outer white space is ignored; the rest must be an optional sign and
    digits that fit 32 bits ('035', ' 35 ', '+35' give 35). Anything else,
    such as 'SP', '' or '35.0', gives NULL instead of an error, whatever the
    session's ANSI setting.
    """
    t = strip_ws(c)
    return F.when(t.rlike(SIGNED_DIGITS), t.try_cast("int"))


def is_int_text(c: str | Column) -> Column:
    """True when the (already stripped) text is a 32-bit integer literal."""
    c = _col(c)
    return c.rlike(SIGNED_DIGITS) & c.try_cast("int").isNotNull()


def flag(c: str | Column) -> Column:
    """A one-letter flag read without outer white space, in upper case."""
    return F.upper(strip_ws(c))


def hours(c: str | Column) -> Column:
    """Weekly hours: the integer of the text when it is only ASCII digits
    (outer white space ignored), otherwise 0."""
    t = strip_ws(c)
    return F.coalesce(F.when(t.rlike(DIGITS), t.try_cast("long")), F.lit(0).cast("long"))


def state_prefix(c: str | Column) -> Column:
    """The state part of a facility or municipality code: its first two characters."""
    return F.substring(_col(c), 1, 2)

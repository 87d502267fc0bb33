"""Lenient and strict readings of numeric text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A plain unsigned decimal: digits with an optional fractional part.
PLAIN_DECIMAL = r"^[0-9]+(\.[0-9]+)?\z"
#: Integer text with an optional sign.
INTEGER_TEXT = r"^[+-]?[0-9]+\z"
#: Decimal text with an optional sign.
DECIMAL_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def censored_float(text: Column | str) -> Column:
    """Reads a censored measurement such as ``<47`` as 47.0 (float).

    One leading ``<`` is removed; the rest must be a plain unsigned decimal, otherwise
    the result is NULL.  ``>30``, ``<<3``, ``n/a``, ``NaN``, ``5f``, ``1e1`` and `` 42``
    all give NULL: Spark's own cast would accept several of them.
    """
    rest = F.regexp_replace(_col(text), r"^<", "")
    return F.when(rest.rlike(PLAIN_DECIMAL), rest.cast("float"))


def is_integer_text(text: Column | str) -> Column:
    return _col(text).rlike(INTEGER_TEXT)


def is_decimal_text(text: Column | str) -> Column:
    return _col(text).rlike(DECIMAL_TEXT)


def whole_number(text: Column | str) -> Column:
    """Integer text as a long, NULL when the text is not an integer."""
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("long"))

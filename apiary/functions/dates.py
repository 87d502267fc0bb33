"""Calendar dates from feed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?"
    r"(?:Z|[+-][0-9]{2}:[0-9]{2})?\z"
)
_YEAR_MONTH = r"^[0-9]{4}-[0-9]{2}\z"
_YEAR = r"^[0-9]{4}\z"
_COMPACT = r"^[0-9]{8}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _day(text: Column) -> Column:
    """The date of a well-formed ``yyyy-MM-dd`` text.  A cast takes half the time of parsing by a pattern."""
    return text.try_cast("date")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / F.lit(86400)).cast("int"))


def event_date(text: Column | str) -> Column:
    """Reduces a sighting's ``eventDate`` text to a calendar date.

    The start of a ``start/end`` range is used.  Accepted forms: ``yyyy-MM-dd``;
    ``yyyy-MM-ddTHH:mm`` with optional ``:ss``, optional fraction and an optional ``Z``
    or ``+HH:MM`` offset, reduced to the UTC date of the instant (no zone means UTC);
    ``yyyy-MM`` (first of the month); ``yyyy`` (January 1); ``yyyyMMdd``.  Anything
    else, an impossible date, or surrounding blanks give NULL.
    """
    start = F.substring_index(_col(text), "/", 1)

    # The fraction never moves an instant across midnight, so it is dropped.
    seconds = F.when(F.substring(start, 17, 1) == ":", F.substring(start, 17, 3)).otherwise(":00")
    zone = F.when(F.substring(start, -6, 1).isin("+", "-"), F.substring(start, -6, 6)).otherwise("+00:00")
    instant = F.concat(F.substring(start, 1, 16), seconds, zone).try_cast("timestamp")

    return (
        F.when(start.rlike(_DATE), _day(start))
        .when(start.rlike(_DATETIME), utc_date(instant))
        .when(start.rlike(_YEAR_MONTH), _day(F.concat(start, F.lit("-01"))))
        .when(start.rlike(_YEAR), _day(F.concat(start, F.lit("-01-01"))))
        .when(start.rlike(_COMPACT), _day(F.concat_ws("-", F.substring(start, 1, 4), F.substring(start, 5, 2), F.substring(start, 7, 2))))
    )


def month_start(year: Column | str, month: Column | str) -> Column:
    """First day of a sample's month; NULL when the month is not 1-12."""
    y, m = _col(year), _col(month)
    return F.when(m.between(1, 12), F.make_date(y, m, F.lit(1)))

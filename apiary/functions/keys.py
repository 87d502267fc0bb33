"""Surrogate keys and pseudonyms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Text that stands for a NULL part inside a surrogate key.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*parts: Column | str) -> Column:
    """Lower-case hex MD5 of the parts as text, joined with ``-``.

    A NULL part is replaced by a fixed sentinel so that it still contributes a
    separator; ``concat_ws`` alone would silently drop it.
    """
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def timestamp_text(ts: Column | str) -> Column:
    """A timestamp written ``yyyy-MM-dd HH:mm:ss`` in the session time zone (UTC)."""
    return F.date_format(_col(ts), "yyyy-MM-dd HH:mm:ss")


def pseudonym(value: Column | str, salt: str = "") -> Column:
    """Lower-case hex SHA-256 of ``salt`` followed by the value; NULL stays NULL.

    Equal values give equal tokens, so grouping and counting still work.  Without a
    secret salt the token can be reversed by hashing candidate values, so this is
    pseudonymization, not anonymization.
    """
    return F.sha2(F.concat(F.lit(salt), _col(value).cast("string")), 256)

"""Code-table lookups as literal map expressions.

A literal ``map`` is evaluated inside the generated code of the stage, so decoding a
state or an organism never needs a join or a Python function.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from apiary import domain


def _literal_map(mapping: dict[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])


def _lookup(mapping: dict[str, str], key: Column, default: str) -> Column:
    return F.coalesce(F.try_element_at(_literal_map(mapping), key), F.lit(default))


def state_name(code: Column | str) -> Column:
    """Full name of a US state from its upper-case postal code; anything else is Unknown.

    Codes are matched exactly: lower case, surrounding blanks, ``DC`` and territories
    all decode to ``Unknown``.
    """
    return _lookup(domain.STATE_NAMES, F.col(code) if isinstance(code, str) else code, domain.UNKNOWN)


def country_of(state: Column | str) -> Column:
    """``US`` for a decoded state, ``Unknown`` otherwise."""
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s != domain.UNKNOWN, F.lit(domain.UNITED_STATES)).otherwise(F.lit(domain.UNKNOWN))


def continent_of(state: Column | str) -> Column:
    """``North America`` for a decoded state, ``Unknown`` otherwise."""
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s != domain.UNKNOWN, F.lit(domain.NORTH_AMERICA)).otherwise(F.lit(domain.UNKNOWN))


def organism_type(name: Column | str) -> Column:
    """``bee``, ``pest`` or ``virus`` for the known organisms, ``Unknown`` for the rest."""
    return _lookup(domain.ORGANISM_TYPES, F.col(name) if isinstance(name, str) else name, domain.UNKNOWN)


def organism_unit(name: Column | str) -> Column:
    """Unit of the measure recorded for an organism, ``Unknown`` for the rest."""
    return _lookup(domain.ORGANISM_UNITS, F.col(name) if isinstance(name, str) else name, domain.UNKNOWN)


def season(month: Column | str) -> Column:
    """Meteorological season of a month number; months outside 1-12 fall to autumn."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for name, months in domain.SEASON_MONTHS.items():
        cond = m.isin(*months)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(domain.OTHER_SEASON))


def decade(year: Column | str) -> Column:
    """The year rounded down to a multiple of ten."""
    y = F.col(year) if isinstance(year, str) else year
    return (y - y % 10).cast("int")


def spaced_label(label: Column | str) -> Column:
    """Replaces underscores with spaces and keeps case (``NORTH_AMERICA`` -> ``NORTH AMERICA``)."""
    c = F.col(label) if isinstance(label, str) else label
    return F.translate(c, "_", " ")

"""Joins and set operations used by the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def null_safe_match(left: DataFrame, right: DataFrame, columns: Sequence[str]):
    """Join condition equating every column with NULLs equal."""
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


def new_rows_only(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Distinct batch rows that equal no stored row, comparing all columns, NULLs equal.

    Plain ``=`` would let rows with a NULL field through again on every reload.  Spark
    plans the NULL-safe comparisons as ordinary equi-join keys (hash or sort-merge), so
    this never degrades to a nested loop.
    """
    cols = batch.columns
    b = batch.distinct().alias("b")
    s = stored.select(*cols).alias("s")
    return b.join(s, null_safe_match(b, s, cols), "left_anti").select(*[F.col(f"b.{c}").alias(c) for c in cols])


def replace_by_key(target: DataFrame, delta: DataFrame, key: Sequence[str] | str) -> DataFrame:
    """Removes every target row whose key occurs in the delta, then adds the delta."""
    keys = [key] if isinstance(key, str) else list(key)
    kept = target.join(delta.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(delta)


def restrict_to_keys(df: DataFrame, keys: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Rows whose key occurs in ``keys`` (a semi join: rows are never repeated)."""
    return df.join(keys, on, "left_semi")


def row_digest(df: DataFrame) -> Column:
    """A digest of all columns of a row; rows have equal digests if they are equal, NULLs included."""
    # Adding zero turns -0.0 into 0.0, which compares equal but is written differently.
    exact = {"float": lambda c: c + 0, "double": lambda c: c + 0, "timestamp": F.unix_micros}
    texts = [exact.get(t, lambda c: c)(F.col(f"`{c}`")).cast("string") for c, t in df.dtypes]
    # With their lengths before them, texts cannot run into each other.
    return F.md5(F.concat(*[F.coalesce(F.concat(F.length(x), F.lit(":"), x), F.lit("-")) for x in texts]))

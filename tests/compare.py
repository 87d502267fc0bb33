"""Result comparison for tests: bags of rows with a tolerance on floating values."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

FEED_TABLES = (
    "survey_rows", "sighting_rows", "landing_files", "organism_versions", "resent_files", "resent_sighting_rows", "resent_survey_rows")


def duckdb_over(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def normalize(rows, digits: int = 9):
    return [tuple(_norm(v, digits) for v in r) for r in rows]


def bag_difference(actual, expected, digits: int = 9):
    a, e = Counter(normalize(actual, digits)), Counter(normalize(expected, digits))
    return a - e, e - a

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from apiary.functions import censored_float, event_date, season, state_name, surrogate_key


def _one(spark, expr, values, schema="v string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-05-03", dt.date(2024, 5, 3)),
        ("2024-05-03/2024-05-09", dt.date(2024, 5, 3)),
        ("2024-05-03T10:15", dt.date(2024, 5, 3)),
        ("2024-05-03T10:15:00Z", dt.date(2024, 5, 3)),
        ("2024-05-03T10:15Z", dt.date(2024, 5, 3)),
        ("2024-05-03T23:30:00-05:00", dt.date(2024, 5, 4)),
        ("2024-05-03T01:30:00.25+02:00", dt.date(2024, 5, 2)),
        ("2024-05", dt.date(2024, 5, 1)),
        ("2024", dt.date(2024, 1, 1)),
        ("20240503", dt.date(2024, 5, 3)),
        ("", None),
        ("junk", None),
        ("n.d.", None),
        ("05/03/2024", None),
        (" 2024-05-03", None),
        ("2024-02-30", None),
        ("2024-13", None),
        ("2024-05-03t10:15", None),
        ("2024-05-03T10:15.5", None),
        ("2024-05-03\n", None),
        ("2024-05-03T10:15\n", None),
        (None, None),
    ],
)
def test_event_date(spark, text, expected):
    assert _one(spark, event_date, [text]) == [expected]


def test_event_date_ignores_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert _one(spark, event_date, ["2024-05-03T23:30:00-05:00", "2024-05-03T02:00:00Z"]) == [
            dt.date(2024, 5, 4),
            dt.date(2024, 5, 3),
        ]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_censored_percentiles(spark):
    values = ["<30", "12", "12.5", ">30", "<<3", "", "NaN", "5f", "1e1", " 42", "n/a", None]
    assert _one(spark, censored_float, values) == [30.0, 12.0, 12.5] + [None] * 9


def test_state_codes(spark):
    assert _one(spark, state_name, ["AL", "NY", "WY", "al", " AL", "DC", "PR", "XX", None]) == [
        "Alabama",
        "New York",
        "Wyoming",
    ] + ["Unknown"] * 6


def test_seasons(spark):
    got = _one(spark, season, [12, 1, 2, 3, 5, 6, 8, 9, 11, 0, 13, None], "v int")
    assert got == ["winter"] * 3 + ["spring"] * 2 + ["summer"] * 2 + ["autumn"] * 5


@pytest.mark.parametrize(
    "parts, key",
    [
        (["2024-01-01"], "f867f4b1ba30bf4bbed342c32b89110c"),
        (["North America", "US", "Alabama", "Lee"], "2803a371b49b228c7291779f9d152427"),
        (["NORTH AMERICA", "US", "Alabama", "Lee"], "5bb57f65f0919a916882782c00efa48f"),
        (["Varroa", "2025-01-01 00:00:00"], "d73abee57f5f959d2a58b471a7bd38b4"),
    ],
)
def test_surrogate_keys(spark, parts, key):
    df = spark.createDataFrame([tuple(parts)], ", ".join(f"p{i} string" for i in range(len(parts))))
    assert df.select(surrogate_key(*df.columns)).first()[0] == key


def test_surrogate_key_keeps_null_parts_apart(spark):
    df = spark.createDataFrame([("a", None, "b"), ("a", "b", None)], "x string, y string, z string")
    keys = [r[0] for r in df.select(surrogate_key("x", "y", "z")).collect()]
    assert keys[0] != keys[1]


def test_event_dates_are_cast_not_parsed_by_patterns(spark):
    """Patterns take twice the time, and every table of sightings reads these dates."""
    rows = spark.range(1).select(event_date(F.concat(F.lit("2024-05-0"), F.col("id") + 1, F.lit("T23:30:00.5-05:00"))).alias("day"))
    assert not re.search("(get|try_?to)_?timestamp", rows._jdf.queryExecution().analyzed().toString().lower())
    assert str(rows.first().day) == "2024-05-02"

"""Incremental loads, replace-by-key and planted data-test violations (made-up rows)."""

import datetime as dt
from apiary.operators.relational import new_rows_only, replace_by_key
from tests.rows import sample, sightings


def test_new_rows_only_compares_nulls_as_equal(spark):
    stored = spark.createDataFrame([(1, None), (2, "b")], "a int, b string")
    batch = spark.createDataFrame([(1, None), (1, None), (3, None), (2, "b")], "a int, b string")
    assert sorted(map(tuple, new_rows_only(batch, stored).collect())) == [(3, None)]


def test_replace_by_key(spark):
    target = spark.createDataFrame([("A", 1), ("A", 2), ("B", 3)], "k string, v int")
    delta = spark.createDataFrame([("A", 9)], "k string, v int")
    assert sorted(map(tuple, replace_by_key(target, delta, "k").collect())) == [("A", 9), ("B", 3)]

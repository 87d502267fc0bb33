"""The versioned organism dimension over four runs (names and units made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from apiary import domain
from apiary.plans.dimensions import current_versions, scd2_merge

T1, T2, T3, T4 = (dt.datetime(2025, 1, d) for d in (1, 2, 3, 4))


def _source(spark, rows):
    return spark.createDataFrame(rows, "Type string, Name string, ScientificName string, Unit string")


def _run(spark, history):
    state = spark.createDataFrame([], domain.ORGANISM_SCHEMA)
    sizes = []
    a1 = ("pest", "A", "NA", "u1")
    b = ("pest", "B", "NA", "ub")
    for as_of, rows in ((T1, [a1, b]), (T2, [a1, b]), (T3, [("pest", "A", "NA", "u2"), b]), (T4, [("pest", "A", "NA", "u3")])):
        state = scd2_merge(state, _source(spark, rows), as_of, history).checkpoint()
        sizes.append(state.count())
    return state, sizes


@pytest.mark.parametrize("history, sizes", [("full", [2, 2, 3, 4]), ("previous", [2, 2, 3, 3])])
def test_history(spark, history, sizes):
    state, got = _run(spark, history)
    assert got == sizes
    current = {(r.Name, r.valid_from, r.Unit) for r in state.filter("is_current = 1").collect()}
    assert current == {("A", T4, "u3"), ("B", T1, "ub")}
    assert state.groupBy("Name").agg(F.sum("is_current").alias("n")).filter("n <> 1").count() == 0


def test_rerun_with_same_source_changes_nothing(spark):
    state, _ = _run(spark, "full")
    again = scd2_merge(state, _source(spark, [("pest", "A", "NA", "u3")]), dt.datetime(2025, 2, 1))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, state.collect()))


def test_new_version_key(spark):
    state = spark.createDataFrame([], domain.ORGANISM_SCHEMA)
    merged = scd2_merge(state, _source(spark, [("pest", "Varroa", "NA", "u")]), dt.datetime(2025, 1, 1))
    assert merged.first()["OrganismKey"] == "d73abee57f5f959d2a58b471a7bd38b4"


def test_one_current_version_per_name(spark):
    rows = [
        ("k1", "virus", "cbpv", "NA", "%", dt.datetime(2024, 1, 1), None, 1),
        ("k2", "virus", "cbpv", "NA", "%", dt.datetime(2024, 2, 1), None, 1),
        ("k0", "virus", "cbpv", "NA", "%", dt.datetime(2023, 1, 1), dt.datetime(2024, 1, 1), 0),
    ]
    state = spark.createDataFrame(rows, domain.ORGANISM_SCHEMA)
    assert [r.OrganismKey for r in current_versions(state).collect()] == ["k2"]

"""Catalog tables, and warehouses updated load by load; all rows are made up."""

import datetime as dt
import os
import random
import re
import threading

from pyspark.sql import functions as F
from apiary.plans.staging import occurrences_from_lines, samples_from_lines
from apiary.sources.storage import CatalogTables
from tests.rows import sample, sighting, sightings, survey


def bag(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_appended_rows_are_new_and_stay(spark):
    """Nulls, repeated rows, late years, negative zero, over several sessions."""
    store = CatalogTables(spark)
    rows = lambda *x: spark.createDataFrame(x, "year int, name string, value double")
    store.append_new("t", rows((2024, "a", 1.0), (2024, "a", 1.0), (None, None, None), (2023, "b", 0.0)), "year")
    later = CatalogTables(spark.newSession(), store.database)
    later.append_new("t", rows((2024, "a", 1.0), (None, None, None), (1999, "late", 2.0), (2023, "b", -0.0), (2024, "a", None)), "year")
    assert bag(store.read("t")) == bag(rows((2024, "a", 1.0), (None, None, None), (2023, "b", 0.0), (1999, "late", 2.0), (2024, "a", None)))
    assert later.read("t").columns == ["year", "name", "value"]
    assert bag(store.append_new("t", rows(), "year")) == bag(later.read("t"))


def test_a_stopped_load_is_not_shown_and_then_made_up_for(spark, monkeypatch):
    store, rows = CatalogTables(spark), lambda n: spark.range(n).withColumn("text", F.lit("x"))
    store.append_new("t", rows(3))
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTables, "_show", lambda *_: 1 / 0)  # the rows are written, the view is not pointed at them
        try:
            store.append_new("t", rows(10))
        except ZeroDivisionError:
            pass
    assert store.read("t").count() == 3
    assert store.append_new("t", rows(12)).count() == 12


def test_a_load_does_not_move_the_stored_rows(spark):
    store = CatalogTables(spark)
    rows = spark.range(1000).select("id", (F.col("id") % 9 + 2000).cast("int").alias("year"))
    store.append_new("t", rows, "year")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables that are large
    try:
        plan = store._not_stored("t__a", rows.where("year = 2003"), "year")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The stored rows are the last branch of the plan: nothing after the new rows' leaf moves data.
    new, stored = plan.rsplit("Range (", 1)
    assert "Exchange" in new and "Exchange" not in stored and "Bucketed: true" in stored
    assert re.search(r"PartitionFilters: \[[^]]*= 2003", stored)


def test_new_rows_are_moved_once(spark):
    """Repeats among them are found where they are written."""
    store, rows = CatalogTables(spark), spark.range(1000).selectExpr("id % 500 as id", "cast(id % 5 + 2000 as int) as year")
    store._create("t__a", rows.schema, "year", grows=True)
    assert store._not_stored("t__a", rows, "year")._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(") == 1
    assert store.append_new("t", rows, "year").count() == 500


def test_rows_are_removed_without_moving_the_others(spark, monkeypatch):
    store, rows = CatalogTables(spark), lambda *x: spark.createDataFrame(x, "year int, name string, value double")
    store.append_new("t", rows((2024, "a", 1.0), (None, None, None), (2023, "b", 0.0), (2023, "c", None)), "year")
    with monkeypatch.context() as patch:
        patch.setattr(CatalogTables, "_digested", lambda *_: 1 / 0)
        store.remove("t", rows((None, None, None), (2023, "b", -0.0), (2023, "never stored", None)), "year")
    assert bag(store.read("t")) == bag(rows((2024, "a", 1.0), (2023, "c", None)))
    assert store.append_new("t", rows((2023, "b", 0.0), (2023, "c", None)), "year").count() == 3


def test_readers_find_a_whole_table_while_it_is_replaced(spark):
    store, seen, done = CatalogTables(spark), [], threading.Event()
    store.replace("t", spark.range(1000))

    def read():
        while not done.is_set():
            seen.append(spark.newSession().table(f"{store.database}.t").count())

    reader = threading.Thread(target=read)
    reader.start()
    for n in (2000, 1000, 2000, 1000):
        store.replace("t", spark.range(n))
    done.set()
    reader.join()
    assert seen and set(seen) <= {1000, 2000}


def loads(spark):
    """Four loads: among them a late sample, a corrected count, a new place for a known county and
    point, a repeated row, and a new name for a species."""
    lee = lambda i, count, **more: sighting(i, "2024-05-03", count, "Alabama", "Lee", "32.5", "-85.25", **more)
    return [
        (survey(spark, [sample("2024", "1", "January", "AL", "Lee", "2", None, abpv="<5")]), sightings(spark, [lee(1, "2")])),
        (survey(spark, [sample("2009", "7", "July", "AL", "Lee", "2"), sample("2024", "1", "January", "AL", "Lee", "2", None, abpv="<5")]),
         sightings(spark, [lee(1, "3"), lee(1, "2")])),
        (survey(spark, [sample("2024", "2", "February", "FL", "Lee", "-1")]),
         sightings(spark, [sighting(2, "2024-06-03", "4", "Georgia", "Troup", "32.5", "-85.25"), sighting(3, None, "1", "Florida", "Lee", "26.5", "-81.5")])),
        (None, sightings(spark, [lee(5, "9", scientificName="Apis mellifera ligustica Spinola, 1806"), lee(6, "9")])),
    ]

"""Late, repeated and corrected files, and what the feeds say together; all rows are made up."""

import datetime as dt

import pytest

from apiary.operators.cleaning import clean_occurrences, clean_samples
from apiary.plans import forecast, loads, reports, revisions
from apiary.sources.storage import CatalogTables
from tests.rows import LANDING, sample, sighting, sightings, survey


def seen(number, count="1", year=2024, county="Lee", **other):
    return sighting(number, f"{year}-05-03", count, "Alabama", county, "32.5", "-85.25", **other)


def landed(spark, *names, feed="gbif"):
    return spark.createDataFrame(
        [(name, feed, dt.datetime(2024, 1, i + 1, tzinfo=dt.timezone.utc), 1, None, None) for i, name in enumerate(names)], LANDING)


def test_late_lines_are_older_than_their_file(spark):
    rows = sightings(spark, [seen(1), seen(2, year=2023), seen(2, year=2023), seen(3, count="0", year=2023)], "a.tsv")
    found = loads.late_sightings(rows, landed(spark, "a.tsv", "empty.tsv")).collect()
    assert {tuple(r) for r in found} == {("a.tsv", 2024, 3, 2), ("empty.tsv", 2024, 0, 0)}


def test_a_file_is_repeated_only_if_one_earlier_file_holds_it_all(spark):
    files = {
        "1": [1, 2, 3], "2": [4, 5], "copy": [3, 2, 1, 1], "cut": [2], "joined": [1, 4], "new": [6], "rejected": [], "more": [1, 2, 3, 7]}
    rows = [seen(n, landing_file=name) for name, numbers in files.items() for n in numbers]
    rows.append(seen(1, count="0", landing_file="rejected"))
    found = loads.repeated_landings(
        loads.cleaned_file_rows(survey(spark, []), sightings(spark, rows)), landed(spark, *files))
    assert {tuple(r) for r in found.collect()} == {("copy", "gbif", 3, "1"), ("cut", "gbif", 1, "1")}


@pytest.mark.parametrize("order", [["a", "b", "c"], ["c", "a", "b"], None])
def test_a_correction_replaces_the_record_however_files_are_merged(spark, tmp_path, order):
    rows = {
        "a": [seen(1, "5"), seen(2, "1"), seen(3, "4")],
        "b": [seen(1, "7"), seen(3, "0")],  # a count of 0 is rejected and corrects nothing
        "c": [seen(1, "5")]}  # the first file's record, sent again
    log, store = landed(spark, "a", "b", "c"), CatalogTables(spark)
    if order is None:
        everything = [{**r, "landing_file": name} for name, part in rows.items() for r in part]
        current = revisions.merge_revisions(store, sightings(spark, everything), log)
    else:
        for name in order:
            current = revisions.merge_revisions(store, sightings(spark, rows[name], name), log)
    assert {(r.gbifID, r.individualCount) for r in current.collect()} == {(1, 7), (2, 1), (3, 4)}


def test_correlation_pairs_places_and_years(spark):
    levels = [("Lee", "1"), ("Lee", "3"), ("Pike", "4"), ("Polk", "6"), ("Clay", "9")]
    samples = clean_samples(survey(spark, [sample("2024", "1", "January", "AL", c, v, dwv="<5") for c, v in levels]))
    staged = clean_occurrences(sightings(spark, [seen(1, "30", county="Lee"), seen(2, "20", county="Pike"), seen(3, "10", county="Polk")]))
    found = {r.pest_name: (r.pairs, r.correlation) for r in reports.pest_correlation(samples, staged).collect()}
    assert len(found) == 12
    assert found["Varroa"] == (3, pytest.approx(-1))
    assert found["dwv"] == (3, None) and found["abpv"] == (0, None)
    assert len(reports.pest_correlation(samples.limit(0), staged).collect()) == 12


def test_forecast_ignores_what_comes_later(spark):
    samples = clean_samples(survey(spark, [sample(str(y), "1", "January", "AL", "Lee", "2") for y in range(2016, 2025)]))
    numbers = iter(range(10_000))
    counts = {"Lee": 9, "Pike": 3, "Polk": 1}
    past = [seen(next(numbers), year=y, county=c) for y in range(2015, 2024) for c, n in counts.items() for _ in range(n)]
    later = [seen(next(numbers), year=2024, county=c) for c in ("Polk", "Polk", "Clay")]
    predict = lambda rows, surveys: {
        r.county: (r.sightings, r.predicted) for r in forecast.predict_sightings(surveys, clean_occurrences(sightings(spark, rows)), 2023).collect()}
    known, unknown = predict(past + later, samples), predict(past, samples.filter("sample_year < 2024"))
    assert {c: n for c, (n, _) in known.items()} == {"Lee": 0, "Pike": 0, "Polk": 2}
    assert known["Lee"][1] > known["Pike"][1] > known["Polk"][1]
    assert {c: p for c, (_, p) in known.items()} == pytest.approx({c: p for c, (_, p) in unknown.items()})
    assert predict([], samples) == {}


def test_versions_of_a_record_are_moved_once(spark):
    log = spark.createDataFrame([], LANDING)
    versions = revisions.with_valid(revisions.sighting_versions(sightings(spark, [sighting(1, "2024-05-03", "2", "Alabama", "Lee", "32.5", "-85.25")]), log))
    assert versions._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(gbifID") == 1
    assert [r.valid for r in versions.select("valid").collect()] == [True]

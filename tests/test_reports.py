"""Reports and load bookkeeping on a few lines, worked out by hand; all rows are made up."""

import datetime as dt

import pytest

from apiary.operators.cleaning import clean_occurrences, clean_samples, quarantine_occurrences, quarantine_samples
from apiary.plans import loads, reports, staging
from tests.rows import LANDING, sample, sighting, sightings, survey


def rows(df):
    return {tuple(r) for r in df.collect()}


def filed(row, name):
    return {**row, "landing_file": name}


def at(day):
    return dt.datetime(2024, 1, day, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def survey_lines(spark):
    return survey(spark, [
        sample("2023", "2", "February", "AL", "Lee", "2", "1", dwv="40"),
        sample("2023", "7", "July", "AL", "Lee", "4", None, dwv="<20"),
        sample("2023", "7", "July", "AL", "Lee", "4", None, dwv="<20"),
        sample("2024", "7", "July", "ZZ", "Pike", "1", "3"),
        sample(None, "7", "July", "AL", "Lee", "9", "9"),
        sample("2024", "7", "July", "AL", None, "9", "9"),
    ])


@pytest.fixture(scope="module")
def sighting_lines(spark):
    seen = lambda number, date, count="2", **other: sighting(number, date, count, "Alabama", "Lee", "32.5", "-85.25", **other)
    return sightings(spark, [
        seen(1, "1999-12-31"), seen(2, "2001-05-03", "3"), seen(3, "2001-05-30T08:00:00"), seen(4, "2009-06-01/2009-06-04"),
        seen(4, "2009-06-01/2009-06-04"), seen(5, "2001-05-03", "0"), seen(6, "2001-05-03", countryCode="CA"),
        seen(7, "2001-05-03", species="Apis cerana"), seen(8, None, year="2001", month="5"),
    ])


def test_quarantine_names_the_first_broken_rule(survey_lines, sighting_lines):
    assert {r[1] for r in rows(quarantine_samples(survey_lines))} == {6, 7}
    assert {r[2:] for r in rows(quarantine_occurrences(sighting_lines))} == {(5, "bad_count"), (6, "not_us"), (7, "not_honey_bee")}


def test_file_report_counts_lines(spark, survey_lines, sighting_lines):
    log = spark.createDataFrame(
        [("APHIS_a.csv", "aphis", at(1), 1, None, None), ("GBIF_a.tsv", "gbif", at(2), 1, None, None), ("empty.tsv", "gbif", at(3), 0, None, None)], LANDING)
    assert rows(loads.file_report(survey_lines, sighting_lines, log)) == {
        ("APHIS_a.csv", "aphis", 6, 2, 4, 3, 1), ("GBIF_a.tsv", "gbif", 9, 3, 6, 5, 1), ("empty.tsv", "gbif", 0, 0, 0, 0, 0)}


def test_reload_queue_follows_arrival_not_names(spark):
    log = spark.createDataFrame([
        ("b", "gbif", at(1), 1, at(2), None), ("a", "gbif", at(3), 1, None, None), ("done", "gbif", at(1), 1, at(2), at(3)), ("c", "aphis", at(9), 1, None, None)], LANDING)
    found = {(r.file_name, r.reason, r.reload_order) for r in loads.files_to_reload(log).collect()}
    assert found == {("b", "interrupted", 1), ("a", "new", 2), ("c", "new", 1)}


def test_sightings_by_decade_and_month(sighting_lines):
    staged = staging.staged_occurrences(clean_occurrences(sighting_lines))
    assert rows(reports.bee_sightings_by_decade(staged)) == {("Alabama", 1990, 1, 2), ("Alabama", 2000, 3, 7), ("Alabama", None, 1, 2)}
    assert rows(reports.bee_sightings_by_month(staged)) == {
        ("Alabama", dt.date(1999, 12, 1), 1, 2), ("Alabama", dt.date(2001, 5, 1), 2, 5), ("Alabama", dt.date(2009, 6, 1), 1, 2)}


def test_state_trend_and_virus_profile(survey_lines):
    samples = staging.samples_from_lines(survey_lines)
    assert samples.count() == clean_samples(survey_lines).distinct().count() == 3
    assert rows(reports.state_trend(samples)) == {("Alabama", 2023, 2, 3.0, 0.5), ("Unknown", 2024, 1, 1.0, 3.0)}
    profile = {r[:3]: r[3:] for r in rows(reports.virus_profile(staging.samples_long(samples)))}
    assert profile["Alabama", "Lee", "dwv"] == (2, 30.0) and profile["Unknown", "Pike", "dwv"] == (0, None)
    assert len(profile) == 20


def test_seasonal_levels_ignore_bees(spark):
    fact = spark.createDataFrame(
        [("v", "l", "jan", 2.0), ("v", "l", "dec", 4.0), ("v", "l", "jul", None), ("b", "l", "jul", 9.0), (None, "l", "jul", 1.0)],
        "OrganismKey string, LocationKey string, DateKey string, Occurrence double")
    organisms = spark.createDataFrame([("v", "pest", "Varroa"), ("b", "bee", "Apis mellifera")], "OrganismKey string, Type string, Name string")
    dates = spark.createDataFrame([("jan", dt.date(2024, 1, 1)), ("dec", dt.date(2023, 12, 1)), ("jul", dt.date(2024, 7, 1))], "DateKey string, FullDate date")
    found = {(r.OrganismName, r.fact_rows, r.mean_occurrence) for r in reports.seasonal_levels(fact, organisms, dates).collect()}
    assert found == {("Varroa", 2, 3.0), ("Varroa", 1, None)}

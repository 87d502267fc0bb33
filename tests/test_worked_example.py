"""A hand-checked star: six survey lines and ten sighting lines (all made up).

The numbers follow from the warehouse's rules: county names join across states, the
location key covers a place while the dimension has a row per point, and the fact
merges equal observations.  Lee really has 25 bees; merging leaves 15 and the two
points of its sighting key double that to 30.
"""

import pytest
from pyspark.sql import functions as F

from apiary.plans.questions import _fact_pairs, pest_ranking, scorecard, top_virus_counties_from_star
from apiary.plans.star import build_star
from tests.rows import NOW, feeds, sample, sighting, sightings, survey


@pytest.fixture(scope="module")
def star(spark):
    s = survey(
        spark,
        [
            sample("2024", "1", "January", "AL", "Lee", "2", "0.5", abpv="40", dwv="<20"),
            sample("2024", "1", "January", "AL", "Lee", "2", "0.5", abpv="40", dwv="<20"),
            sample("2024", "1", "January", "AR", "Lee", "6", "1.5", abpv="60"),
            sample("2024", "7", "July", "CA", "Kern", "1", None, abpv="80", dwv="n/a"),
            sample("2019", "10", "October", "DC", "Capitol", "9", "3", abpv="10"),
            sample("2024", "4", "April", "TX", None, "5", "1", abpv="50", dwv="50"),
        ],
    )
    g = sightings(
        spark,
        [
            sighting(1, "2024-05-03", "10", "Alabama", "Lee", "32.5", "-85.25"),
            sighting(2, "2024-05-03T10:15:00", "10", "Alabama", "Lee", "32.75", "-85.5"),
            sighting(3, "2024-06-01/2024-06-09", "5", "Alabama", "Lee", "32.5", "-85.25"),
            sighting(4, "2024-07-01", "7", "California", "Kern", "35.25", "-119"),
            sighting(5, "2023-12-24", "3", "California", "Kern", "35.25", "-119"),
            sighting(5, "2023-12-24", "3", "California", "Kern", "35.25", "-119"),
            sighting(6, "2024-07-01", "0", "California", "Kern", "35.25", "-119"),
            sighting(7, "2024-07-01", "1", "California", "Kern", "91", "-119"),
            sighting(8, "2024-07-01", "1", "California", "Kern", "35.25", "-119", countryCode="MX"),
            sighting(9, "2024-07-01", "1", "California", "Kern", "35.25", "-119", species="Apis cerana"),
        ],
    )
    return build_star(feeds(spark, s, g), NOW)


def test_counts(star):
    assert star.samples.count() == 4
    assert star.samples_long.count() == 48
    assert star.staged_occurrences.count() == 5
    assert star.dim_date.count() == 6
    assert star.organisms.count() == 13
    assert star.dim_location.count() == 7
    assert star.dim_location.select("LocationKey").distinct().count() == 6
    lee = star.dim_location.filter(F.col("County") == "Lee")
    assert lee.count() == 4 and lee.select("LocationKey").distinct().count() == 3


def test_fact(star):
    fact = star.fact
    assert fact.count() == 88
    assert fact.filter(F.col("Occurrence").isNull()).count() == 54
    assert fact.filter(F.col("OrganismKey").isNull() | F.col("LocationKey").isNull()).count() == 0


def test_top_virus_counties(star):
    rows = [tuple(r) for r in top_virus_counties_from_star(star, 2024, 3).collect()]
    assert rows == [("Kern", 80.0, 7.0), ("Lee", 40.0, 30.0)]


def test_pest_rankings(star):
    assert [tuple(r) for r in pest_ranking(star, "Varroa", 5, False).collect()] == [("Kern", 1.0, 10.0), ("Lee", 4.0, 30.0)]
    assert [tuple(r) for r in pest_ranking(star, "Varroa", 5, True).collect()] == [("Lee", 4.0, 30.0), ("Kern", 1.0, 10.0)]
    assert [tuple(r) for r in pest_ranking(star, "Nosema", 5, False).collect()] == [("Kern", 0.0, 10.0), ("Lee", 1.0, 30.0)]


def test_scorecard(star):
    rows = [tuple(r) for r in scorecard(star).collect()]
    assert [r[0] for r in rows] == ["Lee", "Kern"]
    assert rows[0][1:] == pytest.approx((30.0, 0.5, 0.125, 480.0, 480.625))
    assert rows[1][1:] == pytest.approx((10.0, 1 / 12, 0.0, 160.0, 160 + 1 / 12))


def test_float_measures_widen_exactly(spark):
    s = survey(spark, [sample("2024", "1", "January", "AL", "Lee", "1.24", "0")])
    g = sightings(spark, [sighting(1, "2024-01-05", "1", "Alabama", "Lee", "30", "-85")])
    star = build_star(feeds(spark, s, g), NOW)
    values = {r[0] for r in star.fact.select("Occurrence").collect()}
    assert 1.2400000095367432 in values


def test_questions_add_up_the_fact(spark, star):
    """Also where two county names share one location key: X + Y-Z and X-Y + Z."""
    s = survey(spark, [
        sample("2024", "1", "January", "AL", "Y-Z", "2", "0.5", abpv="40"),
        sample("2024", "1", "January", "AL", "Z", "2", "0.5", abpv="60"),
    ])
    g = sightings(spark, [
        sighting(1, "2024-05-03", "10", "X", "Y-Z", "32.5", "-85.25"),
        sighting(2, "2024-05-03", "4", "X-Y", "Z", "32.75", "-85.5"),
    ])
    clash = build_star(feeds(spark, s, g), NOW)
    shared = clash.dim_location.filter("State like 'X%'").select("LocationKey").distinct().collect()
    assert len(shared) == 1
    varroa = clash.organisms.filter("Name = 'Varroa'").select("OrganismKey")
    assert clash.fact.filter(F.col("LocationKey") == shared[0][0]).join(varroa, "OrganismKey").count() == 1
    pair = ["OrganismKey", "LocationKey"]
    for one in (star, clash):
        found = {tuple(r[:2]): tuple(r[2:]) for r in _fact_pairs(one, None).collect()}
        facts = one.fact.dropna(subset=pair).groupBy(*pair).agg(F.sum("Occurrence"), F.count("Occurrence"), F.count("*"))
        expected = {tuple(r[:2]): tuple(r[2:]) for r in facts.collect()}
        assert found.keys() == expected.keys()
        for key, sums in expected.items():
            assert found[key] == pytest.approx(sums)


def test_a_job_builds_only_the_models_it_needs(spark):
    kept = []
    s = survey(spark, [sample("2024", "1", "January", "AL", "Lee", "1.24", "0")])
    star = build_star(feeds(spark, s, None), NOW, keep=lambda df: kept.append(df) or df)
    assert star.samples_long.count() == 12
    assert len(kept) == 1

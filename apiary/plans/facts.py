"""The observation fact and the diagnostics of its key lookups."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apiary.functions import event_date, month_start
from apiary.operators.reshape import spread
from apiary.plans.dimensions import date_key

FACT_COLUMNS = ("OrganismKey", "LocationKey", "DateKey", "Occurrence")


def _sighting_lookups(organisms: DataFrame, dim_location: DataFrame):
    """Organism keys by scientific name, and location keys by point (some rows may repeat)."""
    current = organisms.filter(F.col("is_current") == 1)
    by_scientific_name = current.select(F.col("ScientificName").alias("scientificName"), "OrganismKey").distinct()
    by_point = dim_location.filter(F.col("Latitude").isNotNull() & F.col("Longitude").isNotNull()).select(
        "Latitude", "Longitude", "LocationKey")
    return by_scientific_name, by_point


def _sample_lookups(organisms: DataFrame, dim_location: DataFrame):
    current = organisms.filter(F.col("is_current") == 1)
    by_name = current.select(F.col("Name").alias("pest_name"), "OrganismKey").distinct()
    by_county = dim_location.select("County", "LocationKey").distinct()
    return by_name, by_county


def sighting_measures(occurrences: DataFrame) -> DataFrame:
    """What a sighting contributes to the fact, before key lookups (duplicates merged)."""
    return occurrences.select(
        "scientificName",
        F.col("decimalLatitude").alias("Latitude"),
        F.col("decimalLongitude").alias("Longitude"),
        event_date("eventDate").alias("FullDate"),
        F.col("individualCount").cast("double").alias("Occurrence"),
    )


def sample_measures(samples_long_df: DataFrame) -> DataFrame:
    """What a long sample row contributes to the fact, before key lookups.

    The float measure is widened to double, so 1.24 becomes 1.2400000095367432.
    """
    return samples_long_df.select(
        "pest_name",
        F.col("sampling_county").alias("County"),
        month_start("sample_year", "sample_month_number").alias("FullDate"),
        F.col("value").cast("double").alias("Occurrence"),
    )


@dataclass(frozen=True)
class FactParts:
    """What both feeds contribute to the fact, before location keys multiply it.

    ``seen``: sightings with organism and date keys, still carrying their point.
    ``measured``: distinct sample rows with organism and date keys, still carrying their
    ``County``, and with ``_meets``: whether they can equal a sighting (their organism key is
    one that sightings use, or missing).  ``point_keys`` and ``county_keys`` are the location
    keys of a point and of a county name, the latter with ``_shared``: whether any key of the
    county serves another county name too.

    Sample rows are distinct before the county join.  After it, two of them can only be equal
    if their counties share a key, or have none; and one can only equal a sighting if sightings
    use its organism key.  Only those rows need another deduplication.
    """

    seen: DataFrame
    measured: DataFrame
    point_keys: DataFrame
    county_keys: DataFrame

    def kept(self, keep: Callable[[DataFrame], DataFrame]) -> FactParts:
        """With ``keep`` applied to what several steps read."""
        return replace(self, measured=keep(self.measured), county_keys=keep(self.county_keys))


def fact_parts(
    occurrences: DataFrame, samples_long_df: DataFrame, dim_location: DataFrame, organisms: DataFrame
) -> FactParts:
    by_scientific_name, by_point = _sighting_lookups(organisms, dim_location)
    seen = (
        sighting_measures(occurrences)
        .withColumn("DateKey", date_key("FullDate"))
        .join(by_scientific_name, "scientificName", "left")
        .select("OrganismKey", "Latitude", "Longitude", "DateKey", "Occurrence")
    )
    by_name, by_county = _sample_lookups(organisms, dim_location)
    resolved = (
        sample_measures(samples_long_df)
        .withColumn("DateKey", date_key("FullDate"))
        .join(by_name, "pest_name", "left")
        .select("OrganismKey", "County", "DateKey", "Occurrence")
    )
    seen_names = occurrences.select("scientificName").distinct()
    sighting_keys = by_scientific_name.join(seen_names, "scientificName", "left_semi").select("OrganismKey").distinct()
    measured = resolved.distinct().join(sighting_keys.withColumn("_seen", F.lit(True)), "OrganismKey", "left").withColumn(
        "_meets", F.col("OrganismKey").isNull() | F.col("_seen").isNotNull())
    return FactParts(seen, measured.drop("_seen"), by_point, _with_shared_flag(by_county))


def _with_shared_flag(by_county: DataFrame) -> DataFrame:
    of_key, of_county = Window.partitionBy("LocationKey"), Window.partitionBy("County")
    several = by_county.withColumn("_several", F.min("County").over(of_key) != F.max("County").over(of_key))
    return several.withColumn("_shared", F.max("_several").over(of_county)).drop("_several")


def single_samples(parts: FactParts) -> tuple[DataFrame, DataFrame]:
    """Sample rows whose facts nothing else brings, and the location keys of their counties."""
    keys = parts.county_keys.filter("not _shared").drop("_shared")
    return parts.measured.filter("not _meets").drop("_meets"), keys


def repeated_facts(parts: FactParts, dates: DataFrame | None = None) -> DataFrame:
    """The distinct facts of all sightings and of the samples that ``single_samples`` leaves out.

    Equal facts have the same date and measure.  So rows are dealt to tasks by these two before
    location keys multiply them, and the many rows after that are compared where they arise.
    With ``dates``, only facts of its ``DateKey``.
    """
    alone = parts.county_keys.filter("not _shared").select("County", F.lit(True).alias("_alone")).distinct()
    samples = parts.measured.join(alone, "County", "left").filter("_meets or _alone is null").drop("_meets", "_alone")
    rows = parts.seen.unionByName(samples, allowMissingColumns=True)
    if dates is not None:
        rows = rows.join(dates.select("DateKey"), "DateKey", "left_semi")
    dealt = spread(rows.withColumn("_deal", F.hash("DateKey", "Occurrence")), "_deal").distinct()
    county_keys = parts.county_keys.select("County", F.col("LocationKey").alias("_county_key"))
    return (
        dealt.join(county_keys, "County", "left")
        .join(parts.point_keys, ["Latitude", "Longitude"], "left")
        .select("OrganismKey", F.coalesce("LocationKey", "_county_key").alias("LocationKey"), "DateKey", "Occurrence", "_deal")
        .distinct()
        .drop("_deal")
    )


def combine_fact(parts: FactParts) -> DataFrame:
    """Distinct union of the two sides; see ``FactParts`` for what can repeat."""
    samples, keys = single_samples(parts)
    return spread(samples).join(keys, "County").select(*FACT_COLUMNS).unionByName(repeated_facts(parts))


def fact_observations(
    occurrences: DataFrame,
    samples_long_df: DataFrame,
    dim_location: DataFrame,
    organisms: DataFrame,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Distinct (OrganismKey, LocationKey, DateKey, Occurrence) over both feeds.

    Sightings find their organism by scientific name among current versions, and every
    location row at exactly the same coordinates.  Long samples find their organism by
    name and every location row with the same county name, in any state.  A lookup
    with no match leaves a NULL key; a NULL measure stays NULL.

    The date key is computed from the date itself: the date dimension is built from
    these very rows, so it holds a row for a date exactly when the date is not NULL,
    and the lookup needs no join.  ``keep`` can write what several steps read.
    """
    return combine_fact(fact_parts(occurrences, samples_long_df, dim_location, organisms).kept(keep))


def lookup_orphans(
    occurrences: DataFrame, samples_long_df: DataFrame, dim_location: DataFrame, organisms: DataFrame
) -> DataFrame:
    """Per feed and dimension, how many staged rows find no dimension row (six rows).

    Rows are counted before any fan-out; a NULL lookup value counts as unmatched.
    """
    by_scientific_name, by_point = _sighting_lookups(organisms, dim_location)
    by_name, by_county = _sample_lookups(organisms, dim_location)

    def flag(keys: DataFrame, on: list[str], name: str) -> DataFrame:
        return keys.select(*on).distinct().withColumn(name, F.lit(True))

    seen = (
        sighting_measures(occurrences)
        .join(flag(by_scientific_name, ["scientificName"], "_org"), "scientificName", "left")
        .join(flag(by_point, ["Latitude", "Longitude"], "_loc"), ["Latitude", "Longitude"], "left")
        .agg(
            F.count_if(F.col("_org").isNull()).alias("organism"),
            F.count_if(F.col("_loc").isNull()).alias("location"),
            F.count_if(F.col("FullDate").isNull()).alias("date"),
        )
        .withColumn("feed", F.lit("sightings"))
    )
    measured = (
        sample_measures(samples_long_df)
        .join(flag(by_name, ["pest_name"], "_org"), "pest_name", "left")
        .join(flag(by_county, ["County"], "_loc"), "County", "left")
        .agg(
            F.count_if(F.col("_org").isNull()).alias("organism"),
            F.count_if(F.col("_loc").isNull()).alias("location"),
            F.count_if(F.col("FullDate").isNull()).alias("date"),
        )
        .withColumn("feed", F.lit("samples"))
    )
    both = seen.unionByName(measured)
    return both.unpivot(["feed"], ["organism", "location", "date"], "dimension", "unmatched_rows").select(
        "feed", "dimension", F.col("unmatched_rows").cast("long").alias("unmatched_rows")
    )

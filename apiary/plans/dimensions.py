"""Date, location and organism dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary import domain
from apiary.functions import (
    continent_of,
    country_of,
    decade,
    event_date,
    month_start,
    organism_type,
    organism_unit,
    season,
    spaced_label,
    state_name,
    surrogate_key,
    timestamp_text,
)
from apiary.operators.relational import replace_by_key
from apiary.operators.reshape import one_row_per_key

# ---------------------------------------------------------------------------
# Date
# ---------------------------------------------------------------------------


def date_key(full_date: Column | str) -> Column:
    """Key of a calendar date: MD5 of the date written ``yyyy-MM-dd``; NULL date, NULL key."""
    d = F.col(full_date) if isinstance(full_date, str) else full_date
    return F.when(d.isNotNull(), surrogate_key(F.date_format(d, "yyyy-MM-dd")))


def dim_date(samples: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Observed dates, not a calendar: sample months and sighting days.

    Members are distinct (FullDate, Year, Month).  Year and Month come from the feed,
    not from FullDate, so a disagreeing feed gives one date several rows (all with the
    same key).  A sample with a month outside 1-12 or a sighting whose event date does
    not parse contributes no row.
    """
    from_samples = samples.select(
        month_start("sample_year", "sample_month_number").alias("FullDate"),
        F.col("sample_year").alias("Year"),
        F.col("sample_month_number").alias("Month"),
    )
    from_sightings = occurrences.select(
        event_date("eventDate").alias("FullDate"),
        F.col("year").alias("Year"),
        F.col("month").alias("Month"),
    )
    members = from_samples.unionByName(from_sightings).filter(F.col("FullDate").isNotNull()).distinct()
    return members.select(
        date_key("FullDate").alias("DateKey"),
        "FullDate",
        "Year",
        "Month",
        season("Month").alias("Season"),
        decade("Year").alias("Decade"),
    )


# ---------------------------------------------------------------------------
# Location
# ---------------------------------------------------------------------------

LOCATION_PLACE = ("Continent", "Country", "State", "County")


def decode_states(codes: DataFrame, code_column: str = "state_code") -> DataFrame:
    """Adds State, Country and Continent decoded from a state-code column."""
    state = state_name(code_column)
    return codes.select(
        "*",
        state.alias("State"),
        country_of(state).alias("Country"),
        continent_of(state).alias("Continent"),
    )


def survey_places(samples: DataFrame) -> DataFrame:
    """Places named by samples: decoded state and county, no coordinates."""
    codes = samples.select("state_code", "sampling_county").distinct()
    decoded = decode_states(codes)
    return decoded.select(
        "Continent",
        "Country",
        "State",
        F.col("sampling_county").alias("County"),
        F.lit(None).cast("double").alias("Latitude"),
        F.lit(None).cast("double").alias("Longitude"),
    )


def sighting_points(occurrences: DataFrame) -> DataFrame:
    """Places of sightings, one per coordinate pair; the continent gets spaces, case kept."""
    return occurrences.select(
        spaced_label("continent").alias("Continent"),
        F.col("countryCode").alias("Country"),
        F.col("stateProvince").alias("State"),
        F.col("county").alias("County"),
        F.col("decimalLatitude").alias("Latitude"),
        F.col("decimalLongitude").alias("Longitude"),
    )


def dim_location(samples: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Survey places plus every distinct sighting point.

    ``LocationKey`` hashes continent, country, state and county, so the key names a
    place while the table has a row per point: the key is not unique and a join on it
    repeats a fact once per point.  Text is neither trimmed nor case-folded.
    """
    rows = survey_places(samples).unionByName(sighting_points(occurrences)).distinct()
    return rows.select(surrogate_key(*LOCATION_PLACE).alias("LocationKey"), *LOCATION_PLACE, "Latitude", "Longitude")


def location_places(dim: DataFrame) -> DataFrame:
    """One row per location key with its place and ``point_rows``, the rows sharing it."""
    return dim.groupBy("LocationKey", *LOCATION_PLACE).agg(F.count(F.lit(1)).alias("point_rows"))


# ---------------------------------------------------------------------------
# Organism (slowly changing, type 2)
# ---------------------------------------------------------------------------

TRACKED = ("Type", "ScientificName", "Unit")


def organism_members(samples_long_df: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Distinct (Type, Name, ScientificName, Unit) of the organisms the feeds mention.

    Sightings name a species and a scientific name; survey measures name a pest or a
    virus and get ``NA`` as scientific name.
    """
    seen = occurrences.select(F.col("species").alias("Name"), F.col("scientificName").alias("ScientificName"))
    measured = samples_long_df.select(F.col("pest_name").alias("Name")).distinct().select(
        "Name", F.lit(domain.SURVEY_SCIENTIFIC_NAME).alias("ScientificName")
    )
    names = seen.unionByName(measured).distinct()
    return names.select(
        organism_type("Name").alias("Type"), "Name", "ScientificName", organism_unit("Name").alias("Unit")
    )


def organism_source(members: DataFrame) -> DataFrame:
    """One source row per Name: the one with the greatest ScientificName (binary order)."""
    return one_row_per_key(members, ["Name"], [F.col("ScientificName")])


def empty_organisms(spark) -> DataFrame:
    return spark.createDataFrame([], domain.ORGANISM_SCHEMA)


def detect_changes(source: DataFrame, state: DataFrame) -> DataFrame:
    """Source rows whose Name has no current version (``new``) or a current version
    that differs in Type, ScientificName or Unit (``changed``)."""
    current = state.filter(F.col("is_current") == 1).select(
        "Name",
        *[F.col(c).alias(f"_cur_{c}") for c in TRACKED],
        F.lit(True).alias("_has_current"),
    )
    differs = ~F.coalesce(
        F.col("_cur_Type").eqNullSafe(F.col("Type"))
        & F.col("_cur_ScientificName").eqNullSafe(F.col("ScientificName"))
        & F.col("_cur_Unit").eqNullSafe(F.col("Unit")),
        F.lit(False),
    )
    joined = source.join(current, "Name", "left")
    flags = joined.groupBy("Name", "Type", "ScientificName", "Unit").agg(
        F.max(F.coalesce(F.col("_has_current"), F.lit(False))).alias("_matched"),
        F.max(F.col("_has_current") & differs).alias("_differs"),
    )
    kind = F.when(~F.col("_matched"), F.lit("new")).when(F.coalesce(F.col("_differs"), F.lit(False)), F.lit("changed"))
    return flags.select("Name", "Type", "ScientificName", "Unit", kind.alias("change_kind")).filter(
        F.col("change_kind").isNotNull()
    )


def _as_of_column(as_of) -> Column:
    if isinstance(as_of, Column):
        return as_of.cast("timestamp")
    if isinstance(as_of, dt.datetime):
        as_of = as_of.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(as_of)).cast("timestamp")


def merge_organisms(state: DataFrame, changes: DataFrame, as_of, history: str = "full") -> DataFrame:
    """Applies detected changes to the organism dimension at ``as_of``.

    Current versions of a changed Name are closed (``valid_to = as_of``,
    ``is_current = 0``); each new or changed Name gets a version opened at ``as_of``,
    keyed on the Name and the run time.  Unchanged and vanished Names are untouched.

    ``history="full"`` keeps every older version.  ``history="previous"`` replaces all
    rows of a new or changed Name by its just-closed and new versions, so that older
    history is lost (the behaviour of a delete+insert keyed on Name).
    """
    at = _as_of_column(as_of)
    changed = changes.filter(F.col("change_kind") == "changed").select("Name").distinct().withColumn("_changed", F.lit(True))
    marked = state.select(*domain.ORGANISM_COLUMNS).join(changed, "Name", "left")
    closing = F.coalesce(F.col("_changed"), F.lit(False)) & (F.col("is_current") == 1)
    updated = marked.select(
        "OrganismKey",
        "Type",
        "Name",
        "ScientificName",
        "Unit",
        "valid_from",
        F.when(closing, at).otherwise(F.col("valid_to")).alias("valid_to"),
        F.when(closing, F.lit(0)).otherwise(F.col("is_current")).cast("int").alias("is_current"),
        closing.alias("_closed_now"),
    )
    opened = changes.select(
        surrogate_key("Name", timestamp_text(at)).alias("OrganismKey"),
        "Type",
        "Name",
        "ScientificName",
        "Unit",
        at.alias("valid_from"),
        F.lit(None).cast("timestamp").alias("valid_to"),
        F.lit(1).alias("is_current"),
    )
    if history == "full":
        return updated.drop("_closed_now").unionByName(opened)
    if history == "previous":
        delta = updated.filter("_closed_now").drop("_closed_now").unionByName(opened)
        return replace_by_key(state.select(*domain.ORGANISM_COLUMNS), delta, "Name").select(*domain.ORGANISM_COLUMNS)
    raise ValueError(f"history must be 'full' or 'previous', not {history!r}")


def scd2_merge(state: DataFrame, source: DataFrame, as_of, history: str = "full") -> DataFrame:
    """One merge run: detect changes of ``source`` against ``state`` and apply them."""
    return merge_organisms(state, detect_changes(source, state), as_of, history)


def current_versions(state: DataFrame) -> DataFrame:
    """One current version per Name: greatest valid_from, ties by greatest OrganismKey."""
    current = state.filter(F.col("is_current") == 1).select(*domain.ORGANISM_COLUMNS)
    return one_row_per_key(current, ["Name"], [F.col("valid_from"), F.col("OrganismKey")])

"""Bee-health domain: feed layouts, labels and code tables.

Everything specific to the two feeds lives here so that operators can stay generic:

* the survey feed: one line per colony sample, with Varroa and Nosema loads and the
  infection percentile of ten viruses;
* the sighting feed: one line per honey-bee (or other insect) sighting.
"""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------------------
# Survey feed
# ---------------------------------------------------------------------------

#: Identifying columns of a survey sample; all five are required on load.
SURVEY_ID_COLUMNS = (
    "sample_year",
    "sample_month_number",
    "sample_month",
    "state_code",
    "sampling_county",
)

#: Virus labels as written in survey headers and measure names, in file order.
VIRUS_LABELS = ("abpv", "amsv1", "cbpv", "dwv", "dwv-b", "iapv", "kbv", "lsv2", "sbpv", "mkv")

VARROA = "Varroa"
NOSEMA = "Nosema"
HONEY_BEE = "Apis mellifera"

VARROA_COLUMN = "varroa_per_100_bees"
NOSEMA_COLUMN = "million_spores_per_bee"


def virus_column(label: str) -> str:
    """Table column of a virus flag: ``dwv-b`` is stored as ``dwv_b``."""
    return label.replace("-", "_")


def percentile_column(label: str) -> str:
    """Table column holding a virus's infection percentile."""
    return virus_column(label) + "_percentile"


PERCENTILE_COLUMNS = tuple(percentile_column(v) for v in VIRUS_LABELS)
VIRUS_FLAG_COLUMNS = tuple(virus_column(v) for v in VIRUS_LABELS)

#: Measure name and source column of the twelve long-format measures, in order.
MEASURES = ((VARROA, VARROA_COLUMN), (NOSEMA, NOSEMA_COLUMN)) + tuple(
    (v, percentile_column(v)) for v in VIRUS_LABELS
)


def _survey_fields() -> list[T.StructField]:
    fields = [
        T.StructField("sample_year", T.IntegerType()),
        T.StructField("sample_month_number", T.IntegerType()),
        T.StructField("sample_month", T.StringType()),
        T.StructField("state_code", T.StringType()),
        T.StructField("sampling_county", T.StringType()),
        T.StructField(VARROA_COLUMN, T.FloatType()),
        T.StructField(NOSEMA_COLUMN, T.FloatType()),
    ]
    for v in VIRUS_LABELS:
        fields.append(T.StructField(virus_column(v), T.StringType()))
        fields.append(T.StructField(percentile_column(v), T.FloatType()))
    fields.append(T.StructField("pesticides", T.StringType()))
    return fields


#: Typed raw samples table: 28 columns in file order.
SAMPLE_SCHEMA = T.StructType(_survey_fields())
SAMPLE_COLUMNS = tuple(f.name for f in SAMPLE_SCHEMA.fields)

#: Survey columns as text, in the order of the typed table (the landed file layout).
SURVEY_TEXT_COLUMNS = SAMPLE_COLUMNS

# ---------------------------------------------------------------------------
# Sighting feed
# ---------------------------------------------------------------------------

#: Feed columns of a sighting line used or carried by the raw tables.
SIGHTING_TEXT_COLUMNS = (
    "gbifID",
    "eventDate",
    "year",
    "month",
    "day",
    "individualCount",
    "continent",
    "countryCode",
    "stateProvince",
    "county",
    "decimalLatitude",
    "decimalLongitude",
    "scientificName",
    "species",
    "basisOfRecord",
    "occurrenceStatus",
    "occurrenceRemarks",
)

#: Typed raw occurrences table: the 14 columns kept from each sighting line.
OCCURRENCE_SCHEMA = T.StructType(
    [
        T.StructField("gbifID", T.LongType()),
        T.StructField("eventDate", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("day", T.IntegerType()),
        T.StructField("individualCount", T.LongType()),
        T.StructField("continent", T.StringType()),
        T.StructField("countryCode", T.StringType()),
        T.StructField("stateProvince", T.StringType()),
        T.StructField("county", T.StringType()),
        T.StructField("decimalLatitude", T.DoubleType()),
        T.StructField("decimalLongitude", T.DoubleType()),
        T.StructField("scientificName", T.StringType()),
        T.StructField("species", T.StringType()),
    ]
)
OCCURRENCE_COLUMNS = tuple(f.name for f in OCCURRENCE_SCHEMA.fields)

#: Sighting scope: only honey bees seen in the United States are loaded.
SIGHTING_COUNTRY = "US"

#: Coordinate bounds, both exclusive, as the sighting load applies them.
LATITUDE_BOUND = 91.0
LONGITUDE_BOUND = 181.0

# ---------------------------------------------------------------------------
# Dimensions
# ---------------------------------------------------------------------------

ORGANISM_SCHEMA = T.StructType(
    [
        T.StructField("OrganismKey", T.StringType()),
        T.StructField("Type", T.StringType()),
        T.StructField("Name", T.StringType()),
        T.StructField("ScientificName", T.StringType()),
        T.StructField("Unit", T.StringType()),
        T.StructField("valid_from", T.TimestampType()),
        T.StructField("valid_to", T.TimestampType()),
        T.StructField("is_current", T.IntegerType()),
    ]
)
ORGANISM_COLUMNS = tuple(f.name for f in ORGANISM_SCHEMA.fields)

#: Scientific name given to organisms that only the survey mentions.
SURVEY_SCIENTIFIC_NAME = "NA"

UNKNOWN = "Unknown"
NORTH_AMERICA = "North America"
UNITED_STATES = "US"

#: US postal codes of the 50 states and their names (upper-case codes only).
STATE_NAMES = {
    "AL": "Alabama",
    "AK": "Alaska",
    "AZ": "Arizona",
    "AR": "Arkansas",
    "CA": "California",
    "CO": "Colorado",
    "CT": "Connecticut",
    "DE": "Delaware",
    "FL": "Florida",
    "GA": "Georgia",
    "HI": "Hawaii",
    "ID": "Idaho",
    "IL": "Illinois",
    "IN": "Indiana",
    "IA": "Iowa",
    "KS": "Kansas",
    "KY": "Kentucky",
    "LA": "Louisiana",
    "ME": "Maine",
    "MD": "Maryland",
    "MA": "Massachusetts",
    "MI": "Michigan",
    "MN": "Minnesota",
    "MS": "Mississippi",
    "MO": "Missouri",
    "MT": "Montana",
    "NE": "Nebraska",
    "NV": "Nevada",
    "NH": "New Hampshire",
    "NJ": "New Jersey",
    "NM": "New Mexico",
    "NY": "New York",
    "NC": "North Carolina",
    "ND": "North Dakota",
    "OH": "Ohio",
    "OK": "Oklahoma",
    "OR": "Oregon",
    "PA": "Pennsylvania",
    "RI": "Rhode Island",
    "SC": "South Carolina",
    "SD": "South Dakota",
    "TN": "Tennessee",
    "TX": "Texas",
    "UT": "Utah",
    "VT": "Vermont",
    "VA": "Virginia",
    "WA": "Washington",
    "WV": "West Virginia",
    "WI": "Wisconsin",
    "WY": "Wyoming",
}

#: Organism type by name: the honey bee, the two pests and the ten viruses.
ORGANISM_TYPES = {HONEY_BEE: "bee", VARROA: "pest", NOSEMA: "pest"} | {v: "virus" for v in VIRUS_LABELS}

#: Unit of the measure recorded for each organism.
ORGANISM_UNITS = {
    HONEY_BEE: "individuals",
    VARROA: "individuals per 100 bees",
    NOSEMA: "million spores per bee",
} | {v: "% of infected bees" for v in VIRUS_LABELS}

#: Seasons by month number; any other month is autumn.
SEASON_MONTHS = {"winter": (12, 1, 2), "spring": (3, 4, 5), "summer": (6, 7, 8)}
OTHER_SEASON = "autumn"
SEASONS = ("winter", "spring", "summer", "autumn")

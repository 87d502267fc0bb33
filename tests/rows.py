"""Builders of small feed tables for tests; every value in them is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from apiary import domain
from apiary.sources.tables import FeedTables

#: The run time of test runs.
NOW = dt.datetime(2025, 1, 1)

SURVEY_LINE = T.StructType(
    [T.StructField("landing_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in domain.SURVEY_TEXT_COLUMNS]
)
SIGHTING_LINE = T.StructType(
    [T.StructField("landing_file", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [T.StructField(c, T.LongType() if c == "gbifID" else T.StringType()) for c in domain.SIGHTING_TEXT_COLUMNS]
)
LANDING = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("size_bytes", T.LongType()),
        T.StructField("load_started_at", T.TimestampType()),
        T.StructField("load_finished_at", T.TimestampType()),
    ]
)


def survey(spark: SparkSession, rows: list[dict], file: str = "APHIS_a.csv") -> DataFrame:
    data = [
        tuple([r.get("landing_file", file), r.get("line_no", i + 2)] + [r.get(c) for c in domain.SURVEY_TEXT_COLUMNS])
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(data, SURVEY_LINE)


def sightings(spark: SparkSession, rows: list[dict], file: str = "GBIF_a.tsv") -> DataFrame:
    defaults = {
        "continent": "NORTH_AMERICA",
        "countryCode": "US",
        "species": "Apis mellifera",
        "scientificName": "Apis mellifera Linnaeus, 1758",
    }
    data = []
    for i, r in enumerate(rows):
        r = {**defaults, **r}
        data.append(
            tuple([r.get("landing_file", file), r.get("line_no", i + 2)] + [r.get(c) for c in domain.SIGHTING_TEXT_COLUMNS])
        )
    return spark.createDataFrame(data, SIGHTING_LINE)


def feeds(spark: SparkSession, survey_rows: DataFrame, sighting_rows: DataFrame, state: DataFrame | None = None) -> FeedTables:
    return FeedTables(
        survey_rows=survey_rows,
        sighting_rows=sighting_rows,
        landing_files=spark.createDataFrame([], LANDING),
        organism_versions=state if state is not None else spark.createDataFrame([], domain.ORGANISM_SCHEMA),
    )


def sample(year, month, month_name, state, county, varroa=None, spores=None, **viruses) -> dict:
    row = {
        "sample_year": year,
        "sample_month_number": month,
        "sample_month": month_name,
        "state_code": state,
        "sampling_county": county,
        "varroa_per_100_bees": varroa,
        "million_spores_per_bee": spores,
    }
    for label, value in viruses.items():
        row[domain.percentile_column(label)] = value
    return row


def sighting(gbif_id, event_date, count, state, county, lat, lon, **other) -> dict:
    start = (event_date or "").split("/")[0][:10]
    year, month, day = (start.split("-") + [None, None, None])[:3] if start else (None, None, None)
    row = {
        "gbifID": gbif_id,
        "eventDate": event_date,
        "year": year,
        "month": month.lstrip("0") if month else None,
        "day": day.lstrip("0") if day else None,
        "individualCount": count,
        "stateProvince": state,
        "county": county,
        "decimalLatitude": lat,
        "decimalLongitude": lon,
    }
    row.update(other)
    return row

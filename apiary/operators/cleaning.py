"""Load rules for the two feeds: what is rejected, how the rest is typed.

Each feed has one rejection expression giving the first failed rule (NULL when the line
is kept).  The load keeps exactly the lines with no reason and the quarantine lists
exactly the others, so together they always cover every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apiary import domain
from apiary.functions import censored_float, is_decimal_text, is_integer_text, whole_number
from apiary.operators.reshape import distinct_rows

# ---------------------------------------------------------------------------
# Survey lines
# ---------------------------------------------------------------------------

#: Rejection reasons of a survey line, checked in this order.
SAMPLE_RULES = (
    ("missing_year", "sample_year"),
    ("missing_month_number", "sample_month_number"),
    ("missing_month_name", "sample_month"),
    ("missing_state_code", "state_code"),
    ("missing_county", "sampling_county"),
)


def sample_rejection() -> Column:
    """First failed load rule of a survey line, NULL when the line is kept."""
    expr = None
    for reason, column in SAMPLE_RULES:
        cond = F.col(column).isNull()
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def typed_sample_columns(fill_defaults: bool = True) -> list[Column]:
    """The 28 typed columns of a survey line.

    Year and month are cast strictly (malformed text fails the load).  Varroa and Nosema
    loads are floats; with ``fill_defaults`` a blank load becomes 0 and blank pesticides
    become ``''``, as in the raw samples table.  Percentiles are read leniently
    (``censored_float``); virus flags pass through as text.
    """
    cols = [
        F.col("sample_year").cast("int").alias("sample_year"),
        F.col("sample_month_number").cast("int").alias("sample_month_number"),
        F.col("sample_month"),
        F.col("state_code"),
        F.col("sampling_county"),
    ]
    for name in (domain.VARROA_COLUMN, domain.NOSEMA_COLUMN):
        value = F.col(name).cast("float")
        cols.append((F.coalesce(value, F.lit(0.0).cast("float")) if fill_defaults else value).alias(name))
    for label in domain.VIRUS_LABELS:
        flag, pct = domain.virus_column(label), domain.percentile_column(label)
        cols.append(F.col(flag))
        cols.append(censored_float(pct).alias(pct))
    pesticides = F.col("pesticides")
    cols.append((F.coalesce(pesticides, F.lit("")) if fill_defaults else pesticides).alias("pesticides"))
    return cols


def kept_samples(rows: DataFrame) -> DataFrame:
    """Typed survey lines that pass the load rules, repeats included."""
    return rows.filter(sample_rejection().isNull()).select(*typed_sample_columns())


def clean_samples(rows: DataFrame) -> DataFrame:
    """The survey load: required fields present, typed, each distinct line once."""
    return distinct_rows(kept_samples(rows))


def quarantine_samples(rows: DataFrame) -> DataFrame:
    """Every rejected survey line with the first failed rule."""
    return (
        rows.select("landing_file", "line_no", sample_rejection().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def survey_contract_violations(rows: DataFrame) -> DataFrame:
    """One row per (line, field) that breaks the lake contract of the survey snapshot.

    Required identifying fields must be present (``missing``); year and month must be
    integer text and the Varroa and Nosema loads decimal text when present
    (``not_numeric``).
    """
    checks = []
    for column in domain.SURVEY_ID_COLUMNS:
        checks.append(F.when(F.col(column).isNull(), F.struct(F.lit(column).alias("field"), F.lit("missing").alias("problem"), F.lit(None).cast("string").alias("value"))))
    for column, test in (
        ("sample_year", is_integer_text),
        ("sample_month_number", is_integer_text),
        (domain.VARROA_COLUMN, is_decimal_text),
        (domain.NOSEMA_COLUMN, is_decimal_text),
    ):
        c = F.col(column)
        checks.append(F.when(c.isNotNull() & ~test(c), F.struct(F.lit(column).alias("field"), F.lit("not_numeric").alias("problem"), c.alias("value"))))
    found = F.filter(F.array(*checks), lambda x: x.isNotNull())
    return rows.select("landing_file", "line_no", F.explode(found).alias("v")).select(
        "landing_file", "line_no", "v.field", "v.problem", "v.value"
    )


# ---------------------------------------------------------------------------
# Sighting lines
# ---------------------------------------------------------------------------

def _latitude() -> Column:
    return F.col("decimalLatitude").try_cast("double")


def _longitude() -> Column:
    return F.col("decimalLongitude").try_cast("double")


def sighting_rejection() -> Column:
    """First failed load rule of a sighting line, NULL when the line is kept.

    Bounds are strict: latitude 90.5 passes, 91 does not.  Country and species must
    match exactly, so ``apis mellifera`` is out of scope.
    """
    count = whole_number("individualCount")
    lat, lon = _latitude(), _longitude()
    b_lat, b_lon = domain.LATITUDE_BOUND, domain.LONGITUDE_BOUND
    return (
        F.when(F.col("year").isNull(), F.lit("missing_year"))
        .when(F.col("month").isNull(), F.lit("missing_month"))
        .when(F.coalesce(count <= 0, F.lit(True)), F.lit("bad_count"))
        .when(F.coalesce(F.col("countryCode") != domain.SIGHTING_COUNTRY, F.lit(True)), F.lit("not_us"))
        .when(F.col("county").isNull(), F.lit("missing_county"))
        .when(~F.coalesce((lat > -b_lat) & (lat < b_lat), F.lit(False)), F.lit("bad_latitude"))
        .when(~F.coalesce((lon > -b_lon) & (lon < b_lon), F.lit(False)), F.lit("bad_longitude"))
        .when(F.coalesce(F.col("species") != domain.HONEY_BEE, F.lit(True)), F.lit("not_honey_bee"))
    )


def typed_occurrence_columns() -> list[Column]:
    """The 14 typed columns kept from a sighting line, with the raw table's defaults."""
    return [
        F.col("gbifID").cast("long").alias("gbifID"),
        F.coalesce(F.col("eventDate"), F.lit("")).alias("eventDate"),
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        F.coalesce(F.col("day").cast("int"), F.lit(0)).alias("day"),
        whole_number("individualCount").alias("individualCount"),
        F.coalesce(F.col("continent"), F.lit("")).alias("continent"),
        F.col("countryCode"),
        F.coalesce(F.col("stateProvince"), F.lit("")).alias("stateProvince"),
        F.col("county"),
        _latitude().alias("decimalLatitude"),
        _longitude().alias("decimalLongitude"),
        F.coalesce(F.col("scientificName"), F.lit("")).alias("scientificName"),
        F.col("species"),
    ]


def kept_occurrences(rows: DataFrame) -> DataFrame:
    """Typed sighting lines that pass the load rules, repeats included."""
    return rows.filter(sighting_rejection().isNull()).select(*typed_occurrence_columns())


def clean_occurrences(rows: DataFrame) -> DataFrame:
    """The sighting load: in scope, valid, typed, each distinct line once."""
    return distinct_rows(kept_occurrences(rows))


def quarantine_occurrences(rows: DataFrame) -> DataFrame:
    """Every rejected sighting line with the first failed rule."""
    return (
        rows.select("landing_file", "line_no", "gbifID", sighting_rejection().alias("reason"))
        .filter(F.col("reason").isNotNull())
    )

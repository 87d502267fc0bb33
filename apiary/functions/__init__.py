"""Column expressions built only from Spark SQL built-ins (whole-stage codegen friendly)."""

from apiary.functions.codes import (
    continent_of,
    country_of,
    decade,
    organism_type,
    organism_unit,
    season,
    spaced_label,
    state_name,
)
from apiary.functions.dates import event_date, month_start, utc_date
from apiary.functions.keys import pseudonym, surrogate_key, timestamp_text
from apiary.functions.numbers import censored_float, is_decimal_text, is_integer_text, whole_number

__all__ = [
    "censored_float",
    "continent_of",
    "country_of",
    "decade",
    "event_date",
    "is_decimal_text",
    "is_integer_text",
    "month_start",
    "organism_type",
    "organism_unit",
    "pseudonym",
    "season",
    "spaced_label",
    "state_name",
    "surrogate_key",
    "timestamp_text",
    "utc_date",
    "whole_number",
]

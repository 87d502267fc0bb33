"""Loads of the two feeds and their staged forms."""

from __future__ import annotations

from pyspark.sql import DataFrame

from apiary import domain
from apiary.operators.cleaning import clean_occurrences, clean_samples
from apiary.operators.reshape import distinct_rows, unpivot_measures


def samples_from_lines(survey_rows: DataFrame) -> DataFrame:
    """Raw samples: typed, cleaned survey lines, each distinct line once."""
    return clean_samples(survey_rows)


def occurrences_from_lines(sighting_rows: DataFrame) -> DataFrame:
    """Raw occurrences: in-scope, valid, typed sighting lines, each distinct line once."""
    return clean_occurrences(sighting_rows)


def samples_long(samples: DataFrame) -> DataFrame:
    """Each sample as twelve (pest_name, value) rows: Varroa, Nosema and ten viruses.

    Empty measures are kept as NULL values; virus flags and pesticides are dropped.
    """
    return unpivot_measures(samples, domain.SURVEY_ID_COLUMNS, domain.MEASURES, "pest_name", "value")


def staged_occurrences(occurrences: DataFrame) -> DataFrame:
    """Distinct occurrences of any source; those of a load are distinct already."""
    return distinct_rows(occurrences)

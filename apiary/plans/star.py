"""The star schema as DataFrames, built lazily from the feed lines."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from apiary.plans import dimensions as dims
from apiary.plans import staging
from apiary.plans.facts import FactParts, combine_fact, fact_parts
from apiary.sources.tables import FeedTables, saved


@dataclass(frozen=True)
class Star:
    """The models of one warehouse run; each is planned, and written, when it is first asked for.

    ``keep`` is applied to the models that several others read: raw samples, staged
    occurrences, location and organism dimensions.
    """

    feeds: FeedTables
    as_of: dt.datetime
    organism_state: DataFrame
    history: str
    keep: Callable[[DataFrame], DataFrame]

    @cached_property
    def samples(self) -> DataFrame:
        return self.keep(staging.samples_from_lines(self.feeds.survey_rows))

    @cached_property
    def occurrences(self) -> DataFrame:
        return staging.occurrences_from_lines(self.feeds.sighting_rows)

    @cached_property
    def samples_long(self) -> DataFrame:
        return staging.samples_long(self.samples)

    @cached_property
    def staged_occurrences(self) -> DataFrame:
        """The raw occurrences as they are: the load has removed repeated lines."""
        return self.keep(self.occurrences)

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self.samples, self.staged_occurrences)

    @cached_property
    def dim_location(self) -> DataFrame:
        return self.keep(dims.dim_location(self.samples, self.staged_occurrences))

    @cached_property
    def organism_members(self) -> DataFrame:
        return dims.organism_members(self.samples_long, self.staged_occurrences)

    @cached_property
    def organisms(self) -> DataFrame:
        source = dims.organism_source(self.organism_members)
        return self.keep(dims.scd2_merge(self.organism_state, source, self.as_of, self.history))

    @cached_property
    def parts(self) -> FactParts:
        return fact_parts(self.staged_occurrences, self.samples_long, self.dim_location, self.organisms).kept(self.keep)

    @cached_property
    def fact(self) -> DataFrame:
        return combine_fact(self.parts)


def lazy(df: DataFrame) -> DataFrame:
    return df


def written_once(df: DataFrame) -> DataFrame:
    """A ``keep`` that writes each model to Parquet files and reads it back.

    Used for the models that several later models read: without it each reader would
    re-derive them from the raw lines (column pruning makes the copies differ, so Spark
    cannot reuse their exchanges).  Parquet keeps the columns compressed, and the
    planner sees the real table sizes when it chooses broadcasts.
    """
    return saved(df, "star")


def build_star(
    feeds: FeedTables,
    as_of: dt.datetime,
    organism_state: DataFrame | None = None,
    history: str = "full",
    keep: Callable[[DataFrame], DataFrame] = lazy,
) -> Star:
    """The models of one warehouse run.

    ``as_of`` dates the organism versions that the run opens or closes.
    ``organism_state`` is the organism dimension before the run; by default the
    project's ``organism_versions``.  With ``keep=lazy`` every model stays a plan for the
    caller to run; ``written_once`` writes the shared ones once.
    """
    state = feeds.organism_versions if organism_state is None else organism_state
    return Star(feeds, as_of, state, history, keep)

"""Runnable jobs, one per report or table, each taking ``(spark, tables_dir)``.

``tables_dir`` holds the project tables as Parquet: ``survey_rows``, ``sighting_rows``,
``landing_files`` and ``organism_versions``.  Jobs that write tables write them to a new database of
the session's catalog and return what they wrote, read back.  Read-only jobs return a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apiary import domain
from apiary.operators.cleaning import (
    kept_occurrences, kept_samples, quarantine_occurrences, quarantine_samples, survey_contract_violations)
from apiary.operators.quality import check_accepted_values, check_non_negative, check_not_null, check_unique
from apiary.plans import dimensions as dims
from apiary.plans import forecast, loads, reports, revisions, snapshot
from apiary.plans.facts import lookup_orphans
from apiary.plans.questions import (
    pest_ranking,
    scorecard,
    scorecard_between,
    top_virus_counties_from_star,
)
from apiary.plans.sums import saved_scorecard, update_sums
from apiary.plans.star import Star, build_star, written_once
from apiary.plans.views import observations_flat_view, observations_full_view, observations_limited_view
from apiary.plans.warehouse import (
    WAREHOUSE_TABLES, fact_by_organism_name, load_new_rows, refresh, refresh_from_feeds, replay_history, warehouse_quality_report, withdraw)
from apiary.session import prepare
from apiary.sources.storage import CatalogTables
from apiary.sources.tables import FeedTables, read_table, saved

#: Run time of these jobs.  They start from the same tables each time, so a fixed one makes reruns repeat.
RUN_AS_OF = dt.datetime(2026, 1, 1)


def _feeds(spark: SparkSession, tables_dir: str) -> FeedTables:
    prepare(spark)
    return FeedTables.load(spark, tables_dir)


def _star(spark: SparkSession, tables_dir: str, **options) -> Star:
    """The star of one run, its shared models written once to a fresh run folder."""
    return build_star(_feeds(spark, tables_dir), RUN_AS_OF, keep=written_once, **options)


# ---------------------------------------------------------------------------
# Loading the feeds
# ---------------------------------------------------------------------------


def ingest_survey_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landed survey lines into a raw samples table; returns the table."""
    feeds = _feeds(spark, tables_dir)
    store = CatalogTables(spark)
    return load_new_rows(store, "raw_samples", kept_samples(feeds.survey_rows), domain.SAMPLE_SCHEMA)


def ingest_sighting_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loads all landed sighting lines into a raw occurrences table; returns the table."""
    feeds = _feeds(spark, tables_dir)
    store = CatalogTables(spark)
    return load_new_rows(store, "raw_occurrences", kept_occurrences(feeds.sighting_rows), domain.OCCURRENCE_SCHEMA)


def quarantine_rejected_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every survey line the load rejects, with the first failed rule."""
    return quarantine_samples(_feeds(spark, tables_dir).survey_rows)


def quarantine_rejected_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sighting line the load rejects, with the first failed rule."""
    return quarantine_occurrences(_feeds(spark, tables_dir).sighting_rows)


def ingest_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: lines, rejected, kept, distinct kept and repeated lines."""
    feeds = _feeds(spark, tables_dir)
    return loads.file_report(feeds.survey_rows, feeds.sighting_rows, feeds.landing_files)


def resume_interrupted_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed files whose load must run (again), in arrival order per feed."""
    return loads.files_to_reload(_feeds(spark, tables_dir).landing_files)


def new_survey_rows_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned survey rows a load of the uncommitted files would add."""
    feeds = _feeds(spark, tables_dir)
    return loads.new_survey_rows(feeds.survey_rows, feeds.landing_files)


def late_sightings_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sighting file: kept lines, and how many are from years before the file arrived."""
    feeds = _feeds(spark, tables_dir)
    return loads.late_sightings(feeds.sighting_rows, feeds.landing_files)


def repeated_file_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed or resent files that hold nothing beyond one earlier file of their feed."""
    prepare(spark)
    both = lambda landed, resent: read_table(spark, tables_dir, landed).unionByName(read_table(spark, tables_dir, resent))
    rows = loads.cleaned_file_rows(both("survey_rows", "resent_survey_rows"), both("sighting_rows", "resent_sighting_rows"))
    stored = saved(rows, "file-rows")
    return loads.repeated_landings(stored, both("landing_files", "resent_files"))


def merge_revised_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merges all landed sightings into a table with one valid record per sighting id."""
    feeds = _feeds(spark, tables_dir)
    return revisions.merge_revisions(CatalogTables(spark), feeds.sighting_rows, feeds.landing_files)


def clean_censored_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw percentile text and the number it is read as."""
    return reports.censored_percentiles(_feeds(spark, tables_dir).survey_rows)


def validate_survey_contract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (line, field) violation of the survey lake contract."""
    return survey_contract_violations(_feeds(spark, tables_dir).survey_rows)


def publish_survey_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the lake snapshot with the latest survey file's typed rows; returns it."""
    feeds = _feeds(spark, tables_dir)
    lines = snapshot.snapshot_lines(feeds.survey_rows, feeds.landing_files)
    return snapshot.publish(CatalogTables(spark), lines)


def decode_survey_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct survey state code decoded to state, country and continent."""
    return reports.decoded_state_codes(_feeds(spark, tables_dir).survey_rows)


def parse_event_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct sighting event date text reduced to a calendar date."""
    return reports.parsed_event_dates(_feeds(spark, tables_dir).sighting_rows)


# ---------------------------------------------------------------------------
# Staging and dimensions
# ---------------------------------------------------------------------------


def stage_survey_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each cleaned sample as twelve measure rows; replaces the long samples table."""
    star = _star(spark, tables_dir)
    return CatalogTables(spark).replace("samples_long", star.samples_long)


def stage_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw sighting rows, written to the staged occurrences table."""
    return _star(spark, tables_dir).staged_occurrences


def build_dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The date dimension of observed dates; replaces its table."""
    star = _star(spark, tables_dir)
    return CatalogTables(spark).replace("dim_date", star.dim_date)


def build_dim_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension (places and points), written to its table."""
    return _star(spark, tables_dir).dim_location


def build_dim_location_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The location dimension at place grain, with the point rows of each key."""
    return dims.location_places(_star(spark, tables_dir).dim_location)


def list_organism_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organisms the feeds mention, with type and unit."""
    return _star(spark, tables_dir).organism_members


def detect_organism_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisms whose source description is new or differs from the current version."""
    feeds = _feeds(spark, tables_dir)
    return dims.detect_changes(dims.organism_source(build_star(feeds, RUN_AS_OF).organism_members), feeds.organism_versions)


def _merged(spark: SparkSession, tables_dir: str, history: str) -> DataFrame:
    return _star(spark, tables_dir, history=history).organisms


def merge_organism_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organism dimension merged at the run time, keeping all history."""
    return _merged(spark, tables_dir, "full")


def merge_organism_history_previous(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organism merge replacing a changed name's rows by its last two versions."""
    return _merged(spark, tables_dir, "previous")


def current_organism_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current organism version per name."""
    return dims.current_versions(_feeds(spark, tables_dir).organism_versions)


def replay_organism_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The organism history rebuilt file by file in arrival order, from empty."""
    feeds = _feeds(spark, tables_dir)
    return replay_history(feeds.survey_rows, feeds.sighting_rows, feeds.landing_files)


def build_fact_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The observation fact; replaces its table."""
    star = _star(spark, tables_dir)
    return CatalogTables(spark).replace("fact_observations", star.fact)


def refresh_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch run: loads, staging, dimensions, organism merge, fact, checks.

    Returns the fact as written.
    """
    feeds = _feeds(spark, tables_dir)
    tables = refresh_from_feeds(CatalogTables(spark), feeds, RUN_AS_OF)
    return tables["fact_observations"]


def save_warehouse_tables(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Refreshes the warehouse in a database (by default a new one); returns the rows that a new
    session finds under each name.

    Run again on the same database, it adds what is new in the feeds.
    """
    store = CatalogTables(spark, database)
    refresh_from_feeds(store, _feeds(spark, tables_dir), RUN_AS_OF)
    later = spark.newSession()
    counts = [later.table(f"{store.database}.{name}").agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("rows")) for name in WAREHOUSE_TABLES]
    return reduce(DataFrame.unionByName, counts)


def extend_saved_warehouse(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Saves the warehouse; a later session that knows only its tables adds the files that were
    sent again.  Returns the fact, with organism names for keys, as a third session reads it."""
    store = CatalogTables(spark, database)
    refresh_from_feeds(store, _feeds(spark, tables_dir), RUN_AS_OF)
    _add_resent_files(store, tables_dir)
    return fact_by_organism_name(CatalogTables(spark.newSession(), store.database))


def _add_resent_files(store: CatalogTables, tables_dir: str) -> None:
    later = store.spark.newSession()
    prepare(later)
    resent = [read_table(later, tables_dir, name) for name in ("resent_survey_rows", "resent_sighting_rows")]
    refresh(CatalogTables(later, store.database), *resent, as_of=RUN_AS_OF + dt.timedelta(days=1))


def extend_county_scorecard(spark: SparkSession, tables_dir: str, database: str | None = None) -> DataFrame:
    """Saves the warehouse and sums its fact, adds the files that were sent again, and returns the
    scorecard of all files.  It comes from the stored sums and the facts of the last load."""
    store = CatalogTables(spark, database)
    refresh_from_feeds(store, _feeds(spark, tables_dir), RUN_AS_OF)
    update_sums(store)
    _add_resent_files(store, tables_dir)
    return saved_scorecard(store)


def withdraw_landed_files(spark: SparkSession, tables_dir: str, files: Sequence[str] | None = None) -> DataFrame:
    """Refreshes the warehouse, then takes files out of it again, by default the newest of each
    feed; returns the fact.  Rows that other files delivered too stay."""
    feeds, store = _feeds(spark, tables_dir), CatalogTables(spark)
    refresh_from_feeds(store, feeds, RUN_AS_OF)
    if files is None:
        newest = feeds.landing_files.groupBy("feed").agg(F.max(F.struct("arrived_at", "file_name")).alias("x"))
        files = [name for (name,) in newest.select("x.file_name").collect()]
    return withdraw(store, *loads.rows_of_files_only(feeds.survey_rows, feeds.sighting_rows, files))["fact_observations"]


def answer_top_virus_counties_from_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From the raw feeds alone, with a fresh organism dimension: the 2024 virus question."""
    star = _star(spark, tables_dir, organism_state=dims.empty_organisms(spark))
    return top_virus_counties_from_star(star, 2024, 3)


# ---------------------------------------------------------------------------
# Data tests
# ---------------------------------------------------------------------------


def check_fact_keys_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows with a missing key, one row per failing key column."""
    return check_not_null(_star(spark, tables_dir).fact, ["OrganismKey", "LocationKey", "DateKey"])


def check_non_negative_occurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact rows whose measure is below zero."""
    return check_non_negative(_star(spark, tables_dir).fact, "Occurrence")


def check_unique_organism_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organism keys on more than one row of the merged organism dimension."""
    return check_unique(_star(spark, tables_dir).organisms, "OrganismKey")


def check_unique_location_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location keys carried by several rows (each multiplies the facts joined to it)."""
    return check_unique(_star(spark, tables_dir).dim_location, "LocationKey")


def check_season_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date rows whose season is not one of the four accepted names."""
    return check_accepted_values(_star(spark, tables_dir).dim_date, "Season", domain.SEASONS)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six warehouse data tests with failure counts and flags."""
    star = _star(spark, tables_dir)
    return warehouse_quality_report(star.fact, star.organisms, star.dim_date)


def fact_orphans_by_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and dimension, staged rows whose key lookup finds nothing."""
    star = _star(spark, tables_dir)
    return lookup_orphans(star.staged_occurrences, star.samples_long, star.dim_location, star.organisms)


# ---------------------------------------------------------------------------
# County questions
# ---------------------------------------------------------------------------


def top_virus_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """2024: the three counties with the highest mean virus value, with their bees."""
    return top_virus_counties_from_star(_star(spark, tables_dir), 2024, 3)


def fewest_varroa_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pest_ranking(_star(spark, tables_dir), domain.VARROA, 5, descending=False)


def most_varroa_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pest_ranking(_star(spark, tables_dir), domain.VARROA, 5, descending=True)


def fewest_nosema_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pest_ranking(_star(spark, tables_dir), domain.NOSEMA, 5, descending=False)


def most_nosema_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pest_ranking(_star(spark, tables_dir), domain.NOSEMA, 5, descending=True)


def varroa_chart_ten_counties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dashboard chart: the ten counties with the lowest mean Varroa."""
    return pest_ranking(_star(spark, tables_dir), domain.VARROA, 10, descending=False)


def county_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(_star(spark, tables_dir), ("County",))


def scorecard_in_range(spark: SparkSession, tables_dir: str, low: float = 0, high: float = 1000) -> DataFrame:
    """Scorecard rows with a pest score in ``[low, high]``."""
    return scorecard_between(scorecard(_star(spark, tables_dir), ("County",)), low, high)


def state_county_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scorecard(_star(spark, tables_dir), ("State", "County"))


# ---------------------------------------------------------------------------
# Views
# ---------------------------------------------------------------------------


def observations_full(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations_full_view(_star(spark, tables_dir))


def observations_limited(spark: SparkSession, tables_dir: str, salt: str = "") -> DataFrame:
    return observations_limited_view(_star(spark, tables_dir), salt)


def observations_flat(spark: SparkSession, tables_dir: str) -> DataFrame:
    return observations_flat_view(_star(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports
# ---------------------------------------------------------------------------


def revised_sighting_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.revised_records(_star(spark, tables_dir).staged_occurrences)


def county_name_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.county_collisions(_star(spark, tables_dir).dim_location)


def seasonal_pest_levels(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return reports.seasonal_levels(star.fact, star.organisms, star.dim_date)


def decade_bee_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bee_sightings_by_decade(_star(spark, tables_dir).staged_occurrences)


def monthly_bee_sightings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.bee_sightings_by_month(_star(spark, tables_dir).staged_occurrences)


def county_bee_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Yearly sightings and individuals per state and county."""
    return reports.county_trend(_star(spark, tables_dir).staged_occurrences)


def pest_bee_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the level of each pest and virus goes with the bees sighted, over counties and years."""
    star = _star(spark, tables_dir)
    return reports.pest_correlation(star.samples, star.staged_occurrences)


def predict_county_bees(spark: SparkSession, tables_dir: str, last_year: int = 2023) -> DataFrame:
    """Sightings expected per county in the year after ``last_year``, and those known so far."""
    star = _star(spark, tables_dir)
    return forecast.predict_sightings(star.samples, star.staged_occurrences, last_year)


def state_varroa_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.state_trend(_star(spark, tables_dir).samples)


def county_virus_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.virus_profile(_star(spark, tables_dir).samples_long)


def approx_distinct_points_per_county(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_points(_star(spark, tables_dir).staged_occurrences)


def approx_varroa_quantiles_by_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_varroa_quantiles(_star(spark, tables_dir).samples)


# ---------------------------------------------------------------------------
# Clustered storage
# ---------------------------------------------------------------------------


def write_sightings_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw occurrences in year folders, rows sorted by year, month, day and county."""
    from apiary.sources.layout import write_clustered

    star = _star(spark, tables_dir)
    return write_clustered(
        CatalogTables(spark), "raw_occurrences", star.occurrences, "year", ["year", "month", "day", "county"]
    ).select(*domain.OCCURRENCE_COLUMNS)


def write_samples_clustered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw samples in year folders, rows sorted by year, state and county."""
    from apiary.sources.layout import write_clustered

    star = _star(spark, tables_dir)
    return write_clustered(
        CatalogTables(spark),
        "raw_samples",
        star.samples,
        "sample_year",
        ["sample_year", "state_code", "sampling_county"],
    ).select(*domain.SAMPLE_COLUMNS)


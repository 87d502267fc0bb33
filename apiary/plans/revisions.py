"""One valid record per sighting, although corrected records are sent again.

Equal cleaned lines are one version of a record, dated by their first delivery.  The
version with the latest first delivery is valid, so an old file that lands again changes
nothing.  The store keeps the versions beside the current records for that comparison.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apiary import domain
from apiary.operators.cleaning import sighting_rejection, typed_occurrence_columns
from apiary.operators.reshape import spread
from apiary.sources.storage import CatalogTables

#: Arrival of files that the landing log does not list: before all others.
UNLISTED = "0001-01-01 00:00:00"


def _first_delivered(versions: DataFrame) -> DataFrame:
    """The versions, each with its first delivery.  Those of one record meet in one task, for ``with_valid``."""
    return spread(versions, "gbifID").groupBy(*domain.OCCURRENCE_COLUMNS).agg(F.min("delivered").alias("delivered"))


def sighting_versions(sighting_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Distinct kept sightings with ``delivered``: arrival, file and line of the first delivery."""
    arrivals = landing_files.select(F.col("file_name").alias("landing_file"), "arrived_at")
    kept = sighting_rows.filter(sighting_rejection().isNull()).select("landing_file", "line_no", *typed_occurrence_columns())
    arrived = F.coalesce("arrived_at", F.lit(UNLISTED).cast("timestamp"))
    delivered = F.struct(arrived.alias("arrived_at"), "landing_file", "line_no")
    return _first_delivered(kept.join(arrivals, "landing_file", "left").withColumn("delivered", delivered))


def with_valid(versions: DataFrame) -> DataFrame:
    """Adds ``valid``: whether a version is the one of its record that was delivered last."""
    latest = Window.partitionBy("gbifID").orderBy(F.desc("delivered"), F.desc(F.struct(*domain.OCCURRENCE_COLUMNS)))
    return versions.withColumn("valid", F.row_number().over(latest) == 1)


def merge_revisions(store: CatalogTables, sighting_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Merges landed lines into the table ``current_sightings`` by ``gbifID``; returns the table.

    Merging files one by one, in any order, or all at once gives the same table.
    """
    new = sighting_versions(sighting_rows, landing_files)
    stored = store.read("sighting_versions")
    versions = store.replace("sighting_versions", with_valid(new if stored is None else _first_delivered(stored.drop("valid").unionByName(new))))
    return store.replace("current_sightings", versions.filter("valid").select(*domain.OCCURRENCE_COLUMNS))

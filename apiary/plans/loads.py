"""Load bookkeeping: per-file report, resumable loads, incremental loads."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from apiary.operators.cleaning import (
    kept_occurrences,
    kept_samples,
    sample_rejection,
    sighting_rejection,
    typed_occurrence_columns,
    typed_sample_columns,
)
from apiary.operators.relational import new_rows_only, row_digest
from apiary.plans.staging import samples_from_lines
from apiary.sources.tables import saved


def _file_counts(lines: DataFrame, rejection, typed_columns) -> DataFrame:
    per_line = lines.select("landing_file", rejection.alias("_reason"), *typed_columns)
    counts = per_line.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("_reason").alias("rejected"),
    )
    kept = per_line.filter(F.col("_reason").isNull()).drop("_reason")
    distinct_kept = kept.distinct().groupBy("landing_file").agg(F.count(F.lit(1)).alias("distinct_kept"))
    return counts.join(distinct_kept, "landing_file", "left")


def file_report(survey_rows: DataFrame, sighting_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per landed file: lines read, rejected, kept, distinct kept and repeated.

    ``distinct_kept`` counts distinct cleaned rows within the file alone, so
    ``repeated`` is the number of kept lines that repeat an earlier line of that file.
    """
    surveys = _file_counts(survey_rows, sample_rejection(), typed_sample_columns()).withColumn("feed", F.lit("aphis"))
    sightings = _file_counts(sighting_rows, sighting_rejection(), typed_occurrence_columns()).withColumn(
        "feed", F.lit("gbif")
    )
    counts = surveys.unionByName(sightings).withColumnRenamed("landing_file", "file_name")
    joined = landing_files.select("file_name", "feed").join(counts, ["file_name", "feed"], "left")
    zero = F.lit(0).cast("long")
    lines = F.coalesce(F.col("lines"), zero)
    rejected = F.coalesce(F.col("rejected"), zero)
    kept = lines - rejected
    distinct_kept = F.coalesce(F.col("distinct_kept"), zero)
    return joined.select(
        "file_name",
        "feed",
        lines.alias("lines"),
        rejected.alias("rejected"),
        kept.alias("kept"),
        distinct_kept.alias("distinct_kept"),
        (kept - distinct_kept).alias("repeated"),
    )


def files_to_reload(landing_files: DataFrame) -> DataFrame:
    """Landed files whose load must run (again): never started, or never committed.

    ``reload_order`` ranks the files of a feed by arrival, then name: arrival order
    decides, whatever the names say.  The window is partitioned by feed over the
    landing log only (one row per file), never over feed lines.
    """
    pending = landing_files.filter(F.col("load_finished_at").isNull())
    order = Window.partitionBy("feed").orderBy(F.col("arrived_at").asc(), F.col("file_name").asc())
    return pending.select(
        "file_name",
        "feed",
        "arrived_at",
        F.when(F.col("load_started_at").isNotNull(), F.lit("interrupted")).otherwise(F.lit("new")).alias("reason"),
        F.row_number().over(order).cast("int").alias("reload_order"),
    )


def committed_files(landing_files: DataFrame, feed: str) -> DataFrame:
    return landing_files.filter((F.col("feed") == feed) & F.col("load_finished_at").isNotNull()).select(
        F.col("file_name").alias("landing_file")
    )


def new_survey_rows(survey_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Cleaned survey rows that loading the uncommitted files would add.

    The stored table is the load of the committed files; the batch is every other file.
    Rows are compared on all 28 columns with NULLs equal.
    """
    stored_files = committed_files(landing_files, "aphis")
    stored = samples_from_lines(survey_rows.join(stored_files, "landing_file", "left_semi"))
    batch = samples_from_lines(survey_rows.join(stored_files, "landing_file", "left_anti"))
    return new_rows_only(batch, stored)


def rows_of_files_only(survey_rows: DataFrame, sighting_rows: DataFrame, files: Sequence[str]) -> list[DataFrame]:
    """Cleaned samples and occurrences that the named files delivered, and no other file.

    The rows of the named files are written once.  Of the others' only digests are compared.
    """
    own = F.coalesce(F.col("landing_file").isin(list(files)), F.lit(False))
    digest = lambda rows: F.unhex(row_digest(rows)).alias("_row")

    def only(lines: DataFrame, kept: Callable[[DataFrame], DataFrame]) -> DataFrame:
        rows, others = kept(lines.filter(own)).distinct(), kept(lines.filter(~own))
        named = saved(rows.select("*", digest(rows)), "named-files")
        also = others.select(digest(others)).join(named.select("_row"), "_row", "left_semi").distinct()
        return named.join(also, "_row", "left_anti").drop("_row")

    return [only(survey_rows, kept_samples), only(sighting_rows, kept_occurrences)]


def late_sightings(sighting_rows: DataFrame, landing_files: DataFrame) -> DataFrame:
    """Per sighting file: kept lines, and those from years before the file arrived."""
    kept = (
        sighting_rows.filter(sighting_rejection().isNull())
        .groupBy(F.col("landing_file").alias("file_name"), F.col("year").cast("int").alias("_year"))
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    files = landing_files.filter(F.col("feed") == "gbif").select("file_name", F.year("arrived_at").alias("arrival_year"))
    total = lambda lines: F.coalesce(F.sum(lines), F.lit(0).cast("long"))
    return (
        files.join(kept, "file_name", "left")
        .groupBy("file_name", "arrival_year")
        .agg(
            total(F.col("_lines")).alias("kept"),
            total(F.when(F.col("_year") < F.col("arrival_year"), F.col("_lines"))).alias("late"),
        )
    )


def cleaned_file_rows(survey_rows: DataFrame, sighting_rows: DataFrame) -> DataFrame:
    """The distinct cleaned rows of every file as (``feed``, ``file_name``, ``row``).

    ``row`` is a digest of all cleaned columns, with NULLs equal.
    """

    def rows(lines: DataFrame, feed: str, rejection, columns) -> DataFrame:
        typed = lines.filter(rejection.isNull()).select("landing_file", *columns)
        return typed.select(F.lit(feed).alias("feed"), F.col("landing_file").alias("file_name"), row_digest(typed.drop("landing_file")).alias("row"))

    return (
        rows(survey_rows, "aphis", sample_rejection(), typed_sample_columns())
        .unionByName(rows(sighting_rows, "gbif", sighting_rejection(), typed_occurrence_columns()))
        .distinct()
    )


def repeated_landings(file_rows: DataFrame, files: DataFrame) -> DataFrame:
    """Files whose rows a single earlier file of the same feed already held.

    ``file_rows`` comes from ``cleaned_file_rows``; ``files`` has ``file_name``, ``feed`` and
    ``arrived_at``.  Files with the same rows form one group, led by the earliest of them.
    A file that holds another's rows must hold its rarest row too, so only the groups with
    that row are compared in full.
    """
    order = F.struct("arrived_at", "file_name")
    known = file_rows.join(files.select("feed", "file_name", "arrived_at"), ["feed", "file_name"])
    half = lambda start: F.conv(F.substring("row", start, 15), 16, 10).cast("decimal(38,0)")
    contents = known.groupBy("feed", "file_name", "arrived_at").agg(
        F.count(F.lit(1)).alias("distinct_rows"), F.sum(half(1)).alias("_a"), F.sum(half(17)).alias("_b")
    )
    content = ["feed", "distinct_rows", "_a", "_b"]
    groups = contents.groupBy(*content).agg(F.min(order).alias("first"), F.max(order).alias("last"))
    leaders = groups.select("feed", "distinct_rows", "first", "last", F.col("first.file_name").alias("file_name"))

    rows = file_rows.join(leaders.select("feed", "file_name"), ["feed", "file_name"])
    holders = rows.groupBy("feed", "row").agg(F.count(F.lit(1)).alias("_holders"))
    rarest = (
        rows.join(holders, ["feed", "row"])
        .groupBy("feed", "file_name")
        .agg(F.min(F.struct("_holders", "row")).alias("_rarest"))
        .filter("_rarest._holders > 1")
        .select("feed", "file_name", F.col("_rarest.row").alias("row"))
    )
    other = leaders.select("feed", F.col("file_name").alias("holder"), F.col("first").alias("_held_since"), F.col("distinct_rows").alias("_held"))
    candidates = (
        rarest.join(rows.withColumnRenamed("file_name", "holder"), ["feed", "row"])
        .join(leaders, ["feed", "file_name"])
        .join(other, ["feed", "holder"])
        .filter("_held > distinct_rows and _held_since < last")
        .select("feed", "file_name", "holder", "distinct_rows", "_held_since")
    )
    contained = (
        candidates.join(rows, ["feed", "file_name"])
        .join(rows.withColumnRenamed("file_name", "holder"), ["feed", "holder", "row"])
        .groupBy("feed", "file_name", "holder", "distinct_rows", "_held_since")
        .agg(F.count(F.lit(1)).alias("_shared"))
        .filter("_shared = distinct_rows")
        .groupBy("feed", "file_name")
        .agg(F.min("_held_since").alias("_earliest"))
    )
    since = leaders.join(contained, ["feed", "file_name"], "left").select(
        "feed", F.col("file_name").alias("_leader"), F.least("first", "_earliest").alias("_since")
    )
    return (
        contents.join(groups.select(*content, F.col("first.file_name").alias("_leader")), content)
        .join(since, ["feed", "_leader"])
        .filter(F.col("_since") < order)
        .select("file_name", "feed", "distinct_rows", F.col("_since.file_name").alias("repeats_file"))
    )

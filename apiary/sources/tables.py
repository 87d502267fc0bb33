"""The project tables: landed feed lines, the landing log and the organism history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from apiary.session import new_run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads one Parquet table ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Writes ``df`` once to the shared checkpoint folder and reads it back.

    Later steps start from the files, so a lost executor costs only its own tasks.
    """
    path = new_run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class FeedTables:
    """Inputs of the warehouse.

    * ``survey_rows``: one row per line of a landed survey file, all fields text.
    * ``sighting_rows``: one row per line of a landed sighting file, fields text except
      the record id.
    * ``landing_files``: one row per landed file with its arrival and load times.
    * ``organism_versions``: the organism dimension as it stood before this run.
    """

    survey_rows: DataFrame
    sighting_rows: DataFrame
    landing_files: DataFrame
    organism_versions: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "FeedTables":
        return cls(
            survey_rows=read_table(spark, tables_dir, "survey_rows"),
            sighting_rows=read_table(spark, tables_dir, "sighting_rows"),
            landing_files=read_table(spark, tables_dir, "landing_files"),
            organism_versions=read_table(spark, tables_dir, "organism_versions"),
        )

"""Tables laid out for pruning: year folders, rows sorted inside each file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from apiary.sources.storage import CatalogTables


def write_clustered(
    store: CatalogTables, name: str, df: DataFrame, partition_column: str, sort_columns: Sequence[str]
) -> DataFrame:
    """Writes ``df`` partitioned into ``partition_column`` folders, rows sorted by
    ``sort_columns`` within each file; returns the table read back.

    Rows are range-partitioned on the full sort key rather than hashed on the folder
    column: a year holding a third of all rows is then split across many tasks (by
    month, day and county) instead of landing in one, while each task still writes
    few folders and sorted files.  Readers filtering on the folder column read only
    the matching folders.
    """
    laid_out = df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)
    return store.replace(name, laid_out, partition_by=partition_column)

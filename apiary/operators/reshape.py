"""Reshaping and deduplication."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unpivot_measures(
    df: DataFrame,
    ids: Sequence[str],
    measures: Sequence[tuple[str, str]],
    name_column: str = "pest_name",
    value_column: str = "value",
) -> DataFrame:
    """One row per input row and measure, NULL values kept.

    ``measures`` pairs each label with its source column.  The output has the ``ids``,
    the label in ``name_column`` and the value in ``value_column``; its row count is
    exactly ``len(measures)`` times the input's.
    """
    labelled = df.select(*ids, *[F.col(c).alias(label) for label, c in measures])
    return labelled.unpivot(list(ids), [label for label, _ in measures], name_column, value_column)


def spread(df: DataFrame, *by: str) -> DataFrame:
    """Rows dealt over ``spark.sql.shuffle.partitions`` tasks, by columns if some are given.

    Before a step that multiplies rows: Spark sizes tasks by what they read, so a small table
    would leave all the rows that come of it to a few tasks.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *by)


def distinct_rows(df: DataFrame) -> DataFrame:
    """Exact duplicates removed, NULLs comparing equal.

    Rows are dealt by a hash first, so that no task compares more than its share.  Comparing
    where they are read would keep all rows of a file part in memory, however well it is
    compressed, and feeds repeat few of their lines.  For the same reason Spark may not join
    shares that are small when compressed.
    """
    return spread(df.withColumn("_deal", F.hash(*df.columns)), "_deal").distinct().drop("_deal")


def one_row_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keeps, for each key, the row that is greatest by ``order`` (all columns kept).

    Implemented as a max over a struct so that it aggregates partially before the
    shuffle; a hot key costs one row per map task, not one group holding all rows.
    """
    others = [c for c in df.columns if c not in key]
    best = F.max(F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others]))
    return df.groupBy(*key).agg(best.alias("_best")).select(*key, *[F.col(f"_best.{c}").alias(c) for c in others]).select(*df.columns)

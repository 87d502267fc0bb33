"""Tables of a catalog database that stay readable while they are written.

Readers use views.  Behind the view ``name`` stand up to two tables, ``name__a`` and
``name__b``, and the view shows one of them:

* a replacement is written to the other one, and then the view is pointed at it.  That is
  one change of one catalog entry, so a reader finds either the old rows or the new ones;
* appended rows go to the table that the view shows, with a load number that the view does
  not let through yet.  Pointing the view at the new number shows all of them at once.

A write that stops halfway therefore shows nothing, and the next one makes up for it.  A
query that began before a replacement can go on until the replacement after that starts.
Sessions remember the files of tables that they have read: one that lives on while others write
reads through ``CatalogTables``, or calls ``spark.catalog.refreshTable`` on the table.
There may be one writer at a time, and any number of readers.

Tables that grow hold each row once.  Every row is stored with a digest of its values, and
the table is bucketed by it, so a load finds out which of its rows are new without moving
the stored ones, and reads only their digests, only of the years that it holds itself.
A table that is far larger than what it is made from can do without stored digests: it is
written where its rows arise, and a small load works out the digests of the stored rows.
"""

from __future__ import annotations

import math
import re
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from apiary.operators.relational import row_digest
from apiary.sources.tables import saved

SLOTS = ("a", "b")
DIGEST, LOAD = "row_digest", "load_number"
#: Rows of a load that one task compares and writes, about.
TASK_ROWS = 1_000_000


def _digest(rows: DataFrame) -> Column:
    return F.unhex(row_digest(rows)).alias(DIGEST)


class CatalogTables:
    """The tables of one database, by default of a new one.

    The catalog decides how long they last: with a metastore they outlive the application.
    ``buckets`` applies to growing tables that are yet to be created.
    """

    def __init__(self, spark: SparkSession, database: str | None = None, buckets: int = 8):
        self.spark, self.buckets = spark, buckets
        self.database = database or f"run_{uuid.uuid4().hex[:12]}"
        if not spark.catalog.databaseExists(self.database):
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
            spark.sql(f"CREATE DATABASE `{self.database}` LOCATION '{folder}/{self.database}-{uuid.uuid4().hex[:12]}.db'")

    def _path(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(self._path(name))

    def _shown(self, name: str) -> str | None:
        """The table that the view shows."""
        if not self.exists(name):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self._path(name)}").where("col_name = 'View Text'").first()
        return next(f"{name}__{slot}" for slot in SLOTS if self._path(f"{name}__{slot}") in described["data_type"])

    def read(self, name: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The rows of a table; if it was never written, none with a schema, and no table without."""
        if self.exists(name):
            self._refresh(name)
            return self.spark.table(self._path(name))
        return None if schema is None else self.spark.createDataFrame([], schema)

    def _refresh(self, name: str) -> None:
        """Makes this session see files that other sessions wrote."""
        for slot in SLOTS:
            if self.exists(f"{name}__{slot}"):
                self.spark.catalog.refreshTable(self._path(f"{name}__{slot}"))

    def define(self, name: str, query: str) -> DataFrame:
        """A view by a query, in which other tables of the database stand in braces."""
        named = re.sub(r"\{(\w+)\}", lambda m: self._path(m[1]), query)
        return self._point(name, named)

    # -- writing -----------------------------------------------------------

    def replace(self, name: str, df: DataFrame, partition_by: str | None = None, grows: bool = False, digests: bool = True) -> DataFrame:
        """Replaces all rows of a table; ``df`` may read the rows that it replaces.

        ``partition_by``, ``grows`` and ``digests`` count when the table is first written.  A table
        that ``grows`` can be appended to, and its rows must differ; with ``digests`` they are stored
        with theirs.  Tables keep their columns for good.
        """
        other = self._hidden(name)
        self._create(other, df.schema, partition_by, grows, digests=digests)
        load = self._write(other, self._digested(df, self.buckets) if self._has_digests(other) else df, overwrite=True)
        return self._show(name, other, df.columns, load if grows else None)

    def remove(self, name: str, gone: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Removes the rows that equal one of ``gone``, NULLs equal, from a growing table with digests.

        Only the digests of ``gone`` are sent around, if they are few; the rows that stay are
        written where they are read.
        """
        rows, other = self.read(name), self._hidden(name)
        gone = gone.select(*[F.col(f.name).cast(f.dataType) for f in rows.schema])
        kept = rows.select("*", _digest(rows)).join(saved(gone.select(_digest(gone)), "removed-rows"), DIGEST, "left_anti")
        self._create(other, rows.schema, partition_by, grows=True)
        return self._show(name, other, rows.columns, self._write(other, kept, overwrite=True))

    def _hidden(self, name: str) -> str:
        """The table that the view does not show."""
        return f"{name}__{SLOTS[self._shown(name) == f'{name}__{SLOTS[0]}']}"

    def append_new(self, name: str, df: DataFrame, year: str | None = None, small: bool = False) -> DataFrame:
        """Adds the rows that a table does not hold yet, NULLs equal; returns the table.

        Adding the same rows again changes nothing.  ``year`` names the column that the table
        is partitioned by; stored rows of other years than the new ones are not read.  A table
        that is ``small`` for good has one bucket.  To a table without digests, add few rows at a time:
        their digests are sent to the stored rows, which stay where they are.
        """
        table = self._shown(name) or f"{name}__{SLOTS[0]}"
        self._create(table, df.schema, year, grows=True, buckets=1 if small else self.buckets)
        return self._show(name, table, df.columns, self._write(table, self._not_stored(table, df, year), overwrite=False))

    def _not_stored(self, table: str, df: DataFrame, year: str | None) -> DataFrame:
        """The distinct rows that a table does not hold, with their digests.

        This looks at all its rows, also those of a load that was stopped and is not shown.  The
        new rows are moved once: equal ones meet in the task that writes them.
        """
        stored, tasks = self.spark.table(self._path(table)), self.buckets
        if year:
            rows = dict(df.groupBy(year).count().collect())
            stored = stored.where(F.col(year).isin([y for y in rows if y is not None]) | F.lit(None in rows) & F.col(year).isNull())
            # With a multiple of the buckets, each task writes to one of them.
            tasks *= max(1, math.ceil(sum(rows.values()) / (tasks * TASK_ROWS)))
        if self._has_digests(table):
            return self._digested(df, tasks).distinct().join(stored.select(DIGEST), DIGEST, "left_anti")
        distinct, stored = df.distinct(), stored.select(*df.columns)
        new = saved(distinct.select("*", _digest(distinct)), "new-rows")
        known = stored.select(_digest(stored)).join(F.broadcast(new.select(DIGEST)), DIGEST, "left_semi")
        return new.join(known, DIGEST, "left_anti")

    def _has_digests(self, table: str) -> bool:
        return DIGEST in self.spark.table(self._path(table)).columns

    def last_load(self, name: str) -> int:
        """The number of the load that the view shows last; 0 for a table that was never written."""
        return self.load_range(name)[1]

    def _stored(self, name: str) -> DataFrame:
        """The table that the view shows, with the digests and load numbers of its rows."""
        self._refresh(name)
        return self.spark.table(self._path(self._shown(name)))

    def load_range(self, name: str) -> tuple[int, int]:
        """The numbers of a table's first and last load; 0 for a table without rows."""
        if not self.exists(name):
            return 0, 0
        first, last = self._stored(name).agg(F.min(LOAD), F.max(LOAD)).first()
        return first or 0, last or 0

    def loaded(self, name: str, after: int = 0, until: int | None = None) -> DataFrame:
        """The rows of a growing table that came after a load, and until another."""
        rows = self._stored(name).where(F.col(LOAD) > after)
        return (rows if until is None else rows.where(F.col(LOAD) <= until)).select(*self.read(name).columns)

    def _create(self, table: str, schema: T.StructType, partition_by: str | None, grows: bool, buckets: int | None = None, digests: bool = True) -> None:
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields if f.name != partition_by]
        layout = ""
        if grows:
            columns.append(f"{LOAD} bigint")
        if grows and digests:
            columns.append(f"{DIGEST} binary")
            layout = f" CLUSTERED BY ({DIGEST}) INTO {buckets or self.buckets} BUCKETS"
        if partition_by:
            columns.append(f"`{partition_by}` {schema[partition_by].dataType.simpleString()}")
            layout = f" PARTITIONED BY (`{partition_by}`){layout}"
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self._path(table)} ({', '.join(columns)}) USING parquet{layout}")

    def _digested(self, df: DataFrame, tasks: int) -> DataFrame:
        return df.select("*", _digest(df)).repartition(tasks, DIGEST)

    def _write(self, table: str, df: DataFrame, overwrite: bool) -> int:
        load = time.time_ns() // 1000
        target = self.spark.table(self._path(table)).columns
        df.withColumn(LOAD, F.lit(load)).select(*[f"`{c}`" for c in target]).write.insertInto(self._path(table), overwrite=overwrite)
        self.spark.catalog.refreshTable(self._path(table))
        return load

    def _show(self, name: str, table: str, columns: list[str], load: int | None) -> DataFrame:
        rows = f"SELECT {', '.join(f'`{c}`' for c in columns)} FROM {self._path(table)}" + (f" WHERE {LOAD} <= {load}" if load else "")
        return self._point(name, rows)

    def _point(self, name: str, query: str) -> DataFrame:
        self.spark.sql(f"{'ALTER' if self.exists(name) else 'CREATE'} VIEW {self._path(name)} AS {query}")
        return self.spark.table(self._path(name))

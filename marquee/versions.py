"""Tables under one folder that change together.

A change writes the new rows of any number of tables and then one small commit
file.  Readers follow the newest commit, so they see either all of a change or
nothing of it, and a run that stops halfway leaves no trace in what they see:
the next change takes the same number and overwrites what the stopped one
left behind.

A table either grows (``append``) or is replaced (``replace``).  A replaced
table has two places that take turns, so at most two copies of it are kept and
the one that readers use is never written to.  One writer at a time is assumed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.storage import read_if_there


class Tables:
    """The newest committed state of the tables under ``path``.

    ``version`` counts the changes so far.  ``label`` is what the last change
    was given as its label, for callers that number their input.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        commits = read_if_there(spark, f"{self.path}/commits")
        last = commits.orderBy(F.desc("version")).first() if commits is not None else None
        self.version: int = last["version"] if last else 0
        self.label: str | None = last["label"] if last else None
        self._places: dict[str, int] = dict(last["places"]) if last else {}

    def log(self, name: str, schema: str) -> DataFrame:
        """All rows that changes have appended to ``name``."""
        empty = self.spark.createDataFrame([], schema)
        rows = read_if_there(self.spark, f"{self.path}/{name}", f"{schema}, _version int")
        return empty if rows is None else rows.where(F.col("_version") <= self.version).select(*empty.columns)

    def current(self, name: str, schema: str) -> DataFrame:
        """The rows that the last replacement of ``name`` wrote."""
        if name not in self._places:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}/{self._places[name]}")

    @contextmanager
    def change(self, label: str | None = None) -> Iterator[Change]:
        """A change, committed at the end of the block if it wrote anything and nothing was raised."""
        change = Change(self)
        yield change
        if not change.written:
            return
        commit = self.spark.createDataFrame(
            [(self.version + 1, label, change.places)], "version int, label string, places map<string,int>"
        )
        # One row in one file, which appears whole or not at all.
        commit.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/commits/_version={self.version + 1}")
        self.version, self.label, self._places = self.version + 1, label, change.places


class Change:
    """Writes of a change that is not committed yet."""

    def __init__(self, tables: Tables):
        self._tables = tables
        self.places = dict(tables._places)
        self.written = False

    def append(self, name: str, rows: DataFrame, *partitions: str) -> DataFrame:
        """Add rows to ``name`` and return them as stored."""
        return self._stored(rows, f"{name}/_version={self._tables.version + 1}", *partitions)

    def replace(self, name: str, rows: DataFrame) -> DataFrame:
        """Let ``name`` hold just these rows, which may come from its present ones."""
        self.places[name] = 1 - self._tables._places.get(name, 1)
        return self._stored(rows, f"{name}/{self.places[name]}")

    def _stored(self, rows: DataFrame, place: str, *partitions: str) -> DataFrame:
        path, self.written = f"{self._tables.path}/{place}", True
        rows.write.mode("overwrite").partitionBy(*partitions).parquet(path)
        return self._tables.spark.read.schema(rows.schema).parquet(path)

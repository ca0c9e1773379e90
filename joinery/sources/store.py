"""Stored tables that are changed in place of being rewritten.

A :class:`Store` keeps each table in buckets of its key.  A change writes new files only for the buckets that it
touches, and then one small commit file that names them for all tables together.  Readers go by the commits, so they
see a change in every table or in none; a job that dies halfway leaves nothing that they would read.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from joinery import schema
from joinery.operators.changes import changed_table
from joinery.sources.tables import Tables

COMMITS = "commit bigint, feed string, table_name string, buckets int, bucket int, path string, rows bigint"
#: Rows that a bucket of a new table holds on average.
BUCKET_ROWS = 500_000
FEED = "_changes"


class Store:
    """Tables in buckets under ``root``.  One job at a time may change a store; any number may read it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    @classmethod
    def create(cls, t: Tables, root: str, names: list[str], buckets: int | None = None) -> "Store":
        """A store with the tables ``names`` of ``t``; a table gets ``buckets`` of them, or as many as its rows need."""
        store = cls(t.spark, root)
        counts = {name: buckets or t[name].count() // BUCKET_ROWS + 1 for name in names}
        entries = [entry for name, n in counts.items() for entry in store._write(name, t[name], n, range(n))]
        store._commit(0, "", entries)
        return store

    def _write(self, name: str, rows: DataFrame, buckets: int, touched) -> list[tuple]:
        """Write the rows of the buckets ``touched`` and return what a commit says about each of them."""
        path = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows.withColumn("bucket", _bucket(F.col(schema.PRIMARY_KEYS[name][0]), buckets)).repartition(
            len(touched), "bucket").write.partitionBy("bucket").parquet(path)
        # A bucket without rows has no folder, and 0 as its rows; those of others are not counted.
        written = self.spark.read.schema(f"{schema.TABLE_DDL[name]}, bucket INT").parquet(path).inputFiles()
        filled = {file.split("/")[-2] for file in written}
        return [(name, buckets, b, f"{path}/bucket={b}", None if f"bucket={b}" in filled else 0) for b in touched]

    def _commit(self, number: int, feed: str, entries: list[tuple]) -> None:
        self.spark.createDataFrame([(number, feed, *entry) for entry in entries], COMMITS).coalesce(1).write.mode(
            "append").parquet(f"{self.root}/commits")

    def commits(self) -> DataFrame:
        return self.spark.read.schema(COMMITS).parquet(f"{self.root}/commits")

    def applied(self, feed: str) -> bool:
        """Whether the change named ``feed`` is in the store."""
        return not self.commits().where(F.col("feed") == feed).isEmpty()

    def _current(self, name: str) -> list:
        """The newest entry of each bucket."""
        entry = F.max_by(F.struct("buckets", "path", "rows"), "commit").alias("x")
        found = self.commits().where(F.col("table_name") == name).groupBy("bucket").agg(entry)
        return found.select("bucket", "x.*").orderBy("bucket").collect()

    def read(self, name: str, buckets: set[int] | None = None) -> DataFrame:
        """A table as of the last commit, or only some of its buckets."""
        paths = [e["path"] for e in self._current(name) if e["rows"] != 0 and (buckets is None or e["bucket"] in buckets)]
        if not paths:
            return self.spark.createDataFrame([], schema.struct(name))
        return self.spark.read.schema(schema.struct(name)).parquet(*paths)

    def tables(self) -> Tables:
        """All tables of the store as of the last commit."""
        names = self.commits().select("table_name").where("buckets > 0").distinct().collect()
        return Tables(self.spark, {name: self.read(name) for (name,) in names})

    def feed(self, name: str, table: str) -> DataFrame:
        """The changes of one table that were applied under ``name``."""
        path = self.commits().where((F.col("feed") == name) & (F.col("table_name") == f"{table}{FEED}")).first()["path"]
        return self.spark.read.parquet(path)

    def apply(self, feed: str, changes: Mapping[str, DataFrame]) -> dict[str, list[int]]:
        """Apply the changes of some tables (see :mod:`joinery.operators.changes`) in one commit, and keep them.

        Returns the buckets written of each table.  A feed that was applied before, known by its name, changes nothing.
        """
        if self.applied(feed):
            return {}
        number = self.commits().agg(F.max("commit")).first()[0] + 1
        entries, written = [], {}
        for name, rows in changes.items():
            path = f"{self.root}/{name}{FEED}/{uuid.uuid4().hex}"
            rows.write.parquet(path)
            rows = self.spark.read.parquet(path)
            key, buckets = schema.PRIMARY_KEYS[name][0], self._current(name)[0]["buckets"]
            ends = rows.select(F.explode(F.array_compact(F.array("before", "after"))).alias("x"))
            written[name] = sorted(r[0] for r in ends.select(_bucket(F.col(f"x.{key}"), buckets)).distinct().collect())
            entries.append((f"{name}{FEED}", 0, 0, path, 0))
            if written[name]:
                now = changed_table(self.read(name, set(written[name])), rows)
                entries += self._write(name, now, buckets, written[name])
        self._commit(number, feed, entries)
        return written


def _bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.hash(key.cast("long")), F.lit(buckets)).cast("int")

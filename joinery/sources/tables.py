"""Typed access to the stored tables.

A :class:`Tables` reads each table lazily with its declared schema.  The raw frames may hold
delivery artefacts (exact repeated rows); the ``*_once`` accessors remove them in the cheapest
way the stored data allows:

* ``customer_orders``, ``payments`` and ``requests`` promise that rows sharing their key are
  copies, so one row per key is kept (a shuffle on the key, which later joins reuse);
* ``order_details`` has no such promise (an id may repeat with other values), so whole rows are
  compared, after an optional repartition on the column the caller will join or window on.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from joinery import schema

#: About how many stored order lines a task should sort or compare, with the orders that they belong to.
TASK_LINES = 400_000


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One stored table, read with its declared schema (nothing is inferred)."""
    return spark.read.schema(schema.struct(name)).parquet(f"{path.rstrip('/')}/{name}.parquet")


class Tables(Mapping):
    """The twelve stored tables, by name."""

    def __init__(self, spark: SparkSession, frames: Mapping[str, DataFrame] | None = None,
                 path: str | None = None):
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._memo: dict = {}
        self._parts: list[int] = []

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tables":
        return cls(spark, path=path)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None or name not in (*schema.TABLES, "output_records"):
                raise KeyError(name)
            self._frames[name] = read_table(self.spark, self.path, name)
        return self._frames[name]

    def __iter__(self):
        return iter(schema.TABLES)

    def __len__(self) -> int:
        return len(schema.TABLES)

    def memo(self, key, compute):
        """A frame derived from these tables, built once per Tables (new versions start afresh)."""
        if key not in self._memo:
            self._memo[key] = compute()
        return self._memo[key]

    def replace(self, **frames: DataFrame) -> "Tables":
        """A copy with some tables swapped for new versions."""
        merged = Tables(self.spark, self._frames, self.path)
        merged._frames.update(frames)
        merged._parts = self._parts
        return merged

    def spread(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` dealt out by ``key``, over more tasks the more order lines are stored.

        Tables of all sizes go to the same number of partitions, so that joins on the key need no other shuffle.
        Small stores, and tables that were not loaded from a folder, are left to the session's settings.
        """
        if not self._parts:
            lines = read_table(self.spark, self.path, "order_details").count() if self.path else 0
            self._parts.append(-(-lines // TASK_LINES))
        usual = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return rows.repartition(max(self._parts[0], usual), key) if self._parts[0] > 2 else rows

    # Copies removed -------------------------------------------------------------------------

    # Rows with equal keys are copies, so ``where`` keeps or drops them together.  It comes first, which
    # lets the file scan skip what isn't asked for.

    def _once(self, name: str, key: str, where: Column | None) -> DataFrame:
        rows = self[name]
        return self.spread(rows if where is None else rows.filter(where), key).dropDuplicates([key])

    def orders_once(self, where: Column | None = None) -> DataFrame:
        return self._once("customer_orders", "order_id", where)

    def payments_once(self, where: Column | None = None) -> DataFrame:
        return self._once("payments", "payment_id", where)

    def requests_once(self, where: Column | None = None) -> DataFrame:
        return self._once("requests", "request_id", where)

    def lines_once(self, partition_by: str | None = None) -> DataFrame:
        """Distinct order lines; ``partition_by`` co-locates them for a later join or window."""
        lines = self["order_details"]
        if partition_by:
            lines = self.spread(lines.repartition(partition_by), partition_by)
        return lines.dropDuplicates()

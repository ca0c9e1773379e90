"""Bringing the stored tables to referential integrity."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import schema
from joinery.functions.frames import conform, cut
from joinery.operators.integrity import row_key
from joinery.operators.procedures import Outcome, reprice_after_loss
from joinery.sources.tables import Tables

REMOVED_COLUMNS = "table_name string, row_key string, rows_removed bigint, orphan_before boolean"


def _judge(rows: DataFrame, table: str, judged: dict[str, DataFrame]) -> DataFrame:
    """Rows with ``_lost`` (a parent is missing or removed) and ``_orphan`` (one was never stored)."""
    rows = rows.withColumn("_lost", F.lit(False)).withColumn("_orphan", F.lit(False))
    for child, column, parent, key in schema.FOREIGN_KEYS:
        if child == table:
            parents = judged[parent].groupBy(F.col(key).alias(column)).agg(
                F.max(~F.col("_lost")).alias("_stays"))
            rows = rows.join(parents, column, "left")
            named = F.col(column).isNotNull()
            rows = rows.withColumn(
                "_lost", F.col("_lost") | (named & ~F.coalesce("_stays", F.lit(False)))).withColumn(
                "_orphan", F.col("_orphan") | (named & F.col("_stays").isNull())).drop("_stays")
    return rows


def repair_references(t: Tables) -> Outcome:
    """Remove rows without a parent, and the rows that then lose theirs.

    Tables are judged parents first, so one pass settles every chain.  The tables are what remains, with
    new prices for orders that lost lines, and the removed rows as ``removed_<table>``.
    """
    judged: dict[str, DataFrame] = {}
    for table in schema.DOMAIN_TABLES:
        rows = _judge(t[table], table, judged).select(*t[table].columns, "_lost", "_orphan")
        judged[table] = cut(rows) if any(table == child for child, *_ in schema.FOREIGN_KEYS) else rows
    kept = {name: rows.where("NOT _lost").drop("_lost", "_orphan") for name, rows in judged.items()}
    removed = {name: rows.where("_lost") for name, rows in judged.items()}
    lost = cut(removed["order_details"].select("order_id").distinct())
    kept["customer_orders"] = reprice_after_loss(kept["customer_orders"], kept["order_details"], lost)
    report = reduce(DataFrame.unionByName, [
        rows.groupBy(row_key(name).alias("row_key")).agg(
            F.count("*").alias("rows_removed"), F.max("_orphan").alias("orphan_before"))
        .withColumn("table_name", F.lit(name)) for name, rows in removed.items()])
    return Outcome(report=conform(report, REMOVED_COLUMNS), tables=kept | {
        f"removed_{name}": rows.drop("_lost", "_orphan") for name, rows in removed.items()})

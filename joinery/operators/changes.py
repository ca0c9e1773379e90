"""Change feeds: rows before and after, and what the order system's triggers make of them.

A feed has one row per changed row, with ``before`` and ``after`` as structs of the table's columns: an inserted row has
no ``before``, a deleted one no ``after``.  Exact copies of a row are one row, and change together.  The triggers take
the tables as they were and return feeds of what changes in turn, so feeds can be applied together or stored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from joinery import labels, schema
from joinery.functions.frames import conform, cut
from joinery.operators.orders import priced_orders
from joinery.sources.tables import Tables

VALUE_COLUMNS = "table_name string, row_key bigint, column_name string, old_value string, new_value string"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """The feed that leads from one version of a table to another.

    A row that is gone and a new one with the same ``key`` are one changed row; where several rows share a key, they
    are taken in order of their values.
    """
    row = F.struct(*old.columns).alias("row")
    both = old.select(row, F.lit(1).alias("was"), F.lit(0).alias("is")).union(new.select(row, F.lit(0), F.lit(1)))
    differ = both.groupBy("row").agg(F.max("was").alias("was"), F.max("is").alias("is")).where("was <> is")
    place = F.row_number().over(Window.partitionBy(f"row.{key}", "was").orderBy("row"))
    return differ.withColumn("place", place).groupBy(F.col(f"row.{key}"), "place").agg(
        F.any_value(F.when(F.col("was") == 1, F.col("row")), ignoreNulls=True).alias("before"),
        F.any_value(F.when(F.col("is") == 1, F.col("row")), ignoreNulls=True).alias("after")).select("before", "after")


def changed_table(table: DataFrame, feed: DataFrame) -> DataFrame:
    """The table with the changes of ``feed`` made."""
    kind = table.select(F.struct(*table.columns).alias("row")).schema["row"].dataType
    old = feed.where("before IS NOT NULL").select(F.col("before").cast(kind).alias("row"), F.col("after").cast(kind).alias("after"),
                                                  F.lit(True).alias("changed")).dropDuplicates(["row"])
    kept = table.select(F.struct(*table.columns).alias("row")).join(old, "row", "left").select(
        F.when(F.col("changed"), F.col("after")).otherwise(F.col("row")).alias("row"))
    new = feed.where("before IS NULL").select(F.col("after").cast(kind).alias("row")).distinct()
    return kept.where("row IS NOT NULL").union(new).select("row.*")


def revised(table: DataFrame, key: str, values: DataFrame) -> DataFrame:
    """The feed that sets the columns of ``values`` (one row per ``key``) where they differ from the table's."""
    new = {c: F.col(f"_new_{c}").cast(table.schema[c].dataType) for c in values.columns if c != key}
    values = cut(values.select(key, *[F.col(c).alias(f"_new_{c}") for c in new]))
    # Rows without new values go first, so that copies are looked for among the others only.
    joined = table.join(values, key, "left_semi").dropDuplicates().join(values, key)
    same = reduce(Column.__and__, [value.eqNullSafe(F.col(c)) for c, value in new.items()])
    return joined.where(~same).select(F.struct(*table.columns).alias("before"), F.struct(
        *[new.get(c, F.col(c)).alias(c) for c in table.columns]).alias("after"))


def _held(table: DataFrame, feed: DataFrame, touched: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``touched`` once the feed's changes are made."""
    own = lambda rows: rows.join(touched, key, "left_semi").select(*table.columns)
    gone = feed.where("before IS NOT NULL").select("before", F.lit(None).cast(feed.schema["before"].dataType).alias("after"))
    return changed_table(own(table), gone).union(own(feed.where("after IS NOT NULL").select("after.*"))).dropDuplicates()


def reprice(t: Tables, lines: DataFrame) -> DataFrame:
    """Changed order lines set the price of their order anew (discount as a percent).

    A line that moves to another order reprices that one alone; an order without lines left costs 0.
    """
    touched = lines.select(F.coalesce("after.order_id", "before.order_id").alias("order_id")).distinct()
    orders = t.orders_once().join(touched, "order_id", "left_semi")
    prices = priced_orders(orders, _held(t["order_details"], lines, touched, "order_id"))
    return revised(t["customer_orders"], "order_id", prices.select("order_id", F.col("order_total").alias("price")))


def receive(t: Tables, output: DataFrame) -> dict[str, DataFrame]:
    """New and corrected production output adds its whole quantity to its product's stock, and completes its
    production order once all output reaches the quantity ordered."""
    came = output.where("after IS NOT NULL").select("after.*")
    orders = t["production_orders"].dropDuplicates(["production_order_id"]).withColumnRenamed("quantity", "_ordered")
    came = cut(came.groupBy("production_order_id").agg(F.sum("quantity").alias("_came")).join(
        orders.select("production_order_id", "product_id", "_ordered"), "production_order_id"))
    credit = came.groupBy("product_id").agg(F.sum("_came").alias("_credit"))
    stock = t["products"].join(credit, "product_id").select(
        "product_id", (F.col("units_in_stock") + F.coalesce("_credit", F.lit(0))).alias("units_in_stock"))
    total = _held(t["production_details"], output, came.select("production_order_id"), "production_order_id").groupBy(
        "production_order_id").agg(F.sum("quantity").alias("_made"))
    done = came.join(total, "production_order_id").where("_made >= _ordered").select(
        "production_order_id", F.lit(labels.PRODUCTION_COMPLETED).alias("status"))
    return {"products": revised(t["products"], "product_id", stock),
            "production_orders": revised(t["production_orders"], "production_order_id", done)}


def deduct_completed(t: Tables, orders: DataFrame) -> DataFrame:
    """Orders whose status changes into completed take their lines' quantities from stock, below zero if need be."""
    completed = orders.where((F.col("after.status") == labels.ORDER_COMPLETED) & ~F.col("before.status").eqNullSafe(
        labels.ORDER_COMPLETED) & F.col("before").isNotNull()).select("after.order_id")
    taken = t.lines_once("order_id").join(completed, "order_id", "left_semi").groupBy("product_id").agg(
        F.sum("quantity").alias("_taken"))
    return revised(t["products"], "product_id", t["products"].join(taken, "product_id").select(
        "product_id", (F.col("units_in_stock") - F.col("_taken")).alias("units_in_stock")))


def mark_paid(t: Tables, payments: DataFrame) -> DataFrame:
    """New payments mark their order paid once its settled payments reach its price."""
    new = payments.where("before IS NULL").select("after.*")
    touched = new.select("order_id").distinct()
    settled = _held(t["payments"], payments, touched, "order_id").where(F.col("status") == labels.PAYMENT_SETTLED).groupBy(
        "order_id").agg(F.sum("price").alias("_settled"))
    orders = t.orders_once().join(touched, "order_id", "left_semi").join(settled, "order_id", "left")
    paid = orders.where(F.coalesce("_settled", F.lit(0)) >= F.col("price"))
    return revised(t["customer_orders"], "order_id", paid.select("order_id", F.lit(labels.ORDER_PAID).alias("status")))


def mark_ready(t: Tables, output: DataFrame) -> DataFrame:
    """New output for a production order that was completed already marks that order's line ready."""
    done = t["production_orders"].where(F.col("status") == labels.PRODUCTION_COMPLETED).join(
        output.where("before IS NULL").select("after.production_order_id"), "production_order_id", "left_semi")
    ready = done.where("order_detail_id IS NOT NULL").select("order_detail_id", F.lit(labels.LINE_READY).alias("status"))
    return revised(t["order_details"], "order_detail_id", ready.distinct())


def value_changes(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per stored value that the feeds change in rows that stay, as text."""
    def listed(table: str, feed: DataFrame) -> DataFrame:
        key = schema.PRIMARY_KEYS[table][0]
        values = [F.when(~F.col(f"before.{c}").eqNullSafe(F.col(f"after.{c}")), F.struct(
            F.lit(c).alias("column_name"), F.col(f"before.{c}").cast("string").alias("old_value"),
            F.col(f"after.{c}").cast("string").alias("new_value"))) for c in schema.struct(table).names if c != key]
        rows = feed.where("before IS NOT NULL AND after IS NOT NULL").select(
            F.lit(table).alias("table_name"), F.col(f"after.{key}").alias("row_key"), F.explode(F.array_compact(F.array(*values))).alias("x"))
        return conform(rows.select("table_name", "row_key", "x.*"), VALUE_COLUMNS)

    return reduce(DataFrame.unionByName, [listed(table, feed) for table, feed in feeds.items()])

"""Closing a month: repaired tables, the month's calls applied to them, and what was sold and is in stock."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import conform, cut
from joinery.functions.text import product_group
from joinery.operators.inventory import product_cost_rows
from joinery.operators.orders import revenue_lines
from joinery.operators.periods import product_group_of
from joinery.operators.repair import repair_references
from joinery.plans.backorder import apply_requests_backorder
from joinery.sources.sinks import publish
from joinery.sources.tables import Tables

GROUP_COLUMNS = ("product_group string, orders_count bigint, total_quantity bigint, gross_revenue decimal(28,2), "
                 "net_revenue decimal(28,2), stock_units bigint, stock_value decimal(38,2)")


def group_report(t: Tables, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Per product group: sales of the orders placed from ``start`` until before ``end``, and stock with its value."""
    # The orders are chosen first, so that lines of other orders are left out before any are sorted or compared.
    orders = cut(t["customer_orders"].where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end))))
    lines = t["order_details"].join(orders, "order_id", "left_semi")
    sold = revenue_lines(t.replace(customer_orders=orders, order_details=lines), product_group_of(t)).groupBy("product_group").agg(
        F.count_distinct("order_id").alias("orders_count"), F.sum("quantity").alias("total_quantity"),
        F.sum("line_total").alias("gross_revenue"), F.sum("net_line_total").alias("net_revenue"))
    stock = product_cost_rows(t).groupBy(product_group(F.col("name")).alias("product_group")).agg(
        F.sum("units_in_stock").alias("stock_units"),
        F.sum(F.col("units_in_stock").cast("decimal(19,0)") * F.col("total_unit_cost").cast("decimal(18,2)")).alias("stock_value"))
    return conform(stock.join(sold, "product_group", "left").fillna(0), GROUP_COLUMNS)


def month_end_run(t: Tables, root: str, start: dt.datetime = dt.datetime(2024, 12, 1),
                  end: dt.datetime = dt.datetime(2025, 1, 1)) -> DataFrame:
    """Repair the stored tables, apply the logged calls and output, and report per product group from what results.

    Everything is published under ``root``: the removed rows, the rejected events, the tables as they stand afterwards
    and last the report.  A second run replaces what readers see of the first.
    """
    repaired = repair_references(t).tables
    # Orders have new prices to work out; all other tables are only read from what the repair has written.
    repaired["customer_orders"] = cut(repaired["customer_orders"])
    removed = {name: rows for name, rows in repaired.items() if name.startswith("removed_")}
    outcome = apply_requests_backorder(t.replace(**{n: rows for n, rows in repaired.items() if n not in removed}))
    after = {}
    for name, rows in {**removed, "rejected_events": outcome.rejected, **outcome.tables}.items():
        after[name] = t.spark.read.parquet(publish(rows, root, name))
    report = group_report(t.replace(**{name: after[name] for name in outcome.tables if name in t}), start, end)
    return t.spark.read.parquet(publish(report, root, "month_end"))

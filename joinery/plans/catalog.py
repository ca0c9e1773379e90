"""Naming tables and report views for SQL users."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import schema
from joinery.functions.frames import conform
from joinery.operators import customers, inventory, orders, periods, production
from joinery.sources.tables import Tables

VIEWS = {
    "customer_directory": customers.customer_directory,
    "customers_all": customers.customers_all,
    "customer_order_history": orders.customer_order_history,
    "pending_orders": orders.pending_orders,
    "order_lines": orders.order_lines,
    "order_line_revenue": orders.order_line_revenue,
    "order_balances": orders.order_balances,
    "payment_summary": orders.payment_summary,
    "available_products": inventory.available_products,
    "inventory_status": inventory.inventory_status,
    "stock_balance": inventory.stock_balance,
    "stock_after_plan": inventory.stock_after_plan,
    "product_costs": inventory.product_costs,
    "product_groups": inventory.product_groups,
    "production_schedule": production.production_schedule,
    "production_estimates": production.production_estimates,
    "production_progress": production.production_progress,
    "sales_by_period": periods.sales_by_period,
    "production_cost_by_period": periods.production_cost_by_period,
    "planned_production_by_period": periods.planned_production_by_period,
}

CATALOG_COLUMNS = "name string, kind string, row_count bigint"


def register_views(t: Tables) -> dict[str, DataFrame]:
    """Register the stored tables and the report views as temporary views; returns them."""
    frames: dict[str, DataFrame] = {}
    for name in schema.TABLES:
        frames[name] = t[name]
    for name, view in VIEWS.items():
        frames[name] = view(t)
    for name, df in frames.items():
        df.createOrReplaceTempView(name)
    return frames


def catalog_counts(t: Tables) -> DataFrame:
    """Register everything, then count each name's rows in one job."""
    frames = register_views(t)
    counts = [
        t.spark.table(name).agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("name"),
                F.lit("table" if name in schema.TABLE_DDL else "view").alias("kind"), "row_count")
        for name in frames
    ]
    return conform(reduce(DataFrame.unionByName, counts), CATALOG_COLUMNS)

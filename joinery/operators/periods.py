"""Period reports: one grain of product group, calendar year, ISO week, quarter and month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.calendar import PERIOD_COLUMNS, period_parts
from joinery.functions.frames import conform
from joinery.functions.text import product_group
from joinery.operators.inventory import PRODUCT_GROUP_CASE, product_cost_rows
from joinery.operators.orders import REVENUE_LINES_SQL, revenue_lines
from joinery.sources.tables import Tables

SALES_COLUMNS = (
    "product_group string, year int, iso_week int, quarter int, month int, "
    "orders_count bigint, total_quantity bigint, gross_revenue decimal(28,2), "
    "net_revenue decimal(28,2)"
)


def product_group_of(t: Tables) -> DataFrame:
    return t["products"].select("product_id", product_group(F.col("name")).alias("product_group"))


def sales_by_period(t: Tables) -> DataFrame:
    """Distinct orders, units, gross line value and net revenue per group and period.

    An order counts once in every group it touches; net revenue uses the per-line rounded
    shares of the stored order price, so it can exceed gross.
    """
    lines = revenue_lines(t, product_group_of(t))
    out = (lines.groupBy("product_group", *period_parts(F.col("order_date")))
           .agg(F.count_distinct("order_id").alias("orders_count"),
                F.sum("quantity").alias("total_quantity"),
                F.sum("line_total").alias("gross_revenue"),
                F.sum("net_line_total").alias("net_revenue")))
    return conform(out, SALES_COLUMNS)


COST_PERIOD_COLUMNS = (
    "product_group string, year int, iso_week int, quarter int, month int, "
    "produced_quantity bigint, production_cost_value decimal(38,2)"
)


def production_cost_by_period(t: Tables) -> DataFrame:
    """Units produced and their value at today's unit cost, by the run's product and start."""
    costs = product_cost_rows(t).select(
        "product_id", "total_unit_cost", product_group(F.col("name")).alias("product_group"))
    runs = t["production"].select("production_id", "product_id", "production_start")
    out = (t["production_details"].select("production_id", "quantity")
           .join(runs, "production_id", "inner").join(costs, "product_id", "inner")
           .groupBy("product_group", *period_parts(F.col("production_start")))
           .agg(F.sum("quantity").alias("produced_quantity"),
                F.sum(F.col("quantity") * F.col("total_unit_cost")).alias("production_cost_value")))
    return conform(out, COST_PERIOD_COLUMNS)


PLANNED_COLUMNS = (
    "product_group string, year int, iso_week int, quarter int, month int, "
    "planned_quantity bigint"
)


def planned_production_by_period(t: Tables) -> DataFrame:
    """Quantity ordered for production per group and period of the production order's date."""
    out = (t["production_orders"].join(product_group_of(t), "product_id", "inner")
           .groupBy("product_group", *period_parts(F.col("order_date")))
           .agg(F.sum("quantity").alias("planned_quantity")))
    return conform(out, PLANNED_COLUMNS)


MARGIN_COLUMNS = (
    "product_group string, year int, month int, net_revenue decimal(28,2), "
    "cost_of_goods decimal(38,2), gross_margin decimal(38,2)"
)


def gross_margin_by_period(t: Tables) -> DataFrame:
    """Net revenue, cost of goods at today's unit cost and margin per group and month."""
    costs = product_cost_rows(t).select(
        "product_id", "total_unit_cost", product_group(F.col("name")).alias("product_group"))
    out = (revenue_lines(t, costs)
           .groupBy("product_group", F.year("order_date").alias("year"),
                    F.month("order_date").alias("month"))
           .agg(F.sum("net_line_total").alias("net_revenue"),
                F.sum(F.col("quantity") * F.col("total_unit_cost")).alias("cost_of_goods")))
    out = out.withColumn("gross_margin", F.col("net_revenue") - F.col("cost_of_goods"))
    return conform(out, MARGIN_COLUMNS)


REPORTS = {
    "sales_by_period": sales_by_period,
    "production_cost_by_period": production_cost_by_period,
    "planned_production_by_period": planned_production_by_period,
}
__all__ = ["PERIOD_COLUMNS", "REPORTS"]


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

_GROUP = PRODUCT_GROUP_CASE
_REVENUE_LINES = REVENUE_LINES_SQL

SALES_BY_PERIOD_SQL = f"""
WITH r AS ({_REVENUE_LINES}),
g AS (SELECT product_id, {_GROUP} AS product_group FROM products)
SELECT g.product_group, year(order_date) AS year, weekofyear(order_date) AS iso_week,
       quarter(order_date) AS quarter, month(order_date) AS month,
       count(DISTINCT order_id) AS orders_count, sum(quantity) AS total_quantity,
       sum(line_total) AS gross_revenue, sum(net_line_total) AS net_revenue
FROM r JOIN g ON g.product_id = r.product_id
GROUP BY ALL
"""

_UNIT_COST = f"""
SELECT p.product_id, {_GROUP.replace('name', 'p.name')} AS product_group,
       p.production_cost + coalesce(m.materials, 0) AS total_unit_cost
FROM products p LEFT JOIN (SELECT product_id, sum(quantity * unit_price) AS materials
                           FROM products_details GROUP BY product_id) m
ON m.product_id = p.product_id
"""

PRODUCTION_COST_BY_PERIOD_SQL = f"""
WITH c AS ({_UNIT_COST})
SELECT c.product_group, year(r.production_start) AS year, weekofyear(r.production_start) AS iso_week,
       quarter(r.production_start) AS quarter, month(r.production_start) AS month,
       sum(d.quantity) AS produced_quantity, sum(d.quantity * c.total_unit_cost) AS production_cost_value
FROM production_details d JOIN production r ON r.production_id = d.production_id
JOIN c ON c.product_id = r.product_id
GROUP BY ALL
"""

PLANNED_PRODUCTION_BY_PERIOD_SQL = f"""
SELECT {_GROUP.replace('name', 'p.name')} AS product_group, year(o.order_date) AS year,
       weekofyear(o.order_date) AS iso_week, quarter(o.order_date) AS quarter,
       month(o.order_date) AS month, sum(o.quantity) AS planned_quantity
FROM production_orders o JOIN products p ON p.product_id = o.product_id
GROUP BY ALL
"""

GROSS_MARGIN_BY_PERIOD_SQL = f"""
WITH r AS ({_REVENUE_LINES}), c AS ({_UNIT_COST})
SELECT c.product_group, year(order_date) AS year, month(order_date) AS month,
       sum(net_line_total) AS net_revenue, sum(quantity * c.total_unit_cost) AS cost_of_goods,
       sum(net_line_total) - sum(quantity * c.total_unit_cost) AS gross_margin
FROM r JOIN c ON c.product_id = r.product_id
GROUP BY ALL
"""

"""Product, stock and cost reports.

Order lines are dominated by one very popular product, so nothing here shuffles lines by
product_id without first aggregating them: sums are partially aggregated before the exchange,
and the product table joins lines by broadcast when its size allows (AQE decides at run time).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform
from joinery.functions.text import product_group
from joinery.sources.tables import Tables

AVAILABLE_COLUMNS = (
    "product_id bigint, product_name string, unit_price decimal(10,2), "
    "available_quantity bigint, production_cost decimal(10,2), units_per_day bigint"
)


def available_products(t: Tables) -> DataFrame:
    """Products with stock on hand (zero and negative stock left out)."""
    out = (t["products"].filter(F.col("units_in_stock") > 0)
           .withColumnRenamed("name", "product_name")
           .withColumnRenamed("units_in_stock", "available_quantity"))
    return conform(out, AVAILABLE_COLUMNS)


def stock_label(stock, rate):
    """Out of stock at 0; low below one day's output (so negative stock is low); else available."""
    return (F.when(stock == 0, F.lit(labels.STOCK_OUT))
            .when(stock < rate, F.lit(labels.STOCK_LOW))
            .otherwise(F.lit(labels.STOCK_AVAILABLE)))


INVENTORY_COLUMNS = (
    "product_id bigint, product_name string, current_stock bigint, daily_production bigint, "
    "unit_price decimal(10,2), stock_status string"
)


def inventory_status(t: Tables) -> DataFrame:
    out = t["products"].select(
        "product_id", F.col("name").alias("product_name"),
        F.col("units_in_stock").alias("current_stock"),
        F.col("units_per_day").alias("daily_production"), "unit_price",
        stock_label(F.col("units_in_stock"), F.col("units_per_day")).alias("stock_status"))
    return conform(out, INVENTORY_COLUMNS)


def open_line_quantities(t: Tables) -> DataFrame:
    """Per product: quantity on lines whose status is not exactly ready, any order."""
    return (t.lines_once().filter(F.col("status") != labels.LINE_READY)
            .groupBy("product_id").agg(F.sum("quantity").alias("open_quantity")))


def planned_quantities(t: Tables) -> DataFrame:
    """Per product: quantity on all production orders, completed ones included."""
    return t["production_orders"].groupBy("product_id").agg(
        F.sum("quantity").alias("planned_quantity"))


BALANCE_COLUMNS = (
    "product_id bigint, name string, units_in_stock bigint, open_quantity bigint, "
    "stock_balance bigint"
)


def _stock_balance_rows(t: Tables) -> DataFrame:
    out = t["products"].join(open_line_quantities(t), "product_id", "left")
    out = out.withColumn("open_quantity", F.coalesce(F.col("open_quantity"), F.lit(0)))
    return out.withColumn("stock_balance", F.col("units_in_stock") - F.col("open_quantity"))


def stock_balance(t: Tables) -> DataFrame:
    """Stock on hand minus quantity still owed on lines that are not ready."""
    return conform(_stock_balance_rows(t), BALANCE_COLUMNS)


AFTER_PLAN_COLUMNS = (
    "product_id bigint, name string, units_in_stock bigint, open_quantity bigint, "
    "planned_quantity bigint, stock_balance bigint, balance_after_plan bigint"
)


def _after_plan_rows(t: Tables) -> DataFrame:
    out = _stock_balance_rows(t).join(planned_quantities(t), "product_id", "left")
    out = out.withColumn("planned_quantity", F.coalesce(F.col("planned_quantity"), F.lit(0)))
    return out.withColumn("balance_after_plan",
                          F.col("stock_balance") + F.col("planned_quantity"))


def stock_after_plan(t: Tables) -> DataFrame:
    """Stock balance after open lines, then after adding all planned production."""
    return conform(_after_plan_rows(t), AFTER_PLAN_COLUMNS)


SHORTAGE_COLUMNS = (
    "product_id bigint, name string, balance_after_plan bigint, shortage bigint, "
    "stock_status string"
)


def stock_shortages(t: Tables) -> DataFrame:
    """Products still short after open lines and all planned production, largest first."""
    out = (_after_plan_rows(t).filter(F.col("balance_after_plan") < 0)
           .withColumn("shortage", -F.col("balance_after_plan"))
           .withColumn("stock_status", stock_label(F.col("units_in_stock"), F.col("units_per_day"))))
    return conform(out, SHORTAGE_COLUMNS).orderBy(F.col("shortage").desc(), "product_id")


COST_COLUMNS = (
    "product_id bigint, name string, production_cost decimal(10,2), "
    "materials_cost decimal(38,2), total_unit_cost decimal(38,2), unit_price decimal(10,2), "
    "unit_margin decimal(38,2)"
)


def product_cost_rows(t: Tables) -> DataFrame:
    """Products with material cost from their own bill of materials, total cost and margin."""
    materials = t["products_details"].groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("unit_price")).alias("materials_cost"))
    out = t["products"].join(materials, "product_id", "left")
    out = out.withColumn("materials_cost",
                         F.coalesce(F.col("materials_cost"), F.lit(0)).cast("decimal(38,2)"))
    out = out.withColumn("total_unit_cost",
                         (F.col("production_cost") + F.col("materials_cost")).cast("decimal(38,2)"))
    return out.withColumn("unit_margin",
                          (F.col("unit_price") - F.col("total_unit_cost")).cast("decimal(38,2)"))


def product_costs(t: Tables) -> DataFrame:
    return conform(product_cost_rows(t), COST_COLUMNS)


GROUP_COLUMNS = "product_id bigint, name string, product_group string"


def product_groups(t: Tables) -> DataFrame:
    """Every product's group from words in its name, first matching rule wins."""
    return conform(t["products"].withColumn("product_group", product_group(F.col("name"))),
                   GROUP_COLUMNS)


AVAILABILITY_COLUMNS = (
    "request_id bigint, product_id bigint, required_quantity bigint, availability string"
)


def product_availability(t: Tables) -> DataFrame:
    """Each requested order line against stored stock alone; requests do not interact."""
    stock = t["products"].select("product_id", "units_in_stock")
    req = (t.requests_once(F.col("kind") == "add_order_line")
           .join(stock, "product_id", "left"))
    label = (F.when(F.col("units_in_stock") >= F.col("quantity"), F.lit(labels.AVAILABLE_FULL))
             .when(F.col("units_in_stock") > 0, F.lit(labels.AVAILABLE_PARTIAL))
             .otherwise(F.lit(labels.AVAILABLE_NONE)))
    out = req.select("request_id", "product_id", F.col("quantity").alias("required_quantity"),
                     label.alias("availability"))
    return conform(out, AVAILABILITY_COLUMNS)


DRIFT_COLUMNS = (
    "order_detail_id bigint, order_id bigint, product_id bigint, line_unit_price decimal(10,2), "
    "current_unit_price decimal(10,2), price_difference decimal(11,2), "
    "value_difference decimal(31,2)"
)


def line_price_drift(t: Tables) -> DataFrame:
    """Lines priced differently from the product's current price, with the value gap."""
    current = t["products"].select("product_id", F.col("unit_price").alias("current_unit_price"))
    out = (t.lines_once().join(current, "product_id", "inner")
           .filter(F.col("unit_price") != F.col("current_unit_price"))
           .withColumn("line_unit_price", F.col("unit_price"))
           .withColumn("price_difference", F.col("unit_price") - F.col("current_unit_price"))
           .withColumn("value_difference", F.col("quantity") * F.col("price_difference")))
    return conform(out, DRIFT_COLUMNS)


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

AVAILABLE_PRODUCTS_SQL = """
SELECT product_id, name AS product_name, unit_price, units_in_stock AS available_quantity,
       production_cost, units_per_day
FROM products WHERE units_in_stock > 0
"""

INVENTORY_STATUS_SQL = """
SELECT product_id, name AS product_name, units_in_stock AS current_stock,
       units_per_day AS daily_production, unit_price,
       CASE WHEN units_in_stock = 0 THEN 'Brak w magazynie'
            WHEN units_in_stock < units_per_day THEN 'Niski stan' ELSE 'Dostępny' END AS stock_status
FROM products
"""

_BALANCES = """
WITH open AS (SELECT product_id, sum(quantity) AS q FROM (SELECT DISTINCT * FROM order_details)
              WHERE status <> 'Gotowe' GROUP BY product_id),
plan AS (SELECT product_id, sum(quantity) AS q FROM production_orders GROUP BY product_id),
b AS (SELECT p.product_id, p.name, p.units_in_stock, p.units_per_day,
             coalesce(open.q, 0) AS open_quantity, coalesce(plan.q, 0) AS planned_quantity,
             p.units_in_stock - coalesce(open.q, 0) AS stock_balance,
             p.units_in_stock - coalesce(open.q, 0) + coalesce(plan.q, 0) AS balance_after_plan
      FROM products p LEFT JOIN open ON open.product_id = p.product_id
      LEFT JOIN plan ON plan.product_id = p.product_id)
"""

STOCK_BALANCE_SQL = _BALANCES + """
SELECT product_id, name, units_in_stock, open_quantity, stock_balance FROM b
"""

STOCK_AFTER_PLAN_SQL = _BALANCES + """
SELECT product_id, name, units_in_stock, open_quantity, planned_quantity, stock_balance,
       balance_after_plan FROM b
"""

STOCK_SHORTAGES_SQL = _BALANCES + """
SELECT product_id, name, balance_after_plan, -balance_after_plan AS shortage,
       CASE WHEN units_in_stock = 0 THEN 'Brak w magazynie'
            WHEN units_in_stock < units_per_day THEN 'Niski stan' ELSE 'Dostępny' END AS stock_status
FROM b WHERE balance_after_plan < 0 ORDER BY shortage DESC, product_id
"""

PRODUCT_COSTS_SQL = """
WITH m AS (SELECT product_id, sum(quantity * unit_price) AS materials FROM products_details GROUP BY product_id)
SELECT p.product_id, p.name, p.production_cost, coalesce(m.materials, 0) AS materials_cost,
       p.production_cost + coalesce(m.materials, 0) AS total_unit_cost, p.unit_price,
       p.unit_price - (p.production_cost + coalesce(m.materials, 0)) AS unit_margin
FROM products p LEFT JOIN m ON m.product_id = p.product_id
"""

PRODUCT_GROUP_CASE = """CASE WHEN lower(name) LIKE '%krzes%' THEN 'Krzesła'
            WHEN lower(name) LIKE '%biurko%' OR lower(name) LIKE '%desk%' THEN 'Biurka'
            WHEN lower(name) LIKE '%fotel%' THEN 'Fotele'
            WHEN lower(name) LIKE '%stojak%' THEN 'Stojaki'
            WHEN lower(name) LIKE '%tablic%' THEN 'Tablice' ELSE 'Inne' END"""

PRODUCT_GROUPS_SQL = f"""
SELECT product_id, name, {PRODUCT_GROUP_CASE} AS product_group FROM products
"""

PRODUCT_AVAILABILITY_SQL = """
SELECT r.request_id, r.product_id, r.quantity AS required_quantity,
       CASE WHEN p.units_in_stock >= r.quantity THEN 'Dostępny'
            WHEN p.units_in_stock > 0 THEN 'Częściowo dostępny' ELSE 'Niedostępny' END AS availability
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line') r
LEFT JOIN products p ON p.product_id = r.product_id
"""

LINE_PRICE_DRIFT_SQL = """
SELECT l.order_detail_id, l.order_id, l.product_id, l.unit_price AS line_unit_price,
       p.unit_price AS current_unit_price, l.unit_price - p.unit_price AS price_difference,
       l.quantity * (l.unit_price - p.unit_price) AS value_difference
FROM (SELECT DISTINCT * FROM order_details) l JOIN products p ON p.product_id = l.product_id
WHERE l.unit_price <> p.unit_price
"""

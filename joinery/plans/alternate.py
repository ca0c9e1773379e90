"""Loading the stored tables into a smaller schema of nine tables, for systems that use it.

It keeps customers in one table, stock apart from products, and one line per order and product.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from joinery import schema
from joinery.functions.frames import conform, cut
from joinery.operators.customers import customers_all
from joinery.operators.procedures import Outcome
from joinery.sources.tables import Tables

TABLE_DDL = {
    "customers": (
        "customer_id bigint, name string, email string, address string, city string, postal_code string"
    ),
    "components": "component_id bigint, name string",
    "products": (
        "product_id bigint, name string, production_cost decimal(10,2), production_time decimal(6,2), "
        "unit_price decimal(10,2)"
    ),
    "product_stock": "product_id bigint, quantity_available bigint, last_update timestamp_ntz",
    "products_details": "product_id bigint, component_id bigint, quantity bigint",
    "orders": (
        "order_id bigint, customer_id bigint, order_date timestamp_ntz, planed_ready_date timestamp_ntz, "
        "collect_date timestamp_ntz, discount decimal(5,2), price decimal(12,2)"
    ),
    "order_details": "order_id bigint, product_id bigint, quantity bigint, unit_price decimal(10,2)",
    "payments": (
        "payment_id bigint, order_id bigint, price decimal(10,2), payment_date timestamp_ntz, status string"
    ),
    "production_orders": (
        "production_order_id bigint, product_id bigint, quantity bigint, planned_start timestamp_ntz, "
        "planned_finish timestamp_ntz, status string"
    ),
}

# Each table's references: its column and the table whose key has that name.
PARENTS = {
    "orders": {"customer_id": "customers"},
    "order_details": {"order_id": "orders", "product_id": "products"},
    "payments": {"order_id": "orders"},
    "products_details": {"product_id": "products", "component_id": "components"},
    "product_stock": {"product_id": "products"},
    "production_orders": {"product_id": "products"},
}

LOAD_COLUMNS = "table_name string, target_rows bigint, loaded bigint, bad_value bigint, missing_parent bigint"


def target_rows(t: Tables) -> dict[str, DataFrame]:
    """The rows meant for each table.

    What isn't stored is filled in: components are named by their id, a unit takes its share of a day,
    stock counts as updated now, production is planned for the day of its order, and lines of one product
    in an order take the newest line's price.  Rows are dealt out by order or by their own key before copies are removed,
    so that no task compares all the rows of a file.
    """
    rate = F.col("units_per_day")
    merged = t.lines_once("order_id").groupBy("order_id", "product_id").agg(
        F.sum("quantity").alias("quantity"),
        F.coalesce(F.max_by("unit_price", "order_detail_id"), F.lit(0)).alias("unit_price"))
    frames = {
        "customers": customers_all(t).withColumnRenamed("customer_name", "name"),
        "components": t["products_details"].select("component_id").distinct().withColumn(
            "name", F.concat(F.lit("Component "), F.coalesce(F.col("component_id").cast("string"), F.lit("")))),
        "products": t["products"].withColumn(
            "production_time", F.when(rate > 0, F.round(F.lit(1) / rate, 2)).otherwise(0)),
        "product_stock": t["products"].withColumnRenamed("units_in_stock", "quantity_available").withColumn(
            "last_update", F.localtimestamp()),
        "products_details": t["products_details"],
        "orders": t["customer_orders"],
        "order_details": merged,
        "payments": t["payments"],
        "production_orders": t["production_orders"].withColumn(
            "planned_start", F.coalesce("order_date", F.localtimestamp())).withColumn(
            "planned_finish", F.col("planned_start")),
    }
    rows = {name: conform(frames[name], ddl) for name, ddl in TABLE_DDL.items()}
    key = lambda frame: "order_id" if "order_id" in frame.columns else frame.columns[0]
    return {name: frame if name == "order_details" else t.spread(frame, key(frame)).distinct()
            for name, frame in rows.items()}


def _bad_value(table: str) -> Column:
    bad = F.lit(False)
    for field in schema.columns(TABLE_DDL[table]).fields:
        if field.name != "collect_date":
            bad = bad | F.col(field.name).isNull()
        if isinstance(field.dataType, StringType):
            limit = schema.STATUS_MAX_LENGTH if field.name == "status" else schema.TEXT_MAX_LENGTH
            bad = bad | F.coalesce(F.char_length(field.name) > limit, F.lit(False))
    return bad


def load_alternate_schema(t: Tables) -> Outcome:
    """Load the nine tables, parents first; rejected rows are kept as ``rejected_<table>`` with a reason."""
    judged: dict[str, DataFrame] = {}
    for name, rows in target_rows(t).items():
        missing = F.lit(False)
        for column, parent in PARENTS.get(name, {}).items():
            flag = f"_{parent}"
            loaded = judged[parent].where("reason IS NULL").select(column).distinct()
            rows = rows.join(loaded.withColumn(flag, F.lit(True)), column, "left")
            missing = missing | F.col(flag).isNull()
        reason = F.when(_bad_value(name), F.lit("bad_value")).when(missing, F.lit("missing_parent"))
        columns = schema.columns(TABLE_DDL[name]).names
        judged[name] = cut(rows.withColumn("reason", reason).select(*columns, "reason"))
    counts = reduce(DataFrame.unionByName, [
        rows.agg(F.count("*").alias("target_rows"), F.count_if(F.col("reason").isNull()).alias("loaded"),
                 F.count_if(F.col("reason") == "bad_value").alias("bad_value"),
                 F.count_if(F.col("reason") == "missing_parent").alias("missing_parent"))
        .withColumn("table_name", F.lit(name)) for name, rows in judged.items()])
    return Outcome(
        report=conform(counts, LOAD_COLUMNS),
        tables={name: rows.where("reason IS NULL").drop("reason") for name, rows in judged.items()}
        | {f"rejected_{name}": rows.where("reason IS NOT NULL") for name, rows in judged.items()})


DORMANT_COLUMNS = "customer_id bigint, deleted boolean, orders_deleted bigint, lines_deleted bigint"


def delete_dormant_customers(t: Tables, since: dt.datetime = dt.datetime(2024, 1, 1)) -> Outcome:
    """Delete the loaded schema's customers without an order placed at or after ``since``.

    Their orders and the lines of these go with them.  A customer with an order that was paid for, if only in part, stays
    with everything.  The report has one row per customer without such an order; ``kept_customers`` are those that stayed.
    """
    loaded = load_alternate_schema(t).tables
    customers, orders, lines = loaded["customers"], loaded["orders"], loaded["order_details"]
    paid = loaded["payments"].select("order_id").distinct().withColumn("_paid", F.lit(True))
    per_order = t.spread(orders, "order_id").join(lines.groupBy("order_id").agg(F.count("*").alias("_lines")), "order_id", "left").join(
        paid, "order_id", "left")
    totals = per_order.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.count("*").alias("_orders"), F.sum("_lines").alias("_lines"),
        F.max("_paid").alias("_held"))
    judged = cut(customers.select("customer_id").join(totals, "customer_id", "left").where(
        F.col("_last").isNull() | (F.col("_last") < F.lit(since))).withColumn("deleted", F.col("_held").isNull()))
    count = lambda name: F.when(F.col("deleted"), F.coalesce(name, F.lit(0))).otherwise(0)
    gone = judged.where("deleted").select("customer_id")
    gone_orders = orders.join(gone, "customer_id", "left_semi").select("order_id")
    return Outcome(
        report=conform(judged.withColumn("orders_deleted", count("_orders")).withColumn("lines_deleted", count("_lines")),
                       DORMANT_COLUMNS),
        tables={"customers": customers.join(gone, "customer_id", "left_anti"),
                "orders": orders.join(gone, "customer_id", "left_anti"),
                "order_details": lines.join(gone_orders, "order_id", "left_anti"),
                "kept_customers": customers.join(judged.where("NOT deleted"), "customer_id", "left_semi")})

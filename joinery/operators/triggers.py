"""Change-set operators: what the order system's triggers do, for a whole batch of changes.

Each takes the stored tables plus a set of inserted or changed rows and returns the rows it
produces or changes.  Every changed row is handled as its own statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform
from joinery.operators.procedures import ADD_ORDER_LINES_SQL as _ADDED
from joinery.operators.procedures import UPDATE_ORDER_STATUSES_SQL as _STATUSES
from joinery.operators.procedures import (
    Outcome, _new_lines, _line_rows, _update, repriced_orders, settled_before,
    update_order_statuses, BACKORDER)
from joinery.operators.requests import calls
from joinery.sources.tables import Tables

SHORTFALL_COLUMNS = (
    "request_id bigint, order_detail_id bigint, product_id bigint, shortfall_quantity bigint, "
    "order_date timestamp_ntz, status string"
)


def _requested_lines(t: Tables) -> DataFrame:
    stock = t["products"].select("product_id", "units_in_stock")
    return (calls(t, "add_order_line").filter(F.col("quantity").isNotNull())
            .join(stock, "product_id", "inner"))


def shortfall_production_orders(t: Tables) -> DataFrame:
    """A planned production order for every requested line above the product's stored stock."""
    out = (_requested_lines(t).filter(F.col("units_in_stock") < F.col("quantity"))
           .withColumn("shortfall_quantity", F.col("quantity") - F.col("units_in_stock"))
           .withColumn("order_date", F.col("issued_at"))
           .withColumn("status", F.lit(labels.PRODUCTION_PLANNED)))
    return conform(out, SHORTFALL_COLUMNS)


STOCK_CHECK_COLUMNS = "request_id bigint, product_id bigint, quantity bigint, units_in_stock bigint"


def stock_check_rejections(t: Tables) -> DataFrame:
    """Requested lines refused because each alone exceeds stored stock (nothing is reserved)."""
    return conform(_requested_lines(t).filter(F.col("quantity") > F.col("units_in_stock")),
                   STOCK_CHECK_COLUMNS)


RECEIVE_COLUMNS = (
    "production_order_id bigint, product_id bigint, received_quantity bigint, completed boolean, "
    "status_after string"
)


def receive_production(t: Tables, output: DataFrame | None = None) -> Outcome:
    """Credit output records to the production order's product and complete orders whose
    output reached their quantity.  ``output`` defaults to every stored output record."""
    output = t["production_details"] if output is None else output
    po = t["production_orders"].dropDuplicates(["production_order_id"]).select(
        "production_order_id", "product_id", F.col("quantity").alias("_ordered"), "status")
    received = output.groupBy("production_order_id").agg(
        F.sum("quantity").alias("received_quantity"))
    r = received.join(po, "production_order_id", "inner")
    r = r.withColumn("completed", F.col("received_quantity") >= F.col("_ordered"))
    r = r.withColumn("status_after", F.when(F.col("completed"), F.lit(labels.PRODUCTION_COMPLETED))
                     .otherwise(F.col("status")))
    credit = r.groupBy("product_id").agg(F.sum("received_quantity").alias("_credit"))
    products = (t["products"].join(credit, "product_id", "left")
                .withColumn("units_in_stock",
                            F.col("units_in_stock") + F.coalesce(F.col("_credit"), F.lit(0)))
                .drop("_credit"))
    done = r.filter(F.col("completed")).select("production_order_id", F.col("status_after").alias(
        "status"))
    return Outcome(report=conform(r, RECEIVE_COLUMNS),
                   tables={"products": products,
                           "production_orders": _update(t["production_orders"],
                                                        "production_order_id", done)})


REPRICE_COLUMNS = "order_id bigint, old_price decimal(12,2), new_price decimal(12,2)"


def reprice_orders(t: Tables) -> DataFrame:
    """New price of every stored order that receives accepted new lines (percent discount)."""
    new_lines = _new_lines(_line_rows(t, BACKORDER), BACKORDER)
    return conform(repriced_orders(t, new_lines), REPRICE_COLUMNS)


CHANGE_COLUMNS = (
    "request_id bigint, order_id bigint, old_status string, new_status string, changed_at string"
)


def status_transitions(report: DataFrame, issued: DataFrame) -> DataFrame:
    """Accepted status calls that really change the status, stamped with their call time."""
    out = (report.filter(F.col("accepted") & (F.col("old_status") != F.col("new_status")))
           .join(issued, "request_id", "inner")
           .withColumn("changed_at", F.date_format("issued_at", "yyyy-MM-dd HH:mm:ss")))
    return conform(out, CHANGE_COLUMNS)


def order_status_changes(t: Tables) -> DataFrame:
    """One row per actual change of an order's status (exact comparison)."""
    report = update_order_statuses(t).report
    issued = calls(t, "update_order_status").select("request_id", "issued_at")
    return status_transitions(report, issued)


DEDUCT_COLUMNS = "product_id bigint, deducted bigint, new_stock bigint"


def deduct_completed_orders(t: Tables) -> Outcome:
    """Take the line quantities of each order from stock every time it changes into completed."""
    changes = order_status_changes(t)
    completions = (changes.filter((F.col("new_status") == labels.ORDER_COMPLETED)
                                  & (F.col("old_status") != labels.ORDER_COMPLETED))
                   .groupBy("order_id").agg(F.count(F.lit(1)).alias("_times")))
    lines = t.lines_once("order_id").join(completions, "order_id", "inner")
    deducted = lines.groupBy("product_id").agg(
        F.sum(F.col("quantity") * F.col("_times")).alias("deducted"))
    r = t["products"].join(deducted, "product_id", "inner").withColumn(
        "new_stock", F.col("units_in_stock") - F.col("deducted"))
    products = _update(t["products"], "product_id",
                       r.select("product_id", F.col("new_stock").alias("units_in_stock")))
    return Outcome(report=conform(r, DEDUCT_COLUMNS), tables={"products": products})


PAID_COLUMNS = "order_id bigint, settled_total decimal(20,2), status_after string"


def new_payment_calls(t: Tables) -> DataFrame:
    """Payment calls for stored orders with an amount; status defaults to settled."""
    stored = t.orders_once().select("order_id")
    return (calls(t, "register_payment").filter(F.col("amount").isNotNull())
            .join(stored, "order_id", "left_semi")
            .withColumn("status", F.coalesce(F.col("status"), F.lit(labels.PAYMENT_SETTLED))))


def mark_paid_orders(t: Tables) -> Outcome:
    """After new payments, mark an order paid once its settled payments reach its price."""
    new = (new_payment_calls(t).groupBy("order_id")
           .agg(F.sum(F.when(F.col("status") == labels.PAYMENT_SETTLED, F.col("amount"))
                      .otherwise(F.lit(0))).alias("_new")))
    orders = t.orders_once().select("order_id", "price", "status")
    r = new.join(settled_before(t), "order_id", "left").join(orders, "order_id", "inner")
    r = r.withColumn("settled_total", (F.coalesce(F.col("_stored_settled"), F.lit(0))
                                       + F.col("_new")).cast("decimal(20,2)"))
    r = r.withColumn("status_after", F.when(F.col("settled_total") >= F.col("price"),
                                            F.lit(labels.ORDER_PAID)).otherwise(F.col("status")))
    paid = r.filter(F.col("status_after") == labels.ORDER_PAID).select("order_id", "status_after")
    return Outcome(report=conform(r, PAID_COLUMNS),
                   tables={"customer_orders": _update(
                       t["customer_orders"], "order_id",
                       paid.withColumnRenamed("status_after", "status"))})


READY_COLUMNS = "order_detail_id bigint, new_status string"


def mark_ready_lines(t: Tables, output: DataFrame | None = None) -> Outcome:
    """Mark a line ready when output is recorded for its already completed production order."""
    output = t["production_details"] if output is None else output
    done = (t["production_orders"].filter((F.col("status") == labels.PRODUCTION_COMPLETED)
                                          & F.col("order_detail_id").isNotNull())
            .select("production_order_id", "order_detail_id"))
    marked = (output.select("production_order_id").join(done, "production_order_id", "inner")
              .select("order_detail_id").distinct()
              .join(t["order_details"].select("order_detail_id"), "order_detail_id", "left_semi")
              .withColumn("new_status", F.lit(labels.LINE_READY)))
    return Outcome(report=conform(marked, READY_COLUMNS),
                   tables={"order_details": _update(
                       t["order_details"], "order_detail_id",
                       marked.withColumnRenamed("new_status", "status"))})


__all__ = ["shortfall_production_orders", "stock_check_rejections",
           "receive_production", "reprice_orders", "order_status_changes",
           "deduct_completed_orders", "mark_paid_orders", "mark_ready_lines"]


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

SHORTFALL_PRODUCTION_ORDERS_SQL = """
SELECT r.request_id, r.order_detail_id, r.product_id, r.quantity - p.units_in_stock AS shortfall_quantity,
       r.issued_at AS order_date, 'Planowane' AS status
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line' AND quantity IS NOT NULL) r
JOIN products p ON p.product_id = r.product_id
WHERE p.units_in_stock < r.quantity
"""

STOCK_CHECK_REJECTIONS_SQL = """
SELECT r.request_id, r.product_id, r.quantity, p.units_in_stock
FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line') r
JOIN products p ON p.product_id = r.product_id
WHERE r.quantity > p.units_in_stock
"""

RECEIVE_PRODUCTION_SQL = """
WITH d AS (SELECT production_order_id, sum(quantity) AS received_quantity FROM production_details GROUP BY 1)
SELECT d.production_order_id, o.product_id, d.received_quantity,
       d.received_quantity >= o.quantity AS completed,
       CASE WHEN d.received_quantity >= o.quantity THEN 'Zakończone' ELSE o.status END AS status_after
FROM d JOIN production_orders o ON o.production_order_id = d.production_order_id
"""

REPRICE_ORDERS_SQL = f"""
WITH a AS ({_ADDED}),
new AS (SELECT r.order_detail_id, r.order_id, r.product_id, r.quantity, a.unit_price
        FROM a JOIN (SELECT DISTINCT * FROM requests) r ON r.request_id = a.request_id WHERE a.accepted),
o AS (SELECT DISTINCT * FROM customer_orders WHERE order_id IN (SELECT order_id FROM new)),
l AS (SELECT order_detail_id, order_id, product_id, quantity, unit_price
      FROM (SELECT DISTINCT * FROM order_details) UNION ALL SELECT * FROM new),
s AS (SELECT order_id, sum(quantity * unit_price) AS subtotal FROM l GROUP BY 1)
SELECT o.order_id, o.price AS old_price,
       CAST(greatest(s.subtotal - round(s.subtotal * o.discount * 0.01, 2), 0) AS DECIMAL(12,2)) AS new_price
FROM o JOIN s ON s.order_id = o.order_id
"""

ORDER_STATUS_CHANGES_SQL = f"""
SELECT u.request_id, u.order_id, u.old_status, u.new_status,
       strftime(r.issued_at, '%Y-%m-%d %H:%M:%S') AS changed_at
FROM ({_STATUSES}) u JOIN (SELECT DISTINCT request_id, issued_at FROM requests) r ON r.request_id = u.request_id
WHERE u.accepted AND u.old_status <> u.new_status
"""

DEDUCT_COMPLETED_ORDERS_SQL = f"""
WITH c AS (SELECT order_id, count(*) AS times FROM ({ORDER_STATUS_CHANGES_SQL})
           WHERE new_status = 'Zakończone' AND old_status <> 'Zakończone' GROUP BY 1),
d AS (SELECT l.product_id, sum(l.quantity * c.times) AS deducted
      FROM (SELECT DISTINCT * FROM order_details) l JOIN c ON c.order_id = l.order_id GROUP BY 1)
SELECT p.product_id, d.deducted, p.units_in_stock - d.deducted AS new_stock
FROM products p JOIN d ON d.product_id = p.product_id
"""

MARK_PAID_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders),
n AS (SELECT order_id, sum(CASE WHEN coalesce(status, 'Zrealizowana') = 'Zrealizowana' THEN amount ELSE 0 END) AS new
      FROM (SELECT DISTINCT * FROM requests WHERE kind = 'register_payment' AND amount IS NOT NULL)
      WHERE order_id IN (SELECT order_id FROM o) GROUP BY 1),
s AS (SELECT order_id, sum(price) AS settled FROM (SELECT DISTINCT * FROM payments)
      WHERE status = 'Zrealizowana' GROUP BY 1)
SELECT n.order_id, coalesce(s.settled, 0) + n.new AS settled_total,
       CASE WHEN coalesce(s.settled, 0) + n.new >= o.price THEN 'Opłacone' ELSE o.status END AS status_after
FROM n JOIN o ON o.order_id = n.order_id LEFT JOIN s ON s.order_id = n.order_id
"""

MARK_READY_LINES_SQL = """
SELECT DISTINCT po.order_detail_id, 'Gotowe' AS new_status
FROM production_details d JOIN production_orders po ON po.production_order_id = d.production_order_id
WHERE po.status = 'Zakończone' AND po.order_detail_id IS NOT NULL
  AND po.order_detail_id IN (SELECT order_detail_id FROM order_details)
"""

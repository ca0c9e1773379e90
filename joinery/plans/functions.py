"""Functions for plain SQL: what an order costs, what is in stock, how long production takes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform
from joinery.operators import orders
from joinery.sources.tables import Tables


def _of_product(column: str, function: str) -> str:
    """A product's value, as a lookup by key alone: Spark turns it into a plain join."""
    return f"(SELECT MAX(p.{column}) FROM products p WHERE p.product_id = {function}.product_id)"


#: Each function's parameters and what it returns.  Those about one order or product look it up in a view.
FUNCTIONS = {
    "discount_amount": """(discount DECIMAL(5,2), price DECIMAL(12,2)) RETURNS DECIMAL(12,2)
        RETURN ROUND(price * discount * 0.01, 2)""",
    "order_total": """(order_id BIGINT) RETURNS DECIMAL(12,2)
        RETURN COALESCE((SELECT MAX(t.total) FROM known_order_totals t WHERE t.order_id = order_total.order_id), 0.00)""",
    "last_payment_date": """(order_id BIGINT) RETURNS TIMESTAMP_NTZ
        RETURN (SELECT MAX(p.paid) FROM known_last_payments p WHERE p.order_id = last_payment_date.order_id)""",
    "availability": f"""(product_id BIGINT, quantity BIGINT) RETURNS STRING
        RETURN CASE WHEN {_of_product("units_in_stock", "availability")} >= quantity THEN '{labels.AVAILABLE_FULL}'
                    WHEN {_of_product("units_in_stock", "availability")} > 0 THEN '{labels.AVAILABLE_PARTIAL}'
                    ELSE '{labels.AVAILABLE_NONE}' END""",
    "production_days": f"""(product_id BIGINT, quantity BIGINT) RETURNS INT
        RETURN CASE WHEN {_of_product("units_per_day", "production_days")} <= 0 THEN 0
                    ELSE (quantity + {_of_product("units_per_day", "production_days")} - 1)
                         DIV {_of_product("units_per_day", "production_days")} END""",
    "orders_report": """(start_date TIMESTAMP_NTZ, end_date TIMESTAMP_NTZ)
        RETURNS TABLE (order_id BIGINT, order_date TIMESTAMP_NTZ, status STRING, price DECIMAL(12,2), discount DECIMAL(3,2),
                       total_items BIGINT)
        RETURN SELECT o.order_id, o.order_date, o.status, o.price, o.discount, COALESCE(n.items, 0)
               FROM (SELECT DISTINCT * FROM customer_orders c
                     WHERE c.order_date BETWEEN orders_report.start_date AND orders_report.end_date) o
               LEFT JOIN (SELECT l.order_id, COUNT(*) AS items FROM (SELECT DISTINCT * FROM order_details) l
                          GROUP BY l.order_id) n ON n.order_id = o.order_id""",
}
#: For each function, a call for every row that it is meant for.
CALLS = {
    "discount_amount": "SELECT discount_amount(discount, price) AS value FROM (SELECT DISTINCT * FROM customer_orders)",
    "order_total": "SELECT order_total(order_id) AS value FROM (SELECT DISTINCT * FROM customer_orders)",
    "last_payment_date": "SELECT last_payment_date(order_id) AS value FROM (SELECT DISTINCT * FROM customer_orders)",
    "availability": """SELECT availability(product_id, quantity) AS value
                       FROM (SELECT DISTINCT * FROM requests WHERE kind = 'add_order_line')""",
    "production_days": "SELECT production_days(product_id, quantity) AS value FROM production_orders",
    "orders_report": """SELECT STRUCT(*) AS value
                        FROM orders_report(TIMESTAMP_NTZ'2023-01-01 00:00:00', TIMESTAMP_NTZ'2023-12-31 00:00:00')""",
}
RESULT_COLUMNS = "function_name string, results bigint, null_results bigint, distinct_results bigint"


def register_functions(t: Tables) -> None:
    """Make :data:`FUNCTIONS` callable in this session's SQL.

    An unknown order has total 0.00 and no payment date; an unknown product is out of stock and has NULL days.
    """
    for name in ("customer_orders", "order_details", "products", "production_orders", "requests"):
        t[name].createOrReplaceTempView(name)
    orders.order_totals(t).select("order_id", F.col("order_total").alias("total")).createOrReplaceTempView("known_order_totals")
    orders.last_payment_dates(t).select("order_id", F.col("last_payment_date").alias("paid")).createOrReplaceTempView(
        "known_last_payments")
    for name, rest in FUNCTIONS.items():
        t.spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{rest}")


def function_results(t: Tables) -> DataFrame:
    """Register the functions, call each for all its rows, and count what they return."""
    register_functions(t)
    counts = [t.spark.sql(call).agg(
        F.count("*").alias("results"), F.count_if(F.col("value").isNull()).alias("null_results"),
        F.count_distinct("value").alias("distinct_results")).withColumn("function_name", F.lit(name)) for name, call in CALLS.items()]
    return conform(reduce(DataFrame.unionByName, counts), RESULT_COLUMNS)


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

def _counted(name: str, column: str, rows: str) -> str:
    return (f"SELECT '{name}' AS function_name, count(*) AS results, count(*) - count({column}) AS null_results, "
            f"count(DISTINCT {column}) AS distinct_results FROM ({rows})")


def _function_results_sql() -> str:
    from joinery.operators.inventory import PRODUCT_AVAILABILITY_SQL
    from joinery.operators.production import PRODUCTION_DAYS_SQL

    year = orders.ORDERS_REPORT_SQL.replace("2024-01-01", "2023-01-01").replace("2024-06-30", "2023-12-31")
    return "\nUNION ALL ".join(_counted(*x) for x in (
        ("discount_amount", "discount_amount", orders.DISCOUNT_AMOUNTS_SQL), ("order_total", "order_total", orders.ORDER_TOTALS_SQL),
        ("last_payment_date", "last_payment_date", orders.LAST_PAYMENT_DATES_SQL),
        ("availability", "availability", PRODUCT_AVAILABILITY_SQL), ("production_days", "production_days", PRODUCTION_DAYS_SQL),
        ("orders_report", "order_id", year)))


FUNCTION_RESULTS_SQL = _function_results_sql()

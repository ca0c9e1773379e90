"""When the goods of open orders can be ready."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform, cut, running_total
from joinery.sources.tables import Tables

READY_COLUMNS = (
    "order_id bigint, customer_id bigint, planed_ready_date timestamp_ntz, days_needed bigint, "
    "ready_date date, late boolean"
)


def order_ready_dates(t: Tables) -> DataFrame:
    """Open orders with the days until stock and then production cover them, oldest order first.

    Each product is made at its own workstation, so an order waits for the slowest of its products.  Days
    count from the latest order date.  An order whose product can't be made is never ready: it has no date
    and is late.
    """
    today = t["customer_orders"].agg(F.max("order_date").cast("date")).first()[0]
    orders = cut(t.orders_once(F.col("status").isin(*labels.OPEN_ORDER_STATUSES))
                 .select("order_id", "customer_id", "order_date", "planed_ready_date"))
    waiting = (t["order_details"].where((F.col("quantity") > 0) & (F.col("status") != labels.LINE_READY))
               .join(orders.select("order_id"), "order_id", "left_semi").dropDuplicates()
               .groupBy("order_id", "product_id").agg(F.sum("quantity").alias("quantity"))
               .join(orders.select("order_id", "order_date"), "order_id")
               .withColumn("day", F.unix_date(F.col("order_date").cast("date"))))
    demand = running_total(cut(waiting), "product_id", "day", "quantity", "demand", inclusive=True,
                           ties=("order_date", "order_id"))
    products = t["products"].select("product_id", "units_per_day",
                                    F.greatest("units_in_stock", F.lit(0)).alias("stock"))
    short = demand.join(products, "product_id", "left").withColumn(
        "short", F.greatest(F.col("demand") - F.coalesce("stock", F.lit(0)), F.lit(0)))
    days = F.when(F.col("short") == 0, F.lit(0)).when(
        F.col("units_per_day") > 0, F.expr("(short + units_per_day - 1) div units_per_day"))
    needed = short.withColumn("days", days).groupBy("order_id").agg(
        F.max("days").alias("days"), F.max(F.col("days").isNull()).alias("never"))
    out = orders.join(needed, "order_id", "left").withColumn(
        "days_needed", F.when(~F.coalesce("never", F.lit(False)), F.coalesce("days", F.lit(0))))
    out = out.withColumn("ready_date", F.date_add(F.lit(today), F.col("days_needed").cast("int")))
    late = F.coalesce(F.col("ready_date") > F.col("planed_ready_date").cast("date"),
                      F.col("days_needed").isNull())
    return conform(out.withColumn("late", late), READY_COLUMNS)


ORDER_READY_DATES_SQL = """
WITH o AS (SELECT DISTINCT * FROM customer_orders WHERE status IN ('Nowe', 'Realizowane')),
w AS (SELECT order_id, order_date, product_id, sum(quantity) AS q
      FROM (SELECT DISTINCT * FROM order_details WHERE quantity > 0 AND status <> 'Gotowe') JOIN o USING (order_id)
      GROUP BY ALL),
d AS (SELECT *, sum(q) OVER (PARTITION BY product_id ORDER BY order_date, order_id) AS demand FROM w),
n AS (SELECT order_id, CASE WHEN demand <= greatest(coalesce(units_in_stock, 0), 0) THEN 0
                            WHEN units_per_day > 0
                            THEN ceil((demand - greatest(units_in_stock, 0)) / units_per_day) END AS days
      FROM d LEFT JOIN products USING (product_id)),
x AS (SELECT order_id, CASE WHEN bool_or(days IS NULL) THEN -1 ELSE max(days) END AS days FROM n GROUP BY 1),
y AS (SELECT o.*, CASE WHEN x.days = -1 THEN NULL ELSE coalesce(x.days, 0)::bigint END AS days_needed
      FROM o LEFT JOIN x USING (order_id)),
z AS (SELECT y.*, today + days_needed::int AS ready_date
      FROM y, (SELECT max(order_date)::date AS today FROM customer_orders))
SELECT order_id, customer_id, planed_ready_date, days_needed, ready_date,
       coalesce(ready_date > planed_ready_date::date, TRUE) AS late
FROM z
"""

"""The production plan: open production orders queued at their product's workstation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.frames import conform, running_total
from joinery.sources.tables import Tables

PLAN_COLUMNS = ("production_order_id bigint, product_id bigint, remaining bigint, units_before bigint, "
                "start_date date, finish_date date")


def production_plan(t: Tables) -> DataFrame:
    """First and last day of work of every open production order with something left to make.

    Each product has a workstation that makes its daily units every day, oldest order first and without a gap, from the
    day after the latest production order.  Orders without a known, positive daily rate have no dates.
    """
    orders = t["production_orders"]
    made = t["production_details"].groupBy("production_order_id").agg(F.sum("quantity").alias("_made"))
    left = orders.where(F.col("status").isin(*labels.OPEN_PRODUCTION_STATUSES)).join(
        made, "production_order_id", "left").withColumn("remaining", F.col("quantity") - F.coalesce("_made", F.lit(0))).where(
        "remaining > 0").select("production_order_id", "product_id", "remaining", F.expr(
            "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'2000-01-01 00:00:00', order_date)").alias("_placed"))
    queue = running_total(left, "product_id", "_placed", "remaining", "units_before", ties=("production_order_id",))
    rate = t["products"].where("units_per_day > 0").select("product_id", "units_per_day")
    last = orders.agg(F.max(F.to_date("order_date"))).first()[0]
    day = lambda units: F.date_add(F.lit(last), 1 + F.expr(f"({units}) DIV units_per_day").cast("int"))
    return conform(queue.join(rate, "product_id", "left").withColumn("start_date", day("units_before")).withColumn(
        "finish_date", day("units_before + remaining - 1")), PLAN_COLUMNS)


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

PRODUCTION_PLAN_SQL = """
WITH m AS (SELECT production_order_id, sum(quantity) AS made FROM production_details GROUP BY 1),
o AS (SELECT o.production_order_id, o.product_id, o.order_date, CAST(o.quantity - coalesce(m.made, 0) AS BIGINT) AS remaining
      FROM production_orders o LEFT JOIN m USING (production_order_id) WHERE o.status IN ('Planowane', 'W produkcji')),
q AS (SELECT *, coalesce(sum(remaining) OVER (PARTITION BY product_id ORDER BY order_date, production_order_id
                                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS units_before
      FROM o WHERE remaining > 0),
d AS (SELECT CAST(max(order_date) AS DATE) + 1 AS first FROM production_orders)
SELECT q.production_order_id, q.product_id, q.remaining, CAST(q.units_before AS BIGINT) AS units_before,
       CASE WHEN p.units_per_day > 0 THEN first + CAST(units_before // p.units_per_day AS INT) END AS start_date,
       CASE WHEN p.units_per_day > 0 THEN first + CAST((units_before + remaining - 1) // p.units_per_day AS INT) END AS finish_date
FROM q CROSS JOIN d LEFT JOIN products p ON p.product_id = q.product_id
"""

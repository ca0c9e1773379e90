"""Production reports: schedule, estimates, progress, lead times and material needs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery import labels
from joinery.functions.calendar import day_boundaries
from joinery.functions.frames import conform
from joinery.functions.text import int_ceil_div
from joinery.sources.tables import Tables


def produced_quantities(t: Tables) -> DataFrame:
    """Per production order: Σ quantity of its output records, any status."""
    return t["production_details"].groupBy("production_order_id").agg(
        F.sum("quantity").alias("produced_quantity"))


def days_at_rate(quantity, rate):
    """Whole days to make quantity at rate units a day (rate ≠ 0)."""
    flip = rate < 0
    return int_ceil_div(F.when(flip, -quantity).otherwise(quantity), F.abs(rate))


SCHEDULE_COLUMNS = (
    "production_order_id bigint, production_created_date timestamp_ntz, product_id bigint, "
    "product_name string, quantity_to_produce bigint, production_status string, "
    "quantity_completed bigint"
)


def production_schedule(t: Tables) -> DataFrame:
    """Open production orders, oldest first, one row per output record (NULL when none)."""
    products = t["products"].select("product_id", F.col("name").alias("product_name"))
    output = t["production_details"].select(
        "production_order_id", F.col("quantity").alias("quantity_completed"))
    out = (t["production_orders"]
           .filter(F.col("status").isin(*labels.OPEN_PRODUCTION_STATUSES))
           .join(products, "product_id", "inner")
           .join(output, "production_order_id", "left")
           .withColumn("production_created_date", F.col("order_date"))
           .withColumn("quantity_to_produce", F.col("quantity"))
           .withColumn("production_status", F.col("status")))
    return conform(out, SCHEDULE_COLUMNS).orderBy("production_created_date", "production_order_id")


ESTIMATE_COLUMNS = (
    "production_order_id bigint, order_date timestamp_ntz, product_id bigint, "
    "product_name string, quantity bigint, units_per_day bigint, estimated_days bigint, "
    "estimated_finish_date timestamp_ntz, status string"
)


def production_estimates(t: Tables) -> DataFrame:
    """Days needed at the daily rate (NULL at rate 0) and the finish time, keeping the time of day."""
    products = t["products"].select("product_id", F.col("name").alias("product_name"),
                                    "units_per_day")
    out = t["production_orders"].join(products, "product_id", "inner")
    out = out.withColumn("estimated_days", F.when(
        F.col("units_per_day") != 0, days_at_rate(F.col("quantity"), F.col("units_per_day"))))
    out = out.withColumn("estimated_finish_date",
                         F.timestamp_add("DAY", F.col("estimated_days"), F.col("order_date")))
    return conform(out, ESTIMATE_COLUMNS)


PROGRESS_COLUMNS = (
    "production_order_id bigint, product_id bigint, product_name string, "
    "planned_quantity bigint, produced_quantity bigint, remaining_quantity bigint, status string"
)


def production_progress(t: Tables) -> DataFrame:
    """Planned, produced so far (any output status) and remaining per production order."""
    products = t["products"].select("product_id", F.col("name").alias("product_name"))
    out = (t["production_orders"].join(produced_quantities(t), "production_order_id", "left")
           .join(products, "product_id", "inner")
           .withColumn("planned_quantity", F.col("quantity"))
           .withColumn("produced_quantity", F.coalesce(F.col("produced_quantity"), F.lit(0)))
           .withColumn("remaining_quantity", F.col("quantity") - F.col("produced_quantity")))
    return conform(out, PROGRESS_COLUMNS)


DAYS_COLUMNS = "production_order_id bigint, product_id bigint, quantity bigint, production_days int"


def production_days_for(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Whole days at the product's rate: 0 when the rate is not positive, NULL if unknown."""
    rates = products.select("product_id", F.col("units_per_day").alias("_rate"))
    out = orders.join(rates, "product_id", "left")
    days = (F.when(F.col("_rate").isNull(), F.lit(None))
            .when(F.col("_rate") <= 0, F.lit(0))
            .otherwise(int_ceil_div(F.col("quantity"), F.col("_rate"))))
    return out.withColumn("production_days", days.cast("int")).drop("_rate")


def production_days(t: Tables) -> DataFrame:
    return conform(production_days_for(t["production_orders"], t["products"]), DAYS_COLUMNS)


LEAD_COLUMNS = (
    "production_order_id bigint, product_id bigint, status string, runs_count bigint, "
    "first_start date, last_finish date, days_to_start int, days_to_finish int"
)


def production_lead_times(t: Tables) -> DataFrame:
    """Days from a production order's creation to its first run start and last run finish."""
    runs = t["production"].select("production_id", "production_start", "production_finish")
    spans = (t["production_details"].join(runs, "production_id", "inner")
             .groupBy("production_order_id")
             .agg(F.count_distinct("production_id").alias("runs_count"),
                  F.min("production_start").alias("first_start"),
                  F.max("production_finish").alias("last_finish")))
    out = t["production_orders"].join(spans, "production_order_id", "inner")
    out = out.withColumn("days_to_start", day_boundaries(F.col("order_date"), F.col("first_start")))
    out = out.withColumn("days_to_finish", day_boundaries(F.col("order_date"), F.col("last_finish")))
    return conform(out, LEAD_COLUMNS)


RUN_MISMATCH_COLUMNS = (
    "production_id bigint, run_quantity bigint, details_quantity bigint, "
    "quantity_mismatch boolean, dates_reversed boolean"
)


def production_run_mismatches(t: Tables) -> DataFrame:
    """Runs whose quantity differs from their output records, or that finish before they start."""
    output = t["production_details"].groupBy("production_id").agg(
        F.sum("quantity").alias("details_quantity"))
    out = (t["production"].join(output, "production_id", "left")
           .withColumn("details_quantity", F.coalesce(F.col("details_quantity"), F.lit(0)))
           .withColumn("run_quantity", F.col("quantity"))
           .withColumn("quantity_mismatch", F.col("quantity") != F.col("details_quantity"))
           .withColumn("dates_reversed", F.col("production_finish") < F.col("production_start"))
           .filter(F.col("quantity_mismatch") | F.col("dates_reversed")))
    return conform(out, RUN_MISMATCH_COLUMNS)


MATERIAL_COLUMNS = "component_id bigint, required_quantity bigint, material_value decimal(38,2)"


def material_requirements(t: Tables) -> DataFrame:
    """Components still needed by open production orders, from each product's bill of materials.

    Remaining need is summed per product first, so the bill of materials joins one row per
    product instead of one per production order.
    """
    need = (t["production_orders"]
            .filter(F.col("status").isin(*labels.OPEN_PRODUCTION_STATUSES))
            .join(produced_quantities(t), "production_order_id", "left")
            .select("product_id", F.greatest(
                F.col("quantity") - F.coalesce(F.col("produced_quantity"), F.lit(0)),
                F.lit(0)).alias("need"))
            .groupBy("product_id").agg(F.sum("need").alias("need")))
    out = (t["products_details"].join(need, "product_id", "inner")
           .groupBy("component_id")
           .agg(F.sum(F.col("need") * F.col("quantity")).alias("required_quantity"),
                F.sum(F.col("need") * F.col("quantity") * F.col("unit_price"))
                .alias("material_value")))
    return conform(out, MATERIAL_COLUMNS)


# Equivalent SQL (DuckDB) -------------------------------------------------------------------------

PRODUCTION_SCHEDULE_SQL = """
SELECT o.production_order_id, o.order_date AS production_created_date, o.product_id,
       p.name AS product_name, o.quantity AS quantity_to_produce, o.status AS production_status,
       d.quantity AS quantity_completed
FROM production_orders o JOIN products p ON p.product_id = o.product_id
LEFT JOIN production_details d ON d.production_order_id = o.production_order_id
WHERE o.status IN ('Planowane', 'W produkcji')
ORDER BY production_created_date, o.production_order_id
"""

PRODUCTION_ESTIMATES_SQL = """
WITH x AS (SELECT o.production_order_id, o.order_date, o.product_id, p.name AS product_name,
                  o.quantity, p.units_per_day, o.status,
                  CASE WHEN p.units_per_day <> 0
                       THEN CAST(ceil(CAST(o.quantity AS DECIMAL(38,6)) / p.units_per_day) AS BIGINT) END AS estimated_days
           FROM production_orders o JOIN products p ON p.product_id = o.product_id)
SELECT production_order_id, order_date, product_id, product_name, quantity, units_per_day,
       estimated_days, order_date + estimated_days * INTERVAL 1 DAY AS estimated_finish_date, status
FROM x
"""

PRODUCTION_PROGRESS_SQL = """
WITH d AS (SELECT production_order_id, sum(quantity) AS q FROM production_details GROUP BY 1)
SELECT o.production_order_id, o.product_id, p.name AS product_name, o.quantity AS planned_quantity,
       coalesce(d.q, 0) AS produced_quantity, o.quantity - coalesce(d.q, 0) AS remaining_quantity,
       o.status
FROM production_orders o JOIN products p ON p.product_id = o.product_id
LEFT JOIN d ON d.production_order_id = o.production_order_id
"""

PRODUCTION_DAYS_SQL = """
SELECT o.production_order_id, o.product_id, o.quantity,
       CAST(CASE WHEN p.product_id IS NULL THEN NULL WHEN p.units_per_day <= 0 THEN 0
                 ELSE ceil(CAST(o.quantity AS DECIMAL(38,6)) / p.units_per_day) END AS INTEGER) AS production_days
FROM production_orders o LEFT JOIN products p ON p.product_id = o.product_id
"""

PRODUCTION_LEAD_TIMES_SQL = """
WITH s AS (SELECT d.production_order_id, count(DISTINCT d.production_id) AS runs_count,
                  min(r.production_start) AS first_start, max(r.production_finish) AS last_finish
           FROM production_details d JOIN production r ON r.production_id = d.production_id
           GROUP BY 1)
SELECT o.production_order_id, o.product_id, o.status, s.runs_count, s.first_start, s.last_finish,
       datediff('day', CAST(o.order_date AS DATE), s.first_start) AS days_to_start,
       datediff('day', CAST(o.order_date AS DATE), s.last_finish) AS days_to_finish
FROM production_orders o JOIN s ON s.production_order_id = o.production_order_id
"""

PRODUCTION_RUN_MISMATCHES_SQL = """
WITH d AS (SELECT production_id, sum(quantity) AS q FROM production_details GROUP BY 1)
SELECT r.production_id, r.quantity AS run_quantity, coalesce(d.q, 0) AS details_quantity,
       r.quantity <> coalesce(d.q, 0) AS quantity_mismatch,
       r.production_finish < r.production_start AS dates_reversed
FROM production r LEFT JOIN d ON d.production_id = r.production_id
WHERE r.quantity <> coalesce(d.q, 0) OR r.production_finish < r.production_start
"""

MATERIAL_REQUIREMENTS_SQL = """
WITH d AS (SELECT production_order_id, sum(quantity) AS q FROM production_details GROUP BY 1),
need AS (SELECT o.product_id, greatest(o.quantity - coalesce(d.q, 0), 0) AS need
         FROM production_orders o LEFT JOIN d ON d.production_order_id = o.production_order_id
         WHERE o.status IN ('Planowane', 'W produkcji'))
SELECT b.component_id, sum(need.need * b.quantity) AS required_quantity,
       sum(need.need * b.quantity * b.unit_price) AS material_value
FROM need JOIN products_details b ON b.product_id = need.product_id
GROUP BY b.component_id
"""

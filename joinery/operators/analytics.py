"""Estimates and models over the order history.

Sketches and models are used only where an estimate is the point: distinct counts use
HyperLogLog++ (``approx_count_distinct``), quantiles use Spark's percentile sketch, and both merge
partial states across partitions, so no group is ever gathered in one place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from joinery.functions.frames import conform, cut
from joinery.functions.text import product_group
from joinery.operators.orders import payment_rows
from joinery.sources.tables import Tables

APPROX_CUSTOMERS_COLUMNS = (
    "year int, month int, customers_estimate double, products_estimate double"
)


def approx_customers_by_period(t: Tables, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct ordering customers and distinct products sold per calendar month.

    ``rsd`` is the sketch's relative standard deviation; 0.01 keeps estimates well inside 5 %.
    """
    orders = t.orders_once().select(
        "order_id", "customer_id", F.year("order_date").alias("year"),
        F.month("order_date").alias("month"))
    customers = orders.groupBy("year", "month").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers_estimate"))
    products = (t.lines_once("order_id").select("order_id", "product_id")
                .join(orders.select("order_id", "year", "month"), "order_id", "inner")
                .groupBy("year", "month")
                .agg(F.approx_count_distinct("product_id", rsd).alias("products_estimate")))
    out = customers.join(products, ["year", "month"], "left").withColumn(
        "products_estimate", F.coalesce(F.col("products_estimate"), F.lit(0)))
    return conform(out, APPROX_CUSTOMERS_COLUMNS)


QUANTILE_COLUMNS = (
    "payment_status string, year int, quarter int, payments_count bigint, p50_days int, "
    "p90_days int"
)


def payment_delay_quantiles(t: Tables, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days from order to payment per status and order quarter.

    ``accuracy`` bounds the rank error of the sketch at 1/accuracy of the group size.
    """
    out = (payment_rows(t)
           .groupBy("payment_status", F.year("order_date").alias("year"),
                    F.quarter("order_date").alias("quarter"))
           .agg(F.count(F.lit(1)).alias("payments_count"),
                F.percentile_approx("days_to_payment", [0.5, 0.9], accuracy).alias("q")))
    out = out.withColumn("p50_days", F.col("q")[0]).withColumn("p90_days", F.col("q")[1])
    return conform(out, QUANTILE_COLUMNS)


TOP_PRODUCT_COLUMNS = "product_id bigint, lines_estimate bigint"


def approx_top_products(t: Tables, share: float = 0.01) -> DataFrame:
    """Products whose line count exceeds ``share`` of all lines, with their line counts.

    Counting per product is a partially aggregated group-by, so exact counts cost no more than a
    sketch here; the total is a scalar subquery, not a join.
    """
    lines = t.lines_once().select("product_id")
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines_estimate"))
    return conform(counts.filter(F.col("lines_estimate") > total * F.lit(share)),
                   TOP_PRODUCT_COLUMNS)


# Late collection risk ---------------------------------------------------------------------------

RISK_COLUMNS = (
    "order_id bigint, customer_id bigint, order_date timestamp_ntz, "
    "planed_ready_date timestamp_ntz, late_probability double"
)
RISK_FEATURES = ("lead_days", "lines", "units", "log_value", "discount", "order_month",
                 "order_weekday", "chairs", "desks", "armchairs", "stands", "boards", "other")
GROUP_FEATURES = {"Krzesła": "chairs", "Biurka": "desks", "Fotele": "armchairs",
                  "Stojaki": "stands", "Tablice": "boards", "Inne": "other"}


def order_features(t: Tables) -> DataFrame:
    """One row per order: its timing, size, value, discount and product-group mix."""
    groups = t["products"].select("product_id", product_group(F.col("name")).alias("g"))
    lines = t.lines_once("order_id").join(groups, "product_id", "left")
    mix = (lines.groupBy("order_id").pivot("g", list(GROUP_FEATURES))
           .agg(F.sum("quantity")).fillna(0))
    for group, feature in GROUP_FEATURES.items():
        mix = mix.withColumnRenamed(group, feature)
    size = lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("_value"))
    orders = t.orders_once()
    out = (orders.join(size, "order_id", "left").join(mix, "order_id", "left")
           .fillna(0, subset=["lines", "units", *GROUP_FEATURES.values()])
           .withColumn("lead_days", (F.unix_timestamp("planed_ready_date")
                                     - F.unix_timestamp("order_date")) / 86400.0)
           .withColumn("log_value", F.log1p(F.greatest(
               F.coalesce(F.col("_value"), F.lit(0)).cast("double"), F.lit(0.0))))
           .withColumn("discount", F.col("discount").cast("double"))
           .withColumn("order_month", F.month("order_date").cast("double"))
           .withColumn("order_weekday", F.dayofweek("order_date").cast("double")))
    return out.select("order_id", "customer_id", "order_date", "planed_ready_date",
                      "collect_date", *[F.col(c).cast("double") for c in RISK_FEATURES])


def fit_late_risk(features: DataFrame, max_iter: int = 50):
    """Logistic regression of late collection on completed (collected) orders."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    from pyspark import StorageLevel

    done = features.filter(F.col("collect_date").isNotNull()).withColumn(
        "label", (F.col("collect_date") > F.col("planed_ready_date")).cast("double"))
    # The optimiser passes over the training rows once per iteration: keep them for the fit.
    done = done.select("label", *RISK_FEATURES).persist(StorageLevel.MEMORY_AND_DISK)
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features"),
        LogisticRegression(maxIter=max_iter, regParam=0.01, featuresCol="features"),
    ])
    try:
        return pipeline.fit(done)
    finally:
        done.unpersist()


def late_order_risk(t: Tables) -> DataFrame:
    """For every order not yet collected, the learned chance it is collected late."""
    from pyspark.ml.functions import vector_to_array

    features = cut(order_features(t))
    model = fit_late_risk(features)
    open_orders = features.filter(F.col("collect_date").isNull())
    scored = model.transform(open_orders).withColumn(
        "late_probability", vector_to_array("probability")[1])
    return conform(scored, RISK_COLUMNS)


# Weekly demand forecast -------------------------------------------------------------------------

FORECAST_COLUMNS = (
    "product_id bigint, week_start date, weeks_ahead int, forecast_units double"
)


def weekly_units(t: Tables) -> DataFrame:
    """Units ordered per product and ISO week (weeks start on Monday)."""
    orders = t.orders_once().select("order_id", "order_date")
    return (t.lines_once("order_id").join(orders, "order_id", "inner")
            .groupBy("product_id", F.to_date(F.date_trunc("week", "order_date")).alias("week"))
            .agg(F.sum("quantity").alias("units")))


def weekly_demand_forecast(t: Tables, horizon: int = 4, alpha: float = 0.1,
                           as_of: dt.date | None = None) -> DataFrame:
    """Units per product for each of the next ``horizon`` weeks.

    Exponential smoothing of weekly units: weeks without orders count as zero, which the
    weighted sum handles without building a product × week grid.  The result is an expected
    value (what production and stock planning add up); demand is intermittent, so for a single
    product the most likely week is often zero.  Forecasts start at the week
    after ``as_of`` (default: the week of the latest order); all weeks before it are used, older
    ones counting less and less.
    """
    weekly = weekly_units(t)
    if as_of is None:
        last = t.orders_once().agg(F.max("order_date")).scalar()
        start = F.date_add(F.to_date(F.date_trunc("week", last)), 7)
    else:
        start = F.date_add(F.to_date(F.date_trunc("week", F.lit(as_of))), 7)
    age = F.floor(F.datediff(start, F.col("week")) / 7) - 1
    past = weekly.withColumn("_age", age).filter(F.col("_age") >= 0)
    weight = F.lit(alpha) * F.pow(F.lit(1 - alpha), F.col("_age"))
    level = past.groupBy("product_id").agg(F.sum(F.col("units") * weight).alias("forecast_units"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead")
    out = level.select("product_id", "forecast_units", steps).withColumn(
        "week_start", F.date_add(start, (F.col("weeks_ahead") - 1) * 7))
    return conform(out, FORECAST_COLUMNS)

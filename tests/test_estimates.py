"""Estimates within their stated bounds, and learned models beating simple baselines on
held-out data."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from joinery.operators import analytics
from tests.conftest import duck_rows


def test_distinct_estimates_within_five_percent(tables, duck):
    exact = {(y, m): (c, p) for y, m, c, p in duck_rows(duck, """
        WITH o AS (SELECT DISTINCT * FROM customer_orders)
        SELECT year(o.order_date), month(o.order_date), count(DISTINCT o.customer_id),
               count(DISTINCT l.product_id)
        FROM o LEFT JOIN order_details l ON l.order_id = o.order_id GROUP BY ALL""")}
    got = {(r.year, r.month): (r.customers_estimate, r.products_estimate)
           for r in analytics.approx_customers_by_period(tables).collect()}
    assert got.keys() == exact.keys()
    for key, (customers, products) in exact.items():
        assert abs(got[key][0] - customers) <= 0.05 * customers
        assert abs(got[key][1] - products) <= 0.05 * products


def test_delay_quantiles_within_rank_tolerance(tables, duck):
    groups = {}
    for status, year, quarter, days in duck_rows(duck, """
            WITH o AS (SELECT DISTINCT * FROM customer_orders), p AS (SELECT DISTINCT * FROM payments)
            SELECT p.status, year(o.order_date), quarter(o.order_date),
                   datediff('day', CAST(o.order_date AS DATE), CAST(p.payment_date AS DATE))
            FROM p JOIN o ON o.order_id = p.order_id"""):
        groups.setdefault((status, year, quarter), []).append(days)
    got = {(r.payment_status, r.year, r.quarter): r
           for r in analytics.payment_delay_quantiles(tables).collect()}
    assert got.keys() == groups.keys()
    for key, values in groups.items():
        values.sort()
        n = len(values)
        assert got[key].payments_count == n
        for q, value in ((0.5, got[key].p50_days), (0.9, got[key].p90_days)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == value]
            assert ranks and min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


def test_top_products_cover_every_frequent_product(tables, duck):
    counts = dict(duck_rows(duck, "SELECT product_id, count(*) FROM (SELECT DISTINCT * FROM order_details) GROUP BY 1"))
    total = sum(counts.values())
    got = {r.product_id: r.lines_estimate for r in analytics.approx_top_products(tables).collect()}
    assert {p for p, c in counts.items() if c > 0.01 * total} <= set(got)
    for product, estimate in got.items():
        assert counts[product] > 0.005 * total
        assert abs(estimate - counts[product]) <= 0.005 * total


def test_late_risk_is_calibrated_on_held_out_orders(tables):
    """The model's chances match held-out lateness at least as well as the training base rate.

    (In these tables lateness barely depends on any order property, so calibration, not
    ranking, is what the model can be held to.)
    """
    features = analytics.order_features(tables).filter(F.col("collect_date").isNotNull())
    features = features.withColumn(
        "label", (F.col("collect_date") > F.col("planed_ready_date")).cast("double"))
    train, test = features.randomSplit([0.7, 0.3], seed=7)
    model = analytics.fit_late_risk(train)
    from pyspark.ml.functions import vector_to_array
    base = train.agg(F.avg("label")).first()[0]
    scored = model.transform(test).withColumn("p", vector_to_array("probability")[1])
    mean_p, rate, brier, brier_base = scored.agg(
        F.avg("p"), F.avg("label"), F.avg((F.col("p") - F.col("label")) ** 2),
        F.avg((F.lit(base) - F.col("label")) ** 2)).first()
    assert abs(mean_p - rate) < 0.03
    assert brier <= brier_base + 0.005


def test_forecast_beats_zero_on_held_out_weeks(tables):
    """Held-out four weeks: lower squared error than forecasting nothing, small total bias."""
    weekly = analytics.weekly_units(tables)
    last_week = weekly.agg(F.max("week")).first()[0]
    cutoff = last_week - dt.timedelta(weeks=4)
    history = tables.replace(customer_orders=tables.orders_once().filter(
        F.col("order_date") < F.lit(dt.datetime.combine(cutoff + dt.timedelta(days=7),
                                                        dt.time()))))
    forecast = {(r.product_id, r.week_start): r.forecast_units for r in
                analytics.weekly_demand_forecast(history, as_of=cutoff).collect()}
    actual = {(r.product_id, r.week): r.units for r in weekly.filter(
        (F.col("week") > F.lit(cutoff)) & (F.col("week") <= F.lit(cutoff + dt.timedelta(weeks=4))))
        .collect()}
    keys = set(forecast) | set(actual)
    squared = sum((forecast.get(k, 0.0) - actual.get(k, 0)) ** 2 for k in keys)
    squared_zero = sum(actual.get(k, 0) ** 2 for k in keys)
    total = sum(actual.values())
    assert squared < squared_zero
    assert abs(sum(forecast.values()) - total) < 0.2 * total

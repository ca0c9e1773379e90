"""Results that need all of the history: old orders, running totals across a price change, refused calls."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pyarrow.parquet as pq

from joinery.operators import analytics, procedures
from joinery.streaming import streams
from joinery.streaming.runner import StreamFolders
from tests.builders import build_tables, request

DAY = dt.datetime(2024, 6, 3)


def order(order_id, price, date=DAY):
    return {"order_id": order_id, "customer_id": 1, "order_date": date, "planed_ready_date": date, "discount": Decimal(0),
            "price": Decimal(price), "status": "Nowe"}


def test_a_product_last_ordered_sixty_weeks_ago_is_forecast(spark):
    line = {"order_detail_id": 1, "order_id": 1, "product_id": 5, "quantity": 3, "unit_price": Decimal(1), "status": "Gotowe"}
    t = build_tables(spark, customer_orders=[order(1, 3, DAY - dt.timedelta(weeks=60)), order(2, 1)], order_details=[line])
    rows = analytics.weekly_demand_forecast(t).collect()
    assert len(rows) == 4 and all(r.product_id == 5 and r.forecast_units > 0 for r in rows)


def test_settled_totals_survive_a_price_change_and_a_restart(spark, tmp_path):
    folders = StreamFolders.fresh(spark, "test-paid")
    for number, (price, amount) in enumerate([(100, 60), (105, 50)]):
        t = build_tables(spark, customer_orders=[order(1, price)], requests=[
            request(number, "register_payment", DAY, order_id=1, payment_id=number, amount=Decimal(amount))])
        pq.write_table(t["requests"].toArrow(), tmp_path / f"requests_{number}.parquet")
        found = streams.stream_paid_orders(t, str(tmp_path), folders).collect()
    assert [(r.order_id, r.settled_total, r.paid) for r in found] == [(1, Decimal(110), True)]


def test_receipts_without_a_product_are_refused_and_kept(spark):
    product = {"product_id": 5, "name": "Stół", "production_cost": Decimal(1), "units_per_day": 1, "unit_price": Decimal(2),
               "units_in_stock": 4}
    outcome = procedures.increase_stock(build_tables(spark, products=[product], requests=[
        request(1, "increase_stock", DAY, product_id=5, quantity=3), request(2, "increase_stock", DAY, quantity=3)]))
    assert [(r.product_id, r.new_stock) for r in outcome.report.collect()] == [(5, 7)]
    assert [r.request_id for r in outcome.rejected.collect()] == [2]
